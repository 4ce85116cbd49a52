"""Column expressions: tolerant casts, date and time parsing, text folding."""

from tarmac.functions.casts import (
    DAY_FIRST_DATE,
    PLAIN_NUMBER,
    as_column,
    day_first_date,
    hour_of_day,
    is_plain_number,
    plain_float,
    rounded_int,
    truncated_int,
)
from tarmac.functions.text import folded_name, squeeze_upper, strip_accents

__all__ = [
    "DAY_FIRST_DATE",
    "PLAIN_NUMBER",
    "as_column",
    "day_first_date",
    "folded_name",
    "hour_of_day",
    "is_plain_number",
    "plain_float",
    "rounded_int",
    "squeeze_upper",
    "strip_accents",
    "truncated_int",
]

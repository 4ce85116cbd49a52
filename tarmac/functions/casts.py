"""Tolerant text-to-value conversions for raw extracts.

Every raw column arrives as text.  Spark runs in ANSI mode, where ``cast`` raises
on bad text, and ``try_cast`` to int refuses fractions such as ``12.9``.  These
helpers state each conversion rule with built-in expressions only, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, ASCII digits and an optional fraction: "12", "-12.9", "+7", ".5", "7.".
# ``\z`` anchors at the very end: Java's ``$`` would also accept a trailing line break.
# Exponents ("3e1"), thousands or decimal commas ("1,5"), full-width digits and
# words ("n/d", "NaN") are not plain numbers.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

# The day-first format of the movement reports.  The pattern letters demand two
# digits for day and month, so "1/2/2021" and "2021-02-01" are not accepted.
DAY_FIRST_DATE = "dd/MM/yyyy"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c: str | Column) -> Column:
    """True when the space-trimmed text is a plain decimal number."""
    return F.trim(as_column(c)).rlike(PLAIN_NUMBER)


def truncated_int(c: str | Column) -> Column:
    """Plain-number text to int, truncated toward zero; NULL otherwise.

    The integer part is cut from the text itself, so no precision is lost on
    long fractions, and values outside the 32-bit range give NULL
    (``"2147483648"`` -> NULL, ``"-12.9"`` -> -12, ``".5"`` -> 0).
    """
    text = F.trim(as_column(c))
    whole = F.substring_index(text, ".", 1)
    number = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(text.rlike(PLAIN_NUMBER), number.try_cast("bigint").try_cast("int"))


def plain_float(c: str | Column, kind: str = "float") -> Column:
    """Plain-number text to a 32-bit float (or ``double``); NULL for anything else."""
    text = F.trim(as_column(c))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(kind))


def rounded_int(c: str | Column) -> Column:
    """Plain-number text rounded half away from zero, as int (4.5 -> 5, 3.49 -> 3).

    Rounding happens on an exact decimal, not on a double, so no binary
    representation error can move a value across the .5 boundary.
    """
    text = F.trim(as_column(c))
    exact = text.try_cast("decimal(38,18)")
    return F.when(text.rlike(PLAIN_NUMBER), F.round(exact, 0).try_cast("int"))


def day_first_date(c: str | Column, fmt: str = DAY_FIRST_DATE) -> Column:
    """Parse day-first text such as ``31/12/2021``; impossible or other formats give NULL."""
    return F.try_to_date(as_column(c), fmt)


def minute_of_day(c: str | Column) -> Column:
    """Minutes since midnight of ``H:mm`` or ``HH:mm`` text with hours 0-23 and minutes 0-59; NULL otherwise."""
    text = as_column(c)
    hour = F.regexp_extract(text, r"^([0-9]{1,2}):", 1).try_cast("int")
    minute = F.regexp_extract(text, r":([0-9]{2})\z", 1).try_cast("int")
    well_formed = text.rlike(r"^[0-9]{1,2}:[0-9]{2}\z")
    return F.when(well_formed & (hour <= 23) & (minute <= 59), hour * 60 + minute)


def hour_of_day(c: str | Column) -> Column:
    """Hour 0-23 of text that :func:`minute_of_day` accepts; NULL otherwise."""
    return F.floor(minute_of_day(c) / 60).cast("int")

"""Text folding used to find names that are spelled several ways."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac.functions.casts import as_column

# Ship this module's Python functions to the workers by value, so tasks run
# even where the package is not installed next to the Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _strip_marks(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(StringType())
def strip_accents(values: pd.Series) -> pd.Series:
    """Decompose letters (Unicode NFD) and drop the combining marks: ``Ó`` -> ``O``.

    Spark has no built-in Unicode normalization, so this runs as an Arrow-batched
    pandas UDF.  Callers apply it to distinct values only, never to fact rows.
    """
    return values.map(_strip_marks, na_action="ignore")


def squeeze_upper(c: str | Column) -> Column:
    """Collapse white-space runs to one space, trim and upper-case (a leading tab goes like a space)."""
    return F.upper(F.trim(F.regexp_replace(as_column(c), r"\s+", " ")))


def folded_name(c: str | Column) -> Column:
    """Name with case, spacing and accents folded away (``" Aerolíneas  x"`` -> ``"AEROLINEAS X"``)."""
    return strip_accents(squeeze_upper(c))

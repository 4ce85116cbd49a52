"""Declarative cleaning of raw extracts.

A :class:`TableSpec` says how one raw extract becomes a clean table: which headers
it needs, how headers are renamed, which columns are converted, dropped or
zero-filled.  :meth:`TableSpec.apply` turns it into a single projection, so the
whole clean-up is one ``Project`` node that Catalyst can prune and push filters
through.  Schemas stay open: columns the spec does not mention pass through as
text under their own names, in raw order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.raw import require_headers

Converter = Callable[[Column], Column]


@dataclass(frozen=True)
class TableSpec:
    name: str
    required: Sequence[str]
    renames: Mapping[str, str] = field(default_factory=dict)
    converters: Mapping[str, Converter] = field(default_factory=dict)
    drops: Sequence[str] = ()
    # Column -> fill value, or (value, type name) to fill with a typed literal.
    fills: Mapping[str, object] = field(default_factory=dict)

    def output_columns(self, raw_columns: Sequence[str]) -> list[str]:
        return [self.renames.get(c, c) for c in raw_columns if c not in self.drops]

    def apply(self, raw: DataFrame) -> DataFrame:
        """Check headers, then rename, convert, drop and fill in one projection."""
        require_headers(raw, self.required, self.name)
        exprs = []
        for raw_name in raw.columns:
            if raw_name in self.drops:
                continue
            clean = self.renames.get(raw_name, raw_name)
            value = F.col(f"`{raw_name}`")
            if clean in self.converters:
                value = self.converters[clean](value)
            if clean in self.fills:
                fill = self.fills[clean]
                literal = F.lit(fill[0]).cast(fill[1]) if isinstance(fill, tuple) else F.lit(fill)
                value = F.coalesce(value, literal)
            exprs.append(value.alias(clean))
        return raw.select(*exprs)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename headers holding spaces, accents, slashes or parentheses; absent names are ignored.

    Renames are applied simultaneously (a swap ``a<->b`` works), unlike chained
    ``withColumnRenamed`` calls.
    """
    return df.toDF(*[mapping.get(c, c) for c in df.columns])

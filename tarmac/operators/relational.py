"""Relational steps that add something to a bare Spark call.

* dimension joins broadcast the dimension only after its size is checked,
  falling back to a shuffle join (with AQE skew splitting) beyond the bound;
* rankings always carry a full tie-break so top-k results are deterministic,
  and keep ``orderBy`` next to ``limit`` so Spark plans a per-partition top-k
  (``TakeOrderedAndProject``) instead of a global sort;
* date-range filters use typed date literals so they fold into constants.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tarmac.session import shared_dir

# A dimension is broadcast to every executor only when it is proven to have at
# most this many rows and about this many bytes.  The two reference lists of
# the domains (airfields, US states) hold a few hundred rows, under 2 MB with
# the state outlines, and do not grow with the movement or listing volume.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

#: Narrow rows that one task reads at once.
ROWS_PER_TASK = 100_000


def _row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory size of a row: text and binary by their length, other values 8 bytes."""
    sizes = [
        F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0))
        if f.dataType.typeName() in ("string", "binary")
        else F.lit(8)
        for f in df.schema.fields
    ]
    return sum(sizes[1:], sizes[0]) if sizes else F.lit(0)


def has_at_most(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    One job reads no more than ``max_rows + 1`` rows of ``df``.
    """
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(_row_bytes(df))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when its size is proven small; otherwise leave the choice to Spark."""
    return F.broadcast(dim) if has_at_most(dim, max_rows) else dim


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and cut its lineage.

    Used for small intermediate results that several branches of a plan read:
    the input is scanned once, and a lost executor re-reads the checkpoint
    instead of recomputing from the raw input.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """:func:`checkpointed` for many rows: Parquet files take a fraction of a checkpoint's space."""
    path = f"{shared_dir(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compacted(df: DataFrame) -> DataFrame:
    """:func:`checkpointed` for narrow rows, read back by no more tasks than they fill.

    Loops over small tables otherwise pay for all tasks of a shuffle in every step, each with files of its own.
    """
    rows = Observation()
    saved = checkpointed(df.observe(rows, F.count(F.lit(1)).alias("n")))
    return saved.coalesce(rows.get["n"] // ROWS_PER_TASK + 1)


def _as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def filter_date_range(
    df: DataFrame,
    col: str,
    start: str | dt.date,
    end: str | dt.date,
    partition_cols: tuple[str, str] = ("anho", "mes"),
) -> DataFrame:
    """Keep rows whose date lies in ``[start, end]``, both ends included; NULL dates drop.

    When ``df`` also carries the year and month partition columns of the stored
    flight table, the same range is stated on them as well, so the scan reads
    only the months it needs (partition pruning) before testing the dates.
    """
    first, last = _as_date(start), _as_date(end)
    condition = F.col(col).between(F.lit(first), F.lit(last))
    year, month = partition_cols
    if year in df.columns and month in df.columns:
        year_month = F.col(year) * 100 + F.col(month)
        condition = year_month.between(first.year * 100 + first.month, last.year * 100 + last.month) & condition
    return df.where(condition)


def join_role_playing(
    fact: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: dict[str, tuple[str, dict[str, str]]],
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join one dimension several times, once per role.

    ``roles`` maps a role name to ``(fact_key, {dim_column: output_name})``; e.g.
    the airport list once for the departure and once for the arrival airport.
    """
    small = has_at_most(dim, max_rows)
    out = fact
    for role, (fact_key, columns) in roles.items():
        key_alias = f"__{role}_key"
        side = dim.select(F.col(dim_key).alias(key_alias), *[F.col(c).alias(a) for c, a in columns.items()])
        side = F.broadcast(side) if small else side
        out = out.join(side, out[fact_key] == side[key_alias], "inner").drop(key_alias)
    return out


def top_k(df: DataFrame, measure: str, k: int, tie_keys: Sequence[str]) -> DataFrame:
    """The k rows with the largest ``measure`` (NULL last); ties go to the smaller keys, NULL first."""
    order = [F.desc_nulls_last(measure)] + [F.asc_nulls_first(c) for c in tie_keys]
    return df.orderBy(*order).limit(k)


def bottom_k(df: DataFrame, measure: str, k: int, tie_keys: Sequence[str]) -> DataFrame:
    """The k rows with the smallest ``measure`` (NULL first); ties go to the smaller keys, NULL first."""
    order = [F.asc_nulls_first(measure)] + [F.asc_nulls_first(c) for c in tie_keys]
    return df.orderBy(*order).limit(k)


def count_if(condition: Column) -> Column:
    """Number of rows where ``condition`` is true (NULL counts as false)."""
    return F.count(F.when(condition, F.lit(1)))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``condition`` is true; 0 when none (NULL values ignored)."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("bigint")

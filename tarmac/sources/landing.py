"""Landing: untyped copies of raw extracts, one dataset per source.

Each source is copied as-is (same headers, same strings byte for byte, NULL and
empty string kept apart, repeats kept) into ``landing_dir/<source>.parquet``, replacing
the previous copy (see :mod:`tarmac.sources.versions`).  Parquet keeps raw headers with
spaces, dots or accents, so nothing is renamed on landing.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import qualified
from tarmac.sources.versions import current_version, new_version


def landed_path(landing_dir: str, source: str) -> str:
    """``<landing_dir>/<source>.parquet``: the landing folder doubles as a ``source_dir`` for the jobs."""
    return f"{landing_dir.rstrip('/')}/{source}.parquet"


def land(spark: SparkSession, sources: dict[str, DataFrame], landing_dir: str) -> dict[str, DataFrame]:
    """Copy each named source into the landing area and return the copies.

    They stay as they are while other runs land the same sources.  A source that is
    read from its own landed copy is not copied again.
    """
    landed = {}
    for source, df in sources.items():
        base = landed_path(landing_dir, source)
        if not reads_from(spark, df, base):
            path = new_version(base)
            df.write.parquet(path)
            df = spark.read.schema(df.schema).parquet(path)
        landed[source] = df
    return landed


def land_raw(spark: SparkSession, sources: dict[str, DataFrame], landing_dir: str) -> DataFrame:
    """Land each named source and report its row count.

    Counts are read back from the landed copies, which proves each copy is complete and readable.
    """
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(source).alias("source"), "rows") for source, df in land(spark, sources, landing_dir).items()]
    return reduce(DataFrame.unionByName, counts)


def reads_from(spark: SparkSession, df: DataFrame, path: str) -> bool:
    """Whether any file behind ``df`` lies in ``path``: overwriting it would delete the source."""
    target = qualified(spark, path)
    files = (re.sub("^file:/+", "file:/", f) for f in df.inputFiles())
    return any(f == target or f.startswith(f"{target}/") for f in files)


def read_landed(spark: SparkSession, landing_dir: str, source: str) -> DataFrame:
    """The latest complete copy of a source."""
    return spark.read.parquet(current_version(spark, landed_path(landing_dir, source)))

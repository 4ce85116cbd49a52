"""Warehouse tables in the session catalog, written as Parquet.

Every table has its own folder under the warehouse root, so it is found again
after a restart of an in-memory catalog.  A table is replaced by writing a new
version beside the old one (see :mod:`tarmac.sources.versions`) and pointing the
catalog to it: runs at the same time don't disturb each other, and a stopped run
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import warehouse_dir
from tarmac.sources.landing import reads_from
from tarmac.sources.versions import current_version, new_version

#: Threads of one application change the catalog one after another.
_CATALOG = Lock()


@dataclass(frozen=True)
class Warehouse:
    """A database of Parquet tables rooted at ``root`` (default: the session's warehouse dir)."""

    spark: SparkSession
    database: str
    root: str | None = None

    def location(self, table: str) -> str:
        root = (self.root or warehouse_dir(self.spark)).rstrip("/")
        return f"{root}/{self.database}.db/{table}"

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _ensure_database(self) -> None:
        root = (self.root or warehouse_dir(self.spark)).rstrip("/")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{root}/{self.database}.db'"
        )

    def save_overwrite(
        self,
        df: DataFrame,
        table: str,
        partition_by: list[str] | None = None,
        as_dealt: bool = False,
    ) -> DataFrame:
        """Replace the data and schema of ``database.table`` with ``df``; return the stored table.

        With ``partition_by`` the table is stored in one folder per value, and a
        rerun replaces every partition (static overwrite), so months that no
        longer occur disappear too.  With ``as_dealt`` each task writes the rows that it holds, without a shuffle, which
        suits rows of one or few partitions.  A table is never replaced by rows that are read from it.
        """
        if reads_from(self.spark, df, self.location(table)):
            raise ValueError(f"{self.database}.{table} can't be replaced by rows read from itself")
        self._ensure_database()
        path, writer = new_version(self.location(table)), (clustered(df, partition_by) if partition_by and not as_dealt else df).write
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        self._point_to(table, path, df, partition_by)
        return self._read(path, df)

    def _read(self, path: str, df: DataFrame) -> DataFrame:
        """The files in ``path`` with the columns and types of ``df``."""
        return self.spark.read.schema(df.schema).parquet(path)

    def _point_to(self, table: str, path: str, df: DataFrame, partition_by: list[str] | None) -> None:
        """Let the catalog's table read the files in ``path``; those of other versions stay."""
        name = self.qualified(table)
        parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        with _CATALOG:
            try:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                self.spark.sql(f"CREATE TABLE {name} ({df.schema.toDDL()}) USING parquet {parts} LOCATION '{path}'")
                if partition_by:
                    self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            except AnalysisException as error:
                # another application has just registered its own version
                if error.getCondition() not in ("TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_OR_VIEW_NOT_FOUND"):
                    raise

    def replace_partitions(self, df: DataFrame, table: str, partition_by: list[str], as_dealt: bool = False) -> DataFrame:
        """Overwrite only the partitions that occur in ``df``; every other partition stays.

        This is an upsert at partition grain (dynamic partition overwrite): the
        new rows are authoritative for each partition value they contain,
        including the NULL partition, and repeating the same write changes
        nothing.  The existing table is never read, so the merge costs only the
        size of the new data.  ``as_dealt`` is that of :meth:`save_overwrite`.
        """
        path = current_version(self.spark, self.location(table))
        (
            (df if as_dealt else clustered(df, partition_by))
            .write.mode("overwrite")
            .format("parquet")
            .partitionBy(*partition_by)
            .option("partitionOverwriteMode", "dynamic")
            .save(path)
        )
        # Dynamic overwrite never removes a partition, so registering the
        # folders found on storage brings the catalog up to date.
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return self.table(table)

    def table(self, table: str, columns: list[str] | None = None) -> DataFrame:
        """Read a warehouse table; ``columns`` fixes the column order (partition columns come last in storage)."""
        df = self.spark.table(f"{self.database}.{table}")
        return df.select(*columns) if columns else df

    def stored(self, table: str) -> DataFrame:
        """Read a table from its folder, also in a session whose catalog doesn't know it yet."""
        return self.spark.read.parquet(current_version(self.spark, self.location(table)))


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Range-partition rows by the table's partition columns before a partitioned write.

    Each task then writes a contiguous run of partitions, so the file count is
    about (partitions + tasks) instead of (partitions x tasks).  A row hash is
    the last range key: a partition value holding a large share of the rows is
    split over several tasks instead of landing in one, and the hash keeps the
    layout deterministic when a task is retried.
    """
    return df.repartitionByRange(*[F.col(c) for c in partition_by], F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))


def export_csv(df: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Write a report as UTF-8 CSV with a header line, replacing an earlier export.

    With ``order`` (for reports, which are small) all rows go into one file,
    sorted by these columns, NULL first; otherwise every task writes its own
    part file in parallel.  NULL
    becomes an empty field; fields with a separator, quote or line break are
    quoted with inner quotes doubled; an empty string is written as ``""`` so
    it stays distinct from NULL.
    """
    out = df.repartition(1).sortWithinPartitions(*map(F.asc_nulls_first, order)) if order else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export written by :func:`export_csv` back with its report's types.

    An unquoted empty field reads as NULL and a quoted one (``""``) as empty
    text: the reader's NULL marker is set to a control character that the
    export never writes as a whole field, so only truly empty fields are NULL.
    """
    return (
        spark.read.option("header", True)
        .option("nullValue", "\u0000")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )

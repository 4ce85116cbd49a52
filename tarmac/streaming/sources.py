"""Streaming readers of raw extracts and the sinks the streaming loads write to.

A raw extract is a folder (or file) of Parquet text columns into which new
report files arrive.  The file source remembers which files it has read in the
query's checkpoint, and the sinks below commit each micro-batch exactly once:

* :func:`append_to_files` - append-only Parquet output; Spark's file sink logs
  committed files, so readers never see a partial batch and a restarted query
  neither loses nor repeats rows;
* :func:`replace_totals` - running totals kept in streaming state and written
  in full after each micro-batch (idempotent overwrite, so a batch replayed
  after a stop rewrites the same table).

Every query runs with ``availableNow``: it consumes what has arrived, in as
many micro-batches as the source limits allow, and stops.  Scheduled again, it
resumes from its checkpoint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac.session import qualified, warehouse_dir
from tarmac.sources.raw import MissingHeadersError


def raw_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    required: list[str],
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the raw extract ``name`` of ``source_dir`` with all columns as text.

    The schema is taken from the extract as it stands and its headers are
    checked before the query starts, so a missing header stops the load before
    the first batch.
    """
    base = source_dir.rstrip("/")
    if qualified(spark, base) == qualified(spark, f"{warehouse_dir(spark)}/landing"):
        raise ValueError("the landing area replaces its files, so a stream would read rows again; give a folder that only gains files")
    schema = StructType.fromJson(spark.read.parquet(f"{base}/{name}.parquet").schema.jsonValue())
    missing = [h for h in required if h not in schema.fieldNames()]
    if missing:
        raise MissingHeadersError(f"{name}: missing required headers {missing}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # A brace glob names exactly this extract whether it is one file or a folder of files.
    return reader.parquet(f"{base}/{{{name}.parquet}}")


def stream_id(source_dir: str) -> str:
    """Short stable id of a source folder: a stream's checkpoint is only valid for its own source."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, database: str, name: str, source_dir: str) -> str:
    """Folder of a stream's output table in the warehouse, one per source folder."""
    return f"{warehouse_dir(spark)}/{database}.db/{name}_{stream_id(source_dir)}"


def checkpoint_path(spark: SparkSession, database: str, name: str, source_dir: str) -> str:
    """Checkpoint of the stream writing ``output_path(...)``, kept beside that output.

    Progress and output must share one lifetime: a checkpoint that outlived its
    output (or the reverse) would make a restarted query skip or repeat rows.
    """
    return f"{warehouse_dir(spark)}/{database}.db/_stream_checkpoints/{name}_{stream_id(source_dir)}"


def append_to_files(df: DataFrame, path: str, checkpoint: str, query_name: str | None = None) -> None:
    """Append a stream to Parquet files at ``path`` until the available input is consumed."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()


def replace_totals(df: DataFrame, path: str, checkpoint: str) -> None:
    """Keep an aggregated stream's full result at ``path``, rewritten after every micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    (
        df.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


#: Errors that say that no batch has written the output yet.
_NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk (RocksDB) rather than in the executors' memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def read_files(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a sink's output; an output no batch has written yet reads as no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in _NOT_WRITTEN:
            raise
        return spark.createDataFrame([], schema)


def registered(
    spark: SparkSession,
    database: str,
    path: str,
    schema: str,
    partition_col: str | None = None,
) -> DataFrame:
    """Register a stream's output folder as ``database.<folder name>`` and read it.

    The table is external: it points at the folder the stream writes, so it
    always shows the committed output (the file sink's log is honoured).  With
    ``partition_col`` (one of the schema's columns, stored as folders) newly
    written partitions are registered too.  An output that no batch has
    written yet reads as no rows.
    """
    table = path.rstrip("/").rsplit("/", 1)[-1]
    name = f"`{database}`.`{table}`"
    try:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{warehouse_dir(spark)}/{database}.db'")
        if partition_col:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet "
                f"PARTITIONED BY ({partition_col}) LOCATION '{path}'"
            )
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        else:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
        spark.catalog.refreshTable(f"{database}.{table}")
        return spark.table(f"{database}.{table}")
    except AnalysisException as error:
        if (error.getCondition() or "").split(".")[0] not in _NOT_WRITTEN:
            raise
        return read_files(spark, path, schema)

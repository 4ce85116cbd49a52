"""Session-level settings the library reads, and the shared folders derived from them."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the session catalog's tables (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, so that two ways to write one folder compare equal."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    full = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop_path)
    return re.sub("^file:/+", "file:/", full.toString())


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # a remote (Connect) session has no SparkContext
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """Stable shared folder named by the cluster: ``spark.checkpoint.dir``.

    When it is unset, ``_checkpoints`` under the warehouse root is used; the
    warehouse lives on the same shared storage as the tables.  Streaming
    checkpoints go here, so a restarted query in a new session finds its
    progress again.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or f"{warehouse_dir(spark)}/_checkpoints").rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """Folder for ``DataFrame.checkpoint`` of the running application.

    It is the context's checkpoint directory (``SparkContext.setCheckpointDir``
    or ``spark.checkpoint.dir``); when neither is set, :func:`checkpoint_root` is
    set as the context's checkpoint directory.  Executors can be lost at any
    time, so everything that must outlive a task is written there, never to a
    machine-local temporary folder.
    """
    current = _context_checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    root = checkpoint_root(spark)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:  # Connect sessions checkpoint through the server's own setting
        return root
    return (_context_checkpoint_dir(spark) or root).rstrip("/")

"""Datasets that are replaced as a whole while others read or replace them too.

Every replacement is written to a new folder inside the dataset's folder and counts from the moment it is complete.  The
latest complete one is the dataset.  Nothing is deleted, so jobs that run at the same time never take files away from
each other; a stopped run leaves an incomplete folder that nobody reads.  Folders begin with an underscore, so that
Spark passes over them when it reads the dataset's own folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

_PREFIX = "_version-"


def new_version(base: str) -> str:
    """Folder for the next replacement of the dataset in ``base``."""
    return f"{base.rstrip('/')}/{_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, base: str) -> str:
    """Folder to read the dataset in ``base`` from; ``base`` itself if it was never replaced."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path(base)):
        return base
    names = sorted((f.getPath().getName() for f in files.listStatus(path(base)) if f.isDirectory()), reverse=True)
    versions = (f"{base.rstrip('/')}/{name}" for name in names if name.startswith(_PREFIX))
    return next((v for v in versions if files.exists(path(f"{v}/_SUCCESS"))), base)

"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tarmac.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet beside the session's checkpoints, and read again.

    Columns take far less room than in a checkpoint, and a lost executor's work is read again, not computed again.
    The files stay as long as the checkpoint folder of the application.
    """
    path = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

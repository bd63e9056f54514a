"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from haulkit.settings import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once and reads it back.

    What follows starts from the files: its plan stays short, an executor that
    is lost costs only the tasks it ran, and a costly step isn't run again by
    each of its readers. The files stay for as long as the result is in use;
    the folder's retention rule clears them.
    """
    path = f"{checkpoint_root(df.sparkSession)}/haulkit-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hazardlens.sources.store import checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path, never used before, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new shared folder and read it back.

    That cuts its lineage: a lost executor costs the running stage, not all before it.
    The files stay as long as the checkpoint folder keeps them.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Cutting lineage in the shared folder, so that lost executors cost little."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillpoint.session import checkpoint_root, scratch_path


def durable(df: DataFrame) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: compressed, and read only as far as needed."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

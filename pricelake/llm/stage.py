"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricelake.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, so that later steps survive lost executors and repeat no work."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

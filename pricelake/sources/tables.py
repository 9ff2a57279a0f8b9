"""Named Parquet tables in a directory: ``<dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_store(spark: SparkSession, path: str) -> DataFrame:
    """Full scan of an observation store, every column unchanged."""
    return spark.read.parquet(path)


def read_jdbc_store(spark: SparkSession, url: str, table: str, properties: dict,
                    partitions: int = 64) -> DataFrame:
    """Scan an observation store kept in a relational database.

    The scan is split into ``partitions`` ranges of ``id`` (bounds from one
    min/max query), so each task reads its own slice instead of one
    connection reading the whole table. Credentials come from the caller.
    """
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=properties)
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column="id", lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions, properties=properties,
    )


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10_000) -> None:
    """Append rows to a database table with batched inserts from every task."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)

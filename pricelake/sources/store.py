"""Parquet tables with atomic appends and atomic replacements.

Plain Parquet folders have no transactions, and overwriting a folder that
is being read destroys it. Each table here is a folder of versions; each
version a folder of batches:

    <table>/v-00000001/batch-00000001/part-*.parquet
                      /batch-00000002/...
           /v-00000002/...

* ``append`` writes a new batch under a hidden staging name and renames it
  into the current version: a reader sees the batch whole or not at all.
* ``replace`` writes a complete new version under a hidden name and renames
  it; readers take the newest version, which is the old one until then.

A single writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricelake.sources import fs

_V, _B = "v-", "batch-"


def _versions(spark: SparkSession, root: str) -> list[str]:
    return [n for n in fs.list_names(spark, root) if n.startswith(_V)]


def current_version(spark: SparkSession, root: str) -> str | None:
    v = _versions(spark, root)
    return f"{root.rstrip('/')}/{max(v)}" if v else None


def table_exists(spark: SparkSession, root: str) -> bool:
    return current_version(spark, root) is not None


def read_table_version(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The newest version of a table (all its batches)."""
    v = current_version(spark, root)
    if v is None:
        if schema is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema)
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(v)


def _staged_write(df: DataFrame, parent: str, name: str) -> str:
    spark = df.sparkSession
    fs.mkdirs(spark, parent)
    staging = f"{parent.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    final = f"{parent.rstrip('/')}/{name}"
    fs.rename(spark, staging, final)
    return final


def _next(names: list[str], prefix: str) -> str:
    nums = [int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit()]
    return f"{prefix}{(max(nums) + 1 if nums else 1):08d}"


def replace(df: DataFrame, root: str) -> str:
    """Write ``df`` as the table's new version; the previous one stays until then."""
    spark = df.sparkSession
    root = root.rstrip("/")
    folder = f"{root}/{_next(_versions(spark, root), _V)}"
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{staging}/{_B}{1:08d}")
    fs.rename(spark, staging, folder)
    return folder


def append(df: DataFrame, root: str) -> str:
    """Add ``df`` as one new batch of the current version (created if absent)."""
    spark = df.sparkSession
    v = current_version(spark, root)
    if v is None:
        v = f"{root.rstrip('/')}/{_V}{1:08d}"
        fs.mkdirs(spark, v)
    batch = _next(fs.list_names(spark, v), _B)
    return _staged_write(df, v, batch)


def append_any(df: DataFrame, root: str) -> str | None:
    """Like ``append``, but a frame without rows adds no batch."""
    return None if df.isEmpty() else append(df, root)


def ensure(spark: SparkSession, root: str, schema: StructType) -> bool:
    """Create the table empty with ``schema`` if absent; True when it was created."""
    if table_exists(spark, root):
        return False
    replace(spark.createDataFrame([], schema), root)
    return True


def newest_max(spark: SparkSession, root: str, col: str, schema: StructType) -> int | None:
    """Largest ``col`` of an append-only table whose values grow batch by batch.

    Reads batches of the current version from the newest back to the first
    non-empty one, so the cost follows the size of the last batch, not of
    the table.
    """
    from pyspark.sql import functions as F

    v = current_version(spark, root)
    if v is None:
        return None
    for batch in sorted((n for n in fs.list_names(spark, v) if n.startswith(_B)), reverse=True):
        top = spark.read.schema(schema).parquet(f"{v}/{batch}").agg(F.max(col)).first()[0]
        if top is not None:
            return int(top)
    return None

"""Keyed merges into the snapshot mart (upsert and matched-only update).

Snapshots hold one row per product, a set bounded by the product rules,
so these joins are between small tables; Parquet has no MERGE, so the
merged result is returned whole and written as a new table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.schemas import SNAPSHOT_COLUMNS

_VALUES = ["ultimo_valor", "data_hora", "min_valor", "avg_valor", "max_valor"]


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest id of a table, 0 when empty (one scalar aggregate)."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def upsert_snapshot(target: DataFrame, source: DataFrame, order: str = "first_id") -> DataFrame:
    """Merge fresh product rows into a stored snapshot; nothing is deleted.

    ``source`` has produto, the five value columns and ``order`` (the
    product's first arrival). A source product found in the target (exact
    text) keeps the target's id (the lowest, if several) and takes all five
    source values, nulls included. Other source products get ids after the
    target's largest, in ``order``. Target rows without a source row stay.
    One full join, so the source (an aggregate of the whole store) is computed once.
    """
    own = Window.partitionBy("produto").orderBy(F.col("id").asc_nulls_last())
    old = target.select(*SNAPSHOT_COLUMNS, F.row_number().over(own).alias("_nth"))
    new = source.select(F.col("produto").alias("_produto"), F.struct(*_VALUES).alias("_new"), F.col(order).alias("_order"))
    both = old.join(new, F.col("produto") == F.col("_produto"), "full")
    both = both.where(F.col("_new").isNull() | F.col("_nth").isNull() | (F.col("_nth") == 1))
    # Products without an old row come first in this order, so their numbers start at 1.
    rank = F.row_number().over(Window.orderBy(F.col("_nth").isNotNull(), "_order", "_produto"))
    return both.select(
        F.when(F.col("_nth").isNull(), F.lit(max_id(target)) + rank).otherwise(F.col("id")).cast("long").alias("id"),
        F.coalesce("produto", "_produto").alias("produto"),
        *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in _VALUES],
    )


def update_matched(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Set only ultimo_valor and data_hora of target products found in ``latest``; insert nothing."""
    l = latest.select(
        "produto", F.col("ultimo_valor").alias("_uv"), F.col("data_hora").alias("_dh"), F.lit(True).alias("_m")
    )
    j = target.join(l, "produto", "left")
    m = F.col("_m").isNotNull()
    return j.select(
        "id",
        "produto",
        F.when(m, F.col("_uv")).otherwise(F.col("ultimo_valor")).alias("ultimo_valor"),
        F.when(m, F.col("_dh")).otherwise(F.col("data_hora")).alias("data_hora"),
        "min_valor",
        "avg_valor",
        "max_valor",
    )

"""Judges stored observations: what can be repaired, and what must go."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.prices import is_counted_price, repaired_price
from pricelake.functions.times import valid_time
from pricelake.operators.classify import tag_site
from pricelake.schemas import KEY


def judge_stored(store: DataFrame, shops) -> DataFrame:
    """Every stored row with ``price`` and ``shop`` as they should be, and a ``reason`` where it must go.

    The reason is 'bad_price', 'bad_time', 'repeated_key' (a sound row with a
    lower id has the same link, data and hora) or null. Only keys that occur
    more than once are joined back, each as one row. Rows with a null link repeat no key.
    """
    rows = tag_site(store.withColumn("price", repaired_price("valor")), shops, url="link", out="shop")
    reason = F.when(~is_counted_price("price"), F.lit("bad_price")).when(~valid_time("data", "hora"), F.lit("bad_time"))
    rows = rows.withColumn("bad", reason)
    first = rows.where(F.col("bad").isNull()).groupBy(*KEY).agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    rows = rows.join(first.where("_n > 1").drop("_n"), KEY, "left")
    again = F.when(F.col("id") > F.col("_first"), F.lit("repeated_key"))
    return rows.withColumn("reason", F.coalesce("bad", again)).select(*store.columns, "price", "shop", "reason")

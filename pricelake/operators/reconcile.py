"""Compares the lake with the store key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.prices import any_price
from pricelake.operators.ingest import ARRIVAL
from pricelake.schemas import KEY


def reconcile(lake: DataFrame, store: DataFrame) -> DataFrame:
    """One row per (link, data, hora) of either side, with what each side holds.

    Columns: the key; lake_rows and store_rows; lake_price, the price of the
    first lake row to arrive, which a load would take; store_price, that of
    the store row with the lowest id; and status: 'lake_only', 'store_only',
    'same' or 'price_differs'. Prices are compared as numbers, whatever their
    spelling; two rows without a price are the same.

    Both sides are summed up in one aggregation rather than joined: a key
    with any number of rows leaves each task as one row.
    """
    price = any_price("valor")
    mine = lake.select(*KEY, F.struct(*ARRIVAL, price.alias("price")).alias("first_lake"))
    theirs = store.select(*KEY, F.struct("id", price.alias("price")).alias("first_store"))
    both = mine.unionByName(theirs, allowMissingColumns=True).groupBy(*KEY).agg(
        F.count("first_lake").alias("lake_rows"),
        F.count("first_store").alias("store_rows"),
        F.min("first_lake").getField("price").alias("lake_price"),
        F.min("first_store").getField("price").alias("store_price"),
    )
    status = (
        F.when(F.col("store_rows") == 0, "lake_only")
        .when(F.col("lake_rows") == 0, "store_only")
        .when(F.col("lake_price").eqNullSafe(F.col("store_price")), "same")
        .otherwise("price_differs")
    )
    return both.withColumn("status", status)

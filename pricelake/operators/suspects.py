"""Finds stored prices that are implausible for their link, such as an instalment read as the price."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.prices import CENTS, cents_to_double
from pricelake.operators.stats import valid_observations


def twice_median(valid: DataFrame, least_rows: int) -> DataFrame:
    """(link, twice): the two middle prices of each link with enough rows, in cents and added up.

    Rows are counted by price first, and prices by their three leading digits.
    Only the prices of the range that holds a middle row are then put in
    order, so no task gets all rows, or all prices, of a link.
    """
    prices = valid.groupBy("link", "cents").agg(F.count(F.lit(1)).alias("n"))
    digits = F.col("cents").cast("string")
    prices = prices.withColumn("range", F.rpad(F.substring(digits, 1, 3), F.length(digits), F.lit("0")).cast(CENTS))
    upto = Window.partitionBy("link").orderBy("range")
    ranges = prices.groupBy("link", "range").agg(F.sum("n").alias("own"))
    ranges = ranges.select(
        "link", "range", (F.sum("own").over(upto) - F.col("own")).alias("before"), "own", F.sum("own").over(Window.partitionBy("link")).alias("rows")
    )
    low, high = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1
    ranges = ranges.withColumn("low", low).withColumn("high", high)
    ranges = ranges.where((F.col("rows") >= least_rows) & (F.col("before") < F.col("high")) & (F.col("before") + F.col("own") >= F.col("low")))
    last = F.col("before") + F.sum("n").over(Window.partitionBy("link", "range").orderBy("cents"))
    middle = prices.join(ranges.drop("own", "rows"), ["link", "range"]).withColumn("last", last)
    holds = lambda rank: (F.col("last") >= F.col(rank)) & (F.col("last") - F.col("n") < F.col(rank))
    return middle.groupBy("link").agg((F.max(F.when(holds("low"), F.col("cents"))) + F.max(F.when(holds("high"), F.col("cents")))).cast(CENTS).alias("twice"))


def suspect_prices(store: DataFrame, factor: int = 2, least_rows: int = 3) -> DataFrame:
    """Valid rows priced above ``factor`` times, or below one ``factor``-th of, the median of their link.

    Columns: id, link, price, median. All valid rows of a link count, later
    ones too; links with fewer than ``least_rows`` give none. The verdict
    falls on each price of a link once and is then joined to its rows.
    """
    valid = valid_observations(store).select("id", "link", "cents")
    cents, twice = F.col("cents"), F.col("twice")
    judged = valid.select("link", "cents").distinct().join(twice_median(valid, least_rows), "link")
    judged = judged.where((cents * 2 > twice * factor) | (cents * (2 * factor) < twice))
    return valid.join(judged, ["link", "cents"]).select(
        "id", "link", cents_to_double("cents").alias("price"), (twice * F.lit(Decimal("0.005"))).cast("double").alias("median")
    )

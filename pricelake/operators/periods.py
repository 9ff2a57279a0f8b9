"""How long each price of a link held, and what a set of products cost on each date."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.prices import cents_to_double, is_counted_price, plain_cents
from pricelake.functions.times import moment
from pricelake.operators.classify import classify_product

#: The parts that make up the tracked PC.
PC_PARTS = ("Processador", "Gabinete", "Placa de Vídeo", "Placa Mãe", "Memória RAM", "Water Cooler")


def dated_observations(store: DataFrame) -> DataFrame:
    """Rows with a plain price and a real date and time, with their ``cents`` and ``at``."""
    rows = store.where(is_counted_price("valor")).withColumn("at", moment("data", "hora"))
    return rows.where(F.col("at").isNotNull()).withColumn("cents", plain_cents("valor"))


def price_periods(store: DataFrame, span: str = "day") -> DataFrame:
    """The unbroken runs of equal price of each link, in order of time.

    Columns: first_id, link, price, valid_from and last_seen (times of the
    run's first and last row), valid_to (start of the link's next run; null
    for the last) and n, its rows. Rows of one moment are ordered by id.

    Runs are found within each link's ``span`` of time ('day', 'month' or the
    like) and then merged over the borders. For that, only the first and the
    last run of every span meet in one place, so a link with most of all rows
    is the work of many tasks.
    """
    part = ["link", "span"]
    rows = dated_observations(store).select("link", "id", "at", "cents", F.date_trunc(span, "at").alias("span"))
    order = Window.partitionBy(*part).orderBy("at", "id")
    new = F.coalesce(F.lag("cents").over(order) != F.col("cents"), F.lit(True)).cast("int")
    rows = rows.withColumn("new", new).withColumn("number", F.sum("new").over(order))
    found = rows.groupBy(*part, "number", "cents").agg(
        F.min(F.struct("at", "id")).alias("first"), F.max("at").alias("last_seen"), F.count(F.lit(1)).alias("n")
    )
    inside = Window.partitionBy(*part).orderBy("number")
    found = found.select(
        "*", F.lead("first.at").over(inside).alias("next"), (F.col("number") == 1).alias("opens")
    )

    # Of the runs at a span's ends, one that opens its span goes on with the run before it if the price is equal.
    at_end = F.col("opens") | F.col("next").isNull()
    ends = found.where(at_end)
    by_link = Window.partitionBy("link").orderBy("span", "number")
    fresh = ~(F.col("opens") & F.coalesce(F.lag("cents").over(by_link) == F.col("cents"), F.lit(False)))
    ends = ends.withColumn("fresh", fresh.cast("int")).withColumn("following", F.lead("first.at").over(by_link))
    ends = ends.withColumn("run", F.sum("fresh").over(by_link)).groupBy("link", "run", "cents").agg(
        F.min("first").alias("first"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n").alias("n"),
        F.max_by(F.struct(F.coalesce("next", "following").alias("at")), F.struct("span", "number")).getField("at").alias("next"),
    )
    columns = ["link", "cents", "first", "last_seen", "n", "next"]
    return found.where(~at_end).select(*columns).unionByName(ends.select(*columns)).select(
        F.col("first.id").alias("first_id"),
        "link",
        cents_to_double("cents").alias("price"),
        F.col("first.at").alias("valid_from"),
        "last_seen",
        F.col("next").alias("valid_to"),
        "n",
    )


def build_cost_daily(store: DataFrame, rules, parts: Sequence[str] = PC_PARTS) -> DataFrame:
    """What all ``parts`` together cost on each date, at their last known prices.

    Columns: data, every date from the first to the last observation of a
    part; parts, how many have a price by the end of that date; observed, how
    many have a row on it; total, the sum of all prices, null until each part
    has one. A part's price is that of its latest row (by time, then id) from
    any link.

    The store is reduced to one row per part and date, with partial sums in
    every task; the calendar is filled from that small table.
    """
    rows = classify_product(dated_observations(store), rules).where(F.col("produto").isin(*parts))
    days = rows.groupBy("produto", F.to_date("at").alias("day")).agg(F.max_by("cents", F.struct("at", "id")).alias("cents"))
    dates = days.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low is not null")
    calendar = dates.select(F.explode(F.expr("sequence(low, high)")).alias("day"))
    grid = calendar.select("day", F.explode(F.array(*map(F.lit, parts))).alias("produto"))
    upto = Window.partitionBy("produto").orderBy("day")
    filled = grid.join(days, ["produto", "day"], "left").withColumn("known", F.last("cents", ignorenulls=True).over(upto))
    total = F.when(F.count("known") == len(parts), F.sum("known"))
    return filled.groupBy(F.col("day").alias("data")).agg(
        F.count("known").alias("parts"), F.count("cents").alias("observed"), cents_to_double(total).alias("total")
    )

"""Price statistics per link: all-time, running and as-of.

All exact statistics are computed on whole cents, so they are
associative and can be split freely across tasks:

* ``link_totals`` is a plain group-by with map-side partial aggregation;
  a hot link is pre-aggregated in every task before the shuffle.
* ``running_totals`` is a parallel prefix scan. Each link's rows are cut
  into id ranges ("chunks"); a window runs inside each (link, chunk), and
  the totals of all earlier chunks of the link are added from a small
  per-chunk table. A link holding a third of all rows is therefore spread
  over many tasks instead of one.

The float running average (the legacy rounding mode) is a sequential
sum in id order and cannot be split; see ``running_float_avg``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.prices import CENTS, avg_half_up, cents_to_double, is_counted_price, plain_cents, round_money
from pricelake.functions.times import valid_time

# Width of the id ranges that split one link's history across tasks.
DEFAULT_CHUNK_IDS = 1 << 18
# Rows that one task sorts for running totals, about, however large the table is.
TASK_ROWS = 1 << 17


def valid_observations(store: DataFrame) -> DataFrame:
    """Rows the marts can use: a plain price of at most 28 digits before the dot, and date/time of three parts each.

    The regex test runs in the filter and the cents are computed once after it.
    """
    return store.where(is_counted_price("valor") & valid_time("data", "hora")).withColumn("cents", plain_cents("valor"))


def mart_rejects(store: DataFrame) -> DataFrame:
    """Store rows the marts cannot use, with 'bad_price' or 'bad_time'."""
    reason = (
        F.when(~is_counted_price("valor"), F.lit("bad_price"))
        .when(~valid_time("data", "hora"), F.lit("bad_time"))
    )
    return store.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


def link_totals(valid: DataFrame, *keys: str) -> DataFrame:
    """Per link (or other keys): n, sum_cents, min_cents, max_cents (partial aggregation before the shuffle)."""
    v = F.col("cents")
    return valid.groupBy(*keys or ["link"]).agg(
        F.count(v).alias("n"),
        F.sum(v).alias("sum_cents"),
        F.min(v).alias("min_cents"),
        F.max(v).alias("max_cents"),
    )


def stats_columns(n="n", s="sum_cents", lo="min_cents", hi="max_cents") -> list[Column]:
    """min_valor, avg_valor (half up to the cent), max_valor as doubles."""
    return [
        cents_to_double(F.col(lo)).alias("min_valor"),
        avg_half_up(F.col(s), F.col(n)).alias("avg_valor"),
        cents_to_double(F.col(hi)).alias("max_valor"),
    ]


def link_stats(valid: DataFrame) -> DataFrame:
    """All-time n, min, average and max price of each link."""
    return link_totals(valid).select("link", "n", *stats_columns())


def running_totals(rows: DataFrame, key="link", order="id", value: str = "cents",
                   chunk_ids: int = DEFAULT_CHUNK_IDS, initial: DataFrame | None = None,
                   many_rows: int = 0, describe: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Cumulative n, sum, min and max of ``value`` per key in ``order``.

    Adds ``n``, ``sum_cents``, ``min_cents``, ``max_cents`` to every row:
    totals over rows of the same key up to and including this one. Rows
    whose value is null contribute nothing but still get totals (probes).
    ``order`` may be a list; its first column must be the numeric id that
    chunks are cut from. ``initial`` carries totals from earlier runs:
    columns key, n, sum_cents, min_cents, max_cents, counted before all rows.

    With ``many_rows``, about how many rows there are, larger tables are
    sorted in more tasks, not in larger ones. ``describe`` adds columns that
    depend on the key alone; it sees each (key, chunk) once instead of every
    row. They are null where the key is.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    v = F.col(value).cast(CENTS)
    r = rows.withColumn("_chunk", F.floor(F.col(orders[0]) / F.lit(chunk_ids)).cast("long"))

    per_chunk = r.groupBy(*keys, "_chunk").agg(
        F.count(v).alias("_cn"), F.sum(v).alias("_cs"), F.min(v).alias("_cl"), F.max(v).alias("_ch")
    )
    if initial is not None:
        per_chunk = per_chunk.unionByName(
            initial.select(
                *keys,
                F.lit(None).cast("long").alias("_chunk"),
                F.col("n").cast("long").alias("_cn"),
                F.col("sum_cents").cast(CENTS).alias("_cs"),
                F.col("min_cents").cast(CENTS).alias("_cl"),
                F.col("max_cents").cast(CENTS).alias("_ch"),
            )
        )
    before = Window.partitionBy(*keys).orderBy(F.col("_chunk").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = per_chunk.select(
        *keys,
        "_chunk",
        F.sum("_cn").over(before).alias("_pn"),
        F.sum("_cs").over(before).alias("_ps"),
        F.min("_cl").over(before).alias("_pl"),
        F.max("_ch").over(before).alias("_ph"),
    ).where(F.col("_chunk").isNotNull())
    held = prefix.columns
    if describe is not None:
        prefix = describe(prefix)
    described = [c for c in prefix.columns if c not in held]

    tasks = -(-many_rows // TASK_ROWS)
    if tasks > rows.sparkSession.sparkContext.defaultParallelism:
        r = r.repartition(tasks, *keys, "_chunk")
    upto = Window.partitionBy(*keys, "_chunk").orderBy(*orders).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = r.select(
        "*",
        F.count(v).over(upto).alias("_rn"),
        F.sum(v).over(upto).alias("_rs"),
        F.min(v).over(upto).alias("_rl"),
        F.max(v).over(upto).alias("_rh"),
    )
    out = within.join(prefix, [*keys, "_chunk"], "left")
    n = (F.coalesce("_pn", F.lit(0)) + F.col("_rn")).cast("long")
    return out.select(
        *rows.columns,
        *described,
        n.alias("n"),
        F.when(n > 0, F.coalesce("_ps", F.lit(0)) + F.coalesce("_rs", F.lit(0))).cast(CENTS).alias("sum_cents"),
        F.least("_pl", "_rl").alias("min_cents"),
        F.greatest("_ph", "_rh").alias("max_cents"),
    )


def running_stats(valid: DataFrame, chunk_ids: int = DEFAULT_CHUNK_IDS) -> DataFrame:
    """Per valid row: id, link, n and min/avg/max of its link up to its id."""
    t = running_totals(valid.select("id", "link", "cents"), chunk_ids=chunk_ids)
    return t.select("id", "link", "n", *stats_columns())


def stats_as_of(probes: DataFrame, valid: DataFrame, chunk_ids: int = DEFAULT_CHUNK_IDS) -> DataFrame:
    """As-of join: per probe (link, id), stats of its link over valid rows with id <= the probe's.

    Probes and observations are scanned together in (id, is_probe) order,
    so an observation counts for a probe of the same id. No rows: 0, 0, 0.
    """
    both = valid.select("id", "link", "cents", F.lit(0).alias("_probe")).unionByName(
        probes.select("id", "link", F.lit(None).cast(CENTS).alias("cents"), F.lit(1).alias("_probe"))
    )
    t = running_totals(both, order=["id", "_probe"], chunk_ids=chunk_ids).where(F.col("_probe") == 1)
    return t.select("id", *zeroed_stats_columns())


def zeroed_stats_columns() -> list[Column]:
    """stats_columns with a missing statistic replaced by 0, as the history mart does."""
    return [
        F.coalesce(cents_to_double(F.col("min_cents")), F.lit(0.0)).alias("min_valor"),
        F.coalesce(avg_half_up(F.col("sum_cents"), F.col("n")), F.lit(0.0)).alias("avg_valor"),
        F.coalesce(cents_to_double(F.col("max_cents")), F.lit(0.0)).alias("max_valor"),
    ]


def attach_link_stats(valid: DataFrame, chunk_ids: int = DEFAULT_CHUNK_IDS) -> DataFrame:
    """Each valid row with the all-time statistics of its exact link (later rows included).

    Totals are taken per (link, id range), summed over each link's ranges
    and joined back on both, so that a hot link is spread over many tasks.
    """
    rows = valid.select("id", "link", "cents", F.floor(F.col("id") / F.lit(chunk_ids)).cast("long").alias("_chunk"))
    link = Window.partitionBy("link")
    totals = link_totals(rows, "link", "_chunk").select(
        "link", "_chunk",
        F.sum("n").over(link).alias("n"),
        F.sum("sum_cents").over(link).alias("sum_cents"),
        F.min("min_cents").over(link).alias("min_cents"),
        F.max("max_cents").over(link).alias("max_cents"),
    )
    return rows.join(totals, ["link", "_chunk"]).select("id", *stats_columns())


def latest_per_link(valid: DataFrame) -> DataFrame:
    """Per link: its valid row with the highest id, and its all-time range."""
    agg = valid.groupBy("link").agg(
        F.max_by(F.struct("id", "cents", "data", "hora"), "id").alias("last"),
        F.min("cents").alias("lo"),
        F.max("cents").alias("hi"),
    )
    return agg.select(
        "link",
        F.col("last.id").alias("id"),
        cents_to_double(F.col("last.cents")).alias("price"),
        F.col("last.data").alias("data"),
        F.col("last.hora").alias("hora"),
        cents_to_double(F.col("lo")).alias("min_valor"),
        cents_to_double(F.col("hi")).alias("max_valor"),
    )


def latest_per_product(classified: DataFrame, by_time: bool = False) -> DataFrame:
    """Per product: its last valid row, by id (arrival) or by (data, hora, id) text.

    A partial + final aggregate: each task keeps one candidate per product
    before the shuffle, so a hot product costs nothing extra.
    """
    order = F.struct("data", "hora", "id") if by_time else F.col("id")
    agg = classified.groupBy("produto").agg(
        F.max_by(F.struct("id", "link", "cents", "data", "hora"), order).alias("last"),
        F.min("id").alias("first_id"),
    )
    return agg.select(
        "produto",
        F.col("last.id").alias("id"),
        F.col("last.link").alias("link"),
        F.col("last.cents").alias("cents"),
        cents_to_double(F.col("last.cents")).alias("price"),
        F.col("last.data").alias("data"),
        F.col("last.hora").alias("hora"),
        "first_id",
    )


def running_float_avg(valid: DataFrame, key: str = "link") -> DataFrame:
    """Legacy float average per row: doubles summed one by one in id order.

    Adds ``float_avg``: round_money(sequential double sum / count). A float
    sum is not associative, so each key's rows pass through one window
    task in id order; only (key, id, value) travel through it.
    """
    w = Window.partitionBy(key).orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = cents_to_double(F.col("cents"))
    return valid.withColumn("float_avg", round_money(F.sum(value).over(w) / F.count(value).over(w)))


def final_float_avg(valid: DataFrame) -> DataFrame:
    """(link, float_avg): the legacy float average over all rows of each link."""
    return running_float_avg(valid.select("id", "link", "cents")).groupBy("link").agg(F.max_by("float_avg", "id").alias("float_avg"))

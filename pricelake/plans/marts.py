"""The two marts built from the observation store.

* History: every valid observation with its product, price, time and the
  running min / average / max of its link in id order.
* Snapshot: one row per product with its last price and time and the
  all-time statistics of that last row's link, merged into the stored
  snapshot so that product ids survive reruns.

Rows the marts cannot use (bad price text, malformed date or time) are
returned by ``mart_rejects`` instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.prices import avg_half_up, cents_to_double, float_average_in_doubt
from pricelake.functions.times import format_display_time, format_iso_time
from pricelake.operators.classify import DEFAULT_PRODUCT, classify_product
from pricelake.operators.merge import upsert_snapshot
from pricelake.operators.stats import (
    DEFAULT_CHUNK_IDS,
    final_float_avg,
    latest_per_product,
    link_totals,
    running_float_avg,
    running_totals,
    valid_observations,
)
from pricelake.schemas import HISTORY_COLUMNS, LINK_STATE, SNAPSHOT

EXACT, FLOAT = "exact", "float"


def _history_rows(t: DataFrame, avg) -> DataFrame:
    return t.select(
        "id",
        F.coalesce("produto", F.lit(DEFAULT_PRODUCT)).alias("produto"),
        cents_to_double(F.col("cents")).alias("valor_atual"),
        format_iso_time("data", "hora").alias("data_hora"),
        F.coalesce(cents_to_double(F.col("min_cents")), F.lit(0.0)).alias("min_valor"),
        F.coalesce(avg, F.lit(0.0)).alias("avg_valor"),
        F.coalesce(cents_to_double(F.col("max_cents")), F.lit(0.0)).alias("max_valor"),
    )


def price_history(store: DataFrame, rules, rounding: str = EXACT,
                  chunk_ids: int = DEFAULT_CHUNK_IDS) -> DataFrame:
    """History mart over a whole store.

    ``rounding='exact'`` averages whole cents, half up; ``'float'`` is
    the legacy sequential double average rounded like Python's round.
    """
    valid = valid_observations(store).select("id", "link", "data", "hora", "cents")
    t = running_totals(valid, chunk_ids=chunk_ids, many_rows=store.count(), describe=lambda links: classify_product(links, rules))
    if rounding == FLOAT:
        t = t.join(running_float_avg(valid.select("id", "link", "cents")).select("id", "float_avg"), "id")
        return _history_rows(t, F.col("float_avg"))
    return _history_rows(t, avg_half_up(F.col("sum_cents"), F.col("n")))


def history_increment(store: DataFrame, rules, state: DataFrame, written_id: int | None,
                      chunk_ids: int = DEFAULT_CHUNK_IDS) -> tuple[DataFrame, DataFrame]:
    """History rows with id > ``written_id``, the history's last, and the new link state.

    ``state`` holds per-link totals (LINK_STATE) up to its own last id, so
    running statistics continue across runs without touching stored rows.
    After a stop between writing the history and its state, the state is
    the older one: totals go on from the state's last id, and rows that the
    history has already are not returned again. Returns (new history rows,
    state after them).
    """
    counted = state.agg(F.max("upto_id")).first()[0]
    rows = store if counted is None else store.where(F.col("id") > F.lit(counted))
    valid = valid_observations(rows).select("id", "link", "data", "hora", "cents")
    t = running_totals(valid, chunk_ids=chunk_ids, initial=state, many_rows=rows.count(), describe=lambda links: classify_product(links, rules))
    if written_id is not None:
        t = t.where(F.col("id") > F.lit(written_id))
    added = _history_rows(t, avg_half_up(F.col("sum_cents"), F.col("n")))
    fresh = valid.groupBy("link").agg(
        F.count("cents").alias("n"),
        F.sum("cents").alias("sum_cents"),
        F.min("cents").alias("min_cents"),
        F.max("cents").alias("max_cents"),
        F.max("id").alias("upto_id"),
    )
    fresh = fresh.unionByName(state.select(*[f.name for f in LINK_STATE.fields]))
    new_state = fresh.groupBy("link").agg(
        F.sum("n").cast("long").alias("n"),
        F.sum("sum_cents").alias("sum_cents"),
        F.min("min_cents").alias("min_cents"),
        F.max("max_cents").alias("max_cents"),
        F.max("upto_id").alias("upto_id"),
    )
    return added.select(*HISTORY_COLUMNS), new_state


def link_state(store: DataFrame, upto_id: int | None = None) -> DataFrame:
    """Per-link totals of valid rows with id <= ``upto_id`` (all rows when None)."""
    rows = store if upto_id is None else store.where(F.col("id") <= F.lit(upto_id))
    return valid_observations(rows).groupBy("link").agg(
        F.count("cents").alias("n"),
        F.sum("cents").alias("sum_cents"),
        F.min("cents").alias("min_cents"),
        F.max("cents").alias("max_cents"),
        F.max("id").alias("upto_id"),
    )


def fresh_snapshot(store: DataFrame, rules, by_time: bool = False, rounding: str = EXACT) -> DataFrame:
    """One row per product with valid rows: last price and time, and its last link's statistics.

    Columns: produto, ultimo_valor, data_hora, min_valor, avg_valor,
    max_valor, first_id (the product's lowest valid id).

    One pass over the store: a link belongs to exactly one product, so the
    per-link aggregate (totals and the link's last row) already holds what
    the snapshot needs; each product then takes the link whose last row is
    the newest. Both steps aggregate partially before their shuffle.
    """
    valid = classify_product(valid_observations(store), rules).select(
        "id", "link", "produto", "data", "hora", "cents"
    )
    order = F.struct("data", "hora", "id") if by_time else F.col("id")
    per_link = valid.groupBy("link", "produto").agg(
        F.count("cents").alias("n"),
        F.sum("cents").alias("sum_cents"),
        F.min("cents").alias("min_cents"),
        F.max("cents").alias("max_cents"),
        F.max_by(F.struct("id", "cents", "data", "hora"), order).alias("last"),
        F.min("id").alias("first_id"),
    )
    newest = F.struct("last.data", "last.hora", "last.id") if by_time else F.col("last.id")
    best = per_link.groupBy("produto").agg(
        F.max_by(F.struct("link", "last", "n", "sum_cents", "min_cents", "max_cents"), newest).alias("b"),
        F.min("first_id").alias("first_id"),
    )
    avg = avg_half_up(F.col("b.sum_cents"), F.col("b.n"))
    if rounding == FLOAT:
        # Only where the exact average leaves the float one in doubt, the last
        # rows' links (at most one per product) are added up in id order.
        unsure = best.where(float_average_in_doubt("b.sum_cents", "b.n")).select(F.col("b.link").alias("link"))
        summed = final_float_avg(valid.join(F.broadcast(unsure), "link", "left_semi"))
        best = best.join(F.broadcast(summed), best["b.link"] == summed["link"], "left")
        avg = F.coalesce("float_avg", avg)
    return best.select(
        "produto",
        cents_to_double(F.col("b.last.cents")).alias("ultimo_valor"),
        format_display_time(F.col("b.last.data"), F.col("b.last.hora")).alias("data_hora"),
        cents_to_double(F.col("b.min_cents")).alias("min_valor"),
        avg.alias("avg_valor"),
        cents_to_double(F.col("b.max_cents")).alias("max_valor"),
        "first_id",
    )


def empty_snapshot(spark) -> DataFrame:
    return spark.createDataFrame([], SNAPSHOT)


def price_snapshot(store: DataFrame, rules, prior: DataFrame | None = None, by_time: bool = False,
                   rounding: str = EXACT) -> DataFrame:
    """Snapshot mart: fresh product rows upserted into the prior snapshot, ids kept."""
    if prior is None:
        prior = empty_snapshot(store.sparkSession)
    return upsert_snapshot(prior, fresh_snapshot(store, rules, by_time=by_time, rounding=rounding))


def latest_display(store: DataFrame, rules) -> DataFrame:
    """Per product: last price by id and its display time (for matched-only updates)."""
    valid = classify_product(valid_observations(store), rules).select(
        "id", "link", "produto", "data", "hora", "cents"
    )
    return latest_per_product(valid).select(
        "produto", F.col("price").alias("ultimo_valor"), format_display_time("data", "hora").alias("data_hora")
    )


def float_vs_exact_avg(store: DataFrame) -> DataFrame:
    """Per link: the legacy float average next to the exact half-up average.

    The exact totals, which are summed in parallel, settle the float average
    of most links too. Only the rows of the others are added one by one.
    """
    valid = valid_observations(store).select("id", "link", "cents")
    totals = link_totals(valid)
    unsure = totals.where(float_average_in_doubt("sum_cents", "n")).select("link")
    summed = final_float_avg(valid.join(unsure, "link", "left_semi"))
    exact = avg_half_up(F.col("sum_cents"), F.col("n"))
    return totals.join(summed, "link", "left").select(
        "link", F.coalesce("float_avg", exact).alias("avg_valor"), exact.alias("avg_exact")
    )


def product_daily_range(store: DataFrame, rules) -> DataFrame:
    """Per product and date: observations, lowest, highest and last (by id) valid price of the day.

    A group-by with partial aggregation, so a product with most of the rows
    is pre-aggregated in every task.
    """
    valid = classify_product(valid_observations(store), rules)
    agg = valid.groupBy("produto", "data").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("cents").alias("lo"),
        F.max("cents").alias("hi"),
        F.max_by("cents", "id").alias("last"),
    )
    return agg.select(
        "produto", "data", "n",
        cents_to_double(F.col("lo")).alias("min_valor"),
        cents_to_double(F.col("hi")).alias("max_valor"),
        cents_to_double(F.col("last")).alias("last_valor"),
    )


def price_drops(store: DataFrame, drop_percent: int = 10, chunk_ids: int = DEFAULT_CHUNK_IDS) -> DataFrame:
    """Observations priced at least ``drop_percent``% below the average of their link's earlier prices.

    The test is exact on whole cents: price * n * 100 <= sum * (100 - p),
    with n and sum over the link's valid rows of lower id. Uses the same
    chunked running scan as the history, so a hot link is split.
    """
    valid = valid_observations(store).select("id", "link", "cents")
    t = running_totals(valid, chunk_ids=chunk_ids)
    prev_n = F.col("n") - 1
    prev_sum = F.col("sum_cents") - F.col("cents")
    cond = (prev_n > 0) & (F.col("cents") * prev_n * 100 <= prev_sum * (100 - drop_percent))
    return t.where(cond).select(
        "id", "link",
        cents_to_double(F.col("cents")).alias("price"),
        avg_half_up(prev_sum, prev_n).alias("avg_before"),
        prev_n.alias("n_before"),
    )

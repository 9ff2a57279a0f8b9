"""Structured Streaming drivers for the load and both marts.

The tracker accepts any late row, so no watermark is used:
state lives in the stored tables (store, link totals, product state,
marts), and each micro-batch runs the batch operators in ``foreachBatch``.
Every batch commit is replay-safe: a batch re-run after a failure skips
what an earlier attempt already committed, so restarting from the
checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.prices import avg_half_up, cents_to_double
from pricelake.functions.times import format_display_time
from pricelake.operators.classify import classify_product, load_rules
from pricelake.operators.merge import upsert_snapshot
from pricelake.operators.stats import valid_observations
from pricelake.plans import load as load_plan
from pricelake.plans import marts
from pricelake.schemas import HISTORY, LINK_STATE, SNAPSHOT, STORE
from pricelake.sources import store as tables
from pricelake.sources.lake import number_lines, parse_lines

PRODUCT_STATE = (
    "produto string, last struct<id: bigint, link: string, cents: decimal(38,0), data: string, hora: string>, "
    "first_id bigint"
)


def _rule_pairs(rules) -> list[dict]:
    # Read once when the stream starts, not in every micro-batch.
    ordered = load_rules(rules, "priority", ["pattern", "produto"])
    return [{"priority": i, "pattern": pat, "produto": prod} for i, (pat, prod) in enumerate(ordered)]


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def stream_load_lake(spark: SparkSession, lake: str, store_root: str, checkpoint: str,
                     rejects_root: str | None = None, files_per_batch: int | None = None,
                     bytes_per_batch: int = 1 << 30, available_now: bool = True, header: str = load_plan.AUTO) -> StreamingQuery:
    """Load CSV objects as they arrive in the lake into the store.

    Each micro-batch holds whole objects, of ``bytes_per_batch`` together, or
    ``files_per_batch`` of them where that is given: every batch compares its
    keys with the store, so many small objects are taken at once. Its lines are numbered per
    object, parsed, de-duplicated against the store (which already holds
    every earlier batch, so a replayed batch adds nothing) and appended
    with ids continuing the store's. ``header='skip_first'`` drops the first
    line of the first micro-batch only.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    raw = (
        spark.readStream.format("text").option("lineSep", "\n")
        .option(*limit)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .load(lake)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.col("value").alias("text"),
        )
    )
    base = lake.rstrip("/").rsplit("/", 1)[0]

    def handle(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        head = load_plan.NO_HEADER if header == load_plan.SKIP_FIRST and epoch else header
        lines = number_lines(s, batch, base).persist()
        rows = parse_lines(lines)
        stored = tables.read_table_version(s, store_root, STORE)
        start = tables.newest_max(s, store_root, "id", STORE) or 0
        new = load_plan.load_observations(rows, stored, header=head, start_id=start)
        if rejects_root is not None:
            load_plan.quarantine(load_plan.lake_rejects(rows, lines, header=head), rejects_root)
        tables.append(new, store_root)
        lines.unpersist()

    return _start(raw, handle, checkpoint, available_now)


def _store_stream(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(STORE).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def stream_price_history(spark: SparkSession, source: str, rules, history_root: str, state_root: str,
                         checkpoint: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Extend the history mart from store rows arriving in ascending id ranges.

    Per-link running totals are carried in ``state_root``; a batch skips
    ids that the totals or the history already hold, so a replay adds nothing.
    """
    pairs = _rule_pairs(rules)
    tables.ensure(spark, history_root, HISTORY)
    tables.ensure(spark, state_root, LINK_STATE)

    def handle(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        state = tables.read_table_version(s, state_root, LINK_STATE)
        written = tables.newest_max(s, history_root, "id", HISTORY)
        added, new_state = marts.history_increment(batch, pairs, state, written)
        tables.append(added, history_root)
        tables.replace(new_state.checkpoint(eager=True), state_root)

    return _start(_store_stream(spark, source, files_per_batch), handle, checkpoint, available_now)


def merge_product_state(old: DataFrame, batch_valid: DataFrame) -> DataFrame:
    """Per product: last valid row by id and lowest valid id, over old state and a new batch.

    The ids are found first, since rows would have to be sorted by product to
    carry their other columns through a group-by.
    """
    ends = batch_valid.groupBy(F.col("produto").alias("_produto")).agg(F.max("id").alias("_id"), F.min("id").alias("first_id"))
    newest = F.col("produto").eqNullSafe(F.col("_produto")) & F.col("id").eqNullSafe(F.col("_id"))
    fresh = batch_valid.join(F.broadcast(ends), newest).groupBy("produto").agg(
        F.max_by(F.struct("id", "link", "cents", "data", "hora"), "id").alias("last"),
        F.min("first_id").alias("first_id"),
    )
    both = old.select("produto", "last", "first_id").unionByName(fresh)
    return both.groupBy("produto").agg(
        F.max_by("last", "last.id").alias("last"), F.min("first_id").alias("first_id")
    )


def merge_link_state(old: DataFrame, batch_valid: DataFrame) -> DataFrame:
    """Per link: totals of valid values over old state and a new batch."""
    fresh = batch_valid.groupBy("link").agg(
        F.count("cents").alias("n"),
        F.sum("cents").alias("sum_cents"),
        F.min("cents").alias("min_cents"),
        F.max("cents").alias("max_cents"),
        F.max("id").alias("upto_id"),
    )
    both = old.select(*[f.name for f in LINK_STATE.fields]).unionByName(fresh)
    return both.groupBy("link").agg(
        F.sum("n").cast("long").alias("n"),
        F.sum("sum_cents").alias("sum_cents"),
        F.min("min_cents").alias("min_cents"),
        F.max("max_cents").alias("max_cents"),
        F.max("upto_id").alias("upto_id"),
    )


def snapshot_from_state(products: DataFrame, links: DataFrame) -> DataFrame:
    """Fresh snapshot rows from product and link state (bounded by the number of products)."""
    j = products.join(links, products["last.link"] == links["link"], "left")
    return j.select(
        "produto",
        cents_to_double(F.col("last.cents")).alias("ultimo_valor"),
        format_display_time(F.col("last.data"), F.col("last.hora")).alias("data_hora"),
        cents_to_double(F.col("min_cents")).alias("min_valor"),
        avg_half_up(F.col("sum_cents"), F.col("n")).alias("avg_valor"),
        cents_to_double(F.col("max_cents")).alias("max_valor"),
        "first_id",
    )


def stream_price_snapshot(spark: SparkSession, source: str, rules, snapshot_root: str, state_root: str,
                          checkpoint: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the snapshot mart current from store rows arriving in ascending id ranges.

    Link totals and per-product last rows are state tables; after each
    batch the snapshot is upserted from them (an idempotent merge), so a
    replayed batch leaves every table as it was.
    """
    pairs = _rule_pairs(rules)
    links_root, products_root = f"{state_root}/links", f"{state_root}/products"
    tables.ensure(spark, links_root, LINK_STATE)
    tables.ensure(spark, products_root, spark.createDataFrame([], PRODUCT_STATE).schema)
    tables.ensure(spark, snapshot_root, SNAPSHOT)

    def handle(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        links = tables.read_table_version(s, links_root, LINK_STATE)
        products = tables.read_table_version(s, products_root)
        done = links.agg(F.max("upto_id")).first()[0]
        rows = batch if done is None else batch.where(F.col("id") > F.lit(done))
        valid = classify_product(valid_observations(rows), pairs).select(
            "id", "link", "produto", "data", "hora", "cents"
        ).persist()
        new_products = merge_product_state(products, valid).checkpoint(eager=True)
        new_links = merge_link_state(links, valid).checkpoint(eager=True)
        tables.replace(new_products, products_root)
        tables.replace(new_links, links_root)
        valid.unpersist()
        prior = tables.read_table_version(s, snapshot_root, SNAPSHOT)
        fresh = snapshot_from_state(new_products, new_links)
        tables.replace(upsert_snapshot(prior, fresh).checkpoint(eager=True), snapshot_root)

    return _start(_store_stream(spark, source, files_per_batch), handle, checkpoint, available_now)

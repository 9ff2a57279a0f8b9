"""Table-level jobs: each reads its inputs, computes with the DataFrame
operators, and commits its output atomically (see ``sources.store``).

A catalog folder holds the tracker's tables side by side::

    <catalog>/produtos            observation store (append-only batches)
    <catalog>/warehouse           snapshot mart (one version per run)
    <catalog>/segundo_warehouse   history mart (replaced, or appended in legacy mode)
    <catalog>/history_state       per-link running totals behind the history
    <catalog>/lake_objects        lake objects that the store has taken in
    <catalog>/rejects/...         quarantines of refused lines, pages and rows
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.corrections import correct_prices, rows_of_changed_links
from pricelake.operators.extract import judge_watched
from pricelake.operators.markup import class_prices, observations_by_class, unknown_shop_pages
from pricelake.operators.repair import judge_stored
from pricelake.plans import load as load_plan
from pricelake.plans import marts
from pricelake.operators.stats import mart_rejects
from pricelake.schemas import HISTORY, KEY, LEDGER, LINK_STATE, SNAPSHOT, STORE
from pricelake.session import checkpoint_root, scratch_path
from pricelake.sources import store as tables
from pricelake.sources.lake import append_lake, list_objects, parse_lines, read_lines

STORE_TABLE, SNAPSHOT_TABLE, HISTORY_TABLE = "produtos", "warehouse", "segundo_warehouse"
STATE_TABLE, LEDGER_TABLE = "history_state", "lake_objects"
SCHEMAS = {STORE_TABLE: STORE, SNAPSHOT_TABLE: SNAPSHOT, HISTORY_TABLE: HISTORY}


def path_of(catalog: str, name: str) -> str:
    return f"{catalog.rstrip('/')}/{name}"


def ensure_tables(spark: SparkSession, catalog: str) -> DataFrame:
    """Create the store and both marts with their fixed schemas if absent; report row counts.

    Existing tables are never altered. Returns (table_name, row_count).
    """
    counts = []
    for name, schema in SCHEMAS.items():
        root = path_of(catalog, name)
        tables.ensure(spark, root, schema)
        counts.append((name, tables.read_table_version(spark, root, schema).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_store(spark: SparkSession, store: str | DataFrame) -> DataFrame:
    """The observation store, given as its table's folder or as a DataFrame."""
    return store if isinstance(store, DataFrame) else tables.read_table_version(spark, store, STORE)


def load_lake_into_store(spark: SparkSession, lake: str, store_root: str, rejects_root: str | None = None,
                         header: str = load_plan.AUTO, ledger_root: str | None = None) -> DataFrame:
    """Load a lake incrementally into a store; returns the rows this run appended.

    Refused lines (malformed, incomplete key) are added to ``rejects_root``
    when given. Rerunning on the same lake adds nothing to either, not even
    an empty batch.

    With ``ledger_root``, the objects that have been loaded are kept there,
    and later runs read only new ones; the first run reads the whole folder. They are noted after their rows are
    stored: a run that stops in between reads them again and finds all their
    keys in the store. Objects never change, and in 'skip_first' mode only
    the first run drops a line.
    """
    stored = read_store(spark, store_root)
    fresh, files = None, None
    if ledger_root is not None:
        checkpoint_root(spark)
        loaded = tables.read_table_version(spark, ledger_root, LEDGER)
        fresh = list_objects(spark, lake).join(loaded, "object", "left_anti").checkpoint()
        if not loaded.isEmpty():
            files = [r.file for r in fresh.select("file").toLocalIterator()]
            if header == load_plan.SKIP_FIRST:
                header = load_plan.NO_HEADER
    # The lake's lines are read and numbered once for the load and its quarantine.
    lines = read_lines(spark, lake, files=files).persist()
    lake_rows = parse_lines(lines)
    start = tables.newest_max(spark, store_root, "id", STORE) or 0
    new = load_plan.load_observations(lake_rows, stored, header=header, start_id=start)
    if rejects_root is not None:
        load_plan.quarantine(load_plan.lake_rejects(lake_rows, lines, header=header), rejects_root)
    batch = tables.append_any(new, store_root)
    if fresh is not None:
        tables.append_any(fresh.select("object"), ledger_root)
    lines.unpersist()
    return spark.createDataFrame([], STORE) if batch is None else spark.read.schema(STORE).parquet(batch)


def rebuild_history(spark: SparkSession, store: str | DataFrame, rules, history_root: str, mode: str = "replace",
                    rounding: str = marts.EXACT, rejects_root: str | None = None,
                    state_root: str | None = None) -> DataFrame:
    """Build the history mart from the whole store.

    ``mode='replace'`` writes a new version (the default); ``'append'``
    adds every row again, as the legacy job did on each run. With
    ``state_root`` the per-link totals are saved for ``extend_history``.
    """
    store = read_store(spark, store)
    hist = marts.price_history(store, rules, rounding=rounding)
    if mode == "append":
        tables.append(hist, history_root)
    else:
        tables.replace(hist, history_root)
    if state_root is not None:
        tables.replace(marts.link_state(store), state_root)
    if rejects_root is not None:
        tables.replace(mart_rejects(store), rejects_root)
    return tables.read_table_version(spark, history_root, HISTORY)


def extend_history(spark: SparkSession, store_root: str, rules, history_root: str, state_root: str) -> DataFrame:
    """Append history rows for store rows newer than the history; returns the added rows.

    Running statistics continue from the saved per-link totals; stored
    history rows are never rewritten. Running it again adds nothing, also
    after a stop between its two writes.
    """
    state = tables.read_table_version(spark, state_root, LINK_STATE)
    written = tables.newest_max(spark, history_root, "id", HISTORY)
    added, new_state = marts.history_increment(read_store(spark, store_root), rules, state, written)
    batch = tables.append(added, history_root)
    tables.replace(new_state, state_root)
    return spark.read.schema(HISTORY).parquet(batch)


def refresh_snapshot(spark: SparkSession, store: str | DataFrame, rules, snapshot_root: str,
                     by_time: bool = False, rounding: str = marts.EXACT,
                     rejects_root: str | None = None, prior: DataFrame | None = None) -> DataFrame:
    """Upsert the current store into the snapshot mart as its new version; returns it.

    ``prior`` takes the place of the table's last version, for a snapshot
    that was kept elsewhere until now. Store rows the mart cannot use are
    written to ``rejects_root`` when given.
    """
    store = read_store(spark, store)
    if rejects_root is not None:
        tables.replace(mart_rejects(store), rejects_root)
    if prior is None:
        prior = tables.read_table_version(spark, snapshot_root, SNAPSHOT)
    snap = marts.price_snapshot(store, rules, prior, by_time=by_time, rounding=rounding)
    folder = tables.replace(snap, snapshot_root)
    return spark.read.option("recursiveFileLookup", "true").schema(SNAPSHOT).parquet(folder)


def collect_into_lake(spark: SparkSession, pages: DataFrame, watchlist: DataFrame, shops, lake: str,
                      header: bool = False, rejects_root: str | None = None) -> tuple[DataFrame, str]:
    """Append the observations of watched pages to the lake as one batch, in page order.

    Each page is parsed once into a scratch table, from which the lake's
    objects and the rejects (page_id, reason) are written. Returns the
    observations with their page ids, and the new batch folder.
    """
    path = scratch_path(spark, "judged-pages")
    judged = judge_watched(pages, watchlist, shops)
    judged.write.parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)
    obs = judged.where(F.col("reason").isNull()).drop("reason")
    folder = append_lake(obs.orderBy("page_id"), lake, header=header)
    if rejects_root is not None:
        tables.append(judged.where(F.col("reason").isNotNull()).select("page_id", "reason"), rejects_root)
    return obs, folder


def refresh_all(spark: SparkSession, pages: DataFrame, watchlist: DataFrame, shops, rules, lake: str,
                catalog: str) -> DataFrame:
    """One full cycle: collect into the lake, load the store, upsert the snapshot, rebuild the history.

    Returns the new snapshot.
    """
    ensure_tables(spark, catalog)
    rejects = path_of(catalog, "rejects")
    collect_into_lake(spark, pages, watchlist, shops, lake, rejects_root=f"{rejects}/pages")
    load_lake_into_store(spark, lake, path_of(catalog, STORE_TABLE), rejects_root=f"{rejects}/lake",
                         ledger_root=path_of(catalog, LEDGER_TABLE))
    snap = refresh_snapshot(spark, path_of(catalog, STORE_TABLE), rules, path_of(catalog, SNAPSHOT_TABLE))
    rebuild_history(spark, path_of(catalog, STORE_TABLE), rules, path_of(catalog, HISTORY_TABLE),
                    rejects_root=f"{rejects}/marts", state_root=path_of(catalog, STATE_TABLE))
    return snap


def repair_store(spark: SparkSession, store: str | DataFrame, shops, store_root: str, rejects_root: str) -> DataFrame:
    """Replace a store by its repaired rows at once, and keep the others with their reason; returns the new store.

    Prices are spelled plainly with two decimals, and each row gets the shop
    that its link belongs to. Rows without a price ('bad_price') or a time in
    three parts ('bad_time') are set aside, and of several rows with one key
    all but the lowest id ('repeated_key'). Rejects are written first and only
    once, so a run that was stopped can be repeated. A store that needs no
    repair stays as it is.
    """
    path = scratch_path(spark, "judged-store")
    judged = judge_stored(read_store(spark, store), shops)
    judged.write.parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)
    changed = F.col("reason").isNotNull() | ~F.col("valor").eqNullSafe(F.col("price")) | ~F.col("site").eqNullSafe(F.col("shop"))
    if isinstance(store, str) and store == store_root and judged.where(changed).isEmpty():
        return tables.read_table_version(spark, store_root, STORE)
    columns = [f.name for f in STORE.fields]
    rejects = judged.where(F.col("reason").isNotNull()).select(*columns, "reason")
    held = tables.read_table_version(spark, rejects_root, rejects.schema).select("id", "reason")
    tables.append(rejects.join(held, ["id", "reason"], "left_anti").select(rejects.columns), rejects_root)
    kept = judged.where(F.col("reason").isNull())
    tables.replace(kept.select("id", F.col("shop").alias("site"), *KEY, F.col("price").alias("valor")), store_root)
    return tables.read_table_version(spark, store_root, STORE)


def apply_corrections(spark: SparkSession, rows: DataFrame, store_root: str, rules, history_root: str) -> DataFrame:
    """Give stored observations the prices that the lake delivered last, and bring the history mart up to date.

    Returns the history rows that are new or have changed. Only links with a
    corrected price are computed again. The history is replaced before the
    store, so a run that stopped in between finds the same corrections again.
    Without corrections both tables stay as they are.
    """
    path = scratch_path(spark, "corrected-store")
    correct_prices(read_store(spark, store_root), rows).write.parquet(path)
    corrected = spark.read.parquet(path)
    history = tables.read_table_version(spark, history_root, HISTORY)
    fresh = marts.price_history(rows_of_changed_links(corrected), rules)
    held = history.alias("held")
    same = [F.col(f"fresh.{c}").eqNullSafe(F.col(f"held.{c}")) for c in history.columns if c != "id"]
    fresh = fresh.alias("fresh").join(held, [F.col("fresh.id") == F.col("held.id"), *same], "left_anti")
    path = scratch_path(spark, "corrected-history")
    fresh.write.parquet(path)
    fresh = spark.read.schema(HISTORY).parquet(path)
    if not fresh.isEmpty():
        tables.replace(history.join(fresh.select("id"), "id", "left_anti").select(history.columns).unionByName(fresh), history_root)
    if not corrected.where("changed").isEmpty():
        tables.replace(corrected.select(*[f.name for f in STORE.fields]), store_root)
    return fresh


def collect_unknown_shops(spark: SparkSession, pages: DataFrame, shops, lake: str) -> DataFrame:
    """Append the prices of shops without known markup to the lake, in page order; return them with their page and class.

    Pages are parsed once, into a scratch table of the prices that their classes show.
    """
    path = scratch_path(spark, "class-prices")
    class_prices(unknown_shop_pages(pages, shops)).write.parquet(path)
    found = observations_by_class(spark.read.parquet(path))
    append_lake(found.orderBy("page_id"), lake)
    return found

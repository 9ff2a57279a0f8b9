"""Ready-to-run jobs over a directory of the tracker's Parquet tables.

Each function takes a session and a folder holding ``price_obs``,
``product_rules``, ``mart_snapshot_prev``, ``captured_pages``,
``watchlist``, ``shop_sites`` and ``lake_lines`` as ``<name>.parquet``,
and returns a DataFrame. They read the whole tables. ``price_snapshot``,
``upsert_snapshot_job``, ``price_history``, ``mart_rejects``,
``suspect_prices``, ``collect_observations`` and ``collect_unknown_shops`` store what they return, and their rejects beside it,
in a new catalog below the session's checkpoint folder; to keep a catalog of
your own up to date, use ``pricelake.plans.refresh``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.functions.prices import normalize_price as normalize_price_col
from pricelake.functions.prices import parse_price as parse_price_col
from pricelake.functions.prices import zero_if_null as zero_if_null_col
from pricelake.functions.times import format_display_time as display_col
from pricelake.functions.times import format_iso_time as iso_col
from pricelake.operators import compare, listings, periods, stats, suspects
from pricelake.operators.classify import classify_product as classify
from pricelake.operators.merge import update_matched
from pricelake.plans import marts, refresh
from pricelake.session import scratch_path
from pricelake.sources import store as tables
from pricelake.sources.tables import read_table


def _store(spark, d) -> DataFrame:
    return read_table(spark, d, "price_obs")


def _rules(spark, d) -> DataFrame:
    return read_table(spark, d, "product_rules")


def _prior(spark, d) -> DataFrame:
    return read_table(spark, d, "mart_snapshot_prev")


def scan_store(spark: SparkSession, d: str) -> DataFrame:
    """Full scan of the observation store."""
    return _store(spark, d).select("id", "site", "link", "data", "hora", "valor")


def parse_price(spark: SparkSession, d: str) -> DataFrame:
    """Price text cast to a number, with a flag for text that is not a plain price."""
    p = parse_price_col("valor")
    return _store(spark, d).select("id", p.alias("price"), p.isNull().alias("bad"))


def normalize_price(spark: SparkSession, d: str) -> DataFrame:
    """The three scraped spellings normalised to plain two-decimal text."""
    return _store(spark, d).select("id", normalize_price_col("valor").alias("price"))


def format_display_time(spark: SparkSession, d: str) -> DataFrame:
    """Snapshot display time of every store row."""
    return _store(spark, d).select("id", display_col("data", "hora").alias("data_hora"))


def format_iso_time(spark: SparkSession, d: str) -> DataFrame:
    """History time text of every store row."""
    return _store(spark, d).select("id", iso_col("data", "hora").alias("data_hora"))


def zero_if_null(spark: SparkSession, d: str) -> DataFrame:
    """Stored snapshot statistics with missing values as 0."""
    return _prior(spark, d).select(
        "id", *[zero_if_null_col(c).alias(c) for c in ("min_valor", "avg_valor", "max_valor")]
    )


def classify_product(spark: SparkSession, d: str) -> DataFrame:
    """Product of every distinct link of the store."""
    links = _store(spark, d).select("link").distinct()
    return classify(links, _rules(spark, d)).select("link", "produto")


def mart_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Store rows the marts cannot use, with the reason, as stored next to the marts."""
    rejects = f"{scratch_path(spark, 'catalog')}/rejects/marts"
    tables.replace(stats.mart_rejects(_store(spark, d)), rejects)
    return tables.read_table_version(spark, rejects)


def key_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows and distinct prices per (link, data, hora) of the store."""
    from pricelake.operators.ingest import key_counts as kc

    return kc(_store(spark, d))


def link_stats(spark: SparkSession, d: str) -> DataFrame:
    """All-time n, min, average and max of each link."""
    return stats.link_stats(stats.valid_observations(_store(spark, d)))


def running_stats(spark: SparkSession, d: str) -> DataFrame:
    """Cumulative n, min, average and max per link in id order."""
    return stats.running_stats(stats.valid_observations(_store(spark, d)))


def stats_as_of(spark: SparkSession, d: str) -> DataFrame:
    """As-of statistics for every store row as a probe."""
    store = _store(spark, d)
    return stats.stats_as_of(store.select("id", "link"), stats.valid_observations(store))


def attach_link_stats(spark: SparkSession, d: str) -> DataFrame:
    """Each valid row with its link's all-time statistics."""
    return stats.attach_link_stats(stats.valid_observations(_store(spark, d)))


def latest_per_link(spark: SparkSession, d: str) -> DataFrame:
    """Current price and all-time range of every link."""
    return stats.latest_per_link(stats.valid_observations(_store(spark, d)))


def latest_per_product(spark: SparkSession, d: str) -> DataFrame:
    """Last arrived valid row of every product."""
    valid = classify(stats.valid_observations(_store(spark, d)), _rules(spark, d))
    return stats.latest_per_product(valid).select("produto", "id", "link", "price", "data", "hora")


def round_money(spark: SparkSession, d: str) -> DataFrame:
    """Per link: the legacy float average and the exact half-up average."""
    return marts.float_vs_exact_avg(_store(spark, d))


def price_history(spark: SparkSession, d: str) -> DataFrame:
    """History mart over the whole store, as stored."""
    catalog = scratch_path(spark, "catalog")
    return refresh.rebuild_history(spark, _store(spark, d), _rules(spark, d), refresh.path_of(catalog, refresh.HISTORY_TABLE),
                                   rejects_root=f"{catalog}/rejects/marts")


def price_history_float(spark: SparkSession, d: str) -> DataFrame:
    """History mart with the legacy float running average."""
    return marts.price_history(_store(spark, d), _rules(spark, d), rounding=marts.FLOAT)


def price_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Snapshot mart merged into the prior snapshot, as stored."""
    catalog = scratch_path(spark, "catalog")
    return refresh.refresh_snapshot(spark, _store(spark, d), _rules(spark, d), refresh.path_of(catalog, refresh.SNAPSHOT_TABLE),
                                    rejects_root=f"{catalog}/rejects/marts", prior=_prior(spark, d))


def price_snapshot_by_time(spark: SparkSession, d: str) -> DataFrame:
    """Snapshot mart whose last price is the latest by observation time."""
    return marts.price_snapshot(_store(spark, d), _rules(spark, d), _prior(spark, d), by_time=True)


def price_snapshot_float(spark: SparkSession, d: str) -> DataFrame:
    """Snapshot mart with the legacy float average."""
    return marts.price_snapshot(_store(spark, d), _rules(spark, d), _prior(spark, d), rounding=marts.FLOAT)


def upsert_snapshot_job(spark: SparkSession, d: str) -> DataFrame:
    """Fresh product rows merged into the prior snapshot and stored as its new version."""
    root = refresh.path_of(scratch_path(spark, "catalog"), refresh.SNAPSHOT_TABLE)
    return refresh.refresh_snapshot(spark, _store(spark, d), _rules(spark, d), root, prior=_prior(spark, d))


def update_matched_latest(spark: SparkSession, d: str) -> DataFrame:
    """Stored snapshot with only last price and time refreshed for known products."""
    return update_matched(_prior(spark, d), marts.latest_display(_store(spark, d), _rules(spark, d)))


def _pages(spark, d) -> DataFrame:
    return read_table(spark, d, "captured_pages")


def _shops(spark, d) -> DataFrame:
    return read_table(spark, d, "shop_sites")


def _watchlist(spark, d) -> DataFrame:
    return read_table(spark, d, "watchlist")


def tag_site(spark: SparkSession, d: str) -> DataFrame:
    """Shop label of every captured page ('' for an unknown shop)."""
    from pricelake.operators.classify import tag_site as tag

    return tag(_pages(spark, d), _shops(spark, d), url="url").select("page_id", "site")


def extract_class_text(spark: SparkSession, d: str) -> DataFrame:
    """Text of the first element carrying the first shop's cents classes, on every page."""
    from pricelake.operators.extract import extract_class_text as ect
    from pricelake.operators.classify import load_rules

    tokens = load_rules(_shops(spark, d), "site_id", ["cents_class"])[0][0]
    return ect(_pages(spark, d), tokens)


def extract_price_static(spark: SparkSession, d: str) -> DataFrame:
    """Static Mercado Livre pages: whole part without dots, '.', cents or '00'."""
    from pricelake.operators.extract import MERCADO_LIVRE, SPIDER, extract_price

    return extract_price(_pages(spark, d), _shops(spark, d), MERCADO_LIVRE, SPIDER)


def extract_price_rendered(spark: SparkSession, d: str) -> DataFrame:
    """Rendered Mercado Livre pages: trimmed parts joined by a comma."""
    from pricelake.operators.extract import BROWSER, MERCADO_LIVRE, extract_price

    return extract_price(_pages(spark, d), _shops(spark, d), MERCADO_LIVRE, BROWSER)


def extract_price_amazon(spark: SparkSession, d: str) -> DataFrame:
    """Amazon pages: whole part with its dots, '.', the fraction."""
    from pricelake.operators.extract import AMAZON, extract_price

    return extract_price(_pages(spark, d), _shops(spark, d), AMAZON)


def to_observations(spark: SparkSession, d: str) -> DataFrame:
    """Raw observations of every priced page of a known shop."""
    from pricelake.operators.extract import to_observations as obs

    return obs(_pages(spark, d), _shops(spark, d))


def collect_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Captured pages that give no observation, with the reason."""
    from pricelake.operators.extract import collect_rejects as rej

    return rej(_pages(spark, d), _shops(spark, d))


def capture_stamp(spark: SparkSession, d: str) -> DataFrame:
    """Observation date and time of day of every captured page."""
    from pricelake.functions.times import capture_stamp as stamp

    data, hora = stamp("fetched_at")
    return _pages(spark, d).select("page_id", data.alias("data"), hora.alias("hora"))


def scan_watched_pages(spark: SparkSession, d: str) -> DataFrame:
    """Captured pages of watched URLs."""
    from pricelake.operators.extract import scan_watched_pages as scan

    return scan(_pages(spark, d), _watchlist(spark, d)).select("page_id", "url", "collector", "fetched_at", "html")


def collect_observations(spark: SparkSession, d: str) -> DataFrame:
    """Observations of watched pages, as appended to a lake."""
    catalog = scratch_path(spark, "catalog")
    return refresh.collect_into_lake(spark, _pages(spark, d), _watchlist(spark, d), _shops(spark, d), f"{catalog}/lake",
                                     rejects_root=f"{catalog}/rejects/pages")[0]


def watchlist_unpriced(spark: SparkSession, d: str) -> DataFrame:
    """Watched URLs that no captured page priced."""
    from pricelake.operators.extract import watchlist_unpriced as gaps

    return gaps(_pages(spark, d), _watchlist(spark, d), _shops(spark, d))


def assign_ids(spark: SparkSession, d: str) -> DataFrame:
    """Ids after the store's largest for every lake line, in line order."""
    from pricelake.operators.ids import assign_ids as ids
    from pricelake.operators.merge import max_id

    lines = read_table(spark, d, "lake_lines").select("line_id")
    return ids(lines, "line_id", start=max_id(_store(spark, d))).select("line_id", "id")


def product_daily_range(spark: SparkSession, d: str) -> DataFrame:
    """Per product and date: count, lowest, highest and last valid price."""
    return marts.product_daily_range(_store(spark, d), _rules(spark, d))


def price_drops(spark: SparkSession, d: str) -> DataFrame:
    """Observations at least 10% below the average of their link's earlier prices."""
    return marts.price_drops(_store(spark, d), drop_percent=10)


def repair_store(spark: SparkSession, d: str) -> DataFrame:
    """The store with plain prices, the right shops and one row per key, as stored."""
    catalog = scratch_path(spark, "catalog")
    return refresh.repair_store(spark, _store(spark, d), _shops(spark, d), refresh.path_of(catalog, refresh.STORE_TABLE),
                                f"{catalog}/rejects/store")


def price_periods(spark: SparkSession, d: str) -> DataFrame:
    """How long each price of every link held."""
    return periods.price_periods(_store(spark, d))


def build_cost_daily(spark: SparkSession, d: str) -> DataFrame:
    """What the six tracked parts of a PC cost together on each date."""
    return periods.build_cost_daily(_store(spark, d), _rules(spark, d))


def compare_shops(spark: SparkSession, d: str) -> DataFrame:
    """Each Amazon listing with the cheapest Mercado Livre offer of the same product."""
    return compare.compare_shops(_store(spark, d), _shops(spark, d))


def suspect_prices(spark: SparkSession, d: str) -> DataFrame:
    """Stored prices above twice or below half the median of their link, as stored next to the marts."""
    root = f"{scratch_path(spark, 'catalog')}/rejects/suspects"
    tables.replace(suspects.suspect_prices(_store(spark, d)), root)
    return tables.read_table_version(spark, root)


def listing_catalog(spark: SparkSession, d: str) -> DataFrame:
    """Every shop listing with all its links, rows and price range."""
    return listings.listing_catalog(_watchlist(spark, d), _pages(spark, d), _store(spark, d), _shops(spark, d))


def collect_unknown_shops(spark: SparkSession, d: str) -> DataFrame:
    """Prices of shops without known markup, as appended to a lake."""
    return refresh.collect_unknown_shops(spark, _pages(spark, d), _shops(spark, d), f"{scratch_path(spark, 'catalog')}/lake")

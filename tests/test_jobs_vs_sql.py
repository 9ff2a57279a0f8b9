"""Every table job equals its independent DuckDB statement on the sf0.01 tables."""

import pytest

from helpers import bag, duck
from pricelake import jobs, jobs_sql

PAIRS = [
    (jobs.parse_price, jobs_sql.PARSE_PRICE_SQL),
    (jobs.normalize_price, jobs_sql.NORMALIZE_PRICE_SQL),
    (jobs.format_display_time, jobs_sql.FORMAT_DISPLAY_TIME_SQL),
    (jobs.format_iso_time, jobs_sql.FORMAT_ISO_TIME_SQL),
    (jobs.zero_if_null, jobs_sql.ZERO_IF_NULL_SQL),
    (jobs.classify_product, jobs_sql.CLASSIFY_PRODUCT_SQL),
    (jobs.mart_rejects, jobs_sql.MART_REJECTS_SQL),
    (jobs.key_counts, jobs_sql.KEY_COUNTS_SQL),
    (jobs.link_stats, jobs_sql.LINK_STATS_SQL),
    (jobs.running_stats, jobs_sql.RUNNING_STATS_SQL),
    (jobs.stats_as_of, jobs_sql.STATS_AS_OF_SQL),
    (jobs.attach_link_stats, jobs_sql.ATTACH_LINK_STATS_SQL),
    (jobs.latest_per_link, jobs_sql.LATEST_PER_LINK_SQL),
    (jobs.latest_per_product, jobs_sql.LATEST_PER_PRODUCT_SQL),
    (jobs.round_money, jobs_sql.ROUND_MONEY_SQL),
    (jobs.price_history, jobs_sql.PRICE_HISTORY_SQL),
    (jobs.price_history_float, jobs_sql.PRICE_HISTORY_FLOAT_SQL),
    (jobs.price_snapshot, jobs_sql.PRICE_SNAPSHOT_SQL),
    (jobs.price_snapshot_by_time, jobs_sql.PRICE_SNAPSHOT_BY_TIME_SQL),
    (jobs.price_snapshot_float, jobs_sql.PRICE_SNAPSHOT_FLOAT_SQL),
    (jobs.upsert_snapshot_job, jobs_sql.PRICE_SNAPSHOT_SQL),
    (jobs.update_matched_latest, jobs_sql.UPDATE_MATCHED_LATEST_SQL),
    (jobs.tag_site, jobs_sql.TAG_SITE_SQL),
    (jobs.capture_stamp, jobs_sql.CAPTURE_STAMP_SQL),
    (jobs.scan_watched_pages, jobs_sql.SCAN_WATCHED_PAGES_SQL),
    (jobs.assign_ids, jobs_sql.ASSIGN_IDS_SQL),
    (jobs.extract_class_text, jobs_sql.EXTRACT_CLASS_TEXT_SQL),
    (jobs.extract_price_static, jobs_sql.EXTRACT_PRICE_STATIC_SQL),
    (jobs.extract_price_rendered, jobs_sql.EXTRACT_PRICE_RENDERED_SQL),
    (jobs.extract_price_amazon, jobs_sql.EXTRACT_PRICE_AMAZON_SQL),
    (jobs.to_observations, jobs_sql.TO_OBSERVATIONS_SQL),
    (jobs.collect_rejects, jobs_sql.COLLECT_REJECTS_SQL),
    (jobs.collect_observations, jobs_sql.COLLECT_OBSERVATIONS_SQL),
    (jobs.watchlist_unpriced, jobs_sql.WATCHLIST_UNPRICED_SQL),
    (jobs.product_daily_range, jobs_sql.PRODUCT_DAILY_RANGE_SQL),
    (jobs.price_drops, jobs_sql.PRICE_DROPS_SQL),
    (jobs.repair_store, jobs_sql.REPAIR_STORE_SQL),
    (jobs.price_periods, jobs_sql.PRICE_PERIODS_SQL),
    (jobs.build_cost_daily, jobs_sql.BUILD_COST_DAILY_SQL),
    (jobs.compare_shops, jobs_sql.COMPARE_SHOPS_SQL),
    (jobs.suspect_prices, jobs_sql.SUSPECT_PRICES_SQL),
    (jobs.listing_catalog, jobs_sql.LISTING_CATALOG_SQL),
    (jobs.collect_unknown_shops, jobs_sql.COLLECT_UNKNOWN_SHOPS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, data_dir, which, job, sql):
    d = f"{data_dir}/{which}"
    df = job(spark, d)
    cols, rows = duck(d, sql)
    assert df.columns == cols
    assert bag(df.collect()) == bag(rows)

"""Physical plans of the table jobs: JVM-side only, no all-pairs joins."""

import pytest

from pricelake import jobs
from pricelake.operators import extract, stats
from pricelake.plans import marts
from pricelake.sources.tables import read_table


def _tables(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def mart_rejects(spark, d):
    return stats.mart_rejects(*_tables(spark, d, "price_obs"))


def price_history(spark, d):
    return marts.price_history(*_tables(spark, d, "price_obs", "product_rules"))


def price_snapshot(spark, d):
    return marts.price_snapshot(*_tables(spark, d, "price_obs", "product_rules", "mart_snapshot_prev"))


def judge_watched(spark, d):
    return extract.judge_watched(*_tables(spark, d, "captured_pages", "watchlist", "shop_sites"))


JOBS = [
    jobs.parse_price, jobs.normalize_price, jobs.classify_product, mart_rejects, jobs.key_counts,
    jobs.link_stats, jobs.running_stats, jobs.stats_as_of, jobs.attach_link_stats, jobs.latest_per_link,
    jobs.latest_per_product, jobs.round_money, price_history, jobs.price_history_float, price_snapshot,
    jobs.price_snapshot_by_time, jobs.update_matched_latest, jobs.tag_site, jobs.extract_class_text,
    jobs.to_observations, jobs.collect_rejects, jobs.scan_watched_pages, judge_watched,
    jobs.watchlist_unpriced, jobs.product_daily_range, jobs.price_drops,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF",
             "MapInPandas", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_jvm_side_without_all_pairs(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_history_windows_are_partitioned(spark, sf01):
    plan = _plan(price_history(spark, sf01))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows and all("windowspecdefinition(link" in w for w in windows)


@pytest.mark.parametrize("job", [jobs.scan_watched_pages, judge_watched], ids=["scan", "judge"])
def test_watched_urls_are_not_multiplied_for_the_join(spark, sf01, job):
    assert "Generate" not in _plan(job(spark, sf01))


def test_pages_are_not_sorted_to_find_watched_ones(spark, sf01):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(jobs.scan_watched_pages(spark, sf01))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan


def test_dedup_and_latest_are_partial_aggregates(spark, sf01):
    plan = _plan(jobs.latest_per_product(spark, sf01))
    assert "partial_max_by" in plan or "partial_" in plan


def test_load_plan_is_jvm_side_without_all_pairs(spark, tmp_path):
    from pricelake.plans import load as load_plan
    from pricelake.schemas import STORE
    from pricelake.sources.lake import read_lake, read_lines

    d = tmp_path / "lake" / "batch-1"
    d.mkdir(parents=True)
    # Made-up lake lines.
    (d / "spider.csv").write_text("s,https://x.example/1,2024-01-01,10:00:00,1.00\n,,,\n", encoding="utf-8")
    lake = str(tmp_path / "lake")
    stored = spark.createDataFrame([(1, "s", "https://x.example/0", "2024-01-01", "09:00:00", "2.00")], STORE)
    rows = read_lake(spark, lake)
    for df in (load_plan.load_observations(rows, stored), load_plan.lake_rejects(rows, read_lines(spark, lake)),
               load_plan.load_batch_summary(read_lines(spark, lake), stored)):
        plan = _plan(df)
        for word in FORBIDDEN:
            assert word not in plan, word

"""Running statistics: the chunked scan equals a plain per-link window."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import bag
from pricelake.functions.prices import float_average_in_doubt
from pricelake.operators import stats
from pricelake.operators.classify import classify_product
from pricelake.operators.stats import link_totals, running_totals, stats_as_of, valid_observations
from pricelake.plans.marts import float_vs_exact_avg
from pricelake.schemas import STORE


def _rows(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        # One hot link holds a third of the rows; the rest spread thinly.
        link = "hot" if rnd.random() < 0.34 else f"l{rnd.randint(0, 60)}"
        cents = None if rnd.random() < 0.05 else rnd.randint(0, 500000)
        rows.append((i * 3, link, cents))
    return spark.createDataFrame(rows, "id long, link string, cents long")


def _plain(df):
    w = Window.partitionBy("link").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        "id", "link", "cents",
        F.count("cents").over(w).alias("n"), F.sum("cents").over(w).alias("sum_cents"),
        F.min("cents").over(w).alias("min_cents"), F.max("cents").over(w).alias("max_cents"),
    )


def test_chunked_scan_equals_window_for_any_chunk(spark):
    df = _rows(spark)
    expected = bag(_plain(df).collect())
    for chunk in (7, 100, 1 << 20):
        got = running_totals(df, chunk_ids=chunk).select("id", "link", "cents", "n", "sum_cents", "min_cents", "max_cents")
        assert bag(got.collect()) == expected


def test_initial_state_carries_over(spark):
    df = _rows(spark)
    cut = 4500
    before = df.where(F.col("id") <= cut).groupBy("link").agg(
        F.count("cents").alias("n"), F.sum("cents").alias("sum_cents"),
        F.min("cents").alias("min_cents"), F.max("cents").alias("max_cents"),
    )
    got = running_totals(df.where(F.col("id") > cut), chunk_ids=50, initial=before)
    expected = _plain(df).where(F.col("id") > cut)
    cols = ["id", "link", "n", "sum_cents", "min_cents", "max_cents"]
    assert bag(got.select(*cols).collect()) == bag(expected.select(*cols).collect())


def test_stats_as_of_brute_force(spark):
    df = _rows(spark, n=400)
    valid = df.where(F.col("cents").isNotNull())
    probes = df.select("id", "link")
    got = {r["id"]: tuple(r)[1:] for r in stats_as_of(probes, valid, chunk_ids=40).collect()}
    rows = df.collect()
    for r in rows:
        xs = [x["cents"] for x in rows if x["link"] == r["link"] and x["id"] <= r["id"] and x["cents"] is not None]
        if not xs:
            assert got[r["id"]] == (0.0, 0.0, 0.0)
        else:
            avg = (2 * sum(xs) + len(xs)) // (2 * len(xs)) / 100
            assert got[r["id"]] == (min(xs) / 100, avg, max(xs) / 100)


def test_assign_ids_gap_free_under_many_partitions(spark):
    from pricelake.operators.ids import assign_ids

    rnd = random.Random(11)
    rows = [(f"obj-{rnd.randint(0, 40):03d}", rnd.randint(1, 10**6)) for _ in range(30000)]
    rows = list({r: None for r in rows})
    df = spark.createDataFrame(rows, "object string, line_no int").repartition(13)
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        got = assign_ids(df, ["object", "line_no"], start=100).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(r["id"] for r in got) == list(range(101, 101 + len(rows)))
    by_id = [(r["object"], r["line_no"]) for r in sorted(got, key=lambda r: r["id"])]
    assert by_id == sorted(rows)


def test_float_average_is_settled_without_adding_up(spark):
    draw = random.Random(6)
    rows = [(k, "s", f"l{draw.randrange(200)}", "2024-01-01", "10:00:00", f"{draw.randrange(100, 10**draw.choice([4, 6, 9])) / 100:.2f}") for k in range(4000)]
    rows += [(5000 + k, "s", "hot", "2024-01-01", "10:00:00", "0.10") for k in range(1000)] + [(9001, "s", "tie", "2024-01-01", "10:00:00", "1.00"), (9002, "s", "tie", "2024-01-01", "10:00:00", "1.01")]
    sums = {}
    for _, _, link, _, _, valor in rows:
        total, n = sums.get(link, (0.0, 0))
        sums[link] = (total + float(valor), n + 1)
    store = spark.createDataFrame(rows, STORE)
    assert {r.link: r.avg_valor for r in float_vs_exact_avg(store).collect()} == {k: round(t / n, 2) for k, (t, n) in sums.items()}
    totals = link_totals(valid_observations(store))
    unsure = {r.link for r in totals.where(float_average_in_doubt("sum_cents", "n")).collect()}
    assert "tie" in unsure and "hot" not in unsure and len(unsure) < 40


def test_many_rules_stay_data(spark):
    rules = spark.range(100_000).selectExpr("id AS priority", "concat('/p/', id, '?') AS pattern", "concat('product ', id) AS produto")
    links = spark.createDataFrame([("x/p/77777?a",), ("x/p/5?/p/4?",), ("none",), (None,)], "link string")
    found = {r.link: r.produto for r in classify_product(links, rules).collect()}
    assert found == {"x/p/77777?a": "product 77777", "x/p/5?/p/4?": "product 4", "none": "Outro Produto", None: "Outro Produto"}


def test_columns_of_a_link_are_worked_out_once_per_range(spark):
    df = _rows(spark)
    seen = []

    def describe(links):
        seen.append(links)
        return links.withColumn("size", F.length("link"))

    got = running_totals(df, chunk_ids=3000, describe=describe)
    assert bag(got.select("id", "size").collect()) == bag(df.select("id", F.length("link")).collect())
    assert seen[0].count() == df.select("link", F.floor(F.col("id") / 3000)).distinct().count()


def test_more_rows_are_sorted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(stats, "TASK_ROWS", 100)
    df = _rows(spark)
    got = running_totals(df, chunk_ids=100, many_rows=3000)
    assert got.select(F.spark_partition_id()).distinct().count() > 4
    assert bag(got.select("id", "n", "sum_cents").collect()) == bag(_plain(df).select("id", "n", "sum_cents").collect())

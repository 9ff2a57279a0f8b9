"""Properties over generated stores, and idempotent loads into a stored table."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelake.operators.stats import link_stats, running_stats, valid_observations
from pricelake.plans import refresh
from pricelake.schemas import STORE
from pricelake.sources import store as tables

prices = st.one_of(
    st.integers(0, 10**7).map(lambda c: f"{c // 100}.{c % 100:02d}"),
    st.sampled_from(["", "indisponível", " 7 ", "1.234.56", "5.5"]),
)
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), prices), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows, chunk=st.sampled_from([1, 3, 1000]))
def test_running_stats_properties(spark, rows, chunk):
    data = [(i + 1, "s", link, "2024-01-01", "10:00:00", v) for i, (link, v) in enumerate(rows)]
    valid = valid_observations(spark.createDataFrame(data, STORE))
    run = running_stats(valid, chunk_ids=chunk).collect()
    for r in run:
        assert r["min_valor"] <= r["avg_valor"] <= r["max_valor"]
    last = {}
    for r in sorted(run, key=lambda r: r["id"]):
        last[r["link"]] = (r["n"], r["min_valor"], r["avg_valor"], r["max_valor"])
    totals = {r["link"]: (r["n"], r["min_valor"], r["avg_valor"], r["max_valor"]) for r in link_stats(valid).collect()}
    assert last == totals


def test_table_load_twice_adds_nothing(spark, tmp_path):
    d = tmp_path / "lake" / "batch-1"
    d.mkdir(parents=True)
    # Made-up lake lines, with a repeated key and a header line.
    (d / "browser.csv").write_text(
        "site,link,data,hora,valor\n"
        "s,https://x.example/1,2024-01-01,10:00:00,1.00\n"
        "s,https://x.example/1,2024-01-01,10:00:00,2.00\n"
        "s,https://x.example/2,2024-01-01,10:00:00,3.00\n",
        encoding="utf-8",
    )
    store = str(tmp_path / "store")
    tables.ensure(spark, store, STORE)
    first = refresh.load_lake_into_store(spark, str(tmp_path / "lake"), store)
    assert sorted((r["id"], r["valor"]) for r in first.collect()) == [(1, "1.00"), (2, "3.00")]
    second = refresh.load_lake_into_store(spark, str(tmp_path / "lake"), store)
    assert second.count() == 0
    assert refresh.read_store(spark, store).agg(F.count(F.lit(1))).first()[0] == 2

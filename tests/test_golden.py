"""A small lake loaded into an empty store, then both marts, checked row by row."""

from pyspark.sql import functions as F

from helpers import bag
from pricelake.plans import load as load_plan
from pricelake.plans import marts
from pricelake.schemas import STORE
from pricelake.sources.lake import read_lake

# A headerless lake object in arrival order (made up for the test).
LAKE = """Mercado Livre,https://shop.example/p/1-item,2024-01-01,10:00:00,1899.90
Mercado Livre,https://shop.example/p/2-item,2024-01-01,10:00:01,700.00
Mercado Livre,https://shop.example/p/1-item,2024-01-02,10:00:00,1799.95
Mercado Livre,https://shop.example/p/1-item,2024-01-02,10:00:00,1.00
Mercado Livre,,2024-01-02,10:00:02,5.00
Mercado Livre,https://shop.example/p/8-item,2024-01-02,11:00:00,10.00
Mercado Livre,https://shop.example/p/9-item,2024-01-02,12:00:00,2.67
Mercado Livre,https://shop.example/p/9-item,2024-01-03,12:00:00,2.68
Mercado Livre,https://shop.example/p/1-item,2023-12-31,09:00:00,2000.00
"""

RULES = [
    (1, "/p/1-item", "Processador"), (2, "/p/2-item", "Gabinete"), (3, "/p/3-item", "Placa de Vídeo"),
    (4, "/p/4-item", "Placa Mãe"), (5, "/p/5-item", "Memória RAM"), (6, "/p/1", "Water Cooler"),
]

HISTORY = [
    (1, "Processador", 1899.90, "2024-01-01 10:00:00", 1899.90, 1899.90, 1899.90),
    (2, "Gabinete", 700.00, "2024-01-01 10:00:01", 700.00, 700.00, 700.00),
    (3, "Processador", 1799.95, "2024-01-02 10:00:00", 1799.95, 1849.93, 1899.90),
    (4, "Outro Produto", 10.00, "2024-01-02 11:00:00", 10.00, 10.00, 10.00),
    (5, "Outro Produto", 2.67, "2024-01-02 12:00:00", 2.67, 2.67, 2.67),
    (6, "Outro Produto", 2.68, "2024-01-03 12:00:00", 2.67, 2.68, 2.68),
    (7, "Processador", 2000.00, "2023-12-31 09:00:00", 1799.95, 1899.95, 2000.00),
]
FLOAT_AVG = {6: 2.67}

SNAPSHOT = [
    (1, "Processador", 2000.00, "09:00:00 - 31/12/2023", 1799.95, 1899.95, 2000.00),
    (2, "Gabinete", 700.00, "10:00:01 - 01/01/2024", 700.00, 700.00, 700.00),
    (3, "Outro Produto", 2.68, "12:00:00 - 03/01/2024", 2.67, 2.68, 2.68),
]


def _lake(tmp_path):
    d = tmp_path / "lake" / "batch-0001"
    d.mkdir(parents=True)
    (d / "spider.csv").write_text(LAKE, encoding="utf-8")
    return str(tmp_path / "lake")


def _store(spark, tmp_path, header=load_plan.AUTO):
    empty = spark.createDataFrame([], STORE)
    return load_plan.load_observations(read_lake(spark, _lake(tmp_path)), empty, header=header)


def test_load_drops_repeats_and_incomplete_keys(spark, tmp_path):
    got = _store(spark, tmp_path).orderBy("id").collect()
    assert [r["id"] for r in got] == list(range(1, 8))
    assert [r["valor"] for r in got] == ["1899.90", "700.00", "1799.95", "10.00", "2.67", "2.68", "2000.00"]


def test_skip_first_mode_loses_first_line(spark, tmp_path):
    got = _store(spark, tmp_path, header=load_plan.SKIP_FIRST).orderBy("id").collect()
    assert len(got) == 6 and got[0]["valor"] == "700.00"


def test_history_golden(spark, tmp_path):
    store = _store(spark, tmp_path)
    assert bag(marts.price_history(store, RULES).collect()) == bag(HISTORY)


def test_history_float_golden(spark, tmp_path):
    store = _store(spark, tmp_path)
    expected = [r[:5] + (FLOAT_AVG.get(r[0], r[5]),) + r[6:] for r in HISTORY]
    assert bag(marts.price_history(store, RULES, rounding=marts.FLOAT).collect()) == bag(expected)


def test_snapshot_golden(spark, tmp_path):
    store = _store(spark, tmp_path)
    assert bag(marts.price_snapshot(store, RULES).collect()) == bag(SNAPSHOT)


def test_snapshot_ids_survive_second_upsert(spark, tmp_path):
    store = _store(spark, tmp_path)
    first = marts.price_snapshot(store, RULES)
    prior = spark.createDataFrame(first.collect(), first.schema)
    again = marts.price_snapshot(store, RULES, prior)
    assert bag(again.collect()) == bag(SNAPSHOT)


def test_rerun_on_same_lake_adds_nothing(spark, tmp_path):
    store = _store(spark, tmp_path)
    stored = spark.createDataFrame(store.collect(), STORE)
    again = load_plan.load_observations(read_lake(spark, _lake(tmp_path / "again")), stored)
    assert again.count() == 0


def test_product_only_in_prior_is_kept(spark, tmp_path):
    store = _store(spark, tmp_path)
    prior = spark.createDataFrame(
        [(9, "Fonte", 399.9, "09:30:00 - 15/11/2023", None, 390.12, 419.9)],
        "id bigint, produto string, ultimo_valor double, data_hora string, min_valor double, "
        "avg_valor double, max_valor double",
    )
    got = marts.price_snapshot(store, RULES, prior).where(F.col("produto") == "Fonte").collect()
    assert [tuple(r) for r in got] == [(9, "Fonte", 399.9, "09:30:00 - 15/11/2023", None, 390.12, 419.9)]
    ids = sorted(r["id"] for r in marts.price_snapshot(store, RULES, prior).collect())
    assert ids == [9, 10, 11, 12]

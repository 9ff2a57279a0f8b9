"""Table-level jobs on small made-up rows: what they store is read back."""

from pyspark.sql import functions as F

from pricelake.plans import refresh
from pricelake.schemas import HISTORY, SNAPSHOT, STORE
from pricelake.sources import fs
from pricelake.sources import store as tables
from pricelake.sources.lake import append_lake, list_objects, read_lake, read_lines

RULES = [(1, "/p/1", "Processador"), (2, "/p/2", "Gabinete")]
LONG_PRICE = "1234567890123456789012345.67"


def _store(spark):
    rows = [
        (1, "s", "https://shop.example/p/1", "2024-01-01", "10:00:00", "10.00"),
        (2, "s", "https://shop.example/p/2", "2024-01-01", "10:00:00", LONG_PRICE),
        (3, "s", "https://shop.example/p/1", "2024-01-02", "10:00:00", "R$ 5"),
        (4, "s", "https://shop.example/p/1", "2024-01-02", "10:00", "7"),
        (5, "s", "https://shop.example/p/1", "2024-01-03", "10:00:00", "5.01"),
    ]
    return spark.createDataFrame(rows, STORE)


def test_snapshot_is_merged_stored_and_its_rejects_kept(spark, tmp_path):
    root, rejects = str(tmp_path / "warehouse"), str(tmp_path / "rejects")
    prior = spark.createDataFrame([(7, "Gabinete", 1.0, "x", None, None, None), (3, "Fonte", 2.0, "y", None, None, None)], SNAPSHOT)
    refresh.refresh_snapshot(spark, _store(spark), RULES, root, rejects_root=rejects, prior=prior)
    stored = {tuple(r) for r in tables.read_table_version(spark, root, SNAPSHOT).collect()}
    long = float(LONG_PRICE)
    assert stored == {
        (7, "Gabinete", long, "10:00:00 - 01/01/2024", long, long, long),
        (3, "Fonte", 2.0, "y", None, None, None),
        (8, "Processador", 5.01, "10:00:00 - 03/01/2024", 5.01, 7.51, 10.0),
    }
    assert {tuple(r) for r in tables.read_table_version(spark, rejects).collect()} == {(3, "bad_price"), (4, "bad_time")}


def test_history_is_replaced_not_repeated(spark, tmp_path):
    root, rejects = str(tmp_path / "history"), str(tmp_path / "rejects")
    for _ in range(2):
        refresh.rebuild_history(spark, _store(spark), RULES, root, rejects_root=rejects)
    got = tables.read_table_version(spark, root, HISTORY).orderBy("id").collect()
    assert [(r.id, r.valor_atual, r.avg_valor) for r in got] == [(1, 10.0, 10.0), (2, float(LONG_PRICE), float(LONG_PRICE)), (5, 5.01, 7.51)]
    assert tables.read_table_version(spark, rejects).count() == 2


def test_collected_pages_reach_the_lake_in_order_and_rejects_are_kept(spark, tmp_path):
    shops = [(1, "Mercado Livre", "shop.example", "whole", "cents")]
    html = "<b class='whole'>1.{:03d}</b>"
    pages = [(i, f"https://shop.example/p/{i % 5}#x", "spider", html.format(i)) for i in range(40)]
    pages += [(90, "https://shop.example/p/1", "spider", "<b>sold out</b>"), (91, "https://other.example/", "spider", html), (92, "https://shop.example/unwatched", "spider", html)]
    pages = spark.createDataFrame(pages, "page_id long, url string, collector string, html string").repartition(7)
    pages = pages.withColumn("fetched_at", F.expr("TIMESTAMP_NTZ '2024-01-01 10:00:00'"))
    watch = spark.createDataFrame([(f" https://shop.example/p/{i}",) for i in range(5)] + [("https://other.example/",)], "url string")
    lake, rejects = str(tmp_path / "lake"), str(tmp_path / "rejects")
    obs, _ = refresh.collect_into_lake(spark, pages, watch, shops, lake, rejects_root=rejects)
    assert sorted(r.page_id for r in obs.collect()) == list(range(40))
    lines = read_lake(spark, lake).orderBy("object", "line_no").collect()
    assert [r.valor for r in lines] == [f"1{i:03d}.00" for i in range(40)]
    assert {tuple(r) for r in tables.read_table_version(spark, rejects).collect()} == {(90, "no_price"), (91, "unknown_site")}


def test_loaded_objects_are_not_read_again(spark, tmp_path):
    lake, store, rejects, ledger = (str(tmp_path / n) for n in ("lake", "store", "rejects", "ledger"))
    row = lambda k, valor="1.00": ("s", f"l{k}", "2024-01-01", "10:00:00", valor)
    lake_of = lambda rows: append_lake(spark.createDataFrame(rows, "site string, link string, data string, hora string, valor string").coalesce(1), lake)
    load = lambda: {r.id: r.link for r in refresh.load_lake_into_store(spark, lake, store, rejects, ledger_root=ledger).collect()}
    batches = lambda root: fs.list_names(spark, tables.current_version(spark, root))
    assert load() == {}
    first = lake_of([row(1), row(2), ("s", "", "2024-01-01", "10:00:00", "1.00")])
    assert load() == {1: "l1", 2: "l2"}
    state = [batches(root) for root in (store, rejects, ledger)]
    # Rows that appear in an old object would be loaded if it were read again.
    for part in (tmp_path / "lake" / first.rsplit("/", 1)[1]).glob("part-*"):
        part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
        part.write_text("s,l9,2024-01-01,10:00:00,1.00\n")
    assert load() == {} and [batches(root) for root in (store, rejects, ledger)] == state
    lake_of([row(2, "3.00"), row(3)])
    assert load() == {3: "l3"}
    assert tables.read_table_version(spark, store).count() == 3 and tables.read_table_version(spark, rejects).count() == 1
    # A run that stopped before it noted its objects reads them again and adds what the store lacks.
    refresh.load_lake_into_store(spark, lake, store, rejects, ledger_root=str(tmp_path / "other"))
    assert sorted(r.link for r in tables.read_table_version(spark, store).collect()) == ["l1", "l2", "l3", "l9"]


def test_first_load_reads_the_whole_lake_and_later_ones_new_objects(spark, tmp_path, monkeypatch):
    lake, store, ledger = (str(tmp_path / n) for n in ("lake", "produtos", "lake_objects"))
    asked = []
    monkeypatch.setattr(refresh, "read_lines", lambda *a, files=None: asked.append(files) or read_lines(*a, files=files))
    setting = spark.conf.get(fs.LISTING)
    for day in ("2024-01-01", "2024-01-02"):
        rows = spark.createDataFrame([("s", "https://shop.example/p/1", day, "10:00:00", "1.00")], "site string, link string, data string, hora string, valor string")
        append_lake(rows.coalesce(1), lake)
        assert refresh.load_lake_into_store(spark, lake, store, ledger_root=ledger).count() == 1
    assert refresh.load_lake_into_store(spark, lake, store, ledger_root=ledger).count() == 0
    assert asked[0] is None and [len(files) for files in asked[1:]] == [1, 0]
    assert spark.conf.get(fs.LISTING) == setting


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    for i in range(60):
        (tmp_path / "lake" / f"batch-{i:03d}").mkdir(parents=True)
        (tmp_path / "lake" / f"batch-{i:03d}" / "x.csv").write_text("a,b,c,d,e\n")
    spark.sparkContext.setJobGroup("listing", "")
    assert list_objects(spark, str(tmp_path / "lake")).schema.names == ["object", "file"]
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism

"""Streams survive a replayed micro-batch: output committed twice adds nothing."""

import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import bag
from pricelake.plans import marts, refresh
from pricelake.schemas import HISTORY, LINK_STATE, SNAPSHOT, STORE
from pricelake.sources import store as tables
from pricelake.streaming import jobs as streams

RULES = [(1, "/p/1", "Processador"), (2, "/p/2", "Gabinete")]


def _obs(n=600, seed=5):
    # Made-up observations: three links, one of them hot, some bad prices.
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        link = rnd.choice(["https://x.example/p/1", "https://x.example/p/1", "https://x.example/p/2", "https://y.example/z"])
        valor = rnd.choice([f"{rnd.randint(1, 5000)}.{rnd.randint(0, 99):02d}", "indisponível", " 12.5 "])
        rows.append((i, "s", link, "2024-01-01", f"10:{i % 60:02d}:00", valor))
    return rows


def _write_waves(spark, folder, rows, waves=3):
    size = len(rows) // waves + 1
    for w in range(waves):
        part = rows[w * size:(w + 1) * size]
        spark.createDataFrame(part, STORE).coalesce(1).write.mode("append").parquet(folder)
        stamp = 1_600_000_000 + w * 10
        for f in sorted(os.listdir(folder)):
            p = os.path.join(folder, f)
            if f.endswith(".parquet") and not f.startswith(".") and os.path.getmtime(p) > 1_700_000_000:
                os.utime(p, (stamp, stamp))


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_history_stream_replay_adds_nothing(spark, tmp_path):
    rows = _obs()
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    hist, state = str(tmp_path / "hist"), str(tmp_path / "state")
    _write_waves(spark, src, rows)
    streams.stream_price_history(spark, src, RULES, hist, state, ckpt).awaitTermination()
    first = bag(tables.read_table_version(spark, hist, HISTORY).collect())
    _drop_last_commit(ckpt)
    streams.stream_price_history(spark, src, RULES, hist, state, ckpt).awaitTermination()
    again = bag(tables.read_table_version(spark, hist, HISTORY).collect())
    expected = bag(marts.price_history(spark.createDataFrame(rows, STORE), RULES).collect())
    assert first == expected and again == expected


def test_snapshot_stream_replay_adds_nothing(spark, tmp_path):
    rows = _obs(seed=8)
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    snap, state = str(tmp_path / "snap"), str(tmp_path / "state")
    _write_waves(spark, src, rows)
    streams.stream_price_snapshot(spark, src, RULES, snap, state, ckpt).awaitTermination()
    _drop_last_commit(ckpt)
    streams.stream_price_snapshot(spark, src, RULES, snap, state, ckpt).awaitTermination()
    got = bag(tables.read_table_version(spark, snap, SNAPSHOT).collect())
    expected = bag(marts.price_snapshot(spark.createDataFrame(rows, STORE), RULES).collect())
    assert got == expected


def test_lake_stream_replay_adds_nothing(spark, tmp_path):
    lake = tmp_path / "lake"
    for b in range(3):
        d = lake / f"batch-{b:04d}"
        d.mkdir(parents=True)
        # Made-up lake lines; the last object repeats a key of the first.
        lines = [f"s,https://x.example/p/{b}-{i},2024-01-0{b + 1},10:00:{i:02d},{i}.00" for i in range(20)]
        if b == 2:
            lines.append("s,https://x.example/p/0-0,2024-01-01,10:00:00,99.00")
        (d / "spider.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
        stamp = 1_600_000_000 + b * 10
        os.utime(d / "spider.csv", (stamp, stamp))
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    tables.append(spark.createDataFrame([(5, "s", "https://x.example/p/1-3", "2024-01-02", "10:00:03", "1.00")],
                                        STORE), store)
    streams.stream_load_lake(spark, str(lake), store, ckpt, files_per_batch=1).awaitTermination()
    _drop_last_commit(ckpt)
    streams.stream_load_lake(spark, str(lake), store, ckpt, files_per_batch=1).awaitTermination()
    got = tables.read_table_version(spark, store, STORE).where(F.col("id") > 5).orderBy("id").collect()
    assert [r["id"] for r in got] == list(range(6, 6 + 59))
    assert len({(r["link"], r["data"], r["hora"]) for r in got}) == 59


def test_skip_first_drops_one_line_of_the_whole_lake(spark, tmp_path):
    lake = tmp_path / "lake"
    for b in range(3):
        d = lake / f"batch-{b:04d}"
        d.mkdir(parents=True)
        # Made-up lake lines; one object ends in a line that can't be loaded.
        lines = [f"s,https://x.example/p/{b}-{i},2024-01-0{b + 1},10:00:{i:02d},{i}.00" for i in range(4)]
        (d / "spider.csv").write_text("\n".join([*lines, "bad"][: 5 if b == 1 else 4]) + "\n", encoding="utf-8")
        os.utime(d / "spider.csv", (1_600_000_000 + b * 10,) * 2)
    by_stream, by_batch, rejects = (str(tmp_path / n) for n in ("stream", "batch", "rejects"))
    streams.stream_load_lake(spark, str(lake), by_stream, str(tmp_path / "ckpt"), files_per_batch=1, header="skip_first").awaitTermination()
    for _ in range(2):
        refresh.load_lake_into_store(spark, str(lake), by_batch, rejects_root=rejects, header="skip_first")
    got, expected = (bag(tables.read_table_version(spark, p, STORE).collect()) for p in (by_stream, by_batch))
    assert got == expected and sum(got.values()) == 11
    assert tables.read_table_version(spark, rejects).count() == 1


def test_history_goes_on_after_a_stop_between_its_two_writes(spark, tmp_path):
    rows = _obs(n=300, seed=3)
    store, hist, state = (str(tmp_path / n) for n in ("store", "hist", "state"))
    tables.append(spark.createDataFrame(rows[:100], STORE), store)
    refresh.rebuild_history(spark, store, RULES, hist, state_root=state)
    before = tables.read_table_version(spark, state, LINK_STATE)
    tables.append(spark.createDataFrame(rows[100:200], STORE), store)
    refresh.extend_history(spark, store, RULES, hist, state)
    tables.replace(before, state)  # as if the run had stopped before it saved the totals
    assert refresh.extend_history(spark, store, RULES, hist, state).count() == 0
    tables.replace(before, state)
    tables.append(spark.createDataFrame(rows[200:], STORE), store)
    refresh.extend_history(spark, store, RULES, hist, state)
    expected = bag(marts.price_history(spark.createDataFrame(rows, STORE), RULES).collect())
    assert bag(tables.read_table_version(spark, hist, HISTORY).collect()) == expected


def test_lake_stream_takes_many_small_objects_at_once(spark, tmp_path):
    lake = tmp_path / "lake"
    for b in range(9):
        d = lake / f"batch-{b:04d}"
        d.mkdir(parents=True)
        (d / "spider.csv").write_text(f"s,https://x.example/p/{b},2024-01-01,10:00:00,{b}.00\n", encoding="utf-8")  # made up
        os.utime(d / "spider.csv", (1_600_000_000 + b * 10,) * 2)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    streams.stream_load_lake(spark, str(lake), store, ckpt).awaitTermination()
    got = tables.read_table_version(spark, store, STORE).orderBy("id").collect()
    assert [(r["id"], r["valor"]) for r in got] == [(b + 1, f"{b}.00") for b in range(9)]
    assert [f for f in os.listdir(os.path.join(ckpt, "commits")) if f.isdigit()] == ["0"]


def test_a_batch_is_not_sorted_for_the_last_row_of_each_product(spark):
    # Made-up rows: id, link, product, date, time and cents.
    rows = [(i, f"https://x.example/{i % 3}", f"p{i % 2}", "2024-01-01", f"10:00:{i:02d}", Decimal(i * 100)) for i in range(1, 10)]
    valid = spark.createDataFrame(rows, "id long, link string, produto string, data string, hora string, cents decimal(38,0)")
    out = streams.merge_product_state(spark.createDataFrame([], streams.PRODUCT_STATE), valid)
    assert sorted((r.produto, r["last"].id, int(r["last"].cents), r.first_id) for r in out.collect()) == [("p0", 8, 800, 2), ("p1", 9, 900, 1)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Only rows that the join with each product's highest id leaves are sorted.
    assert "BroadcastHashJoin" in plan[plan.rindex("partial_max_by"):]

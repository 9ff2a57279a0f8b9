"""Reconciliation, repair, price periods, daily cost and shop comparison against plain loops over made-up rows."""

import random
from datetime import date, datetime, timedelta

import pytest

from pricelake.operators.compare import compare_shops
from pricelake.operators.periods import build_cost_daily, price_periods
from pricelake.operators.reconcile import reconcile
from pricelake.operators.stats import mart_rejects
from pricelake.plans.refresh import repair_store
from pricelake.schemas import STORE
from pricelake.sources import store as tables

SHOPS = [(1, "Mercado Livre", "mercadolivre.com"), (2, "Amazon", "amazon.com")]
PRICES = ["10", "10.0", "10.00", "12.5", "1.012,50", "1.012.50", " 10.00 ", "12,50", None, "", "n/a"]


@pytest.fixture(scope="module")
def shops(spark):
    return spark.createDataFrame(SHOPS, "site_id int, site string, host_pattern string")


def value(text):
    """A price text as a number, worked out by hand for the texts above."""
    known = {"10": 10.0, "10.0": 10.0, "10.00": 10.0, " 10.00 ": 10.0, "12.5": 12.5, "12,50": 12.5, "1.012,50": 1012.5, "1.012.50": 1012.5}
    return known.get(text)


def stored(draw, n, links):
    """Made-up store rows: late rows, repeated times, bad prices, dates and times."""
    rows = []
    for k in range(n):
        day = date(2024, 1, 1) + timedelta(days=draw.randrange(12))
        data = draw.choice([str(day)] * 9 + ["2024-13-45", "2024/01/01"])
        hora = draw.choice(["10:00:00", "10:00:01", "23:59:59", "00:00:00"] * 3 + ["10:00", "25:00:00"])
        rows.append((3 * k + 1, "x", draw.choice(links), data, hora, draw.choice(PRICES)))
    return rows


def test_reconcile_equals_plain_loops(spark):
    draw = random.Random(1)
    store = stored(draw, 300, ["a", "b", "c"])
    lake = [(f"o{draw.randrange(3)}", k, *row[1:]) for k, row in enumerate(stored(draw, 300, ["b", "c", "d"]))]
    want = {}
    for side, rows in ((0, [(r[:2], r[3:6], r[6]) for r in sorted(lake)]), (1, [(r[0], r[2:5], r[5]) for r in store])):
        for _, key, valor in rows:
            own = want.setdefault(key, [0, 0, None, None])
            if not own[side]:
                own[2 + side] = value(valor)
            own[side] += 1
    status = lambda n, m, x, y: "store_only" if not n else "lake_only" if not m else "same" if x == y else "price_differs"
    schema = "object string, line_no int, site string, link string, data string, hora string, valor string"
    got = reconcile(spark.createDataFrame(lake, schema), spark.createDataFrame(store, STORE)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (*v, status(*v)) for k, v in want.items()} and len(got) == len(want)


def test_repair_accounts_for_every_row_and_is_done_once(spark, shops, tmp_path):
    rows = stored(random.Random(2), 400, ["https://www.amazon.com.br/x", "https://mercadolivre.com.br/y?u=amazon.com", "elsewhere"])
    root, rejects = str(tmp_path / "store"), str(tmp_path / "rejects")
    tables.append(spark.createDataFrame(rows, STORE), root)
    kept = {r.id: r for r in repair_store(spark, root, shops, root, rejects).collect()}
    gone = {r.id: r for r in tables.read_table_version(spark, rejects).collect()}
    seen = set()
    for row in rows:
        own, _, link, data, hora, valor = row
        reason = "bad_price" if value(valor) is None else "bad_time" if data.count("-") != 2 or hora.count(":") != 2 else "repeated_key" if (link, data, hora) in seen else None
        if reason:
            assert tuple(gone.pop(own)) == (*row, reason)
        else:
            seen.add((link, data, hora))
            site = "Amazon" if "www.amazon" in link else "Mercado Livre" if "mercado" in link else ""
            assert tuple(kept.pop(own)) == (own, site, link, data, hora, f"{value(valor):.2f}")
    assert not kept and not gone
    version = tables.current_version(spark, root)
    again = repair_store(spark, root, shops, root, rejects)
    assert tables.current_version(spark, root) == version and mart_rejects(again).count() == 0
    # After a stop between its two writes, the repair is run again on the old store.
    repair_store(spark, spark.createDataFrame(rows, STORE), shops, root, rejects)
    assert tables.read_table_version(spark, rejects).count() == len(rows) - again.count()


def dated(rows):
    """(link, time, id, price) of the rows that count, in order."""
    out = []
    for own, _, link, data, hora, valor in rows:
        try:
            at = datetime.strptime(f"{data} {hora}", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if valor and "," not in valor and valor.count(".") < 2 and value(valor) is not None and len(hora) == 8:
            out.append((link, at, own, value(valor)))
    return sorted(out)


@pytest.mark.parametrize("span", ["day", "hour", "year"])
def test_periods_equal_a_walk_through_time(spark, span):
    rows = stored(random.Random(3), 500, ["hot"] * 5 + ["a", "b", "c"])
    want = []
    for link, at, own, price in dated(rows):
        if want and want[-1][1] == link and want[-1][2] == price:
            want[-1][4], want[-1][6] = at, want[-1][6] + 1
        else:
            if want and want[-1][1] == link:
                want[-1][5] = at
            want.append([own, link, price, at, at, None, 1])
    got = price_periods(spark.createDataFrame(rows, STORE), span=span).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_daily_cost_equals_a_walk_over_days(spark):
    rules = spark.createDataFrame([(1, "a", "P"), (2, "b", "Q"), (3, "", "other")], "priority int, pattern string, produto string")
    rows = [r for r in stored(random.Random(4), 60, ["a1", "a2", "b", "c"]) if r[3] not in ("2024-01-05", "2024-01-06")]
    own = [(at, k, "P" if "a" in link else "Q", price) for link, at, k, price in dated(rows) if link != "c"]
    want, day = [], min(own)[0].date()
    while day <= max(own)[0].date():
        last = {part: price for at, _, part, price in sorted(own) if at.date() <= day}
        want.append((day, len(last), len({part for at, _, part, _ in own if at.date() == day}), sum(last.values()) if len(last) == 2 else None))
        day += timedelta(days=1)
    assert sorted(map(tuple, build_cost_daily(spark.createDataFrame(rows, STORE), rules, parts=("P", "Q")).collect())) == want
    assert build_cost_daily(spark.createDataFrame([], STORE), rules).count() == 0


def test_offers_equal_a_comparison_of_all_links(spark, shops):
    draw = random.Random(5)
    words = ["cpu", "GPU", "i5", "12400f", "rtx", "4060", "8gb", "box", ""]
    some = lambda: "-".join(draw.choice(words) for _ in range(draw.randint(0, 5)))
    links = [f"https://www.amazon.com.br/{some()}/dp/B{k}/dp/x" for k in range(60)] + [f"https://mercadolivre.com.br/{some()}/{some()}{draw.choice(['', '?i5', '#4060'])}" for _ in range(150)]
    links += ["https://www.amazon.com.br/cpu-i5", "https://www.amazon.com.br/dp/B1"]
    rows = [(k, "x", draw.choice(links), "d", "h", draw.choice(PRICES)) for k in range(900)]
    price = {}
    for _, _, link, _, _, valor in rows:
        if value(valor) is not None:
            price[link] = value(valor)
    split = lambda text: [w for w in text.lower().replace("/", "-").split("-") if w]
    want = []
    for link in price:
        if "amazon" in link and "/dp/" in link:
            name = split(link.split("/dp/")[0].rsplit("/", 1)[1])
            models = {w for w in name if any(c.isdigit() for c in w)}
            hits = [(price[o], o) for o in price if "mercado" in o and models and {name[0], *models} <= set(split(o.split("?")[0].split("#")[0]))]
            best = min(hits, default=(None, None))
            want.append((link, price[link], len(hits), best[1], best[0]))
    for block in (1, 10_000):
        assert sorted(map(tuple, compare_shops(spark.createDataFrame(rows, STORE), shops, block=block).collect())) == sorted(want)

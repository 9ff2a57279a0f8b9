"""Suspect prices, corrections, compaction, listings and unknown shops against plain loops over made-up rows."""

import random
from statistics import median
from pricelake.operators.listings import listing_catalog
from pricelake.operators.markup import class_prices, observations_by_class, unknown_shop_pages
from pricelake.operators.suspects import suspect_prices
from pricelake.plans import marts, refresh
from pricelake.plans.compact import compact_lake
from pricelake.schemas import HISTORY, OBSERVATION_FIELDS, STORE
from pricelake.sources import store as tables
from pricelake.sources.lake import read_lake

RULES = [(1, "a", "A")]
SHOPS = [(1, "Mercado Livre", "mercadolivre.com"), (2, "Amazon", "amazon.com")]


def rules_of(spark):
    return spark.createDataFrame(RULES, "priority int, pattern string, produto string")


def shops_of(spark):
    return spark.createDataFrame(SHOPS, "site_id int, site string, host_pattern string")


def test_suspects_equal_a_sorted_list(spark):
    draw = random.Random(1)
    rows = []
    for k in range(1500):
        link = draw.choice(["hot"] * 6 + ["a", "b", "few", None][: 3 + (k < 40)])
        price = draw.choice([draw.randrange(1, 100_000), draw.randrange(90_000, 110_000), 5, 99_999, 100_000, 50_000])
        rows.append((k, "x", link, "2024-01-01", draw.choice(["10:00:00"] * 9 + ["10"]), f"{price // 100}.{price % 100:02d}"))
    rows += [(2000, "x", "two", "2024-01-01", "1:2:3", "1"), (2001, "x", "two", "2024-01-01", "1:2:3", "900")]
    rows += [(2100 + k, "x", "edge", "2024-01-01", "1:2:3", p) for k, p in enumerate(["10", "20", "5", "10", "20.01", "4.99"])]
    valid = [(r[0], r[2], round(float(r[5]) * 100)) for r in rows if r[4].count(":") == 2 and r[2] is not None]
    want = []
    for link in {v[1] for v in valid}:
        own = [v[2] for v in valid if v[1] == link]
        m = median(own)
        want += [(i, li, c / 100, m / 100) for i, li, c in valid if li == link and len(own) >= 3 and (c > 2 * m or 2 * c < m)]
    got = suspect_prices(spark.createDataFrame(rows, STORE)).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert {r.id for r in got if r.link == "edge"} == {2104, 2105}
    assert suspect_prices(spark.createDataFrame([], STORE)).count() == 0


def test_corrections_reach_store_and_history_once(spark, tmp_path):
    store = [(1, "s", "a", "d-1-1", "1:1:1", "10"), (2, "s", "a", "d-1-2", "1:1:1", "20.0"), (3, "s", "b", "d-1-1", "1:1:1", "n/a"),
             (4, "s", "a", "d-1-1", "1:1:1", "11"), (5, "s", "c", "d-1-1", "1:1:1", "7"), (6, "s", None, None, None, None)]
    lake = [("o1", 1, "s", "a", "d-1-1", "1:1:1", "12,00"), ("o1", 2, "s", "a", "d-1-1", "1:1:1", "1.012,00"), ("o2", 1, "s", "a", "d-1-1", "1:1:1", "none"),
            ("o1", 3, "s", "a", "d-1-2", "1:1:1", "20"), ("o1", 4, "s", "b", "d-1-1", "1:1:1", "3"), ("o1", 5, "s", "new", "d-1-1", "1:1:1", "3")]
    rows = spark.createDataFrame(lake, "object string, line_no int, " + ", ".join(f"{c} string" for c in OBSERVATION_FIELDS))
    root, hist, rules = str(tmp_path / "store"), str(tmp_path / "history"), rules_of(spark)
    tables.append(spark.createDataFrame(store, STORE), root)
    refresh.rebuild_history(spark, root, rules, hist)
    old = {tuple(r) for r in tables.read_table_version(spark, hist, HISTORY).collect()}
    changed = {tuple(r) for r in refresh.apply_corrections(spark, rows, root, rules, hist).collect()}
    held = {r.id: r.valor for r in refresh.read_store(spark, root).collect()}
    assert held == {1: "1012.00", 2: "20.0", 3: "3.00", 4: "1012.00", 5: "7", 6: None}
    new = {tuple(r) for r in marts.price_history(refresh.read_store(spark, root), rules).collect()}
    assert changed == new - old and {r[0] for r in changed} == {1, 2, 3, 4}
    assert {tuple(r) for r in tables.read_table_version(spark, hist, HISTORY).collect()} == new
    versions = tables.current_version(spark, root), tables.current_version(spark, hist)
    assert refresh.apply_corrections(spark, rows, root, rules, hist).count() == 0
    assert versions == (tables.current_version(spark, root), tables.current_version(spark, hist))
    # A run that stopped before it replaced the store is finished by the next.
    tables.replace(spark.createDataFrame(store, STORE), root)
    assert refresh.apply_corrections(spark, rows, root, rules, hist).count() == 0
    assert {r.id: r.valor for r in refresh.read_store(spark, root).collect()} == held


def test_compacted_lake_keeps_order_and_is_stable(spark, tmp_path):
    lake = tmp_path / "lake"
    draw, arrived, lines = random.Random(3), [], 0
    for k in range(12):
        (lake / f"b{k:02d}").mkdir(parents=True)
        with open(lake / f"b{k:02d}" / "x.csv", "w") as out:
            for _ in range(40):
                row = ["s", draw.choice(["l", "m,n", 'q"r', " "]), draw.choice(["2024-01-02", "2024-01-01", "2024/13", "ç:?*"]), f"{draw.randrange(9)}:0:0", draw.choice(["1", "2", ""])]
                arrived.append(tuple(row))
                out.write(",".join('"' + f.replace('"', '""') + '"' for f in row) + "\n")
            out.write("a,b\n\ns,,2024-01-01,1:0:0,5\nsite,link,data,hora,valor\n")
            lines += 2
    want = {}
    for site, link, data, hora, valor in dict.fromkeys(arrived):
        own = want.setdefault(data, [])
        own.append((data, len(own) + 1, site, link, hora, valor))
    want = sorted(r for own in want.values() for r in own)
    got = compact_lake(spark, str(lake), str(tmp_path / "new" / "lake"), str(tmp_path / "rejects"))
    assert sorted(map(tuple, got.collect())) == want
    per_object = read_lake(spark, str(tmp_path / "new" / "lake")).groupBy("object").agg({"data": "min", "site": "count"}).collect()
    assert sum(r["count(site)"] for r in per_object) == len(want)
    assert tables.read_table_version(spark, str(tmp_path / "rejects")).count() == lines and len(list(lake.iterdir())) == 12
    again = compact_lake(spark, str(tmp_path / "new" / "lake"), str(tmp_path / "newer" / "lake"), str(tmp_path / "rejects2"))
    assert sorted(map(tuple, again.collect())) == want


def test_links_of_one_listing_are_united(spark):
    shop = "https://produto.mercadolivre.com.br"
    watch = spark.createDataFrame([(f" {shop}/MLB-12-cpu#position=1 ",), (f"{shop}/MLBU/MLB12?x",), (None,)], "url string")
    pages = spark.createDataFrame([(1, f"{shop}/MLB-12-cpu#position=1"), (2, "https://www.amazon.com.br/cpu/dp/B1/ref=2")], "page_id long, url string")
    store = [(2, "", f"{shop}/MLB-12-cpu", "d", "h", "1.010,50"), (3, "", f"{shop}/MLB-12-cpu", "d", "h", "x"), (1, "", f"{shop}/MLB12", "d", "h", "9"),
             (4, "", "https://www.amazon.com.br/dp/?a", "d", "h", "5"), (5, "", "https://other/MLB-12?q", "d", "h", None)]
    got = {tuple(r) for r in listing_catalog(watch, pages, spark.createDataFrame(store, STORE), shops_of(spark)).collect()}
    assert got == {
        ("Mercado Livre", "12", 4, 2, 1, 3, 1010.5, 9.0, 1010.5),
        ("Amazon", "B1", 1, 0, 1, 0, None, None, None),
        ("Amazon", "https://www.amazon.com.br/dp/", 1, 0, 0, 1, 5.0, 5.0, 5.0),
        ("", "https://other/MLB-12", 1, 0, 0, 1, None, None, None),
        ("", None, 0, 1, 0, 0, None, None, None),
    }


def test_price_class_of_unknown_shops(spark):
    page = lambda k, url, html: (k, url, html)
    pages = [
        page(1, "https://Shop.example/a", "<p class='old x'>R$ 9,99</p><b id=1 class=\"now  x\"> R$ 1.234,50 </b>"),
        page(2, "https://shop.example?b", "<!-- <b class='now'>1,00</b> --><b class='now'>2.00</b><b class='now'>3.00</b>"),
        page(3, "shop.example/c", "<b class='now'>soon</b><b class='now'>3.00</b><i class='old'>4.00</i>"),
        page(4, "https://tie.example", "<b class='b a'>5,00</b>"),
        page(5, "https://www.amazon.com.br/x", "<b class='now'>6,00</b>"),
        page(6, "https://none.example", None),
        page(7, None, "<b class='now'>6,00</b>"),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "timestamp_ntz'2024-02-03 04:05:06.7' AS fetched_at")
    got = observations_by_class(class_prices(unknown_shop_pages(frame, shops_of(spark)))).collect()
    # 'now' and 'old' show a price on two pages each, and so does 'x' on one: 'now' comes first by name.
    assert sorted((r.page_id, r.site, r["class"], r.valor) for r in got) == [(1, "shop.example", "now", "1234.50"), (2, "shop.example", "now", "2.00"), (4, "tie.example", "a", "5.00")]
    assert {(r.data, r.hora) for r in got} == {("2024-02-03", "04:05:06")}

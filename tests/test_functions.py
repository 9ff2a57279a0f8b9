"""Column helpers on small made-up values, including odd ones."""

import random


from pricelake.functions import (
    capture_stamp,
    format_display_time,
    format_iso_time,
    normalize_price,
    parse_price,
    round_money,
)
from pricelake.functions.html import class_text
from pricelake.functions.prices import avg_half_up, price_cents
from pricelake.operators.stats import link_stats, mart_rejects, running_stats, valid_observations


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_parse_price(spark):
    vals = ["1899.90", " 12.5 ", "7", None, "", "indisponível", "R$ 12.00", "1.234.56", "1234,56", "1.234", "12.345"]
    assert _one(spark, parse_price("v"), vals) == [1899.9, 12.5, 7.0, None, None, None, None, None, None, None, None]


def test_price_cents_exact(spark):
    assert _one(spark, price_cents("v"), ["0.01", "10", "10.5", "99999999.99"]) == [1, 1000, 1050, 9999999999]


def test_normalize_price(spark):
    vals = ["1.899.90", "1899,90", "1.899,90", "1899.90", "1.899", " 1899.90", "R$ 1,00", "", None, "12,3"]
    exp = ["1899.90", "1899.90", "1899.90", "1899.90", None, None, None, None, None, None]
    assert _one(spark, normalize_price("v"), vals) == exp


def test_time_formats(spark):
    df = spark.createDataFrame(
        [("2024-01-02", "10:00:05"), ("2024-13-45", "23:59:59"), ("2024/03/01", "10:00:00"), ("2024-01-02", "10:00"),
         ("2024-01-", "1:2:3")],
        "data string, hora string",
    )
    got = df.select(format_display_time("data", "hora"), format_iso_time("data", "hora")).collect()
    assert [tuple(r) for r in got] == [
        ("10:00:05 - 02/01/2024", "2024-01-02 10:00:05"),
        ("23:59:59 - 45/13/2024", "2024-13-45 23:59:59"),
        (None, None),
        (None, None),
        ("1:2:3 - /01/2024", "2024-01- 1:2:3"),
    ]


def test_capture_stamp_truncates(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-01 23:59:59.999999' AS ts")
    d, h = capture_stamp("ts")
    assert tuple(df.select(d, h).first()) == ("2024-03-01", "23:59:59")


def test_round_money_matches_python_round(spark):
    rnd = random.Random(7)
    vals = [rnd.randint(0, 10**7) / rnd.choice([3, 7, 8, 16, 100, 1000]) for _ in range(5000)]
    vals += [0.125, 0.375, 2.675, 1.005, 1849.925, 0.0]
    got = _one(spark, round_money("v"), vals, "v double")
    assert got == [round(v, 2) for v in vals]


def test_avg_half_up(spark):
    df = spark.createDataFrame([(535, 2), (1, 2), (3, 3), (0, 0), (10**16 + 1, 2)], "s long, n long")
    got = [r[0] for r in df.select(avg_half_up("s", "n")).collect()]
    assert got == [2.68, 0.01, 0.01, None, (10**16 + 2) // 2 / 100]


def test_average_is_the_same_on_both_sides_of_its_fast_range(spark):
    rnd = random.Random(5)
    rows = [(10**15 + rnd.randint(-10**6, 10**6), rnd.randint(1, 10**6)) for _ in range(500)] + [(rnd.randint(0, 10**9), rnd.randint(1, 99)) for _ in range(500)]
    got = [r[0] for r in spark.createDataFrame(rows, "s long, n long").select(avg_half_up("s", "n")).collect()]
    assert got == [(2 * s + n) // (2 * n) / 100 for s, n in rows]


def test_text_ends_and_time_zones(spark):
    row = spark.createDataFrame([("1899,90\n", "12.5\n", "9" * 25)], "a string, b string, c string")
    got = row.select(normalize_price("a"), parse_price("b"), parse_price("c")).first()
    assert tuple(got) == (None, None, 1e25)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stamp = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.5' AS t").select(*capture_stamp("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(stamp) == ("2024-03-10", "02:30:00")


def test_class_text_in_unusual_start_tags(spark):
    tags = ["<my-price class='x y'>5</my-price>", '<b CLASS="x">5</b>', "<b title='a > b' class=x></b><b title='a > b' class='x'>5</b>"]
    rows = spark.createDataFrame([(t,) for t in tags], "h string")
    assert [r[0] for r in rows.select(class_text("h", "x")).collect()] == ["5"] * 3


def test_very_long_start_tags(spark):
    long = ["x" * 100_000, 'a="1" ' * 20_000, "data-class='p' title=\"class='p'\" " * 3_000, " " * 50_000]
    rows = [(f'<b {t} class="p">one</b>', "one") for t in long] + [(f"<b {t}>no</b><i class=p2 {t}>", None) for t in long]
    df = spark.createDataFrame(rows, "html string, text string")
    assert df.select(class_text("html", "p").alias("got"), "text").where("not got <=> text").count() == 0


def test_prices_beyond_exact_sums_are_set_aside(spark):
    values = ["10.00", "9" * 40, "0" * 40 + "12.5", "9" * 28 + ".99", "8" * 29]
    store = spark.createDataFrame([(k, "l", "2024-01-01", "10:00:00", v) for k, v in enumerate(values)], "id long, link string, data string, hora string, valor string")
    assert [r.id for r in mart_rejects(store).collect()] == [1, 4]
    row = link_stats(valid_observations(store)).first()
    assert (row.n, row.min_valor, row.max_valor) == (3, 10.0, 1e28)
    assert running_stats(valid_observations(store)).where("id = 2").first().avg_valor == 11.25

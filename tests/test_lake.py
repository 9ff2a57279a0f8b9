"""Lake files: reading with exact line numbers, odd lines, appends, headers."""

import csv
import io

from pyspark.sql import functions as F

from pricelake.plans import load as load_plan
from pricelake.schemas import OBSERVATION_FIELDS
from pricelake.sources.lake import append_lake, drop_first, drop_header, next_batch_name, read_lake, read_lines

# Made-up lake lines, including odd ones: quotes, short and long rows, blanks.
ODD = [
    "site,link,data,hora,valor",
    'Mercado Livre,https://m.example/a,2024-01-01,10:00:00,"1899,90"',
    "",
    ",https://m.example/b,2024-01-01,10:00:01,12.00",
    "Amazon,https://a.example/x?q=1,2024-01-01,10:00:02",
    "Amazon,https://a.example/y,z,2024-01-01,10:00:03,1.899.90",
    'X,"say ""hi""",2024-01-01,10:00:04,1.00',
    " , ,2024-01-01,10:00:05, 3.00 ",
    "Loja,https://l.example/ção,2024-01-01,10:00:06,",
    "Amazon,https://a.example/z,2024-01-01,,2.00",
]


def _write(tmp_path, name, lines):
    p = tmp_path / "lake" / name
    p.parent.mkdir(parents=True, exist_ok=True)
    p.write_text("\n".join(lines) + "\n", encoding="utf-8")


def _expected(obj, lines):
    out = []
    for i, t in enumerate(lines, 1):
        if t == "":
            continue
        f = next(csv.reader(io.StringIO(t)))
        out.append((obj, i, *f, False) if len(f) == 5 else (obj, i, None, None, None, None, None, True))
    return out


def test_read_lake_matches_csv_module(spark, tmp_path):
    _write(tmp_path, "batch-1/browser.csv", ODD)
    _write(tmp_path, "batch-2/spider.csv", ODD[1:])
    got = sorted(tuple(r) for r in read_lake(spark, str(tmp_path / "lake")).collect())
    exp = sorted(_expected("lake/batch-1/browser.csv", ODD) + _expected("lake/batch-2/spider.csv", ODD[1:]))
    assert got == exp


def test_line_numbers_count_blank_lines(spark, tmp_path):
    _write(tmp_path, "b/x.csv", ["", "a,b,c,d,e", "", "", "f,g,h,i,j"])
    got = sorted((r["line_no"], r["text"]) for r in read_lines(spark, str(tmp_path / "lake")).collect())
    assert got == [(1, ""), (2, "a,b,c,d,e"), (3, ""), (4, ""), (5, "f,g,h,i,j")]


def test_line_numbers_across_file_splits(spark, tmp_path):
    lines = [f"s,https://x.example/{i},2024-01-01,10:00:{i % 60:02d},{i}.00" for i in range(20000)]
    _write(tmp_path, "b/big.csv", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_lake(spark, str(tmp_path / "lake")).select("line_no", "valor").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], r["valor"]) for r in got) == [(i + 1, f"{i}.00") for i in range(20000)]


def test_missing_or_empty_lake_gives_no_rows(spark, tmp_path):
    assert read_lake(spark, str(tmp_path / "nothing")).count() == 0
    (tmp_path / "empty").mkdir()
    df = read_lake(spark, str(tmp_path / "empty"))
    assert df.count() == 0 and df.columns == ["object", "line_no", *OBSERVATION_FIELDS, "malformed"]


def test_headers(spark, tmp_path):
    _write(tmp_path, "b1/browser.csv", ODD)
    _write(tmp_path, "b2/spider.csv", ["a,b,c,d,e"])
    rows = read_lake(spark, str(tmp_path / "lake")).where(~F.col("malformed"))
    assert rows.count() - drop_header(rows).count() == 1
    first = drop_first(rows)
    assert first.where((F.col("object") == "lake/b1/browser.csv") & (F.col("line_no") == 1)).count() == 0
    assert first.count() == rows.count() - 1


def test_append_round_trip_and_existing_objects_untouched(spark, tmp_path):
    _write(tmp_path, "batch-p000-00007/spider.csv", ODD[1:3])
    before = (tmp_path / "lake" / "batch-p000-00007" / "spider.csv").read_bytes()
    rows = [("Mercado Livre", 'https://m.example/a,b"c', "2024-01-01", "10:00:00", "1899.90"),
            ("Amazon", " padded ", "2024-01-02", "11:00:00", ""),
            ("Amazon", "multi\nline", "2024-01-02", "11:00:01", "1.00")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in OBSERVATION_FIELDS))
    for header in (False, True):
        folder = append_lake(df, str(tmp_path / "lake"), header=header)
        assert folder.rsplit("/", 1)[1] > "batch-p000-00007"
        back = spark.read.option("header", str(header).lower()).option("escape", '"').option("multiLine", "true") \
            .schema(df.schema).csv(folder)
        assert sorted(tuple(r) for r in back.na.fill("").collect()) == sorted(rows)
    assert (tmp_path / "lake" / "batch-p000-00007" / "spider.csv").read_bytes() == before


def test_next_batch_name_sorts_after():
    assert next_batch_name(["batch-p000-00028", "batch-p000-00003"]) == "batch-p000-00029"
    assert next_batch_name([]) == "batch-00000001"
    assert next_batch_name(["zeta"]) > "zeta"
    assert next_batch_name(["b-99"]) > "b-99"


def test_rejects_and_summary(spark, tmp_path):
    _write(tmp_path, "b1/browser.csv", ODD)
    lake = str(tmp_path / "lake")
    lines = read_lines(spark, lake)
    rej = {(r["line_no"], r["reason"]) for r in load_plan.lake_rejects(read_lake(spark, lake), lines).collect()}
    assert rej == {(10, "incomplete_key"), (5, "malformed"), (6, "malformed")}
    empty = spark.createDataFrame([], "id long, site string, link string, data string, hora string, valor string")
    s = load_plan.load_batch_summary(lines, empty).first().asDict()
    assert s["lines"] == 10 and s["empty"] == 1 and s["header"] == 1 and s["malformed"] == 2
    assert s["incomplete"] == 1 and s["loaded"] == 5 and s["stored"] == 0 and s["repeated"] == 0

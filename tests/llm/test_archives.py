"""WARC files: exact round trips, also of payloads that hold whole records, and files cut into many parts."""

import base64
import hashlib

from pricelake.llm.archives import archived_pages, read_archives, write_archives


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected(rows, least=0):
    """The result for (page_id, url, html) rows, worked out row by row."""
    top = {}
    for own, _, html in rows:
        payload = (html or "").encode()
        if len(payload) >= least and own is not None:
            top[payload] = max(own, top.get(payload, own))
    out = []
    for own, _, html in rows:
        payload = (html or "").encode()
        first = top.get(payload)
        again = len(payload) >= least and first is not None and own != first
        out.append((own, len(payload), digest(payload), "revisit" if again else "response", first if again else None))
    return sorted(out, key=str)


# Made-up pages. Some hold records of their own, which a reader must not take for real ones.
INNER = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
PAGES = [
    (1, "http://a.example/1", "<p>one</p>"),
    (2, "http://a.example/2", INNER * 3),
    (3, None, "x" + INNER + "WARC/1.1\r\n"),
    (4, "http://a.example/é\r\nX: y", "çedilla 日本 \r\n\r\n" * 50),
    (5, "", None),
    (6, "u", ""),
    (7, "u", "<p>one</p>"),
    (7, "u", "<p>one</p>"),
    (None, "u", "<p>one</p>"),
    (None, "u", "only here"),
    (8, "u", "WARC/1.1\r\n"),
    (9, "u", "WARC/1.1"),
    *[(k, "u", f"page {k} " * (k % 50) + (INNER if k % 7 == 0 else "")) for k in range(10, 120)],
]


def test_round_trip_of_pages_that_hold_records(spark, tmp_path):
    rows = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    for least in (0, 20):
        path = str(tmp_path / f"archives{least}")
        write_archives(rows, path, least_bytes=least)
        assert sorted(map(tuple, archived_pages(spark, path).collect()), key=str) == expected(PAGES, least)
    payloads = {r.record_id: bytes(r.payload) for r in read_archives(spark, path).filter("record_type = 'response'").collect()}
    assert payloads["<urn:page:2>"] == (INNER * 3).encode() and payloads["<urn:page:4>"].decode() == PAGES[3][2]


def test_a_file_read_in_many_parts(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), path)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, "2999")
        assert sorted(map(tuple, archived_pages(spark, path).collect()), key=str) == expected(PAGES)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_broken_and_empty_files(spark, tmp_path):
    folder = tmp_path / "archives"
    folder.mkdir()
    (folder / "broken").write_bytes((INNER + "garbage" + INNER).encode())
    (folder / "other").write_bytes(b"no archive\r\n" + INNER.encode())
    (folder / "cut").write_bytes(INNER.encode() + b"WARC/1.1\r\nWARC-Type: resp")
    (folder / "empty").write_bytes(b"")
    found = read_archives(spark, str(folder)).collect()
    assert sorted((r.file.rsplit("/", 1)[1], r.record_id) for r in found if r.record_id) == [("broken", "<urn:page:999>"), ("cut", "<urn:page:999>")]
    none = str(tmp_path / "none")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), none)
    assert archived_pages(spark, none).count() == 0

"""Snapshot merges with odd prior rows: repeated and missing product names."""

from pricelake.operators.merge import update_matched, upsert_snapshot
from pricelake.schemas import SNAPSHOT

# Made-up prior snapshot rows.
PRIOR = [
    (3, "Fonte", 1.0, "a", 1.0, 1.0, 1.0),
    (7, "Fonte", 2.0, "b", 2.0, 2.0, 2.0),
    (9, None, 3.0, "c", None, None, None),
    (4, "Gabinete", 4.0, "d", 4.0, 4.0, 4.0),
]


def test_upsert_keeps_lowest_id_and_unmatched_rows(spark):
    target = spark.createDataFrame(PRIOR, SNAPSHOT)
    source = spark.createDataFrame(
        [("Fonte", 10.0, "x", 9.0, None, 11.0, 50), ("Novo", 5.0, "y", 5.0, 5.0, 5.0, 20),
         ("Outro", 6.0, "z", 6.0, 6.0, 6.0, 10)],
        "produto string, ultimo_valor double, data_hora string, min_valor double, avg_valor double, "
        "max_valor double, first_id long",
    )
    got = sorted(tuple(r) for r in upsert_snapshot(target, source).collect())
    assert got == sorted([
        (3, "Fonte", 10.0, "x", 9.0, None, 11.0),
        (9, None, 3.0, "c", None, None, None),
        (4, "Gabinete", 4.0, "d", 4.0, 4.0, 4.0),
        (10, "Outro", 6.0, "z", 6.0, 6.0, 6.0),
        (11, "Novo", 5.0, "y", 5.0, 5.0, 5.0),
    ], key=lambda t: t[0])


def test_update_matched_touches_only_price_and_time(spark):
    target = spark.createDataFrame(PRIOR, SNAPSHOT)
    latest = spark.createDataFrame([("Fonte", 99.0, "t"), ("Novo", 1.0, "u")],
                                   "produto string, ultimo_valor double, data_hora string")
    got = sorted(tuple(r) for r in update_matched(target, latest).collect())
    assert got == sorted([
        (3, "Fonte", 99.0, "t", 1.0, 1.0, 1.0),
        (7, "Fonte", 99.0, "t", 2.0, 2.0, 2.0),
        (9, None, 3.0, "c", None, None, None),
        (4, "Gabinete", 4.0, "d", 4.0, 4.0, 4.0),
    ], key=lambda t: t[0])

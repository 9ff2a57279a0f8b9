"""Key handling of incoming observations: completeness, duplicates, novelty.

The observation key is (link, data, hora). Incoming rows carry their
arrival position (object path, line number in the object).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.schemas import KEY, OBSERVATION_FIELDS

ARRIVAL = ["object", "line_no"]
HEADER = dict(zip(OBSERVATION_FIELDS, OBSERVATION_FIELDS))


def is_header(df_cols=OBSERVATION_FIELDS):
    """Column: the five fields are exactly the header names (case-sensitive, untrimmed)."""
    cond = F.lit(True)
    for c in df_cols:
        cond = cond & F.coalesce(F.col(c) == F.lit(c), F.lit(False))
    return cond


def complete_key():
    """Column: link, data and hora are all non-null and non-empty (a space counts)."""
    cond = F.lit(True)
    for c in KEY:
        cond = cond & F.coalesce(F.col(c) != F.lit(""), F.lit(False))
    return cond


def filter_complete_keys(rows: DataFrame) -> DataFrame:
    """Rows whose link, data and hora are all present; site and valor are not checked."""
    return rows.where(complete_key())


def new_rows(incoming: DataFrame, stored: DataFrame, key=KEY) -> DataFrame:
    """Anti join: incoming rows whose key is not stored, price ignored.

    The stored side is reduced to distinct keys first (partial aggregation
    collapses a hot key before the shuffle).
    """
    return incoming.join(stored.select(*key).distinct(), list(key), "left_anti").select(*incoming.columns)


def dedup_first(rows: DataFrame, key=KEY, order=ARRIVAL) -> DataFrame:
    """Keep the first row to arrive for each key, later rows dropped whatever their price.

    A group-by with min over (arrival position, row) keeps one candidate per
    key per task before the shuffle, so a key repeated millions of times
    costs no more than one that appears once.
    """
    others = [c for c in rows.columns if c not in key]
    first = rows.groupBy(*key).agg(F.min(F.struct(*order, *[c for c in others if c not in order])).alias("_f"))
    return first.select(*key, *[F.col(f"_f.{c}").alias(c) for c in others]).select(*rows.columns)


def key_counts(store: DataFrame, key=KEY) -> DataFrame:
    """Rows and distinct non-null prices per key; n above 1 marks a duplicate key."""
    return store.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("valor").alias("prices")
    )


def repeated_keys(rows: DataFrame, key=KEY, order=ARRIVAL) -> DataFrame:
    """Keys delivered more than once: copies, distinct prices and the first location."""
    agg = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("valor").alias("prices"),
        F.min(F.struct(*order)).alias("_first"),
    )
    return agg.where(F.col("n") > 1).select(
        *key, "n", "prices", F.col("_first.object").alias("first_object"), F.col("_first.line_no").alias("first_line")
    )


def union_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL of observation frames by column name; duplicates stay."""
    out = None
    for f in frames:
        f = f.select(*OBSERVATION_FIELDS)
        out = f if out is None else out.unionByName(f)
    return out

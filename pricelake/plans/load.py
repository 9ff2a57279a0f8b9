"""Incremental load of the CSV lake into the observation store.

Per lake line, in arrival order (object path, then line number):

1. empty lines are skipped; lines of other than five CSV fields are
   rejected as 'malformed'; header lines are dropped (``header='auto'``
   drops real headers anywhere, ``'skip_first'`` drops the lake's first
   line unseen, as the original job did, ``'none'`` drops no line);
2. rows with an empty link, data or hora are rejected as
   'incomplete_key' (a space is not empty);
3. among rows sharing (link, data, hora) only the first to arrive
   counts, and keys already stored are skipped whatever their price;
4. the remaining rows get ids after the store's largest, in arrival order.

A rerun over the same lake therefore adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.ids import assign_ids
from pricelake.operators.ingest import ARRIVAL, complete_key, dedup_first, is_header, new_rows
from pricelake.operators.merge import max_id
from pricelake.schemas import KEY, OBSERVATION_FIELDS
from pricelake.sources import store as tables
from pricelake.sources.lake import parse_lines

AUTO, SKIP_FIRST, NO_HEADER = "auto", "skip_first", "none"


def _first_line(lines: DataFrame):
    first = lines.agg(F.min("object").alias("o")).first()["o"]
    return (F.col("object") == F.lit(first)) & (F.col("line_no") == 1) if first is not None else F.lit(False)


def line_outcomes(lines: DataFrame, header: str = AUTO) -> DataFrame:
    """Every lake line (object, line_no, text) with its parsed fields and first-stage outcome.

    ``outcome`` is 'empty', 'header', 'malformed', 'incomplete_key' or
    'candidate'. Columns: object, line_no, text, the five fields, outcome.
    """
    rows = parse_lines(lines, keep_text=True, keep_empty=True)
    heads = {AUTO: lambda: ~F.col("malformed") & is_header(), SKIP_FIRST: lambda: _first_line(lines), NO_HEADER: lambda: F.lit(False)}
    head = heads[header]()
    outcome = (
        F.when(F.col("text") == "", F.lit("empty"))
        .when(head, F.lit("header"))
        .when(F.col("malformed"), F.lit("malformed"))
        .when(~complete_key(), F.lit("incomplete_key"))
        .otherwise(F.lit("candidate"))
    )
    return rows.withColumn("outcome", outcome).drop("malformed")


def lake_candidates(lake: DataFrame, header: str = AUTO) -> DataFrame:
    """Parsed lake rows (from ``read_lake``) that may load: not header, not malformed, complete key."""
    rows = lake.where(~F.col("malformed"))
    if header == SKIP_FIRST:
        first = lake.agg(F.min("object").alias("o")).first()["o"]
        rows = rows.where(~((F.col("object") == F.lit(first)) & (F.col("line_no") == 1)))
    elif header == AUTO:
        rows = rows.where(~is_header())
    return rows.where(complete_key()).drop("malformed")


def lake_rejects(lake: DataFrame, lines: DataFrame | None = None, header: str = AUTO) -> DataFrame:
    """Lake lines the load refuses: (object, line_no, reason, raw).

    'malformed' for a field count other than five, else 'incomplete_key'.
    ``lines`` (object, line_no, text) supplies the raw text when given.
    """
    if lines is None:
        raise ValueError("lines are needed to report the raw text")
    o = line_outcomes(lines, header)
    return o.where(F.col("outcome").isin("malformed", "incomplete_key")).select(
        "object", "line_no", F.col("outcome").alias("reason"), F.col("text").alias("raw")
    )


def quarantine(rejects: DataFrame, root: str) -> str | None:
    """Add refused lines to a quarantine table, but for those that it holds already."""
    held = tables.read_table_version(rejects.sparkSession, root, rejects.schema).select("object", "line_no")
    return tables.append_any(rejects.join(held, ["object", "line_no"], "left_anti").select(rejects.columns), root)


def _stored_keys_for(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Store keys that can collide with the batch: those from its first to its last date.

    The store is appended roughly in time order, so a pushed-down date
    range lets the scan skip row groups by their statistics.
    """
    first, last = candidates.agg(F.min("data"), F.max("data")).first()
    return stored.select(*KEY).where(F.col("data").between(F.lit(first), F.lit(last)))


def load_observations(lake: DataFrame, stored: DataFrame, header: str = AUTO,
                      start_id: int | None = None) -> DataFrame:
    """New store rows from a lake: (id, site, link, data, hora, valor), ids in arrival order."""
    cand = lake_candidates(lake, header)
    first = dedup_first(cand.select(*ARRIVAL, *OBSERVATION_FIELDS))
    fresh = new_rows(first, _stored_keys_for(first, stored))
    start = max_id(stored) if start_id is None else start_id
    return assign_ids(fresh, ARRIVAL, start=start).select("id", *OBSERVATION_FIELDS)


def load_batch_summary(lines: DataFrame, stored: DataFrame, header: str = AUTO) -> DataFrame:
    """Per object: lines, empty, header, malformed, incomplete, stored, repeated, loaded."""
    o = line_outcomes(lines, header)
    cand = o.where(F.col("outcome") == "candidate")
    first = cand.groupBy(*KEY).agg(F.min(F.struct(*ARRIVAL)).alias("_first"))
    known = _stored_keys_for(cand, stored).distinct().withColumn("_stored", F.lit(True))
    per_key = first.join(known, KEY, "left")
    c = cand.join(per_key, KEY, "left")
    is_first = (F.col("object") == F.col("_first.object")) & (F.col("line_no") == F.col("_first.line_no"))
    second = (
        F.when(F.col("_stored").isNotNull(), F.lit("stored"))
        .when(is_first, F.lit("loaded"))
        .otherwise(F.lit("repeated"))
    )
    decided = c.select("object", second.alias("outcome")).unionByName(
        o.where(F.col("outcome") != "candidate").select("object", "outcome")
    )
    classes = ["empty", "header", "malformed", "incomplete_key", "stored", "repeated", "loaded"]
    agg = decided.groupBy("object").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col("outcome") == k, 1)).alias(k) for k in classes],
    )
    return agg.select(
        "object", "lines", "empty", "header", "malformed",
        F.col("incomplete_key").alias("incomplete"), "stored", "repeated", "loaded",
    )

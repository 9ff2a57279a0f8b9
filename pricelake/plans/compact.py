"""Rewrites a lake of many small objects as one laid out by observation date."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.operators.ingest import ARRIVAL, dedup_first, filter_complete_keys
from pricelake.plans.load import lake_rejects, quarantine
from pricelake.schemas import OBSERVATION_FIELDS
from pricelake.session import scratch_path
from pricelake.sources import fs
from pricelake.sources.lake import CSV_WRITE, drop_header, parse_lines, read_lake, read_lines

#: A date text that can name a folder as it is; others are named by their hash.
PLAIN_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def compact_lake(spark: SparkSession, lake: str, target: str, rejects_root: str) -> DataFrame:
    """Write all rows that a load would take to a new lake at ``target``; return them with their position.

    Rows without a link, date or time and lines without five fields go to
    ``rejects_root`` with their reason. Of rows equal in all fields the first
    stays. Each object holds one date, and in path order a date's rows keep
    their order of arrival. A date with very many rows takes several objects.
    The new lake appears at once when it is complete, and the old one is left
    alone.
    """
    lines = read_lines(spark, lake)
    lake_rows = parse_lines(lines)
    quarantine(lake_rejects(lake_rows, lines), rejects_root)
    rows = lake_rows.where(~F.col("malformed")).select(*ARRIVAL, *OBSERVATION_FIELDS)
    rows = dedup_first(filter_complete_keys(drop_header(rows)), key=OBSERVATION_FIELDS)
    path = scratch_path(spark, "compacted-rows")
    folder = F.when(F.col("data").rlike(PLAIN_DATE), F.col("data")).otherwise(F.concat(F.lit("other-"), F.sha2("data", 256)))
    rows.withColumn("day", folder).write.parquet(path)
    order = ["day", *ARRIVAL]
    rows = spark.read.parquet(path).repartitionByRange(*order).sortWithinPartitions(*order)
    parent = target.rstrip("/").rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs.mkdirs(spark, parent)
    rows.select(*OBSERVATION_FIELDS, "day").write.partitionBy("day").options(**CSV_WRITE).csv(staging)
    fs.rename(spark, staging, target)
    return dated_positions(read_lake(spark, target))


def dated_positions(rows: DataFrame) -> DataFrame:
    """Rows of a lake laid out by date with their ``position`` within it.

    Objects hold rows of one date only, so a row's position is its line plus
    the lines of the date's earlier objects; rows are not ordered again.
    """
    objects = rows.groupBy("data", "object").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("data").orderBy("object").rowsBetween(Window.unboundedPreceding, -1)
    objects = objects.select("object", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(objects, "object").select("data", (F.col("before") + F.col("line_no")).cast("long").alias("position"), "site", "link", "hora", "valor")

"""The CSV lake: append-only objects of observations, read line by line.

An object is a CSV file under the lake folder; objects sort by path in
arrival order, and each line is one observation ``site,link,data,hora,
valor`` (double-quote quoting, doubled quotes inside quotes). Reading
keeps every line's object path and 1-based line number, so arrival order
is exact, and never infers a schema. Writing adds new objects in a new
batch folder that sorts after all existing ones; existing objects are
never touched.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.operators.ingest import is_header
from pricelake.schemas import LAKE_ROW, OBSERVATION_FIELDS
from pricelake.sources import fs

_CSV_SCHEMA = ", ".join(f"{c} STRING" for c in OBSERVATION_FIELDS) + ", _corrupt STRING"
_CSV_READ = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Fields are written untrimmed and quoted when they hold a comma or a quote (doubled inside).
CSV_WRITE = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}


def empty_lake(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LAKE_ROW)


def parse_lines(lines: DataFrame, keep_text: bool = False, keep_empty: bool = False) -> DataFrame:
    """CSV lines (object, line_no, text) to lake rows.

    A line of exactly five fields gives them by position with malformed
    false (an empty field reads as ''); any other field count gives null
    fields and malformed true. Empty lines are skipped unless
    ``keep_empty`` (they then have null fields, malformed false).
    """
    src = lines if keep_empty else lines.where(F.col("text") != "")
    # Parsed through a one-element generator: later filters on the fields
    # are then not pushed into (and repeated inside) the parser call.
    parsed = src.select(
        "object", "line_no", "text", F.explode(F.array(F.from_csv(F.col("text"), _CSV_SCHEMA, _CSV_READ))).alias("_r")
    )
    bad = F.col("_r._corrupt").isNotNull() & (F.col("text") != "")
    ok = ~bad & (F.col("text") != "")
    cols = [
        "object",
        F.col("line_no").cast("int").alias("line_no"),
        *[F.when(ok, F.coalesce(F.col(f"_r.{c}"), F.lit(""))).alias(c) for c in OBSERVATION_FIELDS],
        bad.alias("malformed"),
    ]
    if keep_text:
        cols.append("text")
    return parsed.select(*cols)


def _parent(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def _object_name(spark: SparkSession, file: str, base: str):
    """Column: a file's path relative to ``base``, which names its object."""
    prefix = fs.qualify(spark, base).rstrip("/") + "/"
    own = F.col(file)
    return F.when(own.startswith(prefix), F.substring(own, len(prefix) + 1, 1 << 30)).otherwise(own)


def list_objects(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """(object, file) of every object under ``path``, without reading any."""
    if not fs.exists(spark, path) or not _has_files(spark, path):
        return spark.createDataFrame([], "object string, file string")
    with fs.few_listing_tasks(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(F.col("path").alias("file"))
    return files.select(_object_name(spark, "file", relative_to or _parent(path)).alias("object"), "file")


def read_lines(spark: SparkSession, path: str, relative_to: str | None = None, files: list[str] | None = None) -> DataFrame:
    """Every line of every object under ``path``, or of those in ``files``, as (object, line_no, text).

    ``object`` is the file path relative to ``relative_to`` (default: the
    parent of ``path``, so objects read 'lake/batch-…/x.csv'). Line numbers
    come from each task's position in its file split plus the line counts
    of the file's earlier splits, which a small per-split aggregate
    provides; the lines themselves are never shuffled.
    """
    if files == [] or not fs.exists(spark, path) or not _has_files(spark, path):
        return spark.createDataFrame([], "object string, line_no int, text string")
    base = relative_to if relative_to is not None else _parent(path)
    with fs.few_listing_tasks(spark):
        raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path if files is None else files)
    return number_lines(
        spark,
        raw.select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.col("value").alias("text"),
        ),
        base,
    )


def number_lines(spark: SparkSession, raw: DataFrame, base: str) -> DataFrame:
    """Number the lines of a text scan (_file, _start, text) within each file.

    Within one file split, rows keep their order and their ids from
    ``monotonically_increasing_id`` are consecutive, so a line's number is
    its id minus the split's first id, plus the lines of the file's
    earlier splits (from a per-split aggregate, one row per split).
    """
    lines = raw.select("_file", "_start", F.monotonically_increasing_id().alias("_mid"), "text")
    splits = lines.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    numbered = lines.join(splits, ["_file", "_start"])
    return numbered.select(
        _object_name(spark, "_file", base).alias("object"),
        (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "text",
    )


def read_lake(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """Read the lake as five positional text fields per non-empty line.

    Columns: object, line_no, site, link, data, hora, valor, malformed.
    A missing or empty lake gives no rows with this schema.
    """
    if not fs.exists(spark, path) or not _has_files(spark, path):
        return empty_lake(spark)
    return parse_lines(read_lines(spark, path, relative_to))


def _has_files(spark: SparkSession, path: str) -> bool:
    return any(not n.startswith(("_", ".")) for n in fs.list_names(spark, path))


def drop_header(rows: DataFrame) -> DataFrame:
    """Remove rows whose five fields are exactly the header names, in any object."""
    return rows.where(~is_header())


def drop_first(rows: DataFrame) -> DataFrame:
    """Remove the single row first in arrival order (lowest object, then line)."""
    first = rows.agg(F.min(F.struct("object", "line_no")).alias("f")).first()["f"]
    if first is None:
        return rows
    return rows.where(~((F.col("object") == first["object"]) & (F.col("line_no") == first["line_no"])))


_TAIL_NUMBER = re.compile(r"^(.*?)(\d+)$")


def next_batch_name(existing: list[str]) -> str:
    """A batch folder name that sorts after every existing one.

    The numeric tail of the greatest name is incremented with the same
    width ('batch-p000-00028' -> 'batch-p000-00029'); otherwise a counter
    is appended.
    """
    names = [n for n in existing if not n.startswith(("_", "."))]
    if not names:
        return "batch-00000001"
    top = max(names)
    m = _TAIL_NUMBER.match(top)
    if m:
        candidate = m.group(1) + str(int(m.group(2)) + 1).zfill(len(m.group(2)))
        if candidate > top:
            return candidate
    return top + "-00000001"


def append_lake(df: DataFrame, path: str, header: bool = False, batch: str | None = None) -> str:
    """Append observations as new CSV objects in a new batch folder; return its path.

    Fields are written untrimmed and quoted when they hold a comma, quote
    or newline (doubled quotes inside). With ``header`` every new object
    starts with the header line. The folder is written under a hidden
    staging name and renamed into place once complete, so readers never
    see half a batch. An absent lake is created.
    """
    spark = df.sparkSession
    fs.mkdirs(spark, path)
    name = batch or next_batch_name(fs.list_names(spark, path))
    staging = f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    out = df.select(*[F.col(c).cast("string") for c in OBSERVATION_FIELDS])
    out.write.mode("errorifexists").options(**CSV_WRITE, header="true" if header else "false").csv(staging)
    final = f"{path.rstrip('/')}/{name}"
    fs.rename(spark, staging, final)
    return final

"""Mixes sources to target weights: whole epochs, then a weighted sample up to each source's budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.quality_rules import words
from pricelake.llm.stage import staged

WEIGHTS = (3, 1, 2)
#: Rows of one source that are put in order together.
BUCKET_ROWS = 10_000


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add `target` to one row per source (source, source_size).

    Sources in code point order, null last, take the weights in turn and
    divide share * all sizes by them. No target exceeds most * the source's
    size; what is cut off goes to the others by weight. In order of
    most * size / weight the sources reach their limit one after another, so
    the first that does not gives the amount per weight.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    rows = sizes.withColumn("_w", F.get(F.array(*map(F.lit, weights)), (turn % len(weights)).cast("int")).cast("double"))
    rows = rows.withColumn("_cap", F.col("source_size") * most).withColumn("_full", F.col("_cap") / F.col("_w"))
    order = Window.orderBy("_full", F.col("source").isNull(), "source")
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rows = rows.withColumn("_level", left / F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing)))
    level = F.first(F.when(F.col("_full") > F.col("_level"), F.col("_level")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.withColumn("target", F.coalesce(F.least("_cap", F.col("_w") * level), "_cap")).drop("_w", "_cap", "_full", "_level")


def sampling_key(id_col: str, text_col: str, seed: int) -> Column:
    """u ** (1 / w) for a uniform u fixed by the row and a quality weight w; larger keys are taken first.

    The weight falls from 1 to 0.1 as symbols take up to a tenth of the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]")) / F.greatest(F.length(text), F.lit(1))
    u = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), text, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return F.pow(u, 1 / (1 - F.least(F.lit(0.9), symbols * 9)))


def _taken(rows: DataFrame, share: float, most: float) -> DataFrame:
    """Add source_size, target, epochs and part (its size if a document is taken once more beside whole epochs, else 0) to rows of source, size and key."""
    rows = rows.withColumn("_group", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    sizes = rows.groupBy("_group", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    targets = source_targets(sizes, share, most).drop("source")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = staged(targets.withColumn("epochs", whole.cast("int")), "mix-targets")
    # A source is put in order in buckets of its keys, so that none is handled by one task.
    bucket = F.floor((1 - F.col("key")) * F.ceil(F.col("_rows") / BUCKET_ROWS))
    keyed = lambda df: df.join(targets, "_group").withColumn("_bucket", bucket)
    sums = keyed(rows.select("_group", "size", "key")).groupBy("_group", "_bucket").agg(F.sum("size").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select("_group", "_bucket", F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.sum("size").over(Window.partitionBy("_group", "_bucket").orderBy(F.desc("key"), "id", "size").rowsBetween(Window.unboundedPreceding, -1))
    rows = keyed(rows).join(sums, ["_group", "_bucket"]).withColumn("_earlier", F.col("_before") + F.coalesce(inside, F.lit(0)))
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long") - F.col("_earlier")
    # The document that crosses the target is taken if that ends nearer to it.
    return rows.withColumn("part", F.when(rest * 2 >= F.col("size"), F.col("size")).otherwise(0).cast("long")).drop("_group", "_bucket", "_rows", "_before", "_earlier")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> list[Column]:
    return [F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.size(words(F.col(text_col))).cast("long").alias("size"), sampling_key(id_col, text_col, seed).alias("key")]


def mixture(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of every document the mix takes; one row per input row.

    The mix holds share * all words, divided among the sources by
    `source_targets`. A source first gives whole epochs; for what is left of
    its target, whole documents follow in order of their sampling key. The last
    one is taken or left out, whichever ends nearer to the target, so a source
    misses it by half a document at most.
    Returns the id, size, source_size, target and taken. A null text has size
    0 and is never taken; a null source is a source; equal rows each count.
    """
    rows = _taken(staged(docs.select(*_sized(docs, id_col, text_col, source_col, seed)), "mix-rows"), share, most)
    taken = F.col("size") * F.col("epochs") + F.col("part")
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed documents themselves, with all columns of `docs`; see `mixture`.

    A document appears, whole, once for each epoch, and once more if the
    fractional part takes it.
    """
    rows = docs.select(F.struct("*").alias("row"), *_sized(docs, id_col, text_col, source_col, seed))
    times = F.when(F.col("size") > 0, F.col("epochs") + (F.col("part") > 0).cast("int")).otherwise(0)
    return _taken(rows, share, most).select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")

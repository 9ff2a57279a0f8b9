"""Gap-free, increasing ids in a global order without a single-task window.

The input is checkpointed first, so the range sort samples and shuffles
stored rows instead of computing its input twice. The rows are then
range-partitioned, sorted by the order columns and checkpointed, which
fixes every row's partition and position; each partition's row count
gives its offset (a table with one row per partition), and a row's id is
start + offset + its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import checkpoint_root


def assign_ids(df: DataFrame, order, start: int = 0, out: str = "id") -> DataFrame:
    """Add ``out`` = start + 1-based rank of each row in ``order`` (ties broken by the sort)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = [order] if isinstance(order, str) else list(order)
    fixed = df.checkpoint(eager=True)
    # Checkpointed again after the sort: partition ids and positions must be
    # the same for the row scan and the per-partition counts, and adaptive
    # execution may coalesce the two readers of one shuffle differently.
    ranged = fixed.repartitionByRange(*cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    pos = ranged.select("*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    counts = pos.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: a proven size bound.
    j = pos.join(F.broadcast(offsets), "_p")
    rank = F.col("_off") + F.col("_m") - F.col("_m0") + 1
    return j.select(*df.columns, (F.lit(start) + rank).cast("long").alias(out))

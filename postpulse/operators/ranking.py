"""Global ordinal numbers (row number, dense rank) without a single-task window.

A window with no partition moves every row into one task.  Instead, rows are
range-partitioned on the ordering keys (sampled bounds spread the keys evenly),
sorted inside each partition and numbered locally; a table with one row per
partition - bounded by the partition count, so safe to broadcast - turns the
local numbers into global ones.  The numbered rows are checkpointed to the
reliable checkpoint folder, so a lost executor can never renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def row_number_by(df: DataFrame, keys: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add `name` = 1-based position of each row in ascending `keys` order.

    The keys must be unique; ties would be numbered in an arbitrary order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Without a number, Spark joins neighbouring ranges of few rows into one task.
    ranges = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ordered = ranges.sortWithinPartitions(*keys)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)).alias(name),
    )

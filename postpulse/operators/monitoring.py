"""Run monitoring: host load per micro-batch, run metrics, approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("batchId", T.LongType()),
        T.StructField("numInputRows", T.LongType()),
        T.StructField("processedRowsPerSecond", T.DoubleType()),
        T.StructField(
            "durationMs",
            T.StructType(
                [
                    T.StructField("addBatch", T.LongType()),
                    T.StructField("getBatch", T.LongType()),
                    T.StructField("latestOffset", T.LongType()),
                    T.StructField("triggerExecution", T.LongType()),
                ]
            ),
        ),
        T.StructField("trigger", T.StructType([T.StructField("intervalMs", T.LongType())])),
    ]
)


def resource_summary(samples: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Mean and peak CPU and memory per batch; 0 when a batch has no non-null sample.

    Batches listed in `batches` (a DataFrame with `batch_id`) but without
    samples get a row of zeros.
    """
    per_batch = samples.groupBy("batch_id").agg(
        F.avg("cpu").alias("avg_cpu"),
        F.max("cpu").alias("max_cpu"),
        F.avg("memory").alias("avg_memory"),
        F.max("memory").alias("max_memory"),
    )
    if batches is not None:
        ids = batches.select("batch_id").distinct()
        per_batch = ids.join(per_batch, "batch_id", "full_outer")
    return per_batch.select(
        "batch_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("avg_cpu", "max_cpu", "avg_memory", "max_memory")],
    )


def latest_attempts(progress: DataFrame) -> DataFrame:
    """The latest attempt of every batch (greatest trigger time, then run id), parsed."""
    parsed = progress.withColumn("_p", F.from_json("progress", PROGRESS_SCHEMA))
    latest = parsed.groupBy("batch_id").agg(
        F.max_by(F.struct("run_id", "trigger_at", "_p"), F.struct("trigger_at", "run_id")).alias("_l")
    )
    return latest.select(
        "batch_id",
        F.col("_l.run_id").alias("run_id"),
        F.col("_l.trigger_at").alias("trigger_at"),
        F.col("_l._p.numInputRows").alias("record_count"),
        (F.col("_l._p.durationMs.triggerExecution") / F.lit(1000.0)).alias("execution_time"),
        F.floor(F.col("_l._p.trigger.intervalMs") / F.lit(1000)).cast("bigint").alias("batch_interval"),
    )


def batch_metrics(progress: DataFrame, samples: DataFrame) -> DataFrame:
    """One metrics row per batch whose latest attempt read rows, with its host load."""
    attempts = latest_attempts(progress).filter(F.col("record_count") > 0)
    load = resource_summary(samples)
    joined = attempts.join(load, "batch_id", "left")
    return joined.select(
        "batch_id",
        "run_id",
        "trigger_at",
        "batch_interval",
        "execution_time",
        "record_count",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("avg_cpu", "max_cpu", "avg_memory", "max_memory")],
    )


def interval_performance(progress: DataFrame, samples: DataFrame) -> DataFrame:
    """Throughput, execution time, host load and overrun batches for each batch interval.

    Only the latest attempt of each batch that read rows counts.  Every host
    sample weighs the same, so a batch without samples does not lower a mean.
    """
    hosts = ("cpu", "memory")
    load = samples.groupBy("batch_id").agg(
        *[f(c).alias(f"{name}_{c}") for c in hosts for name, f in (("sum", F.sum), ("n", F.count), ("max", F.max))]
    )
    runs = latest_attempts(progress).where("record_count > 0").join(load, "batch_id", "left")
    return runs.groupBy("batch_interval").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("record_count").alias("record_count"),
        (F.sum("record_count") / F.nullif(F.sum("execution_time"), F.lit(0.0))).alias("records_per_second"),
        F.avg("execution_time").alias("avg_execution_time"),
        F.max("execution_time").alias("max_execution_time"),
        F.count_if(F.col("execution_time") > F.col("batch_interval")).alias("overrun_batches"),
        *[
            column
            for c in hosts
            for column in (
                (F.sum(f"sum_{c}") / F.nullif(F.sum(f"n_{c}"), F.lit(0))).cast("double").alias(f"avg_{c}"),
                F.max(f"max_{c}").cast("double").alias(f"max_{c}"),
            )
        ],
    )


def approx_distinct_authors(stores: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """(store, distinct_authors) estimated with HyperLogLog++ per store."""
    parts = [
        df.agg(F.approx_count_distinct("user_name", rsd).cast("double").alias("distinct_authors")).select(
            F.lit(name).alias("store"), "distinct_authors"
        )
        for name, df in stores.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_hourly_distinct_authors(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: exact lines and estimated distinct authors."""
    w = F.col("copies") if "copies" in lines.columns else F.lit(1).cast("bigint")
    return (
        lines.groupBy(F.date_trunc("hour", "ts").alias("hour"))
        .agg(F.sum(w).alias("lines"), F.approx_count_distinct("user_name", rsd).cast("double").alias("distinct_authors"))
        .orderBy("hour")
    )


def approx_engagement_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per class: exact posts and approximate 50th, 90th and 99th engagement percentiles."""
    eng = F.col("likes").cast("bigint") + F.col("retweets").cast("bigint")
    q = F.percentile_approx(eng, [0.5, 0.9, 0.99], accuracy)
    out = posts.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n_posts"), q.alias("_q"))
    return out.select(
        "sentiment",
        "n_posts",
        F.col("_q")[0].cast("bigint").alias("q50"),
        F.col("_q")[1].cast("bigint").alias("q90"),
        F.col("_q")[2].cast("bigint").alias("q99"),
    )


def heavy_hitters(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Authors writing at least `share` of all lines, with their line counts.

    Counts are exact (a partial aggregation per author); the total is a
    scalar subquery, so no row is ever gathered into one task.
    """
    w = F.col("copies") if "copies" in lines.columns else F.lit(1).cast("bigint")
    per_author = lines.filter(F.col("user_name").isNotNull()).groupBy("user_name").agg(F.sum(w).alias("line_count"))
    total = lines.select(F.sum(w).alias("n"))
    return per_author.filter(F.col("line_count") >= F.lit(share) * total.scalar()).select(
        "user_name", F.col("line_count").cast("double").alias("line_count")
    )

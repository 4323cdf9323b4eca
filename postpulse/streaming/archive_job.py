"""The archive consumer: class-topic messages as a stream, appended per class.

Redelivered copies share (topic, partition, offset).  Each micro-batch keeps one
message per identity and leaves out those that an earlier epoch stored, looking
only at the offsets that the batch itself spans; nothing is remembered besides
the tables.  It writes accepted rows to the archive (partitioned by class and
epoch), rejected rows, with their reason, to the quarantine, and the number of
rows per class; a retried epoch overwrites its own partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import CLASSES
from ..operators.archive import ARCHIVE_COLUMNS, MESSAGE_KEY, class_of_topic, decode_messages
from ..session import prepare
from ..sources.sinks import overwrite_partitions, read_or_none
from ..sources.tables import MESSAGE_SCHEMA

#: Offset ranges in one filter.
MOST_RANGES = 256


@dataclass(frozen=True)
class ArchiveOutputs:
    """Folders written by the archive consumer (tied to one checkpoint)."""

    archive: str
    quarantine: str
    counts: str


def message_stream(
    spark: SparkSession, source: str, files_per_trigger: int = 1, kafka_servers: str | None = None
) -> DataFrame:
    """Messages (topic, partition, offset, timestamp, value, ...) as a stream.

    `source` is a folder of Parquet files, or, with `kafka_servers`, the topics
    to subscribe to, separated by commas.
    """
    if kafka_servers:
        stream = spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
        stream = stream.option("subscribe", source).option("startingOffsets", "earliest").load()
        return stream.withColumnRenamed("timestampType", "timestamp_type").select(*MESSAGE_SCHEMA.names)
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )


def offset_ranges(batch: DataFrame) -> Column:
    """A filter on the offsets that `batch` spans in each partition of each topic.

    Its bounds are constants, so Parquet skips the files and row groups of all
    other offsets.  There is one range per topic partition, and beyond
    MOST_RANGES of them one per topic.
    """
    bounds = [F.min("offset").alias("first"), F.max("offset").alias("last")]
    ranges = batch.groupBy("topic", "partition").agg(*bounds).limit(MOST_RANGES + 1).collect()
    if len(ranges) > MOST_RANGES:
        ranges = batch.groupBy("topic").agg(F.lit(None).cast("int").alias("partition"), *bounds).collect()
    inside = F.lit(False)
    for topic, partition, first, last in ranges:
        near = (F.col("topic") == topic) & (F.col("offset") >= first) & (F.col("offset") <= last)
        inside |= near if partition is None else near & (F.col("partition") == partition)
    return inside


def new_messages(batch: DataFrame, stored: list[DataFrame]) -> DataFrame:
    """Each message identity of `batch` once, without those in the tables `stored`."""
    once = batch.dropDuplicates(list(MESSAGE_KEY))
    if stored:
        near = offset_ranges(batch)
        for table in stored:
            once = once.join(table.where(near).select(*MESSAGE_KEY), list(MESSAGE_KEY), "left_anti")
    return once


def _write_epoch(
    spark: SparkSession, batch: DataFrame, epoch: int, out: ArchiveOutputs, decode: Callable[[DataFrame], DataFrame]
) -> None:
    tables = [read_or_none(spark, path) for path in (out.archive, out.quarantine)]
    earlier = [table.filter(F.col("epoch") < F.lit(epoch)) for table in tables if table is not None]
    decoded = decode(new_messages(batch, earlier)).withColumn("sentiment", class_of_topic())
    decoded = decoded.withColumn("epoch", F.lit(epoch)).persist()
    try:
        accepted = decoded.filter(F.col("reason").isNull())
        overwrite_partitions(accepted.select(*ARCHIVE_COLUMNS, "epoch"), out.archive, ["sentiment", "epoch"])
        rejected = decoded.filter(F.col("reason").isNotNull() & (F.col("reason") != F.lit("header")))
        overwrite_partitions(rejected, out.quarantine, ["epoch"])
        counts = accepted.groupBy("epoch", "sentiment").agg(F.count(F.lit(1)).alias("row_count"))
        overwrite_partitions(counts, out.counts, ["epoch"])
    finally:
        decoded.unpersist()


def start_archive_consumer(
    spark: SparkSession,
    source: str,
    out: ArchiveOutputs,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = False,
    kafka_servers: str | None = None,
    decode: Callable[[DataFrame], DataFrame] = decode_messages,
) -> StreamingQuery:
    """Start appending decoded messages to the archive (and rejects to the quarantine).

    `decode` reads the messages' format: comma-joined fields by default, or
    JSON with :func:`~postpulse.operators.archive.decode_json_messages`.
    """
    prepare(spark)
    writer = (
        message_stream(spark, source, files_per_trigger, kafka_servers)
        .writeStream.foreachBatch(lambda batch, epoch: _write_epoch(spark, batch, epoch, out, decode))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="20 seconds")
    return writer.start()


def read_archive(spark: SparkSession, out: ArchiveOutputs) -> DataFrame:
    return spark.read.parquet(out.archive).select(*ARCHIVE_COLUMNS)


def read_class_counts(spark: SparkSession, out: ArchiveOutputs) -> DataFrame:
    """The three classes with the number of archived rows so far (0 for a class not seen yet)."""
    classes = spark.createDataFrame([(c,) for c in CLASSES], "sentiment string")
    got = spark.read.parquet(out.counts).groupBy("sentiment").agg(F.sum("row_count").alias("row_count"))
    return classes.join(got, "sentiment", "left").select(
        "sentiment", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )

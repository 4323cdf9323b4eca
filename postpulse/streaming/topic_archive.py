"""The whole archive path: landed CSV posts, scored, sent to the topics of their classes, and archived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CLASSES
from ..functions.messages import encode_json
from ..functions.parsing import strip_newlines
from ..operators.archive import decode_json_messages
from ..operators.intake import expand_copies, reject_posts
from ..operators.live import scored_lines
from ..session import prepare
from ..sources.csv_files import read_landed_posts
from ..sources.sinks import publish_messages
from ..sources.tables import MESSAGE_SCHEMA
from .archive_job import ArchiveOutputs, start_archive_consumer


def send_landed_posts(
    spark: SparkSession,
    landing: str,
    lexicon: DataFrame,
    modifiers: DataFrame,
    root: str,
    kafka_servers: str | None = None,
) -> None:
    """Send each accepted line of the CSV files in `landing` as a JSON message to the topic of its class.

    Line breaks are deleted from texts before scoring.  Rejected lines go to
    `rejected` under `root`.  Without Kafka servers, `topics` there holds the
    messages, numbered like those of a broker; sending again replaces them.
    """
    prepare(spark)
    feed = read_landed_posts(spark, landing)
    reject_posts(feed).write.mode("overwrite").parquet(f"{root}/rejected")
    lines = scored_lines(feed.withColumn("text", strip_newlines("text", "")), lexicon, modifiers)
    messages = encode_json(expand_copies(lines.withColumn("topic", F.col("sentiment"))))
    if kafka_servers:
        publish_messages(messages, root, kafka_servers)
        return
    numbers = {"partition": F.lit(0), "offset": F.monotonically_increasing_id(), "timestamp": F.current_timestamp()}
    numbered = messages.withColumns(numbers | {"timestamp_type": F.lit(0), "key": F.lit(None).cast("binary")})
    numbered.select(*MESSAGE_SCHEMA.names).write.mode("overwrite").parquet(f"{root}/topics")


def archive_sent_posts(
    spark: SparkSession, root: str, kafka_servers: str | None = None, files_per_trigger: int = 8
) -> ArchiveOutputs:
    """Append every message not archived yet to the archive under `root`; start again at any time."""
    out = ArchiveOutputs(f"{root}/archive", f"{root}/quarantine", f"{root}/counts")
    source = ",".join(CLASSES) if kafka_servers else f"{root}/topics"
    start_archive_consumer(
        spark, source, out, f"{root}/checkpoint", files_per_trigger, True, kafka_servers, decode_json_messages
    ).awaitTermination()
    return out

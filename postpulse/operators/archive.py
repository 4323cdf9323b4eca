"""The archive path: class-topic messages, decoded and appended per class.

A message is identified by (topic, partition, offset); redelivered copies are
identical, so the archive keeps one row per identity.  The class of an
archived row is the topic it arrived on (unknown topics count as neutral),
not a label recomputed from its score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import CLASSES, NEUTRAL
from ..functions.messages import decode_delimited, decode_json
from ..functions.parsing import strip_newlines
from .intake import LINE_KEY, accepted_lines, expand_copies
from .scoring import label, score_texts, scorer_tables

MESSAGE_KEY = ("topic", "partition", "offset")

ARCHIVE_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "post_id",
    "user_name",
    "text",
    "retweets",
    "likes",
    "date",
    "time",
    "ts",
    "score",
    "sentiment",
)


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies collapse map-side before the shuffle."""
    return messages.select(*MESSAGE_KEY, "timestamp", "value").groupBy(*MESSAGE_KEY).agg(
        F.first("timestamp").alias("timestamp"), F.first("value").alias("value")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message decoded, with the reason it is rejected (null when accepted)."""
    return decode_delimited(messages.select(*MESSAGE_KEY, "value"))


def decode_json_messages(messages: DataFrame) -> DataFrame:
    """As :func:`decode_messages`, for JSON messages; one without id, time or score is 'bad_json'."""
    posts = decode_json(messages.select(*MESSAGE_KEY, "value"))
    lacking = F.col("post_id").isNull() | F.col("ts").isNull() | F.col("score").isNull()
    return posts.withColumn("reason", F.when(lacking, F.lit("bad_json")))


def class_of_topic(topic: Column | str = "topic") -> Column:
    """The archive class a topic appends to; any other topic goes to neutral."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.when(t.isin(*CLASSES), t).otherwise(F.lit(NEUTRAL))


def archive_rows(messages: DataFrame) -> DataFrame:
    """The archive: one row per accepted message identity, classed by its topic."""
    decoded = decode_messages(dedup_messages(messages))
    return decoded.filter(F.col("reason").isNull()).select(
        *ARCHIVE_COLUMNS[:-1], class_of_topic().alias("sentiment")
    )


def label_messages(messages: DataFrame) -> DataFrame:
    """Each accepted message identity labelled by its own score, and whether the topic agrees."""
    decoded = decode_messages(dedup_messages(messages)).filter(F.col("reason").isNull())
    return decoded.select(
        *MESSAGE_KEY, "score", label("score").alias("sentiment")
    ).withColumn("agrees", F.col("sentiment") == F.col("topic"))


def rescore(archive: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Every archived row with the score and class that its text has now, beside the archived ones."""
    kept = ("post_id", "user_name", "text", "retweets", "likes", "date", "time")
    rows = archive.select(
        *MESSAGE_KEY, *kept, F.col("score").alias("old_score"), F.col("sentiment").alias("old_sentiment")
    )
    scored = score_texts(rows, MESSAGE_KEY, scorer_tables(lexicon, modifiers))
    return scored.withColumn("sentiment", label("score"))


def missing_lines(archive: DataFrame, feed: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Every accepted line of `feed`, copies included, whose post has no row in `archive`, as the sender would send it.

    Line breaks are deleted from texts before they are scored.
    """
    lines = accepted_lines(feed).join(archive.select("post_id").distinct(), "post_id", "left_anti")
    lines = lines.withColumn("text", strip_newlines("text", ""))
    scored = score_texts(lines, LINE_KEY, scorer_tables(lexicon, modifiers))
    return expand_copies(
        scored.select(
            "post_id", "user_name", "text", "retweets", "likes", F.to_date("ts").alias("date"),
            F.date_format("ts", "HH:mm:ss").alias("time"), "score", label("score").alias("sentiment"), "copies",
        )
    )


def duplicate_posts(archive: DataFrame) -> DataFrame:
    """Posts archived more than once, with their distinct scores and classes."""
    return (
        archive.groupBy("post_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("score").alias("distinct_scores"),
            F.count_distinct("sentiment").alias("classes"),
        )
        .filter(F.col("row_count") > 1)
    )

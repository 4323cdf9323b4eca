"""Wire formats of class-topic messages.

Two formats:

* ``json`` (default): one JSON object per message, so any text survives;
* ``delimited``: the eight comma-joined, unquoted fields a plain producer
  sends (id, author, text, retweets, likes, date, time, score).  The decoder
  takes two fields from the left and five from the right, so commas inside
  the text survive too.

Decoders never throw: invalid UTF-8, short values and unparsable fields give
a rejection reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import HEADER_ID, MAX_NAME_LENGTH
from .parsing import computed_once, long_of_trimmed, strict_double, strip_newlines, strip_ws, with_parsed_date_time

MESSAGE_FIELDS = 8

# Reasons for rejecting a delimited message, in the order they are checked.
DECODE_REASONS = (
    "bad_utf8",
    "short",
    "header",
    "bad_id",
    "long_name",
    "bad_retweets",
    "bad_likes",
    "bad_date_time",
    "bad_score",
)

JSON_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("retweets", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def _plain_decimal(c: Column) -> Column:
    """A double as plain decimal text (no exponent), exact for four-place scores."""
    return F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"(\.[0-9]*?)0+$", "$1"), r"\.$", ""
    )


def encode_delimited(posts: DataFrame) -> DataFrame:
    """(topic, value) with value = the eight fields joined by commas, as UTF-8.

    Expects post_id, user_name, text, retweets, likes, ts, score and topic.
    Line breaks are removed from the text; a null author or text is empty.
    """
    fields = [
        F.col("post_id").cast("string"),
        F.coalesce(F.col("user_name"), F.lit("")),
        F.coalesce(strip_newlines("text", ""), F.lit("")),
        F.col("retweets").cast("string"),
        F.col("likes").cast("string"),
        F.date_format("ts", "yyyy-MM-dd"),
        F.date_format("ts", "HH:mm:ss"),
        _plain_decimal(F.col("score")),
    ]
    value = F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])
    return posts.select("topic", F.encode(value, "UTF-8").alias("value"))


def encode_json(posts: DataFrame, text: Column | None = None) -> DataFrame:
    """(topic, value) with value = a UTF-8 JSON object; null fields are kept as null."""
    obj = F.struct(
        F.col("post_id"),
        F.col("user_name"),
        (text if text is not None else F.col("text")).alias("text"),
        F.col("retweets"),
        F.col("likes"),
        F.date_format("ts", "yyyy-MM-dd").alias("date"),
        F.date_format("ts", "HH:mm:ss").alias("time"),
        F.col("score"),
    )
    value = F.to_json(obj, {"ignoreNullFields": "false"})
    return posts.select("topic", F.encode(value, "UTF-8").alias("value"))


def decode_json(messages: DataFrame) -> DataFrame:
    """Parse JSON values back into post fields (date, time text and UTC ts)."""
    parsed = messages.withColumn("_m", F.from_json(F.col("value").cast("string"), JSON_MESSAGE_SCHEMA))
    parsed = parsed.select("*", "_m.*").drop("_m")
    return with_parsed_date_time(parsed.withColumnsRenamed({"date": "_dtext", "time": "_ttext"}), "_dtext", "_ttext", "_j").select(
        *[c for c in messages.columns if c != "value"],
        "post_id",
        "user_name",
        "text",
        "retweets",
        "likes",
        F.col("_jdate").alias("date"),
        F.col("_jtime").alias("time"),
        F.col("_jts").alias("ts"),
        "score",
    )


def decode_delimited(messages: DataFrame) -> DataFrame:
    """Decode delimited values into typed fields plus `reason` (null when accepted).

    Rejected rows keep their source columns and have null parsed fields.
    """
    keep = [c for c in messages.columns if c not in ("value", "key")]
    staged = messages.withColumn("_str", F.col("value").cast("string")).withColumn(
        "_utf8", F.is_valid_utf8("_str")
    )
    staged = staged.withColumn("_parts", F.when(F.col("_utf8"), F.split("_str", ",", -1)))
    n = F.size("_parts")
    staged = staged.withColumns(
        {
            "_n": n,
            "_id_txt": strip_ws(F.element_at("_parts", 1)),
            "_user": F.get("_parts", 1),
            "_text": F.when(n >= MESSAGE_FIELDS, F.array_join(F.slice("_parts", 3, n - 7), ",")),
            "_rt_txt": strip_ws(F.when(n >= MESSAGE_FIELDS, F.element_at("_parts", -5))),
            "_lk_txt": strip_ws(F.when(n >= MESSAGE_FIELDS, F.element_at("_parts", -4))),
            "_d_txt": F.when(n >= MESSAGE_FIELDS, F.element_at("_parts", -3)),
            "_t_txt": F.when(n >= MESSAGE_FIELDS, F.element_at("_parts", -2)),
            "_sc_txt": F.when(n >= MESSAGE_FIELDS, F.element_at("_parts", -1)),
        }
    )
    staged = staged.withColumns(
        {
            "_id": long_of_trimmed("_id_txt"),
            "_rt": long_of_trimmed("_rt_txt"),
            "_lk": long_of_trimmed("_lk_txt"),
            "_sc": strict_double("_sc_txt"),
        }
    )
    staged = with_parsed_date_time(staged, "_d_txt", "_t_txt", "_q")
    reason = (
        F.when(~F.col("_utf8"), F.lit("bad_utf8"))
        .when(F.col("_n") < MESSAGE_FIELDS, F.lit("short"))
        .when(F.element_at("_parts", 1) == F.lit(HEADER_ID), F.lit("header"))
        .when(F.col("_id").isNull(), F.lit("bad_id"))
        .when(F.length("_user") > MAX_NAME_LENGTH, F.lit("long_name"))
        .when(F.col("_rt").isNull(), F.lit("bad_retweets"))
        .when(F.col("_lk").isNull(), F.lit("bad_likes"))
        .when(F.col("_qts").isNull(), F.lit("bad_date_time"))
        .when(F.col("_sc").isNull(), F.lit("bad_score"))
    )
    parsed = ("_id", "_user", "_text", "_rt", "_lk", "_qdate", "_qtime", "_qts", "_sc")
    staged = computed_once(staged.select(*keep, *parsed, reason.alias("reason")))
    ok = F.col("reason").isNull()
    return staged.select(
        *keep,
        F.when(ok, F.col("_id")).alias("post_id"),
        F.when(ok & (F.col("_user") != F.lit("")), F.col("_user")).alias("user_name"),
        F.when(ok, F.col("_text")).alias("text"),
        F.when(ok, F.col("_rt")).alias("retweets"),
        F.when(ok, F.col("_lk")).alias("likes"),
        F.when(ok, F.col("_qdate")).alias("date"),
        F.when(ok, F.col("_qtime")).alias("time"),
        F.when(ok, F.col("_qts")).alias("ts"),
        F.when(ok, F.col("_sc")).alias("score"),
        "reason",
    )

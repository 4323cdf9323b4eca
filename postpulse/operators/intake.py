"""Intake of landed post lines: header removal, typing, validation and quarantine.

Lines captured twice are exact copies (same file, line number and content).
Intake collapses them first - a map-side partial aggregation, so even one
line repeated across a third of the table never reaches one task whole - and
carries their number in a ``copies`` column.  Every count downstream sums
``copies``; row-level outputs expand the copies again at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import HEADER_ID, MAX_NAME_LENGTH
from ..functions.parsing import (
    long_of_trimmed,
    split_timestamp,
    strip_newlines,
    strip_ws,
    with_parsed_timestamp,
)

LINE_KEY = ("src_file", "line_no")
RAW_COLUMNS = ("landed_at", "tweet_id", "username", "text", "retweets", "likes", "timestamp")

# Reasons for rejecting a post line, in the order they are checked.
REJECT_REASONS = ("null_id", "bad_id", "long_name", "bad_retweets", "bad_likes", "bad_timestamp")


def is_header(tweet_id: Column | str = "tweet_id") -> Column:
    """A header line repeats the file header: its id field is exactly 'Tweet_ID'."""
    c = F.col(tweet_id) if isinstance(tweet_id, str) else tweet_id
    return c.eqNullSafe(F.lit(HEADER_ID))


def drop_header(feed: DataFrame) -> DataFrame:
    """All lines except header lines; lines with a null id are kept."""
    return feed.filter(~is_header())


def collapse_copies(lines: DataFrame, key=LINE_KEY, weight: str | None = None) -> DataFrame:
    """One row per line key with `copies` = how many times it was captured."""
    rest = [c for c in lines.columns if c not in key and c != weight]
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    return lines.groupBy(*key).agg(*[F.any_value(c).alias(c) for c in rest], measure.alias("copies"))


def expand_copies(df: DataFrame, weight: str = "copies", chunk: int = 4096) -> DataFrame:
    """Repeat each row `copies` times and drop the weight column.

    A row becomes blocks of at most `chunk` copies, which are dealt over the
    cluster before they are written out, so a line that was captured very often
    is not repeated by one task.
    """
    w = F.col(weight)
    full = F.floor(w / chunk)
    rest = w - full * chunk
    blocks = F.concat(
        F.when(full > 0, F.array_repeat(F.lit(chunk), full.cast("int"))).otherwise(F.array().cast("array<int>")),
        F.when(rest > 0, F.array(rest.cast("int"))).otherwise(F.array().cast("array<int>")),
    )
    keep = [c for c in df.columns if c != weight]
    blocked = df.select(*keep, F.posexplode(blocks).alias("_at", "_block")).repartition(*keep, "_at")
    return blocked.select(*keep, F.explode(F.array_repeat(F.lit(True), F.col("_block"))).alias("_one")).drop("_one")


def with_typed(lines: DataFrame) -> DataFrame:
    """Add typed fields `post_id`, `_retweets`, `_likes`, `_ts` and the reject `reason`.

    Parsing runs in stages (trim, then convert), so each field is parsed once.
    """
    staged = lines.withColumns(
        {"_id_txt": strip_ws("tweet_id"), "_rt_txt": strip_ws("retweets"), "_lk_txt": strip_ws("likes")}
    )
    staged = staged.withColumns(
        {
            "post_id": long_of_trimmed("_id_txt"),
            "_retweets": long_of_trimmed("_rt_txt"),
            "_likes": long_of_trimmed("_lk_txt"),
        }
    )
    staged = with_parsed_timestamp(staged, "timestamp", "_p")
    reason = (
        F.when(F.coalesce(F.col("_id_txt"), F.lit("")) == F.lit(""), F.lit("null_id"))
        .when(F.col("post_id").isNull(), F.lit("bad_id"))
        .when(F.length("username") > MAX_NAME_LENGTH, F.lit("long_name"))
        .when(F.col("_retweets").isNull(), F.lit("bad_retweets"))
        .when(F.col("_likes").isNull(), F.lit("bad_likes"))
        .when(F.col("_pts").isNull(), F.lit("bad_timestamp"))
    )
    return staged.withColumn("_ts", F.col("_pts")).withColumn("reason", reason)


def typed_columns() -> list[Column]:
    """Typed post fields of a DataFrame produced by :func:`with_typed`."""
    return [
        F.col("post_id"),
        F.col("username").alias("user_name"),
        F.col("text"),
        F.col("_retweets").alias("retweets"),
        F.col("_likes").alias("likes"),
        F.col("_ts").alias("ts"),
    ]


def typed_posts(feed: DataFrame) -> DataFrame:
    """Every non-header line with typed fields, null where a field does not convert."""
    return with_typed(drop_header(feed)).select("src_file", "line_no", *typed_columns())


def split_timestamps(feed: DataFrame) -> DataFrame:
    """Date text and time text of every non-header line."""
    date_text, time_text = split_timestamp("timestamp")
    return drop_header(feed).select(
        "src_file", "line_no", date_text.alias("date_text"), time_text.alias("time_text")
    )


def parse_dates_times(feed: DataFrame) -> DataFrame:
    """Parsed date, zero-padded time and UTC timestamp of every non-header line."""
    parsed = with_parsed_timestamp(drop_header(feed), "timestamp", "_p")
    return parsed.select(
        "src_file", "line_no", F.col("_pdate").alias("date"), F.col("_ptime").alias("time"), F.col("_pts").alias("ts")
    )


def strip_text_newlines(feed: DataFrame, replacement: str = "") -> DataFrame:
    """Text of every non-header line with line breaks replaced."""
    return drop_header(feed).select("src_file", "line_no", strip_newlines("text", replacement).alias("text"))


def line_key_columns() -> list[Column]:
    """The line key as non-nullable columns (the table promises it is never null).

    Non-nullable keys keep Catalyst from adding null filters to one side of a
    self-join, so both sides share one scan and one exchange.
    """
    return [
        F.coalesce(F.col("src_file"), F.lit("")).alias("src_file"),
        F.coalesce(F.col("line_no"), F.lit(0).cast("bigint")).alias("line_no"),
    ]


TYPED_COLUMNS = ("post_id", "_retweets", "_likes", "_ts", "reason")


def typed_lines(feed: DataFrame) -> DataFrame:
    """Non-header lines (not collapsed) with raw fields, typed fields and `reason`."""
    raw = drop_header(feed).select(*line_key_columns(), *RAW_COLUMNS)
    return with_typed(raw).select(*LINE_KEY, *RAW_COLUMNS, *TYPED_COLUMNS)


def distinct_lines(feed: DataFrame) -> DataFrame:
    """Non-header lines, one row per (src_file, line_no), with `copies` and `reason`.

    Lines are typed before they are collapsed: the collapse aggregation then
    separates parsing from any later filter on `reason`, which stays a cheap
    null test instead of being rewritten into the whole parse expression.
    """
    return collapse_copies(typed_lines(feed))


def accepted_lines(feed: DataFrame) -> DataFrame:
    """Distinct accepted lines: typed fields, `landed_at` and `copies` (no arrival order yet)."""
    lines = distinct_lines(feed).filter(F.col("reason").isNull())
    return lines.select(*LINE_KEY, "landed_at", *typed_columns(), "copies")


def reject_posts(feed: DataFrame) -> DataFrame:
    """Every rejected non-header line, raw, with the reason it failed; copies repeated."""
    return rejected_lines(distinct_lines(feed))


def rejected_lines(lines: DataFrame, weight: str = "copies", *more: str) -> DataFrame:
    """The rejected of typed lines that stand for `weight` copies each, raw and repeated, with columns `more`."""
    rejected = lines.filter(F.col("reason").isNotNull())
    return expand_copies(rejected.select(*LINE_KEY, *RAW_COLUMNS, "reason", *more, weight), weight)


def reject_summary(feed: DataFrame) -> DataFrame:
    """Number of lines per rejection reason, plus 'header' for header lines."""
    rejected = (
        distinct_lines(feed)
        .groupBy("reason")
        .agg(F.sum("copies").alias("line_count"))
        .filter(F.col("reason").isNotNull())
    )
    headers = feed.filter(is_header()).groupBy().agg(F.count(F.lit(1)).alias("line_count"))
    headers = headers.filter(F.col("line_count") > 0).select(F.lit("header").alias("reason"), "line_count")
    return rejected.unionByName(headers)

"""Reports over scored lines (per batch), current posts and the class archive.

Inputs are DataFrames; nothing is collected.  Line-level inputs may carry a
``copies`` weight (lines captured more than once); counts and means honour
it.  Top-k reports use ``row_number() <= k``, which Spark plans with a
partial per-group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    CLASSES,
    NEGATIVE,
    NEUTRAL,
    NEUTRAL_AUDIT_TOLERANCE,
    POSITIVE,
)
from ..functions.rounding import mean4, share2


def _weight(df: DataFrame) -> Column:
    return F.col("copies") if "copies" in df.columns else F.lit(1).cast("bigint")


def engagement() -> Column:
    """Likes plus reposts as a 64-bit integer; null if either is null."""
    return F.col("likes").cast("bigint") + F.col("retweets").cast("bigint")


def hour_of(ts: str = "ts") -> Column:
    return F.date_trunc("hour", F.col(ts))


def day_of(ts: str = "ts") -> Column:
    return F.to_date(F.col(ts))


# ----------------------------------------------------------------- line reports


def hourly_sentiment(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Lines and mean score per calendar hour and class (optionally per batch)."""
    w = _weight(lines)
    out = (
        lines.groupBy(*by, hour_of().alias("hour"), "sentiment")
        .agg(F.sum(w).alias("post_count"), mean4("score", w).alias("avg_score"))
    )
    return out.orderBy(*by, "hour", "sentiment")


def sentiment_distribution(posts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Count and share (2 places) of each class present; largest first."""
    w = _weight(posts)
    counts = posts.groupBy(*by, "sentiment").agg(F.sum(w).alias("post_count"))
    # At most three rows per group: the window runs on aggregated rows only.
    total = F.sum("post_count").over(Window.partitionBy(*by))
    out = counts.select(*by, "sentiment", "post_count", share2("post_count", total).alias("percentage"))
    return out.orderBy(*by, F.desc("post_count"), "sentiment")


def user_engagement(posts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per exact author (null is a group): mean score, posts and total engagement."""
    w = _weight(posts)
    return posts.groupBy(*by, "user_name").agg(
        mean4("score", w).alias("avg_sentiment"),
        F.sum(w).alias("total_tweets"),
        F.sum(engagement() * w).alias("total_engagement"),
    )


def top_k(df: DataFrame, k: int, order: list[Column], by: tuple[str, ...] = (), rank: str | None = None) -> DataFrame:
    """The first k rows of each `by` group in `order` (all rows when `by` is empty)."""
    if not by:
        out = df.orderBy(*order).limit(k)
        if rank:
            # k rows at most: numbering them needs no shuffle of the input.
            out = out.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        return out
    n = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    out = df.withColumn("_rank", n).filter(F.col("_rank") <= k)
    if rank:
        out = out.withColumnRenamed("_rank", rank).withColumn(rank, F.col(rank).cast("bigint"))
    else:
        out = out.drop("_rank")
    return out


def popular_users(posts: DataFrame, k: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """The k authors with the highest total engagement (ties by name, null last)."""
    order = [F.desc_nulls_last("total_engagement"), F.asc_nulls_last("user_name")]
    return top_k(user_engagement(posts, by), k, order, by)


def user_sentiment_mix(posts: DataFrame) -> DataFrame:
    """Posts per class and positive share for every author."""
    return posts.groupBy("user_name").agg(
        F.count_if(F.col("sentiment") == POSITIVE).cast("bigint").alias("positive_posts"),
        F.count_if(F.col("sentiment") == NEGATIVE).cast("bigint").alias("negative_posts"),
        F.count_if(F.col("sentiment") == NEUTRAL).cast("bigint").alias("neutral_posts"),
        F.count(F.lit(1)).alias("total_posts"),
        (F.count_if(F.col("sentiment") == POSITIVE) / F.count(F.lit(1))).alias("positive_share"),
    )


def daily_class_shares(posts: DataFrame) -> DataFrame:
    """Per UTC day, count and share of each class."""
    counts = posts.groupBy(day_of().alias("day"), "sentiment").agg(F.count(F.lit(1)).alias("post_count"))
    total = F.sum("post_count").over(Window.partitionBy("day"))
    return counts.select("day", "sentiment", "post_count", share2("post_count", total).alias("percentage")).orderBy(
        "day", "sentiment"
    )


def hourly_engagement_by_class(posts: DataFrame) -> DataFrame:
    """Per hour and class: posts and summed likes, reposts and engagement."""
    out = posts.groupBy(hour_of().alias("hour"), "sentiment").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.sum(F.col("likes").cast("bigint")).alias("total_likes"),
        F.sum(F.col("retweets").cast("bigint")).alias("total_retweets"),
    )
    return out.withColumn("total_engagement", F.col("total_likes") + F.col("total_retweets")).orderBy(
        "hour", "sentiment"
    )


def top_posts_by_class(posts: DataFrame, k: int = 5) -> DataFrame:
    """For every class, the k most-liked posts (null likes last, ties by id)."""
    order = [F.desc_nulls_last("likes"), F.asc_nulls_last("post_id")]
    out = top_k(posts.select("sentiment", "post_id", "user_name", "text", "likes"), k, order, ("sentiment",), "rank")
    return out.select("sentiment", "rank", "post_id", "user_name", "text", "likes").orderBy("sentiment", "rank")


def popular_users_by_day(posts: DataFrame, k: int = 10) -> DataFrame:
    """For every UTC day, the k authors with the highest engagement that day."""
    per_user = posts.groupBy(day_of().alias("day"), "user_name").agg(
        F.sum(engagement()).alias("total_engagement"), F.count(F.lit(1)).alias("total_tweets")
    )
    order = [F.desc_nulls_last("total_engagement"), F.asc_nulls_last("user_name")]
    out = top_k(per_user, k, order, ("day",), "rank")
    return out.select("day", "rank", "user_name", "total_engagement", "total_tweets").orderBy("day", "rank")


def post_version_history(lines: DataFrame) -> DataFrame:
    """For posts delivered at least twice: versions and how they changed."""
    w = _weight(lines)
    out = lines.groupBy("post_id").agg(
        F.sum(w).alias("versions"),
        F.count_distinct("text").alias("distinct_texts"),
        F.min_by(F.struct("likes", "ts"), "seq").alias("_first"),
        F.max_by(F.struct("likes", "ts"), "seq").alias("_last"),
        (F.count_distinct("user_name") + F.max(F.col("user_name").isNull().cast("int"))).alias("_authors"),
    )
    return out.filter(F.col("versions") >= 2).select(
        "post_id",
        "versions",
        "distinct_texts",
        F.col("_first.likes").alias("first_likes"),
        F.col("_last.likes").alias("last_likes"),
        (F.col("_last.likes") - F.col("_first.likes")).alias("likes_gain"),
        F.col("_first.ts").alias("first_ts"),
        F.col("_last.ts").alias("last_ts"),
        (F.col("_authors") > 1).alias("author_changed"),
    )


def label_flips(lines: DataFrame) -> DataFrame:
    """Posts whose class at their first seq differs from that at their last seq."""
    out = lines.groupBy("post_id").agg(
        F.min_by(F.struct("sentiment", "score"), "seq").alias("_first"),
        F.max_by(F.struct("sentiment", "score"), "seq").alias("_last"),
        F.min("seq").alias("_lo"),
        F.max("seq").alias("_hi"),
    )
    return out.filter(
        (F.col("_lo") != F.col("_hi")) & ~F.col("_first.sentiment").eqNullSafe(F.col("_last.sentiment"))
    ).select(
        "post_id",
        F.col("_first.sentiment").alias("first_sentiment"),
        F.col("_last.sentiment").alias("last_sentiment"),
        F.col("_first.score").alias("first_score"),
        F.col("_last.score").alias("last_score"),
    )


# -------------------------------------------------------------- archive reports


def class_counts(archive: DataFrame) -> DataFrame:
    """One wide row: rows per class, 0 for an empty class."""
    return archive.agg(
        *[F.count_if(F.col("sentiment") == c).cast("bigint").alias(f"{c}_count") for c in CLASSES]
    )


def engagement_by_class(archive: DataFrame) -> DataFrame:
    """Mean and total likes and reposts per class; always three rows.

    One pass computes all twelve measures; ``stack`` turns them into rows, so
    an empty class still has its row (with null measures).
    """
    aggs = []
    for c in CLASSES:
        is_c = F.col("sentiment") == c
        aggs += [
            F.avg(F.when(is_c, F.col("likes"))).alias(f"{c}_al"),
            F.avg(F.when(is_c, F.col("retweets"))).alias(f"{c}_ar"),
            F.sum(F.when(is_c, F.col("likes").cast("bigint"))).alias(f"{c}_tl"),
            F.sum(F.when(is_c, F.col("retweets").cast("bigint"))).alias(f"{c}_tr"),
        ]
    wide = archive.agg(*aggs)
    rows = ", ".join(f"'{c}', {c}_al, {c}_ar, {c}_tl, {c}_tr" for c in CLASSES)
    return wide.selectExpr(
        f"stack({len(CLASSES)}, {rows}) as (sentiment, avg_likes, avg_retweets, total_likes, total_retweets)"
    )


def class_filter(archive: DataFrame, sentiment: str) -> DataFrame:
    """Rows of one class (matched in lower case)."""
    return archive.filter(F.col("sentiment") == F.lit(sentiment.lower()))


def daily_trend(archive: DataFrame, sentiment: str = POSITIVE) -> DataFrame:
    """Per date: rows and unrounded mean score of one class; ordered by date."""
    return (
        class_filter(archive, sentiment)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("tweet_count"), F.avg("score").alias("avg_score"))
        .orderBy("date")
    )


def daily_trend_by_class(archive: DataFrame) -> DataFrame:
    """Per class and date: rows and unrounded mean score."""
    return (
        archive.groupBy("sentiment", "date")
        .agg(F.count(F.lit(1)).alias("tweet_count"), F.avg("score").alias("avg_score"))
        .orderBy("sentiment", "date")
    )


def user_post_counts(archive: DataFrame) -> DataFrame:
    """Rows per exact author; null authors form one group."""
    return archive.groupBy("user_name").agg(F.count(F.lit(1)).alias("tweet_count"))


def most_active_users(archive: DataFrame, sentiment: str = POSITIVE, k: int = 5) -> DataFrame:
    """The k authors with most rows in one class (ties by name, null last)."""
    counts = user_post_counts(class_filter(archive, sentiment))
    return top_k(counts, k, [F.desc("tweet_count"), F.asc_nulls_last("user_name")])


def most_active_users_by_class(archive: DataFrame, k: int = 5) -> DataFrame:
    """For every class, the k authors with most rows, ranked 1..k."""
    counts = archive.groupBy("sentiment", "user_name").agg(F.count(F.lit(1)).alias("tweet_count"))
    out = top_k(counts, k, [F.desc("tweet_count"), F.asc_nulls_last("user_name")], ("sentiment",), "rank")
    return out.select("sentiment", "rank", "user_name", "tweet_count").orderBy("sentiment", "rank")


def top_posts(archive: DataFrame, sentiment: str = POSITIVE, k: int = 5) -> DataFrame:
    """The k most-liked rows of one class; ties by post id, partition, offset."""
    order = [F.desc_nulls_last("likes"), F.asc("post_id"), F.asc("partition"), F.asc("offset")]
    rows = top_k(class_filter(archive, sentiment), k, order)
    return rows.select("post_id", "user_name", "text", "likes")


AUDIT_CHECKS = (
    ("positive_not_above_zero", POSITIVE),
    ("negative_not_below_zero", NEGATIVE),
    ("neutral_outside_0.1", NEUTRAL),
)


def audit_condition(sentiment: str) -> Column:
    s = F.col("score")
    if sentiment == POSITIVE:
        return (F.col("sentiment") == POSITIVE) & (s <= 0)
    if sentiment == NEGATIVE:
        return (F.col("sentiment") == NEGATIVE) & (s >= 0)
    tol = NEUTRAL_AUDIT_TOLERANCE
    return (F.col("sentiment") == NEUTRAL) & ((s > tol) | (s < -tol))


def audit(archive: DataFrame, sentiment: str) -> DataFrame:
    """Rows whose score contradicts their class (the audit bounds, not the routing bounds)."""
    return archive.filter(audit_condition(sentiment))


def label_audit(archive: DataFrame) -> DataFrame:
    """All three audits in one pass, each violation tagged with its check."""
    check = F.lit(None).cast("string")
    for name, sentiment in reversed(AUDIT_CHECKS):
        check = F.when(audit_condition(sentiment), F.lit(name)).otherwise(check)
    return (
        archive.select("topic", "partition", "offset", "post_id", "sentiment", "score", check.alias("check"))
        .filter(F.col("check").isNotNull())
    )

"""Archive against live: eight engagement metrics, store differences, disagreements.

Both stores are stacked into one DataFrame with a ``side`` column and added up by
side and author first, then by side.  So each store is scanned once, authors are
counted without a distinct count, which would multiply all rows, and no join is
needed.  "Posts per active author" is the mean count per author, for which null
authors are one author.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import (
    METRIC_AVG_LIKES,
    METRIC_AVG_RETWEETS,
    METRIC_AVG_SCORE,
    METRIC_NEGATIVE_ENGAGEMENT,
    METRIC_POSITIVE_ENGAGEMENT,
    METRIC_POSTS_PER_ACTIVE_USER,
    METRIC_POSTS_PER_USER,
    METRIC_TOTAL_ENGAGEMENT,
    NEGATIVE,
    POSITIVE,
)

OVERVIEW = (METRIC_TOTAL_ENGAGEMENT, METRIC_AVG_SCORE, METRIC_POSTS_PER_USER)
ENGAGEMENT = (
    METRIC_AVG_LIKES,
    METRIC_AVG_RETWEETS,
    METRIC_POSITIVE_ENGAGEMENT,
    METRIC_NEGATIVE_ENGAGEMENT,
    METRIC_POSTS_PER_ACTIVE_USER,
)
SIDES = ("batch", "stream")

_COLUMNS = ("user_name", "retweets", "likes", "score", "sentiment")


def _stack(archive: DataFrame, live: DataFrame) -> DataFrame:
    a = archive.select(F.lit("batch").alias("side"), *_COLUMNS)
    b = live.select(F.lit("stream").alias("side"), *_COLUMNS)
    return a.unionByName(b)


def _author_sums(stacked: DataFrame) -> DataFrame:
    """Sums and counts of each author on each side."""
    engagement = F.col("likes").cast("bigint") + F.col("retweets").cast("bigint")
    measured = {
        "engagement": engagement,
        "score": F.col("score"),
        "likes": F.col("likes"),
        "retweets": F.col("retweets"),
        POSITIVE: F.when(F.col("sentiment") == POSITIVE, engagement),
        NEGATIVE: F.when(F.col("sentiment") == NEGATIVE, engagement),
    }
    sums = [F.sum(value).alias(f"{name}_sum") for name, value in measured.items()]
    counts = [F.count(value).alias(f"{name}_count") for name, value in measured.items()]
    return stacked.groupBy("side", "user_name").agg(F.count(F.lit(1)).alias("posts"), *sums, *counts)


def _measures(side: str) -> dict[str, Column]:
    on = F.col("side") == F.lit(side)

    def total(column: str) -> Column:
        return F.sum(F.when(on, F.col(column)))

    def mean(name: str) -> Column:
        return F.try_divide(total(f"{name}_sum").cast("double"), total(f"{name}_count").cast("double"))

    def posts_per(authors: Column) -> Column:
        return F.try_divide(total("posts").cast("double"), authors.cast("double"))

    return {
        METRIC_TOTAL_ENGAGEMENT: total("engagement_sum").cast("double"),
        METRIC_AVG_SCORE: mean("score"),
        METRIC_POSTS_PER_USER: posts_per(F.count_if(on & F.col("user_name").isNotNull())),
        METRIC_AVG_LIKES: mean("likes"),
        METRIC_AVG_RETWEETS: mean("retweets"),
        METRIC_POSITIVE_ENGAGEMENT: mean(POSITIVE),
        METRIC_NEGATIVE_ENGAGEMENT: mean(NEGATIVE),
        METRIC_POSTS_PER_ACTIVE_USER: posts_per(F.count_if(on)),
    }


def compare(archive: DataFrame, live: DataFrame, metrics=OVERVIEW + ENGAGEMENT) -> DataFrame:
    """(metric, batch_value, stream_value) for the chosen metrics, in their order."""
    authors = _author_sums(_stack(archive, live))
    per_side = {side: _measures(side) for side in SIDES}
    aggs = []
    for i, _ in enumerate(metrics):
        for side in SIDES:
            aggs.append(per_side[side][metrics[i]].cast("double").alias(f"m{i}_{side}"))
    wide = authors.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"m{i}_batch").alias("batch_value"),
                F.col(f"m{i}_stream").alias("stream_value"),
            )
            for i, m in enumerate(metrics)
        ]
    )
    return wide.select(F.inline(rows))


def comparison_overview(archive: DataFrame, live: DataFrame) -> DataFrame:
    return compare(archive, live, OVERVIEW)


def comparison_engagement(archive: DataFrame, live: DataFrame) -> DataFrame:
    return compare(archive, live, ENGAGEMENT)


def store_post_diff(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Posts found in exactly one store, tagged 'archive_only' or 'live_only'.

    One aggregation over the stacked ids (no join): each post's bit mask of
    stores, partially aggregated before the shuffle.
    """
    ids = archive.select("post_id", F.lit(1).alias("_in")).unionByName(live.select("post_id", F.lit(2).alias("_in")))
    mask = ids.groupBy("post_id").agg(F.bit_or("_in").alias("_mask"))
    return mask.filter(F.col("_mask") != 3).select(
        "post_id", F.when(F.col("_mask") == 1, F.lit("archive_only")).otherwise(F.lit("live_only")).alias("side")
    )


def score_disagreement(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Posts in both stores whose archive class (latest archived row) differs from the live class."""
    latest = archive.groupBy("post_id").agg(
        F.max_by(F.struct("score", "sentiment"), F.struct("ts", "offset", "partition", "topic")).alias("_a")
    )
    joined = latest.join(live.select("post_id", "score", "sentiment"), "post_id")
    return joined.filter(~F.col("_a.sentiment").eqNullSafe(F.col("sentiment"))).select(
        "post_id",
        F.col("_a.score").alias("archive_score"),
        F.col("_a.sentiment").alias("archive_sentiment"),
        F.col("score").alias("live_score"),
        F.col("sentiment").alias("live_sentiment"),
    )

"""Hashtags of posts and how they trend from day to day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rounding import mean4
from .reports import day_of

_TAG_CHARACTER = r"\p{L}\p{M}\p{Nd}_"
_HASHTAG = rf"(?<![{_TAG_CHARACTER}/])#([{_TAG_CHARACTER}]+)"


def hashtags(text: Column | str = "text") -> Column:
    """Distinct hashtags of a text in lower case, without '#'; null for a null text.

    A '#' inside a word or after '/' (as in links) starts none.
    """
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_HASHTAG)), F.lower))


def trending_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the `k` hashtags in most posts, with the count of the day before and the mean score."""
    tagged = posts.select(day_of().alias("day"), "score", F.explode(hashtags()).alias("hashtag"))
    counts = tagged.groupBy("day", "hashtag").agg(
        F.count(F.lit(1)).alias("post_count"), mean4("score").alias("avg_score")
    )
    earlier = Window.partitionBy("hashtag").orderBy("day")
    is_next_day = F.lag("day").over(earlier) == F.date_sub("day", 1)
    counts = counts.withColumn(
        "previous_count", F.when(is_next_day, F.lag("post_count").over(earlier)).otherwise(F.lit(0)).cast("bigint")
    )
    order = Window.partitionBy("day").orderBy(F.desc("post_count"), "hashtag")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "day", F.col("rank").cast("bigint").alias("rank"), "hashtag", "post_count", "previous_count", "avg_score"
    )

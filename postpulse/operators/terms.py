"""Chosen terms, such as brands or events, in posts day by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import CLASSES
from ..functions.rounding import mean4
from .reports import day_of

_WORD = r"[\p{L}\p{M}\p{Nd}_]+"


def _as_words(text: Column) -> Column:
    """The lower-case words of a text, each with a blank on both sides."""
    words = F.array_join(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)), " ")
    return F.concat(F.lit(" "), words, F.lit(" "))


def tracked_terms(posts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Per day and term, the posts that name it, their share of the day's posts, mood and engagement.

    A post names a term if the term's words stand side by side in its text, in any
    case.  It counts once for each term that it names; terms that differ only in
    case are one, and those without a word are in no post.
    """
    each = F.array_distinct(F.array(*(F.lower(F.lit(term)) for term in terms)))
    named = F.filter(each, lambda term: (_as_words(term) != "  ") & F.contains(F.col("line"), _as_words(term)))
    read = posts.select(
        day_of().alias("day"), "score", "sentiment", (F.col("likes") + F.col("retweets")).alias("engagement"),
        F.coalesce(_as_words(F.col("text")), F.lit("")).alias("line"),
    )
    # Every post also counts under no term, which gives the day's total.
    rows = read.select("day", "score", "sentiment", "engagement", F.explode(F.concat(F.array(F.lit(None).cast("string")), named)).alias("term"))
    counts = rows.groupBy("day", "term").agg(
        F.count(F.lit(1)).alias("post_count"),
        *(F.count_if(F.col("sentiment") == name).alias(f"{name}_count") for name in CLASSES),
        mean4("score").alias("avg_score"),
        F.sum("engagement").alias("total_engagement"),
    )
    total = F.max(F.when(F.col("term").isNull(), F.col("post_count"))).over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("post_count") / total).where("term IS NOT NULL").select(
        "day", "term", "post_count", "share", "positive_count", "negative_count", "neutral_count", "avg_score", "total_engagement"
    )

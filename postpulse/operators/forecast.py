"""Engagement to expect of a new post, learned from what its author's earlier posts got."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .identities import handle_of
from .reports import engagement

#: Posts of average engagement that every author starts with, so that few posts decide little.
PRIOR_POSTS = 12


def received() -> Column:
    """Likes and reposts of a post, at least 0."""
    return F.greatest(F.coalesce(engagement(), F.lit(0)), F.lit(0).cast("bigint"))


def fit_forecast(posts: DataFrame, prior: float = PRIOR_POSTS) -> DataFrame:
    """(handle, level): mean log engagement per author, drawn to that of all posts, which a null handle has.

    Engagement spans orders of magnitude, so logarithms keep a few hits from
    deciding an author's level.  Posts without an author count for all only.
    """
    amounts = posts.select(handle_of().alias("handle"), F.log1p(received()).alias("amount"))
    authors = amounts.groupBy("handle").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n"))
    everyone = authors.agg((F.sum("total") / F.sum("n")).alias("level"))
    levels = authors.where("handle IS NOT NULL").select(
        "handle", ((F.col("total") + everyone.scalar() * prior) / (F.col("n") + prior)).alias("level")
    )
    return levels.unionByName(everyone.withColumn("handle", F.lit(None).cast("string")))


def forecast(posts: DataFrame, model: DataFrame) -> DataFrame:
    """`posts` with `predicted` engagement; authors that the model does not know get the level of all, 0 if it knows none."""
    everyone = model.where("handle IS NULL").agg(F.max("level")).scalar()
    known = model.where("handle IS NOT NULL").select(F.col("handle").alias("_handle"), F.col("level").alias("_level"))
    rows = posts.join(known, handle_of() == F.col("_handle"), "left")
    return rows.withColumn("predicted", F.expm1(F.coalesce("_level", everyone, F.lit(0.0)))).drop("_handle", "_level")

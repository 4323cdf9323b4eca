"""Influence of accounts: who is mentioned by accounts that are themselves much mentioned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import strip_ws
from ..session import ensure_checkpoint_dir

_MENTION = r"(?<![\p{L}\p{Nd}])@([\p{L}\p{Nd}_.]+)"


def mentions(text: Column | str = "text") -> Column:
    """Distinct handles that a text mentions, in lower case, without '@' and final dots."""
    handles = F.transform(
        F.regexp_extract_all(text, F.lit(_MENTION)), lambda found: F.lower(F.regexp_replace(found, r"\.+$", ""))
    )
    return F.array_distinct(F.filter(handles, lambda handle: handle != ""))


def mention_influence(posts: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """(handle, mentions, influence) of every author and every account mentioned by another.

    `mentions` counts posts of others with the handle.  `influence` is the share
    of time that a reader spends there who follows mentions, each as likely as
    its author makes it, and with probability 1 - `damping`, or where an account
    mentions nobody, goes on at any account.  It sums to 1.

    Going on anywhere adds the same to all, so only what mentions pass on is
    iterated, until no value changes by more than `tolerance` of itself; the
    result is scaled at the end.  Each pass ends in a checkpoint.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    written = posts.select(F.lower(strip_ws("user_name")).alias("author"), "text").where("author <> ''")
    named = written.select("author", F.explode_outer(mentions()).alias("handle"))
    pairs = named.groupBy("author", "handle").agg(F.count(F.lit(1)).alias("posts")).checkpoint()
    links = pairs.where("handle <> author")
    totals = links.groupBy("author").agg(F.sum("posts").alias("total"))
    links = links.join(totals, "author").select(
        "author", F.col("handle").alias("mentioned"), (F.col("posts") / F.col("total")).alias("share"), "posts"
    ).checkpoint()

    received = links.groupBy(F.col("mentioned").alias("handle")).agg(F.sum("posts").alias("mentions"))
    authors = pairs.select(F.col("author").alias("handle"), F.lit(0).cast("bigint").alias("mentions"))
    accounts = received.union(authors).groupBy("handle").agg(F.max("mentions").alias("mentions"))
    ranks = accounts.withColumn("rank", F.lit(1.0)).checkpoint()
    change = 1.0
    while change > tolerance:
        passed = links.join(ranks, F.col("author") == F.col("handle")).groupBy("mentioned").agg(
            (F.sum(F.col("rank") * F.col("share")) * damping).alias("passed")
        )
        ranks = ranks.join(passed, F.col("handle") == F.col("mentioned"), "left").select(
            "handle", "mentions", F.col("rank").alias("before"), (F.coalesce("passed", F.lit(0.0)) + 1).alias("rank")
        ).checkpoint()
        change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0] or 0.0
        ranks = ranks.drop("before")
    total = ranks.agg(F.sum("rank")).scalar()
    return ranks.select("handle", "mentions", (F.col("rank") / total).alias("influence"))

"""Every state that posts went through, so that reports can be repeated as of a past moment."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE_COLUMNS = ("post_id", "user_name", "text", "retweets", "likes", "ts", "score", "sentiment")


def post_states(lines: DataFrame) -> DataFrame:
    """One row per post and time at which lines of it landed: its state from then on.

    `lines` are scored lines whose `seq` follows `landed_at`.  Author and text come
    from the post's first line, the rest from the last one landed by then.  A
    state holds from `valid_from` until before `valid_to`, which is null for the
    current one.  Lines that landed together are combined before the shuffle.
    """
    first = F.min_by(F.struct("user_name", "text"), "seq")
    last = F.max_by(F.struct("retweets", "likes", "ts", "score", "sentiment"), "seq")
    landed = lines.groupBy("post_id", F.col("landed_at").alias("valid_from")).agg(first.alias("first"), last.alias("last"))
    order = Window.partitionBy("post_id").orderBy("valid_from")
    landed = landed.withColumn("valid_to", F.lead("valid_from").over(order)).withColumn("first", F.first("first").over(order))
    return landed.select("post_id", "valid_from", "valid_to", "first.*", "last.*")


def posts_as_of(states: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The current posts as they were at `moment`, from stored :func:`post_states`."""
    held = (F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
    return states.where(held).select(*STATE_COLUMNS)

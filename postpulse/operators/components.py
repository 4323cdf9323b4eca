"""Connected components of a graph given as a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a link.

    `links` has two columns of comparable ids, in either order; links of a node
    with itself, null ends and repeated links are ignored.  Returns
    (node, component); a node that is the smallest of its component is included.

    Alternating star contraction: every node hands its larger neighbours to its
    smallest neighbour, then every node hands its smaller neighbours there too,
    until only stars around the smallest nodes are left.  Links that are stars
    already take no pass, and the number of passes grows with the logarithm of
    the longest path.  Each pass is cut off by a
    reliable checkpoint, so lost executors do not repeat earlier passes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    stars = (
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct()
        .checkpoint()
    )
    while not _all_stars(stars):
        stars = _small_star(_large_star(stars)).checkpoint()
    roots = stars.select(F.col("lo").alias("node")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour or is the smallest of its own."""
    ends = links.select(F.col("hi").alias("node"), "lo").union(links.select("lo", F.lit(None)))
    nodes = ends.groupBy("node").agg(
        F.min("lo").alias("low"), F.max("lo").alias("high"), F.count_if(F.col("lo").isNull()).alias("below")
    )
    return nodes.where("low < high or (low is not null and below > 0)").isEmpty()


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(stars.select("lo", "hi"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = both.where("v > u").join(lowest, "u")
    return larger.select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    lowest = stars.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = stars.join(lowest, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(lowest.select("hi", F.col("m").alias("lo"))).distinct()

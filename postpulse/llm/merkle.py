"""Merkle-tree fingerprints of texts, whose roots test equality and whose branches locate edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of the longest leaf.
LEAF = 128
#: Characters at the start of a text whose leaves are single words, so that short texts have several.
HEAD = 64
#: Leaves in a section.
SECTION = 16
#: Hex digits kept of a section's and of a leaf's hash; the root keeps all 64.
CODE = 8


def leaves(text: Column) -> Column:
    """Hashes of a text's pieces, in order; an empty text has none.

    Pieces end where the text itself says so: after line breaks, sentence marks
    and words that end in d or y.  An insertion thus changes the pieces around it
    and not those after.  In the first HEAD characters they end after every word,
    and first after three characters, which even the shortest edited texts keep.
    """
    words = r"\A[^\n]{1,3}|\S{1,12}\s?|\s"
    parts = rf"[^\n]{{0,{LEAF - 2}}}?(?:[.!?;:dy] |[。！？\n])|[^\n]{{1,{LEAF}}}"
    pieces = F.concat(
        F.regexp_extract_all(F.left(text, F.lit(HEAD)), F.lit(words), F.lit(0)),
        F.regexp_extract_all(F.substring(text, HEAD + 1, 2**31 - 1), F.lit(parts), F.lit(0)),
    )
    return F.transform(pieces, lambda piece: F.left(F.sha2(piece, 256), F.lit(CODE * 2)))


def fingerprint(hashes: Column) -> Column:
    """`root:section:section...` from `leaves`; a section is its own code, then those of its leaves."""
    starts = F.when(F.size(hashes) > 0, F.sequence(F.lit(1), F.size(hashes), F.lit(SECTION))).otherwise(
        F.array().cast("array<int>")
    )
    sections = F.transform(starts, lambda start: F.slice(hashes, start, F.lit(SECTION)))
    branches = F.transform(sections, lambda own: F.sha2(F.array_join(own, ""), 256))
    codes = F.transform(sections, lambda own: F.array_join(F.transform(own, lambda leaf: F.left(leaf, F.lit(CODE))), ""))
    shown = F.zip_with(branches, codes, lambda branch, own: F.concat(F.left(branch, F.lit(CODE)), own))
    return F.concat_ws(":", F.sha2(F.array_join(branches, ""), 256), shown)


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct leaves that two texts have in common, from 0 to 1; two empty texts are alike."""
    own, other = F.size(F.array_distinct(a)), F.size(F.array_distinct(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(own + other == 0, F.lit(1.0)).otherwise(2 * common / F.greatest(own + other, F.lit(1)))


def differing_sections(a: Column, b: Column) -> Column:
    """Numbers of the sections, from 0, whose branches differ between two fingerprints."""
    first, second = F.split(a, ":"), F.split(b, ":")
    last = F.greatest(F.size(first), F.size(second)) - 1
    places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    changed = F.filter(places, lambda i: ~F.get(first, i).eqNullSafe(F.get(second, i)))
    return F.transform(changed, lambda i: i - 1)


def with_next(rows: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Add `next_<column>`: the values of the row with the next larger `order`; after the last comes the first.

    Rows are dealt into ranges of `order`, each sorted on its own; the first row
    of a range is also sent to the end of the range before.  `order` must not be
    null.  There are no more ranges than shuffle partitions, so the table of their
    first rows is small enough for every task.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)] or [0.5]
    bounds = rows.select(F.percentile_approx(order, shares, 10_000).alias("bounds")).first()["bounds"] or []
    limits = F.lit(sorted(set(bounds))).cast("array<long>")
    dealt = rows.withColumn("_range", F.size(F.filter(limits, lambda limit: limit < F.col(order))))
    first = dealt.groupBy("_range").agg(F.min(order).alias("_first"))
    ranges = Window.orderBy("_range")
    before = F.coalesce(F.lag("_range").over(ranges), F.max("_range").over(Window.partitionBy()))
    first = first.select("_first", before.alias("_before"))
    guests = dealt.join(F.broadcast(first), F.col(order) == F.col("_first")).withColumn("_range", F.col("_before"))
    both = dealt.withColumn("_guest", F.lit(False)).union(
        guests.select(*rows.columns, "_range", F.lit(True).alias("_guest"))
    )
    line = Window.partitionBy("_range").orderBy("_guest", order, *columns)
    for column in columns:
        both = both.withColumn(f"next_{column}", F.lead(column).over(line))
    return both.where(~F.col("_guest")).drop("_range", "_guest")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited form of it, and tell how alike they are.

    The edit replaces the last quarter of the characters by as many of the start
    of the next document by id, or all it has; after the last comes the first.
    Returns one row per row of `docs`: (doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next, edited_sections).
    A null text is empty.  Rows without an id come first; rows that repeat an id
    follow each other by text.  Other columns are not read.
    """
    rows = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    )
    rows = rows.withColumn("place", F.coalesce("doc_id", F.lit(-(2**63))))
    rows = with_next(rows, "place", ["text"]).withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - cut), F.left("next_text", cut))
    rows = rows.withColumn("edited", edited).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        leaves(F.col("text")).alias("own"),
        leaves(F.col("edited")).alias("changed"),
        leaves(F.col("next_text")).alias("other"),
    )
    rows = rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("other")).alias("near_next"),
    )
    return rows.withColumn("edited_sections", differing_sections(F.col("fingerprint"), F.col("edited_fingerprint")))

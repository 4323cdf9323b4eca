"""The live path: scored post lines in arrival order, and the current state of each post.

Arrival order: a line's ``batch_id`` is the 0-based rank of its file by
(landed_at, src_file); its ``seq`` is the dense rank of accepted lines by
(landed_at, src_file, line_no), from 1, so copies of a line share a seq.

Current posts keep the first author and text and the last counts, time,
score and label of each post, by arrival order.  The fold is an aggregation
of partial states, so it can run over all versions at once, over a previous
snapshot plus a new batch, or over any split of the rows: the result is the
same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .intake import (
    LINE_KEY,
    RAW_COLUMNS,
    distinct_lines,
    drop_header,
    expand_copies,
    TYPED_COLUMNS,
    line_key_columns,
    typed_columns,
    with_typed,
)
from .ranking import row_number_by
from .scoring import WordTable, label, score_texts, scorer_tables

CURRENT_COLUMNS = (
    "post_id",
    "user_name",
    "text",
    "retweets",
    "likes",
    "ts",
    "score",
    "sentiment",
    "first_seq",
    "last_seq",
    "versions",
)


def file_batches(feed: DataFrame) -> DataFrame:
    """(landed_at, src_file, batch_id): each landed file's 0-based rank."""
    files = feed.select("landed_at", "src_file").distinct()
    return row_number_by(files, ["landed_at", "src_file"], "batch_id").withColumn(
        "batch_id", F.col("batch_id") - F.lit(1)
    )


def line_order(feed: DataFrame) -> DataFrame:
    """(src_file, line_no, batch_id, seq) of every distinct accepted line.

    Only the key and validation fields are read, so the text column is pruned
    from this scan.
    """
    keys = distinct_lines(feed).filter(F.col("reason").isNull()).select("landed_at", *LINE_KEY)
    keyed = keys.join(file_batches(feed), ["landed_at", "src_file"])
    return row_number_by(keyed.select("src_file", "line_no", "batch_id"), ["batch_id", "line_no"], "seq")


def checked_lines(feed: DataFrame, tables: WordTable) -> DataFrame:
    """Distinct non-header lines, raw and typed, with `reason`, `times` and `score`; rejected ones included.

    Copies are exact, so they collapse by all their fields, in every task before
    the shuffle; that also spreads the lines over the cluster however few files
    they came in.
    """
    raw = drop_header(feed).select(*line_key_columns(), *RAW_COLUMNS)
    once = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("times"))
    typed = with_typed(once).select(*LINE_KEY, *RAW_COLUMNS, *TYPED_COLUMNS, "times")
    return score_texts(typed, LINE_KEY, tables)


def accepted_scores(checked: DataFrame, *more: str) -> DataFrame:
    """The accepted of :func:`checked_lines`, with `copies`, `score`, lower-case `sentiment` and columns `more`."""
    lines = checked.filter(F.col("reason").isNull())
    typed = lines.select(*LINE_KEY, "landed_at", *typed_columns(), F.col("times").alias("copies"), "score", *more)
    return typed.withColumn("sentiment", label("score"))


def scored_lines(feed: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Distinct accepted lines with `copies`, `score` and lower-case `sentiment`."""
    return accepted_scores(checked_lines(feed, scorer_tables(lexicon, modifiers)))


def arrived_lines(feed: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Distinct accepted, scored lines; `seq` orders them by arrival without numbering them.

    Enough for everything that only asks which version came first or last.
    """
    scored = scored_lines(feed, lexicon, modifiers)
    return scored.withColumn("seq", F.struct("landed_at", *LINE_KEY))


def batched_lines(feed: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Distinct accepted, scored lines with the `batch_id` of their file."""
    return scored_lines(feed, lexicon, modifiers).join(file_batches(feed), ["landed_at", "src_file"])


def live_lines(feed: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Distinct accepted, scored lines with `seq`, `batch_id` and `copies`."""
    scored = scored_lines(feed, lexicon, modifiers)
    order = line_order(feed)
    return scored.join(order.hint("shuffle_hash"), list(LINE_KEY))


def live_scored(feed: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Every accepted line (copies repeated), scored, labelled and stamped with its batch."""
    lines = live_lines(feed, lexicon, modifiers).select(
        "seq", "batch_id", "post_id", "user_name", "text", "retweets", "likes", "ts", "score", "sentiment", "copies"
    )
    return expand_copies(lines)


def version_states(lines: DataFrame) -> DataFrame:
    """Turn scored lines (seq, ..., copies) into partial current-post states."""
    weight = F.col("copies") if "copies" in lines.columns else F.lit(1).cast("bigint")
    return lines.select(
        "post_id",
        "user_name",
        "text",
        "retweets",
        "likes",
        "ts",
        "score",
        "sentiment",
        F.col("seq").alias("first_seq"),
        F.col("seq").alias("last_seq"),
        weight.cast("bigint").alias("versions"),
    )


def fold_states(states: DataFrame) -> DataFrame:
    """Combine partial states into one current row per post.

    First author and text come from the smallest first_seq, the rest from the
    largest last_seq; structs keep a chosen row's nulls.  Partial aggregation
    runs map-side, so a post with very many versions is combined before the
    shuffle.
    """
    first = F.struct("user_name", "text")
    last = F.struct("retweets", "likes", "ts", "score", "sentiment")
    folded = states.groupBy("post_id").agg(
        F.min_by(first, "first_seq").alias("_first"),
        F.max_by(last, "last_seq").alias("_last"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.sum("versions").alias("versions"),
    )
    return folded.select(
        "post_id",
        "_first.user_name",
        "_first.text",
        "_last.retweets",
        "_last.likes",
        "_last.ts",
        "_last.score",
        "_last.sentiment",
        "first_seq",
        "last_seq",
        "versions",
    )


def current_posts_from_lines(lines: DataFrame) -> DataFrame:
    return fold_states(version_states(lines))


def current_posts(feed: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """One current row per post over all accepted lines."""
    return current_posts_from_lines(live_lines(feed, lexicon, modifiers))


def fold_snapshot(snapshot: DataFrame | None, batch_lines: DataFrame) -> DataFrame:
    """New snapshot = previous snapshot folded with one batch of scored lines."""
    states = version_states(batch_lines)
    if snapshot is not None:
        states = snapshot.select(*CURRENT_COLUMNS).unionByName(states)
    return fold_states(states)

"""Find license notices: exact phrases, and blocks of words that contain most of a known notice.

Blocks and notices are sets of words, joined by containment.  Words are ordered by how
many texts hold them, rarest first.  A block that contains enough of a notice holds at
least one of its few rarest words, so only the surroundings of those words are cut out,
as long as the notice reaches, and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: Phrases whose words must stand consecutively, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Wording of common notices: label, text, and phrases that a block needs to have this label and not another license's.
NOTICES = (
    ("mit", "Released under the MIT License", ("mit license",)),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("person obtaining",),
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0", ("apache license", "2 0")),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    (
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("noncommercial",),
    ),
    (
        "gpl-3",
        "This work is licensed under the GNU General Public License, version 3",
        ("gnu general public license", "version 3"),
    ),
    (
        "gpl-3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
        ("gnu general public license", "version 3"),
    ),
    ("bsd", "Released under the BSD License", ("bsd license",)),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        (),
    ),
    ("all-rights-reserved", "All rights reserved", ("all rights reserved",)),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_IN_WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"[{_IN_WORD}]+"), F.lit(0))


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str, Sequence[str]]] = NOTICES,
    containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Label documents with the licenses they name.

    Returns one row per row of `docs`: (doc_id, n_words, n_base, first_word,
    last_word, base_labels, labels, score).  n_base counts the places of the
    phrases, first_word and last_word are the smallest and largest word number
    where one starts.  `score` is the largest share of a notice's distinct words that
    stand within as many consecutive words as the notice has, across line breaks; it
    counts from `containment` on, and is 1 where one of `phrases` stands, else 0.
    `labels` adds the labels of notices found so, if the telling phrases stand
    there as well.  Words are runs of digits, letters and non-ASCII
    characters; A-Z count as a-z.  A null text is empty.  Rows that
    repeat an id share the labels of notices; rows without an id have phrases
    only.  Other columns are not read.
    """
    rows = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    )
    found = notice_matches(rows, notices, containment)
    found = found.groupBy("id").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    own = rows.select(
        "doc_id",
        F.regexp_count("text", F.lit(f"[{_IN_WORD}]+")).cast("long").alias("n_words"),
        _phrase_places(F.col("text"), phrases).alias("places"),
    )
    none = F.array().cast("array<string>")
    base = F.array_sort(F.array_distinct(F.coalesce("places.label", none)))
    own = own.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"),
        F.array_max("places.at").cast("long").alias("last_word"),
        base.alias("base"),
    )
    return own.join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("more", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def _stands(words: Column, phrase: str) -> Column:
    """Word numbers, from 0, where a phrase starts."""
    parts = phrase.split()
    last = F.size(words) - len(parts)
    numbers = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.filter(
        numbers,
        lambda i: (F.get(words, i) == parts[0])
        & (F.slice(words, i + 1, F.lit(len(parts))) == F.array(*map(F.lit, parts))),
    )


def _where_possible(text: Column, phrases: Iterable[str], found: Callable[[Column], Column]) -> Column:
    """The array `found(words)`, null where no phrase can be; only then is the text cut into words."""
    gap = f"[^{_IN_WORD}]+"
    possible = text.rlike("(?i)" + "|".join(gap.join(phrase.split()) for phrase in phrases))
    # Through an array of one, the words are cut once for all phrases.
    return F.when(possible, F.flatten(F.transform(F.array(_words(text)), found)))


def _phrase_places(text: Column, phrases: Mapping[str, str]) -> Column:
    """Array of (at, label), null where no phrase can be."""

    def places(words: Column) -> Column:
        return F.concat(*(
            F.transform(_stands(words, phrase), lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))
            for phrase, label in phrases.items()
        ))

    return _where_possible(text, phrases, places)


def _blocks(text: Column, marks: Sequence[str], reach: int) -> Column:
    """Array of (mark, at, words): each place of a mark with up to `reach` words before it and from it on.

    `at` is the mark's place in the block.  Null where no mark can be.
    """

    def around(words: Column) -> Column:
        def block(i: Column) -> Column:
            start = F.greatest(i - reach, F.lit(0))
            own = F.slice(words, start + 1, i - start + reach)
            return F.struct(F.get(words, i).alias("mark"), (i - start).alias("at"), own.alias("words"))

        numbers = F.sequence(F.lit(0), F.size(words) - 1)
        return F.transform(F.filter(numbers, lambda i: F.get(words, i).isin(*marks)), block)

    return _where_possible(text, marks, around)


def rarest_words(rows: DataFrame, notices: DataFrame, containment: float) -> DataFrame:
    """Each notice (words, ...) once for each of its words of which a block with `containment` of them has one.

    Adds `mark`, the word, and `least`, how many different words such a block shares with the notice.
    """
    each = notices.select("notice", F.explode(F.array_distinct("words")).alias("mark"))
    vocabulary = [r["mark"] for r in each.select("mark").distinct().collect()]
    held = rows.select(F.explode(F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, vocabulary)))).alias("mark"))
    texts = held.groupBy("mark").agg(F.count(F.lit(1)).alias("texts"))
    order = F.sort_array(F.collect_list(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "mark")))
    ordered = each.join(texts, "mark", "left").groupBy("notice").agg(order.alias("order"))
    ordered = ordered.withColumn("least", F.ceil(F.size("order") * F.lit(containment) - 1e-9).cast("int"))
    first = F.slice("order.mark", F.lit(1), F.size("order") - F.col("least") + 1)
    return notices.join(ordered.select("notice", "least", F.explode(first).alias("mark")), "notice")


def notice_matches(
    rows: DataFrame, notices: Sequence[tuple[str, str, Sequence[str]]], containment: float
) -> DataFrame:
    """(id, label, share): notices that (doc_id, text) hold, perhaps with small changes.

    `label` is null where a telling phrase is missing.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    none = F.array().cast("array<string>")
    listed = F.array(*(
        F.struct(
            F.lit(number).alias("notice"), F.lit(label).alias("label"), F.lit(text).alias("text"),
            (F.array(*map(F.lit, telling)) if telling else none).alias("telling"),
        )
        for number, (label, text, telling) in enumerate(notices)
    ))
    known = rows.sparkSession.range(1).select(F.inline(listed)).withColumn("words", _words(F.col("text")))
    # One row per notice and rare word of it, however many texts there are.
    known = rarest_words(rows, known, containment).checkpoint()
    known = known.select("label", "telling", "least", "mark", F.size("words").alias("length"), F.array_distinct("words").alias("known"))
    marks = sorted(r["mark"] for r in known.select("mark").distinct().collect())
    reach = known.agg(F.max("length")).first()[0]

    blocks = rows.where(F.col("doc_id").isNotNull()).select("doc_id", F.explode(_blocks(F.col("text"), marks, reach)).alias("b"))
    pairs = blocks.select("doc_id", "b.*").join(F.broadcast(known), "mark")
    pairs = pairs.where(F.size(F.array_intersect("words", "known")) >= F.col("least"))

    def match(start: Column) -> Column:
        run = F.slice("words", start + 1, F.col("length"))
        line = F.concat(F.lit(" "), F.array_join(run, " "), F.lit(" "))
        told = F.forall("telling", lambda phrase: F.contains(line, F.concat(F.lit(" "), phrase, F.lit(" "))))
        return F.struct(F.size(F.array_intersect(run, F.col("known"))).alias("shared"), told.alias("told"))

    starts = F.sequence(F.greatest(F.col("at") - F.col("length") + 1, F.lit(0)), F.col("at"))
    found = F.filter(F.transform(starts, match), lambda m: m["shared"] >= F.col("least"))
    pairs = pairs.select("doc_id", "label", F.size("known").alias("size"), found.alias("found")).where(F.size("found") > 0)
    return pairs.select(
        F.col("doc_id").alias("id"),
        F.when(F.exists("found", lambda m: m["told"]), F.col("label")).alias("label"),
        (F.array_max("found.shared") / F.col("size")).alias("share"),
    )

"""Find phrases whose words stand together more often than chance has it, by language.

Counts are kept as stripes: a phrase, and a counter of the words that follow it.
Each task adds up stripes of its own texts, and Spark merges them word by word.
The merged stripes give the count of every longer phrase, the total of the phrase
that they belong to, and its most frequent extension, which tells whether it only
ever occurs as part of a longer one.

A phrase is no more frequent than the parts of up to three words in it.  So a first
pass counts those by a hash, and stripes leave out what cannot be frequent.  A bitmap
of fixed size tells tasks which hashes may be: it can let a rare phrase through,
whose exact count then settles it, but never holds a frequent one back.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .shingles import mix

#: Bits of the map of hashes that may be frequent.
BITS = 1 << 26
#: Words of the longest parts that are counted by hash.
PART = 3
#: Bytes of text that are counted at once.
PIECE = 2 << 20
#: Entries of stripes that a task holds before it hands them on.
HELD = 1 << 18

_BREAK = re.compile(rb"[.,;:!?\x0A-\x0D]")


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Stripes (lang, prefix, next): what follows each phrase at least `least` times, as an array of (word, n).

    The empty prefix has the counts of single words, and there the empty word
    counts all of them.  Phrases have up to `longest` words and end at punctuation
    and line breaks.  A-Z count as a-z, null texts are empty, and a null language
    is `und`.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"), F.encode(F.col(f"`{text_col}`"), "utf-8").alias("text")
    ).where("text IS NOT NULL")
    parts = frequent_parts(texts, least)
    entries = texts.mapInArrow(
        lambda batches: _count_stripes(batches, longest, parts.value), "lang string, prefix string, word array<string>, n array<long>"
    ).select("lang", "prefix", F.inline(F.arrays_zip("word", "n")))
    entries = entries.groupBy("lang", "prefix", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return entries.groupBy("lang", "prefix").agg(F.collect_list(F.struct("word", "n")).alias("next")).checkpoint()


def frequent_parts(texts: DataFrame, least: int) -> Broadcast:
    """The bitmap of parts that may occur `least` times; at most BITS bits reach the driver."""
    counts = texts.mapInArrow(_count_parts, "part long, n long").groupBy("part").agg(F.sum("n").alias("n"))
    blocks = counts.where(F.col("n") >= least).select(F.expr(f"part & {BITS - 1}").alias("place")).groupBy(F.expr("place div 32").alias("block"))
    found = blocks.agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 32 AS int))")).alias("bits")).toPandas()
    bits = np.zeros(BITS // 32, dtype=np.uint32)
    bits[found["block"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return texts.sparkSession.sparkContext.broadcast(bits)


def pieces(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Words of the texts, about PIECE bytes at a time, with a full stop wherever a phrase must end."""
    held, size = [], 0
    for text in texts:
        start = 0
        while start < len(text):
            cut = _BREAK.search(text, start + PIECE)
            end = cut.end() if cut else len(text)
            # Bytes are lower-cased in ASCII only.
            held.append(_BREAK.sub(b" . ", text[start:end].lower()))
            size += end - start
            start = end
            if size >= PIECE:
                yield b" . ".join(held).split()
                held, size = [], 0
    if held:
        yield b" . ".join(held).split()


class Numbered:
    """Words of a piece as numbers, 0 where a phrase must end, and the places where phrases of one word start."""

    def __init__(self, words: Sequence[bytes]):
        numbers: dict[bytes, int] = defaultdict(count(1).__next__, {b".": 0})
        self.word = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
        self.size = len(numbers)
        self.hash = np.fromiter(map(crc32, numbers), dtype=np.uint64, count=self.size)
        self.at = np.flatnonzero(self.word)

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For parts of one word, of two and so on up to PART: the places where they start, and a hash of each."""
        at = self.at
        part = mix(self.hash[self.word[at]])
        for length in range(1, PART + 1):
            yield at, part.view(np.int64)
            inside = np.append(self.word, 0)[np.minimum(at + length, len(self.word))] > 0
            at = at[inside]
            part = mix(part[inside] + self.hash[self.word[at + length]])


def _count_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in pieces(batch.column("text").to_pylist()):
            for _, part in Numbered(words).parts():
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(part, return_counts=True)], names=["part", "n"])


def phrases_in(words: Sequence[bytes], longest: int, frequent: np.ndarray) -> Iterator[tuple[bytes, bytes, int]]:
    """(prefix, word, n) for every phrase of up to `longest` words whose parts may be frequent."""
    own = Numbered(words)
    # Where a part starts that may be frequent, by its length; a longer phrase needs all of its longest parts.
    open_ = np.zeros((PART + 1, len(words) + 1), dtype=bool)
    for length, (at, part) in enumerate(own.parts(), start=1):
        place = part & (BITS - 1)
        open_[length, at] = frequent[place >> 5] >> (place & 31).astype(np.uint32) & 1
    at, code = own.at, np.zeros(len(own.at), dtype=np.int64)
    for length in range(1, longest + 1):
        known = min(length, PART)
        kept = open_[known, at + length - known]
        # Phrases of one length have the same code where they are the same.
        at = at[kept]
        code = code[kept] * own.size + own.word[at + length - 1]
        _, first, code, n = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
        for i, times in zip(at[first].tolist(), n.tolist()):
            yield b" ".join(words[i : i + length - 1]), words[i + length - 1], times


def _count_stripes(batches: Iterable[pa.RecordBatch], longest: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    stripes: dict[tuple[str, bytes], Counter[bytes]] = defaultdict(Counter)
    held = 0
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            texts[lang].append(text)
        for lang, own in texts.items():
            for words in pieces(own):
                stripes[lang, b""][b""] += len(words) - words.count(b".")
                for prefix, word, n in phrases_in(words, longest, frequent):
                    stripes[lang, prefix][word] += n
                    held += 1
                if held > HELD:
                    yield _rows(stripes)
                    stripes.clear()
                    held = 0
    yield _rows(stripes)


def _rows(stripes: dict[tuple[str, bytes], Counter[bytes]]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, stripes.values())]).astype(np.int32)
    words = pa.array([word for stripe in stripes.values() for word in stripe], pa.binary()).cast(pa.string())
    counts = pa.array([n for stripe in stripes.values() for n in stripe.values()], pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang for lang, _ in stripes], pa.string()),
            pa.array([prefix for _, prefix in stripes], pa.binary()).cast(pa.string()),
            pa.ListArray.from_arrays(ends, words),
            pa.ListArray.from_arrays(ends, counts),
        ],
        names=["lang", "prefix", "word", "n"],
    )


def collocations(
    docs: DataFrame, longest: int = 5, least: int = 100, most: int = 2000, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `most` strongest phrases of each language.

    A phrase of two to `longest` words occurs `a` times, at least `least`.  Cut in
    two, its parts occur l and r times among n words in all, and it scores
    floor(1000 * a * n / (l * r)); the cut with the lowest score counts, the first
    among equals.  Phrases that occur only within one longer phrase are left out.
    Equal scores go by a, then by phrase.  Texts, words and languages are read as
    in `frequent_phrases`; other columns are not read.  Without a frequent phrase
    the result is empty.
    """
    stripes = frequent_phrases(docs, longest, least, lang_col, text_col)
    phrase = F.ltrim(F.concat_ws(" ", "prefix", "word"))
    found = stripes.select("lang", "prefix", F.inline("next")).select("lang", phrase.alias("phrase"), "n")
    found = found.withColumn("words", F.size(F.split("phrase", " "))).checkpoint()
    totals = found.where("phrase = ''").select("lang", F.col("n").alias("total"))

    # What follows a phrase most often is in its own stripe; what stands before it, in those of longer phrases.
    after = stripes.where("prefix <> ''").select("lang", F.col("prefix").alias("phrase"), F.array_max("next.n").alias("n"))
    before = found.where("words > 2").select("lang", F.regexp_replace("phrase", "^[^ ]+ ", "").alias("phrase"), "n")
    longer = after.union(before).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    whole = found.where("words > 1").join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n")

    split = F.split("phrase", " ")
    cuts = whole.select("lang", "phrase", F.col("n").alias("a"), split.alias("split"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("split", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("split", F.col("k") + 1, F.size("split")), " ").alias("rest"),
    )
    counts = found.select("lang", "phrase", "n")
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # Decimals hold the products, which can pass 64 bits.
    exact = "(1000BD * cast(a AS decimal(15)) * cast(total AS decimal(18))) div (cast(l AS decimal(18)) * cast(r AS decimal(18)))"
    scored = cuts.join(totals, "lang").select("*", F.expr(exact).alias("score"))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

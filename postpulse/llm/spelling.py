"""Group spelling variants: words one letter apart, each led to the much more frequent one.

One edit changes the letter counts of a word little: by one for a letter put in
or left out, by two for one replaced.  So products of letter-count matrices give
all pairs that can be near, and only those are compared letter by letter.  One
edit also leaves either the first or the last half of a word as it was, so only
words that share one of these are multiplied, in tiles of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: Words that one call compares; a block with more of them is cut into tiles, which meet in pairs.
TILE = 16_384
#: Words of small blocks that are multiplied together.
SHARED = 1024
#: Words, counted once per block, that a task compares.
TASK = 1 << 16
#: Rows of a matrix product that are held at once.
STRIP = 512
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 1 << 18
#: Columns of the letter counts; letters that share one only bring more pairs to compare.
COLUMNS = 32

_NEAR = "word string, n_near long, best_n long, best string"


def count_words(docs: DataFrame, least_letters: int = 7, text_col: str = "text") -> DataFrame:
    """(word, n): runs of Latin letters in whole texts, A-Z as a-z, and how often each occurs.

    Shorter runs are left out, and null texts have none.  Tasks add up their own words first.
    """
    run = re.compile(r"[a-zÀ-ÿ]{%d,}" % least_letters)

    def count(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for part in parts:
            for text in part["text"].dropna():
                # Bytes are lower-cased in ASCII only.
                counts.update(run.findall(text.encode().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    counted = docs.select(F.col(f"`{text_col}`").alias("text")).mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def group_spellings(words: DataFrame, dominance: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of `words` (word, n), which holds no word twice.

    Two words are near if one inserted, deleted or replaced letter makes one the
    other; n_near counts them.  `form` is the most frequent near word, the first
    by code point among equals, if it is at least `dominance` times as frequent as
    the word itself, else null; form_n is its count.  `root` is where forms lead
    in the end, the word itself without any.  Rows without a word or count, and
    empty words, are left out.  Other columns are not read.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", F.col("n").cast("long").alias("n")).where("word <> '' AND n IS NOT NULL").checkpoint()
    near = near_words(words).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("top")
    )
    led = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("top.less") >= F.col("n") * dominance, F.struct("top.best", (-F.col("top.less")).alias("n"))).alias("form"),
    ).checkpoint()
    roots = follow(led.where("form IS NOT NULL").select("word", F.col("form.best").alias("root")))
    return led.join(roots, "word", "left").select(
        "word", F.col("form.best").alias("form"), F.coalesce("root", "word").alias("root"),
        "n", "n_near", F.col("form.n").alias("form_n"),
    )


def follow(links: DataFrame) -> DataFrame:
    """(word, root): where each word's links lead in the end; every word has one link, and none lead in a circle.

    Each pass doubles how far links reach.
    """
    while True:
        links = links.checkpoint()
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = links.join(onward, "root", "left")
        if longer.where("next IS NOT NULL").isEmpty():
            return links
        links = longer.select("word", F.coalesce("next", "root").alias("root"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best): near words of each word in one tile; a pair is found in one tile only.

    A block holds the words of m letters and those of one letter more that share
    their first, or last, m div 2 letters.  Small blocks of the same m are
    compared together.
    """
    sides = [
        F.struct(
            size.alias("letters"), F.lit(last).alias("last"),
            F.xxhash64((F.right if last else F.left)("word", F.expr(f"{text} div 2"))).alias("half"),
        )
        for text, size in (("length(word)", F.length("word")), ("(length(word) - 1)", F.length("word") - 1))
        for last in (False, True)
    ]
    length, block = ["letters", "last"], ["letters", "last", "half"]
    routed = words.select("word", "n", F.explode(F.array(*sides)).alias("block")).select("word", "n", "block.*")
    # A pair needs a word of the shorter length and another one.
    short = F.count_if(F.length("word") == F.col("letters"))
    sizes = routed.groupBy(*block).agg(F.count(F.lit(1)).alias("size"), short.alias("short"))
    sizes = sizes.where("size > 1 AND short > 0").checkpoint()
    small = sizes.where(F.col("size") <= SHARED).groupBy(*length).agg(F.ceil(F.sum("size") / SHARED).alias("shares"))
    placed = sizes.join(small, length, "left").select(
        *block,
        F.when(F.col("size") <= SHARED, F.pmod("half", "shares")).otherwise(F.col("half")).alias("place"),
        F.ceil(F.col("size") / TILE).cast("int").alias("tiles"),
    )
    dealt = routed.join(placed, block).withColumn("tile", F.pmod(F.xxhash64("word", F.lit(1)), F.col("tiles")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    pairs = dealt.select("*", others).select(
        "word", "n", *block, "place", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    )
    # Products take long for their few bytes, so the number of tasks follows that of words.
    rows = sizes.agg(F.sum("size")).first()[0] or 0
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, rows // TASK)
    tile = [*length, "place", "low", "high"]
    return pairs.repartition(tasks, *tile).groupBy(*tile).applyInPandas(_near_in_tile, _NEAR)


def _letters(words: np.ndarray, size: int) -> np.ndarray:
    """Code points, one word of `size` letters a row."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), size)


def _counts(letters: np.ndarray) -> np.ndarray:
    """Letter counts, one word a row."""
    rows, columns = np.arange(len(letters))[:, None], letters % COLUMNS
    cells = np.bincount((rows * COLUMNS + columns).ravel(), minlength=len(letters) * COLUMNS)
    return cells.reshape(-1, COLUMNS).astype(np.float32)


def _close(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two matrices of letter counts whose squared distance is at most two."""
    own, other = (a * a).sum(1), (b * b).sum(1) - 2
    found = [np.nonzero(2 * (a[i : i + STRIP] @ b.T) >= own[i : i + STRIP, None] + other) for i in range(0, len(a), STRIP)]
    return np.concatenate([i + STRIP * k for k, (i, _) in enumerate(found)]), np.concatenate([j for _, j in found])


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one edit makes each row of `a` the same row of `b`, which is as long or one letter longer."""
    size = a.shape[1]
    if b.shape[1] == size:
        return (a != b).sum(1) == 1
    first = np.logical_and.accumulate(a == b[:, :size], axis=1).sum(1)
    last = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return first + last >= size


def _near_in_tile(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Near words among those of two tiles, or of one if both are the same."""
    size, last, _, low, high = key
    half = size // 2
    # By code point, so that the first of equally frequent words comes first.
    rows = rows.sort_values("word", key=lambda words: words.str.encode("utf-32-be"), ignore_index=True)
    word, n, tile, block = (rows[c].to_numpy() for c in ("word", "n", "tile", "half"))
    short = np.array([len(w) == size for w in word], dtype=bool)
    found = []
    for longer in (False, True):
        left, right = np.flatnonzero(short), np.flatnonzero(short != longer)
        if not len(left) or not len(right):
            continue
        a, b = _letters(word[left], size), _letters(word[right], size + longer)
        i, j = _close(_counts(a), _counts(b))
        kept = (block[left[i]] == block[right[j]]) & (longer | (left[i] < right[j]))
        kept &= (low == high) | (tile[left[i]] != tile[right[j]])
        i, j = i[kept], j[kept]
        near = one_edit(a[i], b[j])
        if last:
            # Words that share their first half as well have met there.
            near &= (a[i, :half] != b[j, :half]).any(1)
        found.append(np.stack((left[i[near]], right[j[near]])))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=int)
    own, other = np.concatenate((pairs, pairs[::-1]), axis=1)
    order = np.lexsort((other, -n[other], own))
    own, other = own[order], other[order]
    firsts = np.flatnonzero(np.diff(own, prepend=-1))
    return pd.DataFrame({
        "word": word[own[firsts]], "n_near": np.diff(firsts, append=len(own)), "best_n": n[other[firsts]], "best": word[other[firsts]]
    })

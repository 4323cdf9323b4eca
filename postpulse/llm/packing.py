"""Pack tokenised documents into training sequences by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoder

#: Full sequences' worth of tokens that a task packs at a time.
WINDOWS = 128
#: Pieces of a sequence are at most this fraction of it, which lets sequences come out even.
FRACTION = 4


def pack_documents(
    docs: DataFrame,
    ranks: bytes,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, end each with `end_id`, and lay all ids into sequences.

    Returns one row per piece: (doc_id, start, length, ids, doc_tokens,
    sequence_id, offset).  `start` counts the document's ids before the piece,
    `ids` are little-endian unsigned 32-bit numbers, and `offset` is the place in
    the sequence; the pieces of a sequence follow each other from 0 without gaps.
    No sequence is longer than `capacity`.  A null or empty text is `end_id`
    alone; repeated rows and rows without an id are packed like others.  Other
    columns are not read.

    Each task packs the documents that it reads, so no text is shuffled, and a
    task that is run again gives the same sequences.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInPandas(
        lambda batches: _pack(batches, ranks, capacity, end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def _pack(batches: Iterator[pd.DataFrame], ranks: bytes, capacity: int, end_id: int) -> Iterator[pd.DataFrame]:
    encode = encoder(ranks)
    task = TaskContext.get()
    number = (task.partitionId() if task else 0) << 40
    held: list[tuple] = []
    size = 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
            ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4", copy=False)
            for start, length in _cuts(len(ids), capacity):
                held.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids)))
                size += length
                if size >= WINDOWS * capacity:
                    packed, number = _sequences(held, capacity, number)
                    yield packed
                    held, size = [], 0
    if held:
        yield _sequences(held, capacity, number)[0]


def _cuts(n: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces: full sequences, then even parts of the rest."""
    full = n - n % capacity
    for start in range(0, full, capacity):
        yield start, capacity
    parts = math.ceil((n - full) * FRACTION / capacity)
    for k in range(parts):
        low, high = (n - full) * k // parts, (n - full) * (k + 1) // parts
        yield full + low, high - low


def _sequences(pieces: list[tuple], capacity: int, number: int) -> tuple[pd.DataFrame, int]:
    rows = pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
    length = rows["length"].to_numpy()
    window = even_windows(length, capacity)
    order = np.argsort(window, kind="stable")
    rows, window, length = rows.iloc[order], window[order], length[order]
    before = np.cumsum(length) - length
    first = np.searchsorted(window, window)
    rows["sequence_id"], rows["offset"] = window + number, before - before[first]
    return rows, number + int(window[-1]) + 1


def even_windows(length: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, in as few windows as differencing fits within `capacity`."""
    full = length == capacity
    window = np.empty(len(length), dtype=np.int64)
    window[full] = np.arange(full.sum())
    rest = length[~full]
    if len(rest):
        k = math.ceil(rest.sum() / capacity)
        while np.bincount(parts := differencing(rest, k), rest).max() > capacity:
            k += 1
        window[~full] = np.unique(parts, return_inverse=True)[1] + full.sum()
    return window


def differencing(length: np.ndarray, k: int) -> np.ndarray:
    """Split pieces into `k` parts of nearly equal sums, by the largest differencing method.

    Every piece starts as a partition of its own, with k - 1 empty parts.  The two
    partitions with the largest differences are merged, the largest part of one
    with the smallest of the other, until one is left.
    """
    if k == 1:
        return np.zeros(len(length), dtype=np.int64)
    sums = np.zeros(k, dtype=np.int64)
    heap = []
    for i, n in enumerate(length.tolist()):
        own = sums.copy()
        own[-1] = n
        heap.append((-n, i, own))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heap[0]
        both = left + right[::-1]
        order = both.argsort(kind="stable")
        both = both[order] - both[order[0]]
        merges.append((a, b, order))
        heapq.heapreplace(heap, (-int(both[-1]), len(length) + len(merges) - 1, both))
    # From the last merge back, tell each partition which final window its parts went to.
    placed = {len(length) + len(merges) - 1: np.arange(k)} if merges else {0: np.arange(k)}
    for m in range(len(merges) - 1, -1, -1):
        a, b, order = merges[m]
        went = np.empty(k, dtype=np.int64)
        went[order] = placed.pop(len(length) + m)
        placed[a], placed[b] = went, went[::-1]
    return np.array([placed[i][-1] for i in range(len(length))])

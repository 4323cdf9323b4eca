"""Distinct word shingles of texts as 64-bit hashes, computed for many texts at once.

A word is a run of bytes that are not ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes hashed at a time.  Memory stays near 60 times this, however long a text is.
PIECE = 1 << 20
#: Bytes of text handed on as one batch.
BATCH = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word of `data`, piece by piece, cut at white space."""
    hashes, starts, low = [], [], 0
    while low < len(data):
        high = low + PIECE
        while high < len(data) and not _SPACE[data[high - 1]]:
            spaces = np.flatnonzero(_SPACE[data[max(low, high - PIECE) : high]])
            high = max(low, high - PIECE) + spaces[-1] + 1 if len(spaces) else high + PIECE
        piece = data[low:high]
        inside = np.zeros(len(piece) + 2, dtype=np.int8)
        inside[1:-1] = ~_SPACE[piece]
        change = np.diff(inside)
        first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        powers, inverse = _power_tables(max(len(piece), PIECE))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[_LOWER[piece]] * powers[: len(piece)], out=sums[1:])
        hashes.append((sums[last] - sums[first]) * inverse[first])
        starts.append(first + low)
        low = high
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return mix(np.concatenate(hashes)), np.concatenate(starts)


def batches(texts: Sequence[str | None]) -> Iterator[list[bytes]]:
    """The texts in UTF-8 (null: empty), in order, in lists of about BATCH bytes."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= BATCH:
            yield held
            held, size = [], 0
    if held:
        yield held


def shingle_sets(texts: Sequence[str | None], words: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of `words` words.

    A text with fewer words has one shingle, all of them; one without words has none.
    """
    for encoded in batches(texts):
        ends = np.cumsum([len(e) + 1 for e in encoded])
        hashes, starts = _word_hashes(np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8))
        bounds = [0, *np.searchsorted(starts, ends).tolist()]
        runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            runs = runs * _WORD_BASE + hashes[k : k + len(runs)]
        runs = mix(runs)
        for low, high in zip(bounds, bounds[1:]):
            if low == high:
                yield np.zeros(0, np.uint64)
            elif high - low < words:
                whole = high - low
                for h in hashes[low:high].tolist():
                    whole = (whole * int(_WORD_BASE) + h) % 2**64
                yield mix(np.array([whole], dtype=np.uint64))
            else:
                own = np.sort(runs[low : high - words + 1])
                yield own[np.append(True, own[1:] != own[:-1])]

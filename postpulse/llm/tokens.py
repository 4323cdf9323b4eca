"""Byte-level BPE token ids of texts."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Signs in a run of white space that are too many for the pattern, which steps back through all of them.
LONG = 50_000
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)
#: Names that stand for one id of their own, which the rank file leaves free.
SPECIAL = {"<|endoftext|>": 50256}


def read_ranks(path: str | None = None) -> bytes:
    """The rank file of the vocabulary, by default `byte_bpe_50k.tiktoken` in the folder TOKENIZER_DIR.

    Read once where the job starts and sent along with its tasks.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def encoder(ranks: bytes):
    """A function from text to its ids as an array of uint32; the name of a special token in a text is that token."""
    import tiktoken

    encoding = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=_vocabulary(ranks), special_tokens=SPECIAL)
    piece = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=_vocabulary(ranks), special_tokens={})

    def ids(text: str) -> Iterator[list[int]]:
        start = 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= LONG else ():
            # As by the pattern, a run is one piece without its last sign, which goes with what follows.
            ends = run.end() == len(text) or text.startswith(tuple(SPECIAL), run.end())
            end = run.end() if ends else run.end() - 1
            yield encoding.encode(text[start : run.start()], allowed_special="all")
            yield piece.encode_ordinary(text[run.start() : end])
            start = end
        yield encoding.encode(text[start:], allowed_special="all")

    return lambda text: np.frombuffer(array("I", chain.from_iterable(ids(text))), dtype=np.uint32)


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> np.ndarray:
    """Length in bytes of each token, by id."""
    vocabulary = _vocabulary(ranks) | {name.encode(): number for name, number in SPECIAL.items()}
    lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return lengths

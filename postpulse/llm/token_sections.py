"""Token counts of the sections of documents, from one encoding of the whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoder, token_bytes

#: Sections returned at a time.
ROWS = 20_000


def section_tokens(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Attribute the tokens of each whole text to its lines.

    Returns one row per line: (doc_id, section, start, stop, tokens, crossing).
    start and stop are character positions in the text; a line keeps its line
    break.  A token belongs to the line that holds its first byte, so the counts
    of a document add up to its tokens; `crossing` counts those that reach into
    the next line.  A null or empty text is one empty section without tokens.
    Repeated rows and rows without an id are counted like others.  Other columns
    are not read.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInPandas(
        lambda batches: _attribute(batches, ranks),
        "doc_id long, section long, start long, stop long, tokens long, crossing long",
    )


def _attribute(batches: Iterator[pd.DataFrame], ranks: bytes) -> Iterator[pd.DataFrame]:
    encode, lengths = encoder(ranks), token_bytes(ranks)
    columns = ["start", "stop", "tokens", "crossing"]
    for batch in batches:
        held, ids, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
            held.append(attribute(text or "", encode, lengths))
            ids.append(doc_id)
            size += len(held[-1])
            if size >= ROWS:
                yield _table(ids, held, columns)
                held, ids, size = [], [], 0
        if held:
            yield _table(ids, held, columns)


def _table(ids: list, held: list[np.ndarray], columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(np.concatenate(held), columns=columns)
    counts = [len(h) for h in held]
    out["doc_id"] = pd.Series(ids, dtype="Int64").repeat(counts).array
    out["section"] = np.concatenate([np.arange(n) for n in counts])
    return out[["doc_id", "section", *columns]]


def attribute(text: str, encode, lengths: np.ndarray) -> np.ndarray:
    """(start, stop, tokens, crossing) of each line, by joining token spans with line spans."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.concatenate(([0], breaks[breaks < len(data)]))
    stops = np.append(starts[1:], len(data))
    last = np.cumsum(lengths[encode(text)])
    first = np.concatenate(([0], last[:-1])) if len(last) else last
    line = np.searchsorted(starts, first, side="right") - 1
    crossing = np.bincount(line[last > stops[line]], minlength=len(starts))
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return np.column_stack(
        (characters[starts], characters[stops], np.bincount(line, minlength=len(starts)), crossing)
    )

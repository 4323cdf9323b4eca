"""Document quality from two views, text and page metadata, that teach each other.

Each view has a logistic classifier.  In every round it labels the pool documents
that it is sure of, and the other view learns from them.  Labelled documents
held back from both then calibrate the views and weigh them against each other.
The classifiers are fitted on a bounded sample; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shingles import PIECE

#: Labelled documents that the classifiers are fitted on, at most.
LABELLED = 8000
#: Unlabelled documents that the views may label for each other, at most.
POOL = 4000
ROUNDS = 4
#: How sure a view must be of a label that it hands on.
SURE = 0.97

# Kinds of bytes: other signs, lower case, upper case, digits, blanks, line breaks, then signs that
# repeat in tables, shouting and noise, and bytes of non-ASCII characters.
_KIND = np.zeros(256, dtype=np.int64)
for _kind, _bytes in enumerate(
    (range(97, 123), range(65, 91), range(48, 58), b" \t\r", b"\n", b"|", b"!", b"?", b".,;:", b"'\"()-", b"$%&*#@", b"<>/=", b"_~^+\\", b"[]{}", range(128, 256)),
    start=1,
):
    _KIND[list(_bytes)] = _kind
_KINDS = 16
_METADATA = 64


@dataclass(frozen=True)
class View:
    """A logistic classifier on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale @ self.weights[1:] + self.weights[0], -30, 30)


@dataclass(frozen=True)
class QualityModel:
    """Both views, and what their logits weigh in the calibrated probability of good quality."""

    text: View
    metadata: View
    blend: np.ndarray


def text_features(text: str | None) -> np.ndarray:
    """How kinds of characters follow each other in the whole text, and how far words repeat."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    pairs = np.zeros(_KINDS * _KINDS)
    for low in range(0, len(data), PIECE):
        kinds = _KIND[data[low : low + PIECE + 1]]
        pairs += np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=len(pairs))
    words = (text or "").split()
    same = sum(map(str.__eq__, words, words[1:])) / max(1, len(words))
    lengths = len(data) / max(1, len(words))
    rare = len(set(words)) / max(1, len(words))
    return np.concatenate((np.sqrt(pairs / max(1, len(data))), (same, rare, np.log1p(lengths))))


def metadata_features(*values: object) -> np.ndarray:
    """Hashed values of page metadata; numbers count by their order of magnitude."""
    features = np.zeros(_METADATA)
    for place, value in enumerate(values):
        if isinstance(value, (int, float)):
            value = int(np.log2(1 + abs(value)) * 2) if np.isfinite(value) else None
        features[crc32(f"{place}={value}".encode()) % _METADATA] += 1
    return features


def fit_view(features: np.ndarray, good: np.ndarray, penalty: float = 1.0, steps: int = 12) -> View:
    """Logistic regression by Newton's method."""
    mean, scale = features.mean(0), features.std(0) + 1e-3
    x = np.column_stack((np.ones(len(features)), (features - mean) / scale))
    ridge = np.full(x.shape[1], penalty)
    ridge[0] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return View(mean, scale, weights)


def co_train(text: np.ndarray, metadata: np.ndarray, label: np.ndarray, rounds: int = ROUNDS) -> QualityModel:
    """Fit both views; `label` is 1 for good, 0 for bad and -1 for pool documents."""
    known, pool = np.flatnonzero(label >= 0), np.flatnonzero(label < 0)
    held, taught = known[::4], np.setdiff1d(known, known[::4])
    views, own = (text, metadata), [label.copy(), label.copy()]
    for v in (0, 1):
        own[v][held] = -1
    fitted: list[View] = []
    for _ in range(rounds + 1):
        fitted = [fit_view(x[y >= 0], y[y >= 0]) for x, y in zip(views, own)]
        for v in (0, 1):
            logit = fitted[v].logit(views[v][pool])
            sure = np.abs(logit) >= np.log(SURE / (1 - SURE))
            own[1 - v][pool] = np.where(sure, logit > 0, -1)
    held = held if len(held) else taught
    logits = np.column_stack([view.logit(x[held]) for view, x in zip(fitted, views)])
    blend = fit_view(logits, label[held])
    slopes = blend.weights[1:] / blend.scale
    return QualityModel(*fitted, np.concatenate(([blend.weights[0] - blend.mean @ slopes], slopes)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("lang", "source", "n_chars"),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Learn from documents and `labels` (doc_id, quality: 1 good, 0 bad).

    At most LABELLED labelled and POOL unlabelled documents are used, chosen by a
    hash of their ids.  Labels that are null or of unknown documents are left
    out.  Without any label, every document counts as good.
    """
    ids = docs.select(F.col(f"`{id_col}`").alias("id")).where("id is not null").distinct()
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
    known = known.where("label in (0, 1)").groupBy("id").agg(F.min("label").alias("label"))
    order = F.xxhash64("id", F.lit(1))
    taught = ids.join(known, "id").orderBy(order, "id").limit(LABELLED)
    pool = ids.join(known, "id", "left_anti").orderBy(order, "id").limit(POOL).withColumn("label", F.lit(-1))
    # Both samples are bounded by their limits, so every task can hold them.
    chosen = F.broadcast(taught.union(pool))
    rows = _inputs(docs, metadata, text_col, F.col(f"`{id_col}`").alias("id")).join(chosen, "id")
    features = rows.mapInArrow(_sample, "id long, label int, text binary, metadata binary").toPandas()
    features = features.sort_values(["id", "text"], kind="stable").drop_duplicates("id")
    label = features["label"].to_numpy(dtype=np.int64)
    if not (label >= 0).any():
        zeros = [View(np.zeros(n), np.ones(n), np.zeros(n + 1)) for n in (len(text_features("")), _METADATA)]
        return QualityModel(*zeros, np.array([1.0, 0.0, 0.0]))
    text, other = (
        np.stack([np.frombuffer(x, dtype=np.float32) for x in features[c]]).astype(float) for c in ("text", "metadata")
    )
    return co_train(text, other, label)


def _inputs(docs: DataFrame, metadata: Sequence[str], text_col: str, other: Column) -> DataFrame:
    """What the views read, and one `other` column; none of `docs` itself, whose names might clash."""
    values = F.struct(*(F.col(f"`{c}`").alias(f"value{i}") for i, c in enumerate(metadata)))
    return docs.select(other, F.col(f"`{text_col}`").alias("_text"), values.alias("_metadata"))


def _views(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for text, metadata in zip(batch.column("_text"), batch.column("_metadata")):
        yield text_features(text.as_py()), metadata_features(*metadata.as_py().values())


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        views = [[x.astype(np.float32).tobytes() for x in pair] for pair in _views(batch)]
        text, metadata = zip(*views) if views else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").cast(pa.int64()), batch.column("label"), pa.array(text, pa.binary()), pa.array(metadata, pa.binary())],
            names=["id", "label", "text", "metadata"],
        )


def score_quality(
    docs: DataFrame, model: QualityModel, metadata: Sequence[str] = ("lang", "source", "n_chars"), text_col: str = "text"
) -> DataFrame:
    """(row, text_score, metadata_score, score): each whole row of `docs` as a struct, and its quality.

    Scores are probabilities of good quality: of each view alone, and of both
    calibrated together.  A null text is empty; null metadata is a value of its
    own.
    """
    rows = _inputs(docs, metadata, text_col, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    scores = [T.StructField(name, T.DoubleType()) for name in ("text_score", "metadata_score", "score")]
    return rows.mapInArrow(lambda batches: _score(batches, model), T.StructType([rows.schema["row"], *scores]))


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        text, metadata = map(np.stack, zip(*_views(batch)))
        logits = np.column_stack((model.text.logit(text.astype(np.float32)), model.metadata.logit(metadata)))
        both = model.blend[0] + logits @ model.blend[1:]
        scores = 1 / (1 + np.exp(-np.clip(np.column_stack((logits, both)), -30, 30)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *map(pa.array, scores.T)], names=["row", "text_score", "metadata_score", "score"]
        )

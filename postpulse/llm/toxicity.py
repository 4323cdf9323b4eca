"""Toxicity of documents by a support vector machine on gapped letter sequences.

The kernel of two words adds up the runs of four letters, gaps allowed, that both
hold, at a lower weight for each letter left out; so an insult stays close to
itself with letters put in, left out or set apart.  A sentence is the sum of its
words.  Landmark words span the machine's feature space (Nystroem's method).  As
its decision is linear there, it folds into one weight per letter sequence, which
scores any word without comparing it with the landmarks again.

Labels are of documents, and most sentences of a toxic document are harmless.  So
the machine is fitted several times, each time on the sentences that it finds
toxic and the most toxic one of every such document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cotraining import View, fit_view

#: Letters of a sequence, letters that it may reach over, and what it weighs less for each letter left out.
LETTERS, REACH, GAP = 4, 6, 0.6
#: Documents of each label that sentences are taken from, and sentences of each label, at most.
DOCUMENTS, SENTENCES = 4000, 20_000
#: Documents, others than those, that turn word scores into probabilities, at most.
CALIBRATION = 6000
LANDMARKS = 256
ROUNDS = 5
#: Words in a sentence; longer ones count as several.
SENTENCE_WORDS = 24
#: Letters compared at once; longer words are cut into overlapping parts, of which the most toxic counts.
WORD = 24
#: So many of a document's most toxic words decide.
TOP = 6
#: Words whose scores a task remembers.
KNOWN_WORDS = 1 << 18

# Letter codes: 0 for a word's ends, then letters without accents, which some digits and signs
# stand for, then all other letters, and what follows a word's end.
_CODES = {ord(c): i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz", start=1)}
for _plain, _signs in {
    "a": "àáâãäå@4", "c": "ç", "e": "èéêë3", "i": "ìíîï1", "n": "ñ", "o": "òóôõöø0", "s": "ß$5", "u": "ùúûü", "y": "ýÿ"
}.items():
    _CODES |= {ord(sign): _CODES[ord(_plain)] for sign in _signs}
_OTHER, _AFTER, _BASE = 27, 31, 32
_STEPS = [(0, *steps) for steps in combinations(range(1, REACH), LETTERS - 1)]
_SPACED = re.compile(r"(?<!\S)\S(?:[ \t]\S)+(?!\S)")
_SENTENCE_END = re.compile(r"[.!?]+\s+|\n+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of letter sequences, and what a document's most toxic words say of it (None: nothing, but `share`)."""

    sequences: np.ndarray
    weights: np.ndarray
    document: View | None
    share: float


def words_of(text: str | None) -> list[str]:
    """Words between white space, in lower case; signs set apart by single blanks are one word."""
    return _SPACED.sub(lambda run: re.sub(r"\s", "", run[0]), (text or "").lower()).split()


def sentences_of(text: str | None) -> Iterator[list[str]]:
    """Words of each sentence, at most SENTENCE_WORDS at a time."""
    for sentence in _SENTENCE_END.split(text or ""):
        words = words_of(sentence)
        for start in range(0, len(words), SENTENCE_WORDS):
            yield words[start : start + SENTENCE_WORDS]


def _encode(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of the parts of words, one part a row, and the number of the word that each is of."""
    parts, owners = [], []
    for number, word in enumerate(words):
        letters = [code for c in word if (code := _CODES.get(ord(c), _OTHER if c.isalpha() else 0))]
        for start in range(0, max(1, len(letters) - REACH), WORD - REACH):
            parts.append(bytes([0, *letters[start : start + WORD], 0]).ljust(WORD + 2, bytes([_AFTER])))
            owners.append(number)
    codes = np.frombuffer(b"".join(parts), dtype=np.uint8).reshape(-1, WORD + 2)
    return codes.astype(np.int32), np.array(owners, dtype=np.int64)


def _sequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each way to leave letters out: the number of the sequence at every place of every row, and its weight."""
    for steps in _STEPS:
        places = codes.shape[1] - steps[-1]
        numbers = codes[:, :places]
        for step in steps[1:]:
            numbers = numbers * _BASE + codes[:, step : step + places]
        yield numbers, GAP ** (steps[-1] - LETTERS + 1)


def _norm(codes: np.ndarray) -> np.ndarray:
    """Length of each row's vector if no sequence comes twice."""
    letters = (codes != _AFTER).sum(1)
    squares = sum(np.maximum(letters - s[-1], 0) * GAP ** (2 * (s[-1] - LETTERS + 1)) for s in _STEPS)
    return np.sqrt(np.maximum(squares, 1.0))


def word_scores(words: Sequence[str], weights: np.ndarray) -> np.ndarray:
    """How toxic each word is, by the weight of every letter sequence."""
    if not len(words):
        return np.zeros(0)
    codes, owners = _encode(words)
    total = sum(gap * weights[numbers].sum(1) for numbers, gap in _sequences(codes)) / _norm(codes)
    return np.maximum.reduceat(total, np.flatnonzero(np.diff(owners, prepend=-1)))


class Landmarks:
    """Words that others are compared with, and the feature space that they span."""

    def __init__(self, words: Sequence[str]):
        codes, _ = _encode([word[:WORD] for word in words])
        self.used = np.unique(np.concatenate([numbers.ravel() for numbers, _ in _sequences(codes)]))
        self.used = self.used[self.used % _BASE != _AFTER]
        # The first row stands for sequences that no landmark has.
        self.row = np.zeros(_BASE**LETTERS, dtype=np.int32)
        self.row[self.used] = np.arange(1, len(self.used) + 1)
        self.values = np.zeros((len(self.used) + 1, len(codes)), dtype=np.float32)
        for numbers, gap in _sequences(codes):
            np.add.at(self.values, (self.row[numbers], np.arange(len(codes))[:, None]), gap)
        self.values[0] = 0
        self.values /= _norm(codes)
        size, axes = np.linalg.eigh(self.kernel([word[:WORD] for word in words]).astype(float))
        kept = size > 1e-3 * size.max()
        self.axes = axes[:, kept] / np.sqrt(size[kept])

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """The kernel of each word with each landmark; words of several parts count with their sum."""
        codes, owners = _encode(words)
        total = np.zeros((len(codes), self.values.shape[1]), dtype=np.float32)
        for numbers, gap in _sequences(codes):
            rows = self.row[numbers]
            for place in range(rows.shape[1]):
                shared = np.flatnonzero(rows[:, place])
                total[shared] += gap * self.values[rows[shared, place]]
        total /= _norm(codes)[:, None]
        return np.add.reduceat(total, np.flatnonzero(np.diff(owners, prepend=-1)))

    def features(self, sentences: Sequence[Sequence[str]], at_once: int = 4096) -> np.ndarray:
        """Each sentence in the landmarks' space, `at_once` of all different words at a time."""
        numbers: dict[str, int] = {}
        word = np.array([numbers.setdefault(w, len(numbers)) for words in sentences for w in words], dtype=np.int64)
        sentence = np.repeat(np.arange(len(sentences)), [len(words) for words in sentences])
        order = np.argsort(word, kind="stable")
        word, sentence, words = word[order], sentence[order], list(numbers)
        total = np.zeros((len(sentences), self.axes.shape[1]), dtype=np.float32)
        for start in range(0, len(words), at_once):
            own = self.kernel(words[start : start + at_once]) @ self.axes.astype(np.float32)
            low, high = np.searchsorted(word, (start, start + at_once))
            for first in range(low, high, at_once):
                part = slice(first, min(high, first + at_once))
                np.add.at(total, sentence[part], own[word[part] - start])
        return total

    def weights(self, decision: np.ndarray) -> np.ndarray:
        """The weight of each sequence in `used`, for a decision that is linear in the features."""
        return (self.values @ (self.axes @ decision))[1:].astype(np.float32)


def fit_machine(x: np.ndarray, side: np.ndarray, weight: np.ndarray, steps: int = 20) -> np.ndarray:
    """A linear support vector machine with squared hinge loss by Newton's method; its last number is the offset."""
    x = np.column_stack((x, np.ones(len(x), dtype=x.dtype)))
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    found = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = side * (x @ found.astype(x.dtype)) < 1
        near = x[inside] * np.sqrt(weight[inside, None]).astype(x.dtype)
        pull = near.T @ (side[inside] * np.sqrt(weight[inside])).astype(x.dtype)
        last, found = found, np.linalg.solve(ridge + near.T @ near, pull.astype(float))
        if np.abs(found - last).max() < 1e-6:
            break
    return found


def learn_words(toxic: Sequence[tuple[int, Sequence[str]]], clean: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
    """(sequences, weights) from sentences: (document, words) of toxic documents, and words of others."""
    sentences = [words for _, words in toxic] + list(clean)
    counts = [Counter(w for words in group for w in set(words)) for group in (sentences[: len(toxic)], clean)]
    usual = len(toxic) / max(1, len(clean))
    telling = {w: (n - usual * counts[1][w]) / np.sqrt(n + counts[1][w] + 1) for w, n in counts[0].items()}
    marks = Landmarks(sorted(telling, key=lambda w: (-telling[w], w))[:LANDMARKS])

    x = marks.features(sentences)
    side = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    owner = np.array([document for document, _ in toxic])
    chosen = np.ones(len(toxic), dtype=bool)
    for _ in range(ROUNDS):
        used = np.append(chosen, np.ones(len(clean), dtype=bool))
        weight = np.where(side > 0, len(clean) / chosen.sum(), 1.0)
        found = fit_machine(x[used], side[used], weight[used])
        score = x[: len(toxic)] @ found[:-1] + found[-1]
        order = np.lexsort((-score, owner))
        chosen = score > 0
        chosen[order[np.flatnonzero(np.diff(owner[order], prepend=owner.min() - 1))]] = True
    return marks.used, marks.weights(found[:-1])


class Scorer:
    """Features of documents; scores of words are remembered from text to text."""

    def __init__(self, sequences: np.ndarray, weights: np.ndarray):
        self.weights = np.zeros(_BASE**LETTERS, dtype=np.float32)
        self.weights[sequences] = weights
        self.known: dict[str, float] = {}

    def features(self, text: str | None, at_once: int = 1 << 14) -> np.ndarray:
        """The scores of the TOP most toxic words of the whole text, highest first, and its length."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        words = words_of(text)
        new = [word for word in set(words) if word not in self.known]
        for start in range(0, len(new), at_once):
            part = new[start : start + at_once]
            self.known.update(zip(part, word_scores(part, self.weights).tolist()))
        scores = np.fromiter(map(self.known.__getitem__, words), dtype=float, count=len(words))
        highest = np.sort(np.append(scores, np.zeros(TOP)))[: -TOP - 1 : -1]
        return np.append(highest, np.log1p(len(words)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Learn from documents and `labels` (doc_id, toxic: 1 or 0).

    A quarter of the labelled documents, by a hash of their ids, turns the scores
    of words into probabilities; the machine learns from sentences of the others.
    DOCUMENTS, SENTENCES and CALIBRATION bound what is used, chosen by hash.
    Labels that are null or of unknown documents are left out; of repeated labels
    the highest counts.  If only one label is there, every score is the share of
    toxic ones; without any it is 0.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
    known = known.where("id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    known = known.join(rows.select("id"), "id", "left_semi")
    place = F.xxhash64("id", F.lit(11))

    def chosen(which: Column, most: int) -> DataFrame:
        """Whole documents; the bounded list of their ids is sent to every task."""
        return rows.join(F.broadcast(known.where(which).orderBy(place, "id").limit(most)), "id")

    def sentences(label: int) -> pd.DataFrame:
        own = chosen((F.col("label") == label) & (place % 4 != 0), DOCUMENTS)
        parts = own.select("id", "text").mapInPandas(_sentences, "id long, sentence string")
        return parts.orderBy(F.xxhash64("id", "sentence"), "id", "sentence").limit(SENTENCES).toPandas()

    toxic, clean = sentences(1), sentences(0)
    if toxic.empty or clean.empty:
        share = known.agg(F.avg("label")).first()[0]
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), None, share or 0.0)
    found = learn_words([(i, s.split()) for i, s in zip(toxic["id"], toxic["sentence"])], [s.split() for s in clean["sentence"]])

    judged = chosen(place % 4 == 0, CALIBRATION).select("id", "label", "text")
    judged = judged.mapInPandas(lambda parts: _features(parts, *found), "id long, label int, features array<double>")
    judged = judged.orderBy("id", "features").toPandas()
    if judged["label"].nunique() < 2:
        own = pd.concat([toxic.assign(label=1), clean.assign(label=0)])
        judged = own.assign(features=list(map(Scorer(*found).features, own["sentence"])))
    label = judged["label"].to_numpy(dtype=float)
    return ToxicityModel(*found, fit_view(np.stack(judged["features"]), label), label.mean())


def _sentences(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for number, text in zip(part["id"], part["text"]):
            yield pd.DataFrame({"id": number, "sentence": [" ".join(words) for words in sentences_of(text)]})


def _features(parts: Iterable[pd.DataFrame], sequences: np.ndarray, weights: np.ndarray) -> Iterator[pd.DataFrame]:
    scorer = Scorer(sequences, weights)
    for part in parts:
        yield part[["id", "label"]].assign(features=[scorer.features(text).tolist() for text in part["text"]])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score): the probability that each row's whole text is toxic.

    One row per row of `docs`, rows that repeat an id or lack one included.  A
    null text is empty; all texts without words have the same score.  Other
    columns are not read.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    if model.document is None:
        return rows.select("doc_id", F.lit(float(model.share)).alias("score"))

    def score(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model.sequences, model.weights)
        for part in parts:
            logits = [model.document.logit(scorer.features(text)) for text in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": 1 / (1 + np.exp(-np.array(logits, dtype=float)))})

    return rows.mapInPandas(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")

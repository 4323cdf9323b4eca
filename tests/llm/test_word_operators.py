"""Words, phrases and toxicity against brute force and made-up labels; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from postpulse.llm import collocations, spelling, toxicity
from postpulse.llm.tokens import LONG, encoder, read_ranks

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("tile, shared", [(16_384, 1024), (20, 4)])
def test_spellings_match_comparing_all_words(spark, monkeypatch, tile, shared):
    monkeypatch.setattr(spelling, "TILE", tile)
    monkeypatch.setattr(spelling, "SHARED", shared)
    rng = random.Random(5)
    n = {"é" * 9: 3, "a": 5, "b": 60, "ab": 700}
    for _ in range(40):
        word = "".join(rng.choices("abcé", k=rng.randint(6, 9)))
        n[word] = rng.choice((3, 40, 500))
        for _ in range(4):
            i = rng.randrange(len(word))
            n.setdefault(word[:i] + rng.choice(("", "a", "xy"[: rng.randint(1, 2)])) + word[i + rng.randint(0, 1) :], rng.choice((3, 40)))
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in form.items() if n[v] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    rows = [(w, k, "x") for w, k in n.items()] + [(None, 1, "x"), ("", 2, "x"), ("no count", None, "x")]
    got = spelling.group_spellings(spark.createDataFrame(rows, "word string, n long, root string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        ((w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n), key=str
    )
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Señores SEÑORES señores", None, "", "sixsix sevenab1sevenab" + " filler" * 3, "z" * 200_000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert got == {"señores": 2, "seÑores": 1, "sevenab": 2, "z" * 200_000: 1}


def brute_phrases(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q[i : i + k] for q, a in long.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if a >= f[q[i : i + k]]}
        own = []
        for p, a in long.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                own.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:most], start=1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_match_counting_all_of_them(spark, monkeypatch):
    rng = random.Random(8)
    words = ["the", "The", "of", "é", "x-1", "\x1c", "new", "york", " "]
    rows = [(rng.choice(("en", "fr", None, "und")), "".join(rng.choice(words) + rng.choice((" ", " ", "\t ", ", ", "\n")) for _ in range(60))) for _ in range(80)]
    rows += [("en", "one two three four five six. " * 9), ("en", None), ("fr", ""), (None, "...")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int")
    for piece, held in ((1 << 21, 1 << 18), (50, 10)):
        monkeypatch.setattr(collocations, "PIECE", piece)
        monkeypatch.setattr(collocations, "HELD", held)
        got = collocations.collocations(docs, least=6, most=40)
        assert sorted(map(tuple, got.collect())) == brute_phrases(rows, 6, 40)
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_toxic_texts_are_found_by_words_with_letters_put_in(spark):
    # Insults invented for this test.
    rng = random.Random(1)
    plain = ["".join(rng.choices("aeiou", k=1) + rng.choices("lmnrst", k=2) + rng.choices("aeiou", k=2)) for _ in range(300)]
    bad = ["grobzak", "flimdork", "wukpleb"]

    def text(insults):
        words = rng.choices(plain, k=60)
        for word in insults:
            words.insert(rng.randrange(60), word)
        return ". ".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9))

    rows = [(i, text(rng.choices(bad, k=3) if i % 5 == 0 else []), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    new = [text(["gro-bzak", "fliimdork", "w u k p l e b"]), text([]), None, "", "x" * 100_000, text(bad) + " filler" * 20_000]
    ids = [1, 2, 3, 3, None, 6]
    got = toxicity.score_toxicity(spark.createDataFrame(list(zip(ids, new)), "doc_id long, text string"), model).collect()
    assert [r["doc_id"] for r in got] == ids
    assert [r["score"] >= 0.3 for r in got] == [True, False, False, False, False, True]
    one = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert {r["score"] for r in toxicity.score_toxicity(docs, one).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []


def test_folded_weights_equal_the_kernel_machine():
    marks = toxicity.Landmarks(["grobzak", "flimdork", "stone", "river"])
    decision = np.random.default_rng(0).normal(size=marks.axes.shape[1])
    weights = np.zeros(32**4, dtype=np.float32)
    weights[marks.used] = marks.weights(decision)
    words = ["grobzak", "gr-obxzak", "rivers", "é", "none", ""]
    assert np.allclose(marks.features([[w] for w in words]) @ decision, toxicity.word_scores(words, weights), atol=1e-3)


def test_long_white_space_has_the_published_ids():
    import os

    from tokenizers import Tokenizer

    published = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = encoder(read_ranks())
    for text in ("a" + " " * (LONG + 7) + "b", "\n" * LONG, " \t" * LONG + "<|endoftext|>" + " " * LONG + "1"):
        assert ids(text).tolist() == published.encode(text, add_special_tokens=False).ids
    assert len(ids("a" + " " * 3_000_000 + "b")) > 2


def test_pipeline_takes_unusual_rows(spark, scratch):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(40)]
    texts += [None, "", texts[0], texts[1], "a" + " " * 1_000_000 + "b"]
    ids = [*range(40), 50, 51, 52, 7, None]
    rows = [(i, t, "en", "s1" if k % 2 else None, len(t or ""), "x", "x", "x") for k, (i, t) in enumerate(zip(ids, texts))]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, label string, row string, _text string"
    )
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    for name, table in (("some", docs), ("none", docs.limit(0))):
        table.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, f"{scratch}/some")
        assert kept.columns == docs.columns and kept.count() <= 3 * len(rows)
    packed = corpus_pipeline.run(spark, f"{scratch}/some").collect()
    assert {r["doc_id"] for r in packed} <= set(ids) and len({r["doc_id"] for r in packed}) >= 20
    assert corpus_pipeline.run(spark, f"{scratch}/none").collect() == []

"""Vectors, archives, chats and quality on small tables built here."""

import gzip
import os
import random
import uuid

import numpy as np

from postpulse.llm import content_archive, cotraining, embedding_join, perspectives


def test_similar_vectors_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    v = [(c + rng.normal(size=16) * rng.uniform(0, 0.4)).tolist() for c in centres for _ in range(6)]
    v += [v[0], [2 * x for x in v[0]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3]
    x = np.array(v) / np.linalg.norm(v, axis=1)[:, None]
    near = (np.array(v) @ np.array(v).T) / np.outer(np.linalg.norm(v, axis=1), np.linalg.norm(v, axis=1)) >= 0.95
    np.fill_diagonal(near, False)
    reach = np.linalg.matrix_power(near.astype(float) + np.eye(len(x)), 64) > 0
    rows = spark.createDataFrame(list(enumerate(v + odd)), "vec_id long, embedding array<double>")
    for tile in (8192, 30):
        monkeypatch.setattr(embedding_join, "TILE", tile)
        got = {r["vec_id"]: r for r in embedding_join.similar_vectors(rows).collect()}
        assert len(got) == len(v + odd)
        for i in range(len(v)):
            assert got[i]["n_links"] == near[i].sum() and got[i]["component_id"] == np.flatnonzero(reach[i])[0]
        assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(v), len(v + odd)))
    assert embedding_join.similar_vectors(rows.limit(0)).collect() == []


def test_quantisation_error_stays_within_its_bound():
    x = np.random.default_rng(4).normal(size=(300, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    values, scale, lost = embedding_join.quantise(x)
    short = values * scale[:, None]
    assert (np.abs(x @ x.T - short @ short.T) <= lost[:, None] + lost + np.outer(lost, lost)).all()


def test_archive_gives_back_every_record(spark, scratch):
    big, small = "é" * 600, "short"
    pages = [(1, "http://a/ b", big), (2, None, big), (3, "u", small), (4, "u", small), (5, "u", None), (6, "u", ""), (None, "u", big)]
    folder = os.path.join(scratch, uuid.uuid4().hex)
    content_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    told = {r["id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in content_archive.read_summaries(spark, folder).collect()}
    assert told == {
        1: (1200, "revisit", "2"), 2: (1200, "response", None), 3: (5, "response", None), 4: (5, "response", None),
        5: (0, "response", None), 6: (0, "response", None), None: (1200, "revisit", "2"),
    }
    records = {r["id"]: r for r in content_archive.read_records(spark, folder).collect()}
    for page, _, html in pages:
        assert bytes(records[page]["payload"]).decode() == (html or "")
    content_archive.write_warc_files(spark, folder, f"{folder}-files")
    data = b"".join(
        gzip.open(os.path.join(f"{folder}-files", name)).read() for name in os.listdir(f"{folder}-files") if name.endswith(".gz")
    )
    seen = 0
    while data:  # as a WARC reader does: header, then as many bytes as it says, then two line breaks
        header, data = data.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n")
        length = int(header.rsplit(b"Content-Length: ", 1)[1])
        assert data[length : length + 4] == b"\r\n\r\n"
        data, seen = data[length + 4 :], seen + 1
    assert seen == len(pages)


def test_each_speaker_becomes_the_assistant(spark):
    # Chat turns made up for this test.
    turns = [
        (1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, None, "psst"),
        (1, 4, "ann", "Bye"), (2, 0, "system", "alone"), (None, 0, "eve", "a"), (None, 0, "eve", "b"),
    ]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r["conv_id"] or 0, r["speaker"]) for r in rows) == [(0, "eve"), (0, "eve"), (1, "ann"), (1, "bob")]
    ann = next(r for r in rows if r["speaker"] == "ann")
    assert ann["text"] == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>user name=unknown\npsst<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [ann["text"][s["start"] : s["stop"]] for s in ann["loss_spans"]] == ["Hi < |im_end|><|im_end|>", "Bye<|im_end|>"]


def test_later_parts_of_a_dialogue_repeat_its_opening(spark, monkeypatch):
    # Chat turns made up for this test.
    monkeypatch.setattr(perspectives, "TURNS", 2)
    turns = [(c, i, "system" if i == 0 and c == 1 else "ann", f"t{i}") for c in (1, 2) for i in range(5)]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    texts = {(r["conv_id"], r["part"]): r for r in rows}
    assert len(texts) == len(rows) == 6
    for (conv, part), r in texts.items():
        assert r["text"].count("<|im_start|>system\nt0<|im_end|>") == (conv == 1)
        assert r["n_turns"] == (1 if part == 2 else 2)
        said = [f"t{i}<|im_end|>" for i in range(2 * part, min(2 * part + 2, 5)) if (conv, i) != (1, 0)]
        assert [r["text"][s["start"] : s["stop"]] for s in r["loss_spans"]] == said


def test_summaries_are_read_from_restored_records(spark, scratch, monkeypatch):
    folder = os.path.join(scratch, uuid.uuid4().hex)
    content_archive.write_archive(spark.createDataFrame([(1, "u", "a")], "page_id long, url string, html string"), folder)
    restored, read = [], content_archive.read_records
    monkeypatch.setattr(content_archive, "read_records", lambda *args: restored.append(args) or read(*args))
    assert content_archive.read_summaries(spark, folder).first()["payload_bytes"] == 1 and restored


def test_classifier_predicts_held_out_labels(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(300)]

    def text(good):
        own = rng.choices(words, k=rng.randint(20, 80))
        return " ".join(own) + "." if good else rng.choice([" | ".join(own), "!! ".join(own).upper(), f"{own[0]} " * 50])

    good = [rng.random() < 0.7 for _ in range(600)]
    docs = [(i, text(g), rng.choice(["en", None]), "s", None, "x") for i, g in enumerate(good)]
    docs = spark.createDataFrame(docs + [(None, None, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long, score string")
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(300)] + [(5, None), (9999, 1)], "doc_id long, quality int")
    scored = cotraining.score_quality(docs, cotraining.fit_quality(docs, labels)).select("row.*", "score").collect()
    held = [(r[6] >= 0.5) == good[r["doc_id"]] for r in scored if r["doc_id"] is not None and r["doc_id"] >= 300]
    assert len(scored) == 601 and np.mean(held) > 0.95
    empty = cotraining.fit_quality(docs, labels.limit(0))
    assert cotraining.score_quality(docs, empty).where("score < 0.5").count() == 0

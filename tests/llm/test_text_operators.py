"""Small tables built here, odd rows included; texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from postpulse.llm import licenses, merkle, mixing, packing, signature_join, token_sections
from postpulse.llm.tokens import encoder, read_ranks
from postpulse.operators.components import connected_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# The last columns are named like some that operators return.
SCHEMA = "doc_id long, text string, source string, size string, component_id string, labels string"


def table(spark, texts, sources=None):
    sources = sources or [None] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", "x", "x") for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=4)) for _ in range(400)]
    out = [None, "", "  \n", "one", "ONE", "one two", "a b c d e", "A\tb C d\x0be", "x" * 5000]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(20, 120))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy) + rng.choice(["", "\nReleased under the MIT License."]))
    return out + [out[-1]]


def components(n, links):
    """Smallest reachable number of each of n nodes."""
    root = list(range(n))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


def test_components_of_paths_stars_and_odd_links(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(60, k) for k in range(50, 60)] + [(70, 70), (3, 2), (None, 5)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    want = {i: 0 for i in range(41)} | {i: 50 for i in range(50, 61)}
    assert {r["node"]: r["component"] for r in found} == want and len(found) == len(want)


def test_similar_texts_match_comparing_all_pairs(spark, texts):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    links = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    rows = signature_join.similar_text_classes(table(spark, texts)).collect()
    assert len(links) > 10 and len(rows) == len(texts)
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(components(len(sets), links)))
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in rows)


def test_signature_tree_finds_links_across_blocks(spark, texts, monkeypatch):
    whole = signature_join.similar_text_classes(table(spark, texts)).collect()
    monkeypatch.setattr(signature_join, "BLOCK", 2)
    assert sorted(signature_join.similar_text_classes(table(spark, texts)).collect()) == sorted(whole)


def test_texts_without_links_or_rows(spark):
    assert signature_join.similar_text_classes(table(spark, ["a"]).limit(0)).collect() == []
    rows = signature_join.similar_text_classes(
        spark.createDataFrame([(None, "a"), (1, None), (2, "a"), (2, "a")], "doc_id long, text string")
    ).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(None, 1, 2), (1, 0, 1), (2, 1, 2), (2, 1, 2)], key=str)


def test_mix_comes_near_targets_and_repeats_little(spark):
    rng = random.Random(5)
    sources = [rng.choice(["a", "b", "c", None]) for _ in range(600)] + ["tiny"]
    sizes = [rng.randint(0, 300) for _ in sources]
    docs = table(spark, [" ".join(["w"] * n) if n else None for n in sizes], sources)
    mix = lambda d: mixing.mix_sources(d, mixing.cyclic_weights(d, (1, 2, 3)))
    rows = {r["doc_id"]: r for r in mix(docs).collect()}
    assert len(rows) == len(sizes) and all(rows[i]["size"] == n for i, n in enumerate(sizes))
    total = sum(sizes)
    limit = 3 * sizes[-1]
    weights = {"a": 1, "b": 2, "c": 3, "tiny": 1, None: 2}
    for name, weight in weights.items():
        own = [r for i, r in rows.items() if sources[i] == name]
        target = limit if name == "tiny" else (total - limit) * weight / 8
        assert own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in own) - target) <= 2 * mixing.BLOCK
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows.values())
    again = {r["doc_id"]: r for r in mix(docs.repartition(7)).collect()}
    assert again == rows
    kept = mixing.take_mixed(docs, mix(docs))
    assert kept.columns == docs.columns and 0 < kept.count() < 3 * len(sizes)
    assert mix(docs.limit(0)).collect() == []


def test_whole_documents_come_near_the_mix(spark):
    # One very long document; the mix ends at each place of it in turn.
    sizes = [5000] + [7 + i % 30 for i in range(300)]
    docs = table(spark, ["w " * n for n in sizes], ["a"] * len(sizes))
    for part in (2400, 2600, 4990):
        mixed = [(i, n, part if i == 0 else n if i < 150 else 0) for i, n in enumerate(sizes)]
        want = sum(taken for _, _, taken in mixed)
        kept = mixing.take_mixed(docs, spark.createDataFrame(mixed, "doc_id long, size long, taken long")).collect()
        assert abs(sum(sizes[r["doc_id"]] for r in kept) - want) <= 7
        assert len({r["doc_id"] for r in kept}) == len(kept)


def test_packed_ids_are_whole_and_in_order(spark, texts):
    ranks = read_ranks()
    pieces = packing.pack_documents(table(spark, texts).repartition(2), ranks, capacity=64).collect()
    parts, windows = {}, {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] > 0
        parts.setdefault(p["doc_id"], []).append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
        windows.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for i, text in enumerate(texts):
        ids = [x for _, part in sorted(parts[i]) for x in part]
        assert ids == [*encoder(ranks)(text or "").tolist(), 1]
    for own in windows.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(p["length"] for p in pieces) >= 0.9 * 64 * len(windows)


def test_token_ids_equal_those_of_the_published_tokenizer(texts):
    import os

    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = encoder(read_ranks())
    for text in [t or "" for t in texts] + ["a  b\n\n c d 12ab's 日本語 🙂", "\t \r\n", "a <|endoftext|> b<|endoftext|>"]:
        assert encode(text).tolist() == other.encode(text, add_special_tokens=False).ids


def test_differencing_evens_out_sums():
    length = np.random.default_rng(1).integers(1, 500, 400)
    sums = np.bincount(packing.differencing(length, 40), length, minlength=40)
    assert sums.sum() == length.sum() and sums.max() - sums.min() <= 20


def test_line_tokens_add_up(spark, texts):
    ranks = read_ranks()
    more = [*texts, "é a\n\n\n b\nc", "end\n", "é<|endoftext|>\n<|endoftext|> b"]
    rows = token_sections.section_tokens(table(spark, more), ranks).collect()
    for i, text in enumerate(more):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["section"])
        text = text or ""
        assert "".join(text[r["start"] : r["stop"]] for r in own) == text
        assert sum(r["tokens"] for r in own) == len(encoder(ranks)(text))


def test_fingerprints_tell_edits_from_other_texts(spark, texts):
    rows = {r["doc_id"]: r for r in merkle.fingerprint_edits(table(spark, texts).repartition(3)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[i]["fingerprint"] == rows[i]["edited_fingerprint"]) == (text == edited)
        assert 0 <= rows[i]["near_next"] <= 1 and 0 <= rows[i]["near_edited"] <= 1
    assert len({r["fingerprint"] for r in rows.values()}) == len({t or "" for t in texts})


def test_short_edited_texts_keep_leaves(spark):
    texts = ["abcd", "One word", "The small boat left at noon.", "Rain fell on the old town all day and nobody went out to the square.", "zq" * 40]
    rows = merkle.fingerprint_edits(table(spark, texts)).collect()
    assert all(r["near_edited"] > 0 for r in rows)


def test_an_early_insertion_leaves_later_leaves_alone(spark):
    rng = random.Random(6)
    text = " ".join("".join(rng.choices("abcdefghilmnorsty", k=rng.randint(2, 8))) for _ in range(900))
    pair = spark.createDataFrame([(text, text[:5] + "x" + text[5:])], "a string, b string")
    assert pair.select(merkle.likeness(merkle.leaves(pair["a"]), merkle.leaves(pair["b"]))).first()[0] > 0.9


def test_license_phrases_and_notices(spark):
    texts = [
        None, "", "Released UNDER the\nMIT-License", "under the mit licensed", "x cc by nc, CC BY NC",
        "All rights\treserved.", "Apache License, Version 2 under the MIT license é",
        "This work is licensed under the GNU General Public License, version 3.", "all reserved",
    ]
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    found = [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for _, r in sorted(rows.items())]
    assert found == [
        (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (5, 1, 1, 1, "mit", "mit"),
        (4, 0, None, None, "", ""), (7, 2, 1, 4, "cc-by-nc", "cc-by-nc"),
        (3, 0, None, None, "", "all-rights-reserved"), (9, 2, 0, 4, "apache-2,mit", "apache-2,mit"),
        (12, 0, None, None, "", "gpl-3"), (2, 0, None, None, "", ""),
    ]
    assert [rows[i]["score"] for i in (0, 2, 5)] == [0, 1, 1]


def test_other_licenses_are_not_taken_for_known_ones(spark):
    texts = [
        "Released under the Apache License", "Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0",
        "This work is licensed under the GNU General Public License, version 2",
        "It was released " + "and sold " * 20 + "under the old name, with a license.",
        "All of it, " + "and more, " * 20 + "with rights reserved", "Released under the BSD License",
    ]
    rows = licenses.scan_licenses(table(spark, texts)).collect()
    assert {r["doc_id"]: r["labels"] for r in rows} == dict(enumerate(["", "", "", "", "", "", "bsd"]))


def test_license_notices_run_across_lines(spark):
    gpl = (
        "# This program is free software: you can redistribute it and/or modify\n"
        "# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    )
    texts = [
        "Copyright X\n\nRedistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions are met:",
        gpl, gpl.replace("version 3", "version 2"), gpl.replace("General", "Lesser General"), "a b c\n" * 500 + gpl + "\nd e" * 500,
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files",
        "Released under\nMIT License",
    ]
    rows = licenses.scan_licenses(table(spark, texts)).collect()
    assert {r["doc_id"]: r["labels"] for r in rows} == dict(enumerate(["bsd", "gpl-3", "", "", "gpl-3", "mit", "mit"]))


def test_license_notices_match_comparing_all_blocks(spark):
    rng = random.Random(6)

    def words_of(text):
        return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", text.translate(LOWER))

    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this program",
        "This work was licensed under the GNU General Public License, version 3",
    ]
    for _ in range(150):
        words = words_of(rng.choice(licenses.NOTICES)[1])
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(("other", "license", "the", "3", "mit"))
        texts.append(" ".join(rng.choices(("the", "a", "work", "é"), k=rng.randint(0, 30)) + words + ["of"] * rng.randint(0, 9)))
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    for number, text in enumerate(texts):
        words, base = words_of(text), rows[number]["base_labels"]
        best, labels = 0.0, set(base.split(",")) - {""}
        for label, notice, telling in licenses.NOTICES:
            known, size = set(words_of(notice)), len(words_of(notice))
            for block in (words[i : i + size] for i in range(len(words))):
                share = len(known & set(block)) / len(known)
                if share >= 0.8:
                    best = max(best, share)
                    labels |= {label} if all(f" {t} " in f" {' '.join(block)} " for t in telling) else set()
        assert rows[number]["labels"] == ",".join(sorted(labels)), text
        assert rows[number]["score"] == pytest.approx(1.0 if base else best), text
    assert rows[0]["labels"] == "mit" and rows[1]["labels"] == "gpl-3"

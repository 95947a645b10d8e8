"""Licences, secrets, toxicity, importance weights and benchmark items. All texts are made up for the tests."""

import base64
import os
import re

import numpy as np
import pyarrow as pa
import pytest

from bazaarlake.llm import decontamination, importance, licenses, secrets, toxicity
from bazaarlake.llm.vocabulary import tokenizer_path, vocabulary_bytes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_base_phrases_match_a_plain_search(documents):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0. See the MIT License too."),
        (2, "mit mit license CC BY gnu gnu general public license gnu general public"),
        (3, None), (4, ""), (5, "Émile mit\tLICENSE " * 3000), (5, "Émile mit\tLICENSE " * 3000), (None, "apache-license"),
    ]
    found = {(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licenses.scan_licenses(documents(rows)).collect()}
    expected = set()
    for i, text in rows:
        words, at, labels = WORD.findall(lower_ascii(text)), [], set()
        for label, phrase in licenses.BASE_PHRASES.items():
            own = phrase.split()
            here = [k for k in range(len(words)) if words[k : k + len(own)] == own]
            at += here
            labels |= {label} if here else set()
        expected.add((i, len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels))))
    assert found == expected


def test_notices_need_their_key_phrase(documents):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    rows = [(1, "x " * 50 + grant), (2, grant.replace("free of charge", "for a fee now")), (3, "permission copy software")]
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(documents(rows)).collect()} == {1: "mit", 2: "", 3: ""}


@pytest.fixture(scope="module")
def ranks(spark):
    return vocabulary_bytes(spark, tokenizer_path("byte_bpe_50k.tiktoken"))


def test_secrets_are_found_and_redacted(documents, ranks):
    key = base64.b64encode(np.random.default_rng(3).bytes(30)).decode()
    rows = [
        (1, f'é PassWord = "hunter2x" then {key} end'), (2, "api_key:abc token: abcdef"), (3, "AKIA" + "A1" * 8 + " AKIA12"),
        (4, "0" * 23 + " " + "ab1" * 8), (5, "an_ordinary_identifier_with_words and 123e4567-e89b-12d3-a456-426614174000"), (6, None), (7, ""),
    ]
    found = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.secrets] for r in secrets.scan_secrets(documents(rows), ranks).collect()}
    at = rows[0][1].index(key)
    assert found == {
        1: [("assign", 2, 22), ("random", at, at + len(key))], 2: [("assign", 12, 25)], 3: [("access", 0, 20)],
        4: [("hex", 24, 48)], 5: [], 6: [], 7: [],
    }
    clean = {r.doc_id: r.t for r in documents(rows).select("doc_id", secrets.redaction(ranks)("text").alias("t")).collect()}
    assert clean[1] == 'é PassWord = "<secret>" then <secret> end'
    assert clean[5] == rows[4][1] and clean[6] is None and clean[7] == ""


def test_keys_without_digits_are_secrets_and_names_are_not(ranks):
    # The keys are random letters made up for the test.
    random, encode = np.random.default_rng(11), secrets._encoding(ranks).encode_ordinary
    letters = list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
    for alphabet in (letters, letters + ["+", "/"], letters + ["-", "_"]):
        keys = ["".join(random.choice(alphabet, n)) for n in (20, 24, 32, 40) for _ in range(50)]
        found = [secrets.find_secrets(f"see {key} there", encode) for key in keys]
        assert np.mean([spans == [("random", 4, 4 + len(key), 4)] for key, spans in zip(keys, found, strict=True)]) > 0.98
    for key in ("xkqz-pwvb-mtrj-hgfd-qwzr", "XkQzPwVbMt12/RjHgFdQwZr34"):
        assert secrets.find_secrets(key, encode) == [("random", 0, len(key), 0)]
    names = ["=-" * 15, "_" * 40, "to_be_or_not_to_be_is_it", "GIT_COMMITTER_EMAIL=", "servers/back-end/Makefile", "n_api_type_tag_object", "internationalization", "getUserNameFromDatabase"]
    assert [secrets.find_secrets(name, encode) for name in names] == [[]] * len(names)


def test_toxicity_learns_words_and_their_stems(spark, documents):
    random = np.random.default_rng(5)
    plain = ["river", "stone", "cloud", "green", "table", "music", "paper", "light"]

    def text(toxic):
        words = random.choice(plain, 40).tolist()
        return " ".join([*words, *(f"vilestem{random.integers(99)}" for _ in range(3 * toxic))])

    rows = [(i, text(i % 4 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    docs = documents([*rows, (1000, None), (1001, "")])
    score = toxicity.toxicity_score(toxicity.train(docs, labels))
    found = {r.doc_id: r.s for r in docs.select("doc_id", score("text").alias("s")).collect()}
    assert np.mean([(found[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]) > 0.97
    assert found[1000] == found[1001] < 0.5
    untrained = toxicity.toxicity_score(toxicity.train(docs, labels.limit(0)))
    assert docs.where(untrained("text") >= 0.5).count() == 0


def test_held_out_toxicity_accuracy(spark, sf_small):
    scored = toxicity.toxicity_report(spark, sf_small).where("held_out")
    labels = spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    rows = scored.join(labels, "doc_id").select("predicted", "toxic").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.93


def test_importance_sample_prefers_good_text(documents):
    good = [(i, "the river runs past the old stone bridge and on to the sea " * 300) for i in range(40)]
    junk = [(100 + i, "$$$ *** buy buy buy ### now ### *** " * 500) for i in range(10)]
    docs = documents([*good, *junk])
    drawn = importance.resample(docs, docs.where("doc_id < 30"), share=0.8).collect()
    assert {r.doc_id for r in drawn} == {i for i, _ in good} and all(r.kept for r in drawn)
    assert importance.resample(documents([(1, None), (2, "")]), docs.limit(0), share=1.0).count() == 2
    assert importance.resample(docs.limit(0), docs, share=0.5).count() == 0
    assert importance.resample(docs, docs, share=0.0).count() == 0


def test_top_threshold_is_the_exact_rank(spark):
    values = np.random.default_rng(7).normal(size=5000).tolist() + [3.0] * 20
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for rank in (1, 2, 30, 2500, 5020):
        assert importance.top_threshold(table, "v", rank) == sorted(values, reverse=True)[rank - 1]


def test_items_of_few_shingles_are_all_found():
    random = np.random.default_rng(12)
    items = [" ".join(f"w{x}" for x in random.integers(0, 10**6, n)) for n in (5, 6, 7, 8) for _ in range(1000)]
    docs = [" ".join([*(f"v{x}" for x in random.integers(0, 10**6, 20)), item, *(f"v{x}" for x in random.integers(0, 10**6, 20))]) for item in items]
    found = decontamination.ItemIndex(items).matches(pa.array(docs), 0.8)
    assert [[m["item"] for m in row] for row in found] == [[i] for i in range(len(items))]


def test_contained_items_match_brute_force(spark, documents):
    random = np.random.default_rng(9)

    def text(n):
        return " ".join(f"w{x}" for x in random.integers(0, 5000, n))

    items = [(i, text(int(n))) for i, n in enumerate(random.integers(6, 120, 60))] + [(90, "two words"), (91, None), (92, "")]
    rows = []
    for i in range(150):
        item = (items[i % 60][1]).split()
        if i % 3 == 0:
            item[len(item) // 2] = "changed"
        rows.append((i, f"{text(int(random.integers(0, 3000)))} {' '.join(item).upper()}, {text(50)}"))
    rows += [(900, "Two, words!"), (901, None), (902, ""), (903, "two words more")]

    def shingles(value):
        words = WORD.findall(lower_ascii(value))
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in items}
    expected = {(d, i) for d, t in rows for i, s in sets.items() if s and len(s & shingles(t)) >= 0.8 * len(s)}
    table = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(rows)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, table).collect()} == expected
    left = {r.doc_id for r in decontamination.without_leaks(docs, table).collect()}
    assert left == {d for d, _ in rows} - {d for d, _ in expected}
    assert decontamination.find_leaks(docs, table.limit(0)).count() == 0
    assert decontamination.without_leaks(docs, table.limit(0)).count() == len(rows)

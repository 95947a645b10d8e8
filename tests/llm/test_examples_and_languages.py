"""Fill-in-the-middle examples, hard negatives and languages against plain versions and held-out rows."""

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlake.llm import hard_negatives as hn
from bazaarlake.llm import language_id
from bazaarlake.llm.fill_in_middle import BYTE_CLASS, INNER, LINE_END, WaveletMatrix, middle_examples, middle_report, restored
from bazaarlake.sources.tables import read_table


def plain_example(text, doc_id):
    """The line cut written out: n, form, prefix and middle characters, output."""
    text, digest = text or "", hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    draw = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted(d % (len(lines) + 1) for d in draw[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if draw[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [None, "", "\n", "\n\n\n", "one", "one\n", "a\nb", "ä\nöü\n\n日本語\r\nend", "has <S> in it\nx", "<", "<P\n><S\n>", "x\n" * 5000, "é" * 70_000 + "\nz", "a b. c! d\ne"]


def test_examples_equal_the_plain_cut_and_come_back(documents):
    rows = [(i, text) for i, text in enumerate(TEXTS * 4)] + [(1, ""), (4, "one"), (None, "no\nid")]
    made = middle_examples(documents(rows)).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    found = sorted((str(r.doc_id), r.back, r.n, r.form, str(r.prefix_chars), str(r.middle_chars), r.output) for r in made)
    plain = [(i, text or "", plain_example(text, "" if i is None else i)) for i, text in rows]
    assert found == sorted((str(i), text, n, form, str(a), str(b), out) for i, text, (n, form, a, b, out) in plain)


@pytest.mark.parametrize("unit,pattern", [("word", r"[^ \t\n]*[ \t\n]|[^ \t\n]+"), ("sentence", r"[^.!?\n]*[.!?\n]|[^.!?\n]+")])
def test_other_units_end_where_the_pattern_says(documents, unit, pattern):
    rows = [(i, "One two.  Three?\tfour\n\nfive six" + "!" * (i % 3)) for i in range(40)]
    for r in middle_examples(documents(rows), unit, spm_percent=0).collect():
        text = rows[r.doc_id][1]
        ends = np.cumsum([0] + [len(u) for u in re.findall(pattern, text)])
        assert r.n == len(ends) - 1
        assert {r.prefix_chars, r.prefix_chars + r.middle_chars} <= set(ends.tolist())


def test_share_of_transformed_texts(documents):
    rows = [(i, "a\nb\nc") for i in range(400)]
    forms = [r.form for r in middle_examples(documents(rows), percent=50).collect()]
    assert 140 < forms.count("plain") < 260


def test_ranks_count_classes():
    data = np.frombuffer(("tëxt. wîth\nlines\n" * 37).encode(), np.uint8)
    matrix, places = WaveletMatrix(BYTE_CLASS[data]), np.arange(len(data) + 1)
    for kind in (INNER, LINE_END, 0, 2, 3):
        assert (matrix.rank(kind, places) == np.concatenate([[0], np.cumsum(BYTE_CLASS[data] == kind)])).all()


def test_example_report_digests(spark, odd):
    texts = {(r.doc_id, r.text) for r in read_table(spark, odd, "documents").select("doc_id", "text").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {(i, n, form, a, b, sha(out), sha(text or "")) for i, text in texts for n, form, a, b, out in [plain_example(text, i)]}
    assert {tuple(r) for r in middle_report(spark, odd).collect()} == expected


# --- hard negatives -------------------------------------------------------------


@pytest.mark.parametrize("largest,width", [(3, 1), (150, 64), (40_000, 70), (1 << 27, 130), (1 << 30, 3), (5, 0)])
def test_residue_scores_are_exact(largest, width):
    random = np.random.default_rng(width)
    left, right = (random.integers(-largest, largest, (n, width), endpoint=True) for n in (9, 31))
    found = hn.ResidueMatrix(left).scores(hn.ResidueMatrix(right), slice(2, 9))
    assert found.tolist() == [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in right] for a in left[2:]]


def plain_negatives(rows, every, least=80):
    """All anchors against all rows, one by one."""
    used = {}
    for i, vector, label in sorted((r for r in rows if r[0] is not None and r[2] is not None), key=lambda r: r[0]):
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            used.setdefault(i, ([math.floor(256 * x) for x in vector], label))
    found = set()
    for anchor in (i for i in used if i % every == 0):
        own, label = used[anchor]
        score = {i: sum(map(int.__mul__, own, v)) for i, (v, _) in used.items() if i != anchor and len(v) == len(own)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if used[i][1] == label][:5]:
            near = [i for i in order if used[i][1] != label and least * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(anchor, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:5], 1)}
    return found


SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, place string, width string"


@pytest.mark.parametrize("blocks", [(1 << 14, 1 << 12), (40, 3)])
def test_negatives_equal_the_plain_search(spark, monkeypatch, blocks):
    monkeypatch.setattr(hn, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", blocks[1])
    random = np.random.default_rng(3)
    centre = random.normal(0, 0.2, (4, 6))
    rows = [(i, [float(x) for x in np.float32(centre[i % 4] + random.normal(0, 0.1, 6))], int(random.integers(3))) for i in range(150)]
    rows += [(i, rows[7][1], i % 2) for i in range(150, 190)]  # many equal vectors
    rows += [(200, None, 1), (201, [0.1, None, 0.0], 1), (202, [math.nan] * 6, 1), (203, [math.inf] * 6, 1), (204, rows[0][1], None), (None, rows[0][1], 1)]
    rows += [(210, [0.5, 0.5], 1), (220, [0.5, 0.4], 1), (230, [0.5, 0.3], 2), (240, [0.0] * 6, 1), rows[10], rows[20]]
    vectors = spark.createDataFrame([(*r, "s", "p", "w") for r in rows], SCHEMA)
    found = hn.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == plain_negatives(rows, 10)
    assert len(found) == len(set(found)) > 50


def test_no_vectors_no_negatives(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(10, [1.0], 1, "", "", "")], SCHEMA)
    assert hn.hard_negatives(alone, F.col("vec_id") % 10 == 0).count() == 0


# --- languages --------------------------------------------------------------------


def test_gradient_equals_differences():
    random = np.random.default_rng(1)
    network, text = language_id.new_network(3), random.integers(97, 105, (12, 4))
    text[7:, 1] = 0
    language = np.array([0, 1, 2, 1])
    _, gradient = language_id.gradients(network, text, language)
    for name, weights in network.items():
        for _ in range(6):
            at = tuple(random.integers(n) for n in weights.shape)
            if name.startswith("in"):
                at = at[0], int(text[random.integers(5), 0])
            losses = []
            for shift in (0.01, -0.01):
                moved = {k: w.copy() for k, w in network.items()}
                moved[name][at] += shift
                losses.append(language_id.gradients(moved, text, language)[0])
            assert gradient[name][at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.05, abs=2e-4)


def test_held_out_languages(spark, sf_small):
    docs = read_table(spark, sf_small, "documents").select("doc_id", "lang")
    found = language_id.language_report(spark, sf_small).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert len(found) > 200
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_of_odd_texts(spark, documents):
    texts = ["the house and the garden " * 4, "das haus und der garten " * 4]
    taught = spark.createDataFrame([(i, texts[i % 2], ["en", "de"][i % 2]) for i in range(40)] + [(50, None, "en"), (51, "x", None)], "doc_id bigint, text string, lang string")
    network = language_id.train(taught)
    rows = [None, "", "  12 - 7\n", *texts, texts[1] * 4000, texts[0], texts[0]]
    found = {(r.doc_id, r.lang_pred) for r in language_id.identify_languages(documents(list(enumerate(rows))), *network).collect()}
    assert found == set(enumerate(["und", "und", "und", "en", "de", "de", "en", "en"]))
    untaught = language_id.train(taught.where("false"))
    assert {r.lang_pred for r in language_id.identify_languages(documents([(1, "text")]), *untaught).collect()} == {"und"}
    assert language_id.identify_languages(documents([]), *network).count() == 0

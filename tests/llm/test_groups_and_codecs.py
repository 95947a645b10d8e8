"""Repeated passages, near duplicates, BPE, archives and the pipeline. All texts are made up for the tests."""

import gzip
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from bazaarlake.llm import near_duplicates, near_vectors, repeated_text, warc
from bazaarlake.llm.bpe import WordBpe, bpe_ids, bpe_text
from bazaarlake.llm.vocabulary import tokenizer_path


def words(random, n):
    return " ".join(random.choice([f"w{k}é" for k in range(3000)], n))


def groups_of(links, ids):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("reused_ids", [False, True])
def test_repeated_bytes_match_brute_force(documents, reused_ids):
    random = np.random.default_rng(1)
    passages = [words(random, 30) for _ in range(4)]
    rows = [(i, " ".join([words(random, int(random.integers(0, 40))), passages[i % 4][: 60 + 3 * i], words(random, 5), passages[(i + 1) % 4]])) for i in range(40)]
    rows += [(50, "a" * 700), (51, "ab" * 400 + "a" * 99), (52, None), (53, ""), (54, "x" * 99), (3, rows[3][1])]
    if reused_ids:
        fresh = words(random, 40)
        rows += [(60, passages[1]), (60, passages[2] + fresh), (60, fresh + passages[0]), (61, fresh), (7, passages[3] + fresh)]
    odd = [(None, passages[0])]
    table = documents([*rows, *odd])
    found = {(r.doc_id, bytes(r.kept)) for r in repeated_text.remove_repeats(table).collect()}
    hashes = {r.text: r.h for r in table.select("text", F.xxhash64("text").alias("h")).collect()}
    seen, expected = set(), {(i, t.encode()) for i, t in odd}
    for i, text in sorted(set(rows), key=lambda r: (r[0], hashes[r[1]])):
        data = (text or "").encode()
        left = np.ones(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                left[at : at + 100] = False
            seen.add(data[at : at + 100])
        expected.add((i, bytes(b for b, stays in zip(data, left, strict=True) if stays)))
    assert found == expected


@pytest.mark.parametrize(("size", "percent", "in_tiles"), [(3, 85, False), (5, 80, False), (3, 85, True)])
def test_near_duplicates_match_brute_force(documents, monkeypatch, size, percent, in_tiles):
    if in_tiles:
        monkeypatch.setattr(near_duplicates, "SHORT_LIST", 1)
        monkeypatch.setattr(near_duplicates, "PART_MEMBERS", 5)
        monkeypatch.setattr(near_duplicates, "COMPARED_AT_ONCE", 2)
    random = np.random.default_rng(2)
    rows = []
    for _group in range(12):
        base = words(random, int(random.integers(3, 120))).split()
        for edits in range(8):
            own = list(base)
            for _ in range(edits):
                own[int(random.integers(len(own)))] = "edited"
            rows.append((len(rows), " ".join(own).upper()))
    # One crowd of copies around the threshold, many of them linked with few others or none.
    base = words(random, 150).split()
    for _copy in range(90):
        own = np.array(base)
        own[random.choice(150, int(random.integers(2, 9)), replace=False)] = f"changed{int(random.integers(3))}"
        rows.append((len(rows), " ".join(own)))
    rows += [(500, None), (501, ""), (502, "one"), (503, "One"), (504, rows[0][1]), (505, "  \t"), (2, rows[2][1])]

    def shingles(text):
        own = (text or "").lower().split()
        return {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()

    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = groups_of(links, sets)
    found = near_duplicates.near_duplicate_groups(documents(rows), size, percent).collect()
    assert sorted(map(tuple, found)) == sorted((i, len(sets[i]), root[i], root[i] == i) for i, _ in rows)
    assert near_duplicates.near_duplicate_groups(documents([]), size, percent).count() == 0


@pytest.mark.parametrize("tile_rows", [near_vectors.TILE_ROWS, 5])
def test_near_vectors_match_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(near_vectors, "TILE_ROWS", tile_rows)
    random = np.random.default_rng(3)
    rows = []
    for group in range(30):
        base = random.normal(size=24)
        rows += [(len(rows) + k, (base + random.normal(size=24) * 0.3 * (k % 5)).tolist(), group % 3) for k in range(8)]
    rows += [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, rows[0][1], None), (904, rows[0][1], rows[0][2]), (905, [], 1), (906, [None, 1.0], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: x for i, _, x in rows}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    root = groups_of(links, label)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = near_vectors.near_vector_groups(table).collect()
    assert sorted(map(tuple, found)) == sorted((i, sum(i in pair for pair in links), root[i], root[i] == i) for i in label)


def test_bpe_equals_the_tokenizers_library(spark, documents):
    path = tokenizer_path("word_bpe_49k.json")
    with open(path, "rb") as file:
        vocabulary = file.read()
    own, library = WordBpe(vocabulary), Tokenizer.from_file(path)
    random = np.random.default_rng(4)
    letters = list("aabcdeehinorst '.!12ΣİßÉ中\t\n") + ["the", "ing", "<|endoftext|>", "\U0001f600"]
    texts = ["".join(random.choice(letters, int(n))) for n in random.integers(0, 200, 500)] + ["", "a" * 20_000, "thethe" * 2000]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(np.array(ids)).decode() == library.decode(ids, skip_special_tokens=False)
    table = documents([(1, "Hello there"), (2, None), (3, "")]).select("doc_id", bpe_ids(vocabulary)("text").alias("ids"))
    assert {r.doc_id: r.t for r in table.select("doc_id", bpe_text(vocabulary)("ids").alias("t")).collect()} == {1: "hello</w> there</w>", 2: "", 3: ""}


def test_archives_round_trip(spark, tmp_path):
    page = "<p>ÿ repeated page</p>" * 100
    rows = [(1, "http://a/é b", page), (2, "http://b", page), (3, None, None), (4, "http://d", ""), (5, "http://e", "short"), (6, "http://f", "short"), (2, "http://b", page), (None, "http://n", page)]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    found = warc.read_archives(spark, path).collect()
    assert all(r.intact for r in found) and len(found) == len(rows)
    assert {(r.record_id, r.record_type, r.refers_to) for r in found} == {
        ("1", "revisit", "2"), ("2", "response", None), ("3", "response", None), ("4", "response", None),
        ("5", "response", None), ("6", "response", None), (None, "response", None),
    }
    assert {bytes(r.payload).decode() for r in found if r.record_id == "2"} == {page}
    assert {r.payload_bytes for r in found if r.record_id == "1"} == {len(page.encode())}
    names = [n for n in os.listdir(path) if n.startswith("part-")]
    content = b"".join(gzip.decompress(open(os.path.join(path, n), "rb").read()) for n in names)
    assert content.count(b"WARC/1.1\r\n") == len(rows)


def test_records_of_other_writers_are_read():
    def record(kind, block, **fields):
        head = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:1>", "Content-Length": len(block)} | {k.replace("_", "-"): v for k, v in fields.items()}
        return gzip.compress(("WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block + b"\r\n\r\n")

    page, http = b"<p>a\r\n\r\nb</p>", b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\n"
    archive = b"".join([
        record("warcinfo", b"software: a crawler\r\n\r\n", Content_Type="application/warc-fields"),
        record("request", b"GET / HTTP/1.1\r\n\r\n", Content_Type="application/http; msgtype=request"),
        record("response", http + page, Content_Type="application/http; msgtype=response"),
        record("response", http + page, Content_Type="application/http", WARC_Payload_Digest="sha256:" + hashlib.sha256(page).hexdigest()),
        record("response", http + page, Content_Type="application/http", WARC_Payload_Digest="sha1:" + "A" * 32),
        record("metadata", b"", WARC_Block_Digest="unknown:1"),
        record("revisit", b"", WARC_Refers_To="<urn:uuid:0>"),
    ])
    found = [(r["record_type"], r["payload"], r["payload_bytes"], r["payload_digest"], r["intact"]) for r in warc.read_records(archive)]
    assert found == [
        ("warcinfo", b"software: a crawler\r\n\r\n", 23, None, None), ("request", b"", 0, None, None), ("response", page, len(page), None, None),
        ("response", page, len(page), hashlib.sha256(page).hexdigest(), True), ("response", page, len(page), "00" * 20, False),
        ("metadata", b"", 0, None, None), ("revisit", None, None, None, None),
    ]


def test_archive_report_states_the_full_payload(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(os.path.join(odd, "pages.parquet")).collect()}
    last = {}
    for i, payload in pages.items():
        if len(payload) >= 1000:
            last[payload] = max(i, last.get(payload, i))
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archive_report(spark, odd).collect()}
    assert found == {
        i: (len(p), hashlib.sha1(p).hexdigest(), *(("revisit", last[p]) if last.get(p, i) != i else ("response", None))) for i, p in pages.items()
    }


def test_a_damaged_record_is_told():
    record = warc.write_record("1", "http://a", b"payload")
    plain = gzip.decompress(record).replace(b"payload", b"pAyload")
    assert [r["intact"] for r in warc.read_records(record + gzip.compress(plain) + b"\0")] == [True, False]
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(record[:-20]))


def test_near_copies_go_row_by_row(spark, documents, tmp_path):
    random = np.random.default_rng(6)
    a, b, c, d, alone, other = (words(random, 60) for _ in range(6))
    near = a + " edited"
    rows = [(1, a), (2, near), (2, b), (3, c), (3, c), (4, d), (4, d + " edited"), (None, b), (None, alone), (None, alone), (None, other), (5, ""), (6, None), (None, None), (None, None)]
    docs = documents(rows).withColumnRenamed("score", "place")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    left = [(r.doc_id, r.text) for r in kept.collect()]
    assert kept.schema == docs.schema and {r.place for r in kept.collect()} == {"x"}
    assert sum(text in (d, d + " edited") for _, text in left) == 1
    others = [row for row in left if row[0] != 4]
    assert sorted(others, key=str) == sorted([(1, a), (2, b), (3, c), (None, alone), (None, other), (5, ""), (6, None), (None, None)], key=str)


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.columns == columns
        assert 0.8 * left < docs.count() <= left, name
        left = docs.count()
    encoded = corpus_pipeline.encode_text(spark, docs, odd)
    assert encoded.count() == left and encoded.where("size(token_ids) <> n_tokens").count() == 0

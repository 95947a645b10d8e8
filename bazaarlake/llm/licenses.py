"""Licence scans with a positional index of rare licence words.

The phrases and notices below form an index from word to (notice, position).
How rare each indexed word is gets counted over the whole corpus. In a document
only the rarest words of every notice are looked up; a hit at word ``i`` that
stands at position ``p`` of a notice says that the notice would start at
``i - p``. Starts on which enough of its rare words agree are then compared
word by word, and a notice counts only if its mandatory key phrase is in place.

A base phrase needs one looked-up word only, and every word of it in place. Any
occurrence contains that word, so all of them are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm.textbytes import ALPHANUMERIC, LOWER_ASCII, RangeHasher, slices, words
from bazaarlake.sources.tables import read_table

BASE_PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

# Longer notices: label, wording, and the phrase that must be there unaltered.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
)

RARE_WORDS = 4
AGREEING_WORDS = 2
MATCHED_SHARE = 0.8

SCAN_RESULT = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double"
)


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[str, ...]
    key: tuple[int, int]
    base: bool


def templates() -> list[Template]:
    """Base phrases and notices, each with the word range of its key phrase."""
    found = [Template(label, tuple(text.split()), (0, len(text.split())), True) for label, text in BASE_PHRASES.items()]
    for label, text, key in NOTICES:
        start = len(text[: text.index(key)].split())
        found.append(Template(label, tuple(text.split()), (start, start + len(key.split())), False))
    return found


def _word_hashes(hasher: RangeHasher, data: np.ndarray, offsets: np.ndarray):
    lowered = LOWER_ASCII[data]
    starts, ends, first = words(lowered, offsets, ALPHANUMERIC)
    return hasher.ranges(hasher.prefix(lowered), starts, ends), first


def _hash_words(hasher: RangeHasher, vocabulary: list[str]) -> np.ndarray:
    column = pa.array(vocabulary, pa.string())
    return np.concatenate([_word_hashes(hasher, data, offsets)[0] for _, data, offsets in slices(column)])


def word_rarity(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Inverse document frequency of every indexed word, over all documents.

    The table that reaches the driver has one row per indexed word.
    """
    vocabulary = sorted({word for t in templates() for word in t.words})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher(11)
        known = _hash_words(hasher, vocabulary)
        order = np.argsort(known)
        known, seen, rows = known[order], np.zeros(len(known), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, data, offsets in slices(batch.column(0)):
                hashes, first = _word_hashes(hasher, data, offsets)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hits = np.flatnonzero(known[at] == hashes)
                row = np.searchsorted(first, hits, side="right") - 1
                pairs = np.unique(row * len(known) + at[hits])
                seen += np.bincount(pairs % len(known), minlength=len(known))
        names = [vocabulary[i] for i in order] + [None]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([*seen.tolist(), rows], pa.int64())], ["word", "n"])

    counts = {
        r["word"]: r["n"]
        for r in docs.select(F.col(text).cast("string"))
        .mapInArrow(count, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .collect()
    }
    total = counts.get(None, 0)
    return {word: math.log((total + 1) / (counts.get(word, 0) + 1)) + 1 for word in vocabulary}


def license_scan(rarity: dict[str, float]):
    """A column function: text in, struct of ``SCAN_RESULT`` out.

    NULL and empty texts have no words, no labels and score 0. The score is the
    best match of any notice or phrase: the rarity-weighted share of its words
    found in place.
    """
    known = templates()

    @F.arrow_udf(SCAN_RESULT)
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = RangeHasher(11)
        hashed = [_hash_words(hasher, list(t.words)) for t in known]
        weights = [np.array([rarity[w] for w in t.words]) for t in known]
        postings: dict[int, list[tuple[int, int]]] = {}
        for t, template in enumerate(known):
            ranked = sorted(range(len(template.words)), key=lambda p: (-weights[t][p], p))
            for p in ranked[: 1 if template.base else RARE_WORDS]:
                postings.setdefault(int(hashed[t][p]), []).append((t, p))
        looked_up = np.array(sorted(postings), np.uint64)

        def document(at: np.ndarray, own: np.ndarray) -> tuple:
            votes: dict[tuple[int, int], int] = {}
            for i in at.tolist():
                for t, p in postings[int(own[i])]:
                    if i - p >= 0:
                        votes[t, i - p] = votes.get((t, i - p), 0) + 1
            places, base, labels, score = [], set(), set(), 0.0
            for (t, start), agreed in votes.items():
                template = known[t]
                there = own[start : start + len(template.words)]
                same = np.zeros(len(template.words), bool)
                same[: len(there)] = there == hashed[t][: len(there)]
                share = float(weights[t][same].sum() / weights[t].sum())
                if template.base and same.all():
                    places.append(start)
                    base.add(template.label)
                elif template.base or agreed < AGREEING_WORDS or share < MATCHED_SHARE or not same[slice(*template.key)].all():
                    continue
                labels.add(template.label)
                score = max(score, min(share, 1.0))
            return places, base, labels, score

        for column in columns:
            out: list[dict] = []
            for _, data, offsets in slices(column):
                hashes, first = _word_hashes(hasher, data, offsets)
                at = np.minimum(np.searchsorted(looked_up, hashes), len(looked_up) - 1)
                hits = np.flatnonzero(looked_up[at] == hashes)
                row = np.searchsorted(first, hits, side="right") - 1
                found = [{"n_words": n, "n_base": 0, "base_labels": "", "labels": "", "score": 0.0} for n in np.diff(first).tolist()]
                for r in np.unique(row).tolist():
                    places, base, labels, score = document(hits[row == r] - first[r], hashes[first[r] : first[r + 1]])
                    found[r] |= {
                        "n_base": len(places),
                        "first_word": min(places, default=None),
                        "last_word": max(places, default=None),
                        "base_labels": ",".join(sorted(base)),
                        "labels": ",".join(sorted(base | labels)),
                        "score": score,
                    }
                out += found
            yield pa.array(out, _SCAN_TYPE)

    return scan


_SCAN_TYPE = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its id and the columns of ``SCAN_RESULT``.

    Repeated rows give repeated results; other columns of ``docs`` are ignored.
    """
    scan = license_scan(word_rarity(docs, text))
    found = docs.select(F.col(doc_id).alias("doc_id"), scan(F.col(text).cast("string")).alias("found"))
    return found.select("doc_id", "found.*")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences does each document name, where and how often?"""
    return scan_licenses(read_table(spark, tables_dir, "documents"))

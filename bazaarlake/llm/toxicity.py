"""Toxicity scores from a sparse logistic regression over hashed word features.

A document is the set of its words, word stems, word pairs and pairs that skip
one word, each hashed to one of ``BUCKETS`` coordinates. Training is
FTRL-proximal: every coordinate has its own learning rate, and an L1 penalty
keeps the weight of an uninformative coordinate at exactly zero. What is left
is small enough to send with the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm.textbytes import ALPHANUMERIC, LOWER_ASCII, RangeHasher, mix, slices, words
from bazaarlake.sources.tables import read_table

BUCKETS = 1 << 20
STEM_BYTES = (4, 5, 6, 7, 8)

# At most this many labelled documents are used for training.
TRAINING_ROWS = 16_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 0.1


def document_features(hasher: RangeHasher, data: np.ndarray, offsets: np.ndarray, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each row of a slice: row numbers and coordinates.

    With ``keep``, only coordinates for which it is true.
    """
    lowered = LOWER_ASCII[data]
    starts, ends, first = words(lowered, offsets, ALPHANUMERIC)
    sums = hasher.prefix(lowered)
    hashed = hasher.ranges(sums, starts, ends)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = []

    def add(values: np.ndarray, rows: np.ndarray, kind: int) -> None:
        at = (mix(values + np.uint64(kind)) >> np.uint64(44)).astype(np.int64)
        chosen = slice(None) if keep is None else np.flatnonzero(keep[at])
        found.append(rows[chosen] * BUCKETS + at[chosen])

    add(hashed, row, 0)
    for size in STEM_BYTES:
        long = np.flatnonzero(ends - starts > size)
        add(hasher.ranges(sums, starts[long], starts[long] + size), row[long], size)
    for gap in (1, 2):
        near = np.flatnonzero(row[gap:] == row[:-gap])
        add(hashed[near] * np.uint64(3) + hashed[near + gap], row[near], 100 + gap)
    pairs = np.sort(np.concatenate(found))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs // BUCKETS, pairs % BUCKETS


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def ftrl(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS, seed: int = 7) -> np.ndarray:
    """Weights after FTRL-proximal passes over (coordinates, label) examples; the last one is the intercept."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    penalty = np.full(BUCKETS + 1, L1)
    penalty[-1] = 0

    def weights(at):
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            at, label = examples[i]
            at = np.append(at, BUCKETS)
            w = weights(at)
            gradient = _sigmoid(w.sum()) - label
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weights(np.arange(BUCKETS + 1))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Labels that are NULL teach nothing; a document labelled twice counts as
    toxic if either label says so. The ``rows`` labelled ids with the smallest
    hashes are used: a bounded table, so the texts are filtered where they are
    read, and one task learns from them in sequence.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    examples = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = RangeHasher(13), []
        for batch in batches:
            label = batch.column(1).to_pylist()
            for start, data, offsets in slices(batch.column(0)):
                row, at = document_features(hasher, data, offsets)
                bounds = np.searchsorted(row, np.arange(len(offsets)))
                seen += [(at[a:b].astype(np.int32), label[start + i]) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
        if seen:
            learned = ftrl(seen)
            at = np.append(np.flatnonzero(learned[:-1]), BUCKETS)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(learned[at])], ["at", "weight"])

    learned = examples.select("text", "toxic").repartition(1).mapInArrow(learn, "at int, weight double").toPandas()
    weights = np.zeros(BUCKETS + 1)
    weights[-1] = -35  # where nothing was learned, nothing is called toxic
    weights[learned["at"]] = learned["weight"]
    return weights


def toxicity_score(weights: np.ndarray):
    """A column function: text in, probability that it is toxic out. NULL counts as empty."""
    at = np.flatnonzero(weights[:-1])
    values, intercept = weights[at], weights[-1]

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, table = RangeHasher(13), np.zeros(BUCKETS)
        table[at] = values
        for column in columns:
            sums = [np.zeros(0)]
            for _, data, offsets in slices(column):
                row, found = document_features(hasher, data, offsets, table != 0)
                sums.append(np.bincount(row, table[found], len(offsets) - 1))
            yield pa.array(_sigmoid(np.concatenate(sums) + intercept), pa.float64())

    return score


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids, by checksum, is never learned from."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    weights = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", toxicity_score(weights)(F.col("text").cast("string")).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Hard negatives for contrastive training: other-label rows that score almost as high as a positive.

Scores are exact inner products of whole-number vectors. They are computed in a
residue number system: both matrices are reduced modulo several small primes,
each pair of residue matrices is multiplied in float32, where every sum is still
exact, and the signed score is put together from its residues.

Anchors meet all rows in blocks of bounded size. The first pass finds each
anchor's positives; the second picks negatives from the window of scores that
each positive opens. A block returns only its best few rows per anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlake.sources.tables import ensure_checkpoint_dir

POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80

# Rows and anchors that meet in one task, and anchors that are scored at once.
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 4_096
STRIP_ANCHORS = 128

# So many products of two residues sum up exactly in float32.
EXACT_COLUMNS = 64


def small_primes(count: int = 7) -> list[int]:
    """The largest primes whose residues, taken around zero, keep sums of ``EXACT_COLUMNS`` products below 2**24."""
    found, candidate = [], 2 * math.isqrt((1 << 24) // EXACT_COLUMNS)
    while len(found) < count:
        candidate -= 1
        exact = EXACT_COLUMNS * (candidate // 2) ** 2 + candidate < 1 << 24
        if exact and all(candidate % d for d in range(2, math.isqrt(candidate) + 1)):
            found.append(candidate)
    return found


PRIMES = small_primes()


def _residue(values: np.ndarray, prime: int) -> np.ndarray:
    """Whole float32 numbers below 2**24, reduced to about half the prime around zero."""
    return values - np.rint(values * np.float32(1 / prime)) * np.float32(prime)


class ResidueMatrix:
    """Rows of whole numbers as one float32 matrix per prime."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.parts = rows, {}
        self.length = math.sqrt(float((rows.astype(np.float64) ** 2).sum(1).max(initial=0)))

    def modulo(self, prime: int) -> np.ndarray:
        if prime not in self.parts:
            self.parts[prime] = (np.mod(self.rows + prime // 2, prime) - prime // 2).astype(np.float32)
        return self.parts[prime]

    def products(self, other: ResidueMatrix, chosen: slice, prime: int) -> np.ndarray:
        """Inner products modulo the prime, summed up in runs of columns that stay exact."""
        left, right = self.modulo(prime)[chosen], other.modulo(prime)
        total = _residue(left[:, :EXACT_COLUMNS] @ right[:, :EXACT_COLUMNS].T, prime)
        for at in range(EXACT_COLUMNS, left.shape[1], EXACT_COLUMNS):
            columns = slice(at, at + EXACT_COLUMNS)
            total = _residue(total + _residue(left[:, columns] @ right[:, columns].T, prime), prime)
        return total

    def scores(self, other: ResidueMatrix, chosen: slice) -> np.ndarray:
        """Exact inner products of the chosen rows with all rows of ``other``.

        As many primes are used as the largest possible score needs. Chinese
        remaindering goes digit by digit: each digit is what the score leaves
        modulo the next prime after the digits before it.
        """
        digits: list[np.ndarray] = []
        while not digits or math.prod(PRIMES[: len(digits)]) <= 4 * (self.length * other.length + 1):
            if len(digits) == len(PRIMES):
                break
            prime = PRIMES[len(digits)]
            digit = self.products(other, chosen, prime)
            for known, before in zip(digits, PRIMES, strict=False):
                inverse = pow(before, -1, prime)
                digit = _residue((digit - known) * np.float32(inverse - prime if 2 * inverse > prime else inverse), prime)
            digits.append(digit)
        result = digits[-1].astype(np.int64)
        for k in reversed(range(len(digits) - 1)):
            result = result * PRIMES[k] + digits[k].astype(np.int64)
        return result


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """Positions of the first ``size`` entries of each group: high scores first, then small ids."""
    order = np.lexsort((ids, -score, group))
    own = group[order]
    starts = np.flatnonzero(np.diff(own, prepend=-1))
    return order[np.arange(len(own)) - np.repeat(starts, np.diff(np.append(starts, len(own)))) < size]


def _strips(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Strips of anchors: which ones, their scores with all rows, and whether the labels are equal."""
    right, left = ResidueMatrix(_matrix(rows["vector"])), ResidueMatrix(_matrix(anchors["vector"]))
    label = pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
    own, others = label[: len(anchors)], label[len(anchors) :]
    for at in range(0, len(anchors), STRIP_ANCHORS):
        strip = slice(at, min(at + STRIP_ANCHORS, len(anchors)))
        yield strip, left.scores(right, strip), own[strip, None] == others


def best_positives(rows: pa.Table, anchors: pa.Table, size: int) -> pa.Table:
    """The block's best rows of each anchor's own label: anchor_id, row_id, score."""
    found: list[tuple[np.ndarray, ...]] = []
    if len(rows) and len(anchors):
        ids, anchor_ids = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
        for strip, scores, same in _strips(rows, anchors):
            same &= anchor_ids[strip, None] != ids
            anchor, row = np.nonzero(same)
            score = scores[anchor, row]
            first = _first(anchor, score, ids[row], size)
            found.append((anchor_ids[strip][anchor[first]], ids[row[first]], score[first]))
    return _table(found, ["anchor_id", "row_id", "score"])


def best_negatives(rows: pa.Table, anchors: pa.Table, size: int, least_percent: int) -> pa.Table:
    """The block's best rows within each positive's window: anchor_id, place (of the positive), row_id, score."""
    found: list[tuple[np.ndarray, ...]] = []
    if len(rows) and len(anchors):
        ids, anchor_ids = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
        lists = anchors["highs"].combine_chunks()
        counts, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        highs = np.full((len(anchors), counts.max()), np.iinfo(np.int64).min)
        highs[np.arange(highs.shape[1]) < counts[:, None]] = flat
        # The smallest whole number of at least so many percent, without leaving 64 bits.
        lows = highs // 100 * least_percent - (-(highs % 100) * least_percent // 100)
        lows[(highs < 0)] = np.iinfo(np.int64).max
        for strip, scores, same in _strips(rows, anchors):
            high, low = highs[strip], lows[strip]
            anchor, row = np.nonzero(~same & (scores <= high.max(1)[:, None]) & (scores >= low.min(1)[:, None]))
            score = scores[anchor, row]
            for place in range(high.shape[1]):
                inside = np.flatnonzero((score <= high[anchor, place]) & (score >= low[anchor, place]))
                first = inside[_first(anchor[inside], score[inside], ids[row[inside]], size)]
                found.append((anchor_ids[strip][anchor[first]], np.full(len(first), place), ids[row[first]], score[first]))
    return _table(found, ["anchor_id", "place", "row_id", "score"])


def _table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0)] * len(names)
    return pa.table({name: pa.array(c.astype(np.int64)) for name, c in zip(names, columns, strict=True)})


def fixed_point(vector: Column, scale: int) -> Column:
    """Whole-number components; NULL if the vector or a component is NULL or not finite, or too large to score in 64 bits."""
    vector = vector.cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x * scale))
    squares = F.aggregate(whole, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.when(finite & (squares < float(1 << 62)), whole)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """Hard negatives of every anchor and positive in ``vectors`` (vec_id, embedding, label).

    A component ``x`` counts as ``floor(scale * x)``. An anchor's positives are
    its ``positives`` best other rows of the same label. Each positive's
    negatives are the best ``negatives`` rows of another label that score at
    most as high as the positive, and at least ``least_percent`` of it. Equal
    scores go by the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows without id or label, and vectors with a NULL or
    not finite component, take no part; nor do vectors whose squared length
    exceeds 62 bits. Vectors of different lengths never meet. Of rows that
    repeat an id, one is used: the smallest by label, then vector.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), fixed_point(F.col("embedding"), scale).alias("vector"), is_anchor.alias("is_anchor"))
    rows = rows.where("vec_id is not null and label is not null and vector is not null")
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("r")).select(F.col("vec_id").cast("bigint").alias("vec_id"), "r.*")
    rows = rows.withColumn("width", F.size("vector")).checkpoint()
    anchors = rows.where("is_anchor")
    row_blocks, anchor_blocks = rows.count() // BLOCK_ROWS + 1, anchors.count() // BLOCK_ANCHORS + 1

    def spread(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        placed = table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))))

    meeting = ["width", "row_block", "anchor_block"]
    every_row = spread(rows.drop("is_anchor"), "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(*meeting)

    def search(asking: DataFrame, pick, schema: str) -> DataFrame:
        # New column names, as both sides come from the same table.
        asking = spread(asking.drop("is_anchor"), "anchor_block", anchor_blocks, "row_block", row_blocks)
        asking = asking.toDF(*asking.columns)
        return every_row.cogroup(asking.groupBy(*meeting)).applyInArrow(pick, schema)

    order = [F.desc("score"), "row_id"]
    near = search(anchors, lambda r, a: best_positives(r, a, positives), "anchor_id bigint, row_id bigint, score bigint")
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order)) - 1).where(F.col("place") < positives).checkpoint()

    highs = near.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "score"))), lambda p: p["score"]).alias("highs"))
    asking = anchors.join(highs.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = search(asking, lambda r, a: best_negatives(r, a, negatives, least_percent), "anchor_id bigint, place bigint, row_id bigint, score bigint")
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(*order))).where(F.col("rank") <= negatives)
    positive = near.select("anchor_id", F.col("place").cast("bigint").alias("place"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

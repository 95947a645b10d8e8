"""Removal of long repeated passages by refining buckets of text positions.

A suffix array would bring every repeated string together by sorting all
positions of the corpus. Here the sort is replaced by buckets that are refined
only where that can still change the result:

1. Every string of ``LENGTH`` bytes is represented by the smallest-hashed q-gram
   within it. Neighbouring strings mostly share it, so some thirty positions
   become one run, and equal strings fall into the bucket of the same q-gram.
2. A bucket is refined by the identifiers of its whole runs. Of equal runs the
   earliest stays, the others are repeats.
3. The strings of a run reach far to the left of the q-gram or far to its right.
   All of one side hold a common longer q-gram. A side whose longer q-gram stands
   in one kind of run only is settled.
4. Only the other sides are refined again, by the identifiers of each of their
   strings.

What travels between the tasks are positions that come first. Each document
learns which of its strings are first, and removes the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlake.llm.textbytes import RangeHasher, mix, slices, text_buffer
from bazaarlake.sources.tables import ensure_checkpoint_dir, read_table

LENGTH = 100

# A run has at most this many strings; a power of two.
RUN = 64

# A run's place is packed into one number: first start (31 bits), strings of
# either side, and a short hash of each side's longer q-gram.
COUNT_BITS = RUN.bit_length()
HASH_BITS = 9

RUNS = "array<struct<bucket:bigint,run:bigint,at:bigint>>"
STRINGS = "array<struct<high:bigint,low:int,at:int>>"


def find_runs(hashers: tuple[RangeHasher, RangeHasher], data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of string starts with a common smallest q-gram, each at its first place in a row.

    Columns: bucket, identifier, row, first start, strings that reach far to the
    left, strings that reach far to the right, and the longer q-gram of each side.
    """
    gram, far = length - RUN + 1, RUN // 2
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 8
    sums, other = (h.prefix(data) for h in hashers)
    grams = mix((sums[gram:] - sums[:-gram]) * hashers[0].down[: len(data) - gram + 1])
    # The position in the low half makes the leftmost of equal q-grams the smallest.
    smallest = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while step < RUN:
        smallest = np.minimum(smallest[:-step], smallest[step:])
        step *= 2
    borders = np.concatenate([np.flatnonzero(smallest[1:] != smallest[:-1]) + 1, offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1]), [0, len(smallest)]])
    borders = np.unique(borders[borders <= len(smallest)])
    start, stop = borders[:-1], borders[1:]
    row = np.searchsorted(offsets, start, side="right") - 1
    whole = start + length <= offsets[row + 1]
    start, stop, row = start[whole], stop[whole], row[whole]
    anchor = (smallest[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    bucket = hashers[1].ranges(other, anchor, anchor + gram)
    run = hashers[0].ranges(sums, start, stop + length - 1)
    middle = np.clip(anchor - far + 1, start, stop)
    left = hashers[1].ranges(other, np.maximum(anchor - far, start), anchor + gram)
    right = hashers[1].ranges(other, anchor, np.minimum(anchor + gram + far, stop + length - 1))
    columns = bucket.view(np.int64), run.view(np.int64), row, start - offsets[row], middle - start, stop - middle, left, right
    first = np.sort(np.unique(run ^ mix(row.astype(np.uint64)), return_index=True)[1])
    return tuple(column[first] for column in columns)


def _lists(row_sizes: np.ndarray, fields: dict[str, np.ndarray]) -> pa.Array:
    values = pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], list(fields))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(row_sizes)]).astype(np.int32)), values)


def text_runs(length: int):
    """A column function: text in, ``RUNS`` out; ``at`` is the packed place."""

    @F.arrow_udf(RUNS)
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashers = RangeHasher(37), RangeHasher(41)
        for column in columns:
            sizes, found = [np.zeros(0, np.int64)], [[np.zeros(0, np.int64)] * 3]
            for _, data, offsets in slices(column):
                bucket, run, row, start, lefts, rights, *sides = find_runs(hashers, data, offsets, length)
                sizes.append(np.bincount(row, minlength=len(offsets) - 1))
                at = ((start << COUNT_BITS) + lefts << COUNT_BITS) + rights
                for side in sides:
                    at = (at << HASH_BITS) + (side >> np.uint64(64 - HASH_BITS)).astype(np.int64)
                found.append([bucket, run, at])
            bucket, run, at = (np.concatenate(x) for x in zip(*found, strict=True))
            yield _lists(np.concatenate(sizes), {"bucket": bucket, "run": run, "at": at})

    return scan


def _longs(column: pa.Array, row: int) -> np.ndarray:
    value = column[row]
    return value.values.to_numpy(zero_copy_only=False) if value.is_valid else np.zeros(0, np.int64)


def _starts(packed: np.ndarray) -> np.ndarray:
    """The string starts of packed runs."""
    first, strings = packed // (2 * RUN), packed % (2 * RUN)
    return np.repeat(first - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())


def run_strings(length: int):
    """A column function: text and packed runs in, an identifier of 96 bits per string of these runs out."""

    @F.arrow_udf(STRINGS)
    def refine(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hashers = RangeHasher(37), RangeHasher(41)
        for texts, runs in columns:
            data, offsets = text_buffer(texts)
            sizes, found = [], [[np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)]]
            for row in range(len(texts)):
                at = _starts(_longs(runs, row))
                sizes.append(len(at))
                if len(at):
                    own = data[offsets[row] : offsets[row + 1]]
                    high, low = (h.ranges(h.prefix(own), at, at + length) for h in hashers)
                    found.append([high.view(np.int64), (low >> np.uint64(32)).astype(np.uint32).view(np.int32), at.astype(np.int32)])
            high, low, at = (np.concatenate(x) for x in zip(*found, strict=True))
            yield _lists(np.array(sizes, np.int64), {"high": high, "low": low, "at": at})

    return refine


def cut_repeats(length: int):
    """A column function: text, packed first runs and first strings in; what is left and what was removed out."""

    @F.arrow_udf("kept binary, removed array<struct<start:bigint,stop:bigint>>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs, strings in columns:
            data, offsets = text_buffer(texts)
            kept, sizes, spans = [], [], [np.zeros((0, 2), np.int64)]
            for row in range(len(texts)):
                own = data[offsets[row] : offsets[row + 1]]
                repeated = np.ones(max(len(own) - length + 1, 0), bool)
                repeated[_starts(_longs(runs, row))] = False
                repeated[_longs(strings, row)] = False
                at = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).reshape(-1, 2) + [0, length - 1]
                # Covered bytes of neighbouring stretches may touch or overlap.
                apart = at[1:, 0] > at[:-1, 1]
                at = np.stack([at[np.append(True, apart), 0], at[np.append(apart, True), 1]], 1) if len(at) else at
                left = np.ones(len(own), bool)
                for start, stop in at:
                    left[start:stop] = False
                kept.append(own[left].tobytes() if len(at) else own.tobytes())
                sizes.append(len(at))
                spans.append(at)
            start, stop = np.concatenate(spans).T
            removed = _lists(np.array(sizes, np.int64), {"start": np.ascontiguousarray(start), "stop": np.ascontiguousarray(stop)})
            yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()), removed], ["kept", "removed"])

    return cut


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Jobs run within give their shuffle files back when they end, not when the driver collects its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def settled_and_mixed(first: DataFrame) -> DataFrame:
    """doc, and the packed strings of each run that are settled and those that are not."""

    def field(low: int, bits: int) -> Column:
        return F.shiftright("first.at", low).bitwiseAND(F.lit((1 << bits) - 1))

    def alone(side: Column) -> Column:
        return F.count("*").over(Window.partitionBy("bucket", side)) == 1

    counts = 2 * HASH_BITS
    first = first.select(
        "first.doc", F.shiftright("first.at", counts + 2 * COUNT_BITS).alias("start"),
        field(counts + COUNT_BITS, COUNT_BITS).alias("lefts"), field(counts, COUNT_BITS).alias("rights"),
        alone(field(HASH_BITS, HASH_BITS)).alias("left"), alone(field(0, HASH_BITS)).alias("right"),
    )
    lefts, rights = F.col("lefts"), F.col("rights")
    # An empty side follows the other one.
    first = first.select(
        "doc", "start", "lefts", "rights",
        F.when(lefts > 0, F.col("left")).otherwise(F.col("right")).alias("left"),
        F.when(rights > 0, F.col("right")).otherwise(F.col("left")).alias("right"),
    )

    def strings(left: Column, right: Column) -> Column:
        at = F.when(left, F.col("start")).otherwise(F.col("start") + F.col("lefts"))
        count = F.when(left, F.col("lefts")).otherwise(0) + F.when(right, F.col("rights")).otherwise(0)
        return F.when(left | right, at * (2 * RUN) + count)

    left, right = F.col("left"), F.col("right")
    return first.select("doc", strings(left, right).alias("runs"), strings(~left, ~right).alias("mixed"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, kept, removed.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    earlier: in a document with a smaller doc_id, or further left in its own.
    ``kept`` holds the other bytes, ``removed`` the spans that went. NULL counts
    as empty. Rows that repeat both id and text are one document. Different texts
    under one id are documents in the order of their hashes. A row without an id
    has no place in the order: it stays whole and makes nothing else a repeat.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    placed, whole = docs.where("doc_id is not null"), docs.where("doc_id is null")
    texts = placed.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("a"), F.max(F.xxhash64("text")).alias("b"))
    reused = texts.agg(F.bool_or(F.col("a") != F.col("b"))).first()[0]
    # The id alone is shorter to send. Both joins below take the same columns, so the texts are sent once.
    doc, doc_id = (F.struct("doc_id", F.xxhash64("text")), "doc.doc_id") if reused else (F.col("doc_id"), "doc")
    placed = placed.select(doc.alias("doc"), "text")

    runs = placed.select("doc", F.explode(text_runs(length)("text")).alias("r")).select("doc", "r.*")
    # One exchange serves both groupings, as equal buckets already stand together.
    first = runs.repartition("bucket").groupBy("bucket", "run").agg(F.min(F.struct("doc", "at")).alias("first"))
    with shuffles_removed(docs.sparkSession):
        of_doc = settled_and_mixed(first).groupBy("doc").agg(F.collect_list("runs").alias("runs"), F.collect_list("mixed").alias("mixed")).checkpoint()

    mixed = placed.join(of_doc.where(F.size("mixed") > 0).select("doc", "mixed"), "doc")
    strings = mixed.select("doc", F.explode(run_strings(length)("text", "mixed")).alias("s")).select("doc", "s.*")
    strings = strings.groupBy("high", "low").agg(F.min(F.struct("doc", "at")).alias("first")).select("first.*")
    strings = strings.groupBy("doc").agg(F.collect_list("at").alias("strings"))

    cut = placed.join(of_doc.select("doc", "runs"), "doc", "left").join(strings, "doc", "left")
    cut = cut.select(F.col(doc_id).alias("doc_id"), cut_repeats(length)("text", "runs", "strings").alias("cut")).select("doc_id", "cut.*")
    none = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    return cut.unionByName(whole.select("doc_id", F.col("text").cast("binary").alias("kept"), none.alias("removed")))


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and what is left of it?"""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span.stop - span.start)
    return found.select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )

"""Quality selection by importance resampling.

Two generative models describe text as bags of hashed words and word pairs: one
of documents labelled as good, one of the raw corpus. The log ratio of the two
says how much more likely a text is under the first. Adding Gumbel noise to the
log weights and taking the largest sums draws a sample without replacement in
proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm.textbytes import LOWER_ASCII, WORD_OR_PUNCTUATION, RangeHasher, mix, slices, words
from bazaarlake.sources.tables import ensure_checkpoint_dir, read_table

BUCKET_BITS = 14

# The model of good text starts from the raw one, worth this many n-grams per bucket.
PRIOR = 40
SEED = 5

# Up to so many good documents are marked where the texts are read, about 50 MB
# of ids; for more, texts and ids are shuffled.
MARKED_IN_PLACE = 1_000_000


def ngram_buckets(hasher: RangeHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word, run of punctuation, and pair of neighbours."""
    lowered = LOWER_ASCII[data]
    starts, ends, first = words(lowered, offsets, WORD_OR_PUNCTUATION)
    hashed = hasher.ranges(hasher.prefix(lowered), starts, ends)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    near = np.flatnonzero(row[1:] == row[:-1])
    values = np.concatenate([hashed, mix(hashed[near] * np.uint64(3) + hashed[near + 1])])
    return np.concatenate([row, row[near]]), (values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def model_ratio(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's probability, good documents against all.

    ``good`` holds doc_id. Both models count every n-gram of every document
    they describe; what reaches the driver is one row per bucket.
    """
    good = good.where("doc_id is not null").select("doc_id").distinct().withColumn("good", F.lit(1))
    if good.count() <= MARKED_IN_PLACE:
        good = F.broadcast(good)
    marked = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(good, "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher(19)
        raw, target = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            good = batch.column(1).fill_null(0).to_numpy(zero_copy_only=False) == 1
            for start, data, offsets in slices(batch.column(0)):
                row, bucket = ngram_buckets(hasher, data, offsets)
                raw += np.bincount(bucket, minlength=len(raw))
                target += np.bincount(bucket[good[start + row]], minlength=len(raw))
        at = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(raw[at]), pa.array(target[at])], ["bucket", "raw", "target"])

    counts = (
        marked.select("text", "good").mapInArrow(count, "bucket int, raw bigint, target bigint")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    )
    raw, target = np.ones(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    raw[counts["bucket"]] += counts["raw"]
    target[counts["bucket"]] += counts["target"]
    raw /= raw.sum()
    target += PRIOR * len(raw) * raw
    return np.log(target / target.sum()) - np.log(raw)


def log_weight(ratio: np.ndarray):
    """A column function: text in, log importance weight out; 0 for NULL and empty texts."""

    @F.arrow_udf("double")
    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = RangeHasher(19)
        for column in columns:
            sums = [np.zeros(0)]
            for _, data, offsets in slices(column):
                row, bucket = ngram_buckets(hasher, data, offsets)
                sums.append(np.bincount(row, ratio[bucket], len(offsets) - 1))
            yield pa.array(np.concatenate(sums), pa.float64())

    return weigh


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Standard Gumbel noise that depends on the id and the seed only, so a rerun draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def top_threshold(df: DataFrame, value: str, count: int) -> float | None:
    """The ``count``-th largest value of a column, without sorting it.

    Each pass counts the values in equal steps of the range that is left and
    goes on within the step that holds the wanted one, so any number of rows
    may be asked for.
    """
    low, high = df.agg(F.min(value), F.max(value)).first()
    left = count
    while low is not None and low < high:
        width = (high - low) / 4096
        if low + width <= low or high - width >= high:
            break
        step = F.least(F.floor((F.col(value) - low) / width), F.lit(4095))
        steps = df.where(F.col(value).between(low, high)).groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in sorted(steps.collect(), key=lambda r: -r["step"]):
            if row["n"] >= left:
                low, high = row["low"], row["high"]
                break
            left -= row["n"]
    return low


def resample(docs: DataFrame, good: DataFrame, share: float, seed: int = SEED) -> DataFrame:
    """The drawn documents: doc_id, log_weight, score (with noise), kept (true).

    ``share`` of the rows of ``docs`` (doc_id, text) is drawn; rows that tie with
    the last one, such as repeated ones, are drawn with it. Without good
    documents the two models are alike and every document is equally likely.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    weigh = log_weight(model_ratio(docs, good))
    scored = docs.select("doc_id", weigh(F.col("text").cast("string")).alias("log_weight"))
    scored = scored.withColumn("score", F.col("log_weight") + gumbel_noise(F.col("doc_id"), seed)).checkpoint()
    size = round(share * scored.count())
    lowest = top_threshold(scored, "score", size) if size else None
    return scored.where(F.col("score") >= F.lit(lowest)).withColumn("kept", F.lit(True))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the part of the corpus that reads most like documents labelled as good.

    As large a share is drawn as the labels call good.
    """
    labels = read_table(spark, tables_dir, "labels").where("quality is not null")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0]
    return resample(read_table(spark, tables_dir, "documents"), labels.where("quality = 1"), 1.0 if share is None else share)

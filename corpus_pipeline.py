"""Clean a corpus for language-model training and encode it.

Each stage takes the documents that the one before it kept, and all but the
last return them with the same columns::

    spark-submit corpus_pipeline.py /data/corpus /data/corpus-encoded
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm.bpe import bpe_ids
from bazaarlake.llm.decontamination import without_leaks
from bazaarlake.llm.near_duplicates import near_duplicate_groups
from bazaarlake.llm.secrets import redaction
from bazaarlake.llm.toxicity import toxicity_score, train
from bazaarlake.llm.vocabulary import tokenizer_path, vocabulary_bytes
from bazaarlake.sources.tables import new_run_dir, read_table

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the model learned from ``labels`` scores below ``TOXIC_FROM``."""
    score = toxicity_score(train(docs, read_table(spark, tables_dir, "labels")))
    return docs.where(score(docs["text"].cast("string")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id.

    Texts under one id are told apart and ordered by their hashes; rows without
    an id come last. Of rows that repeat both id and text one stays.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_key"))
    groups = near_duplicate_groups(docs.select(place.alias("doc_id"), "text"))
    kept = groups.where("kept").groupBy(F.col("doc_id").alias("place")).agg(F.count("*").alias("n")).checkpoint()
    placed = docs.select(place.alias("place"), F.struct("*").alias("row"))
    once = placed.join(kept.where("n = 1").select("place"), "place", "left_semi")
    repeated = placed.join(kept.where("n > 1").select("place"), "place", "left_semi").dropDuplicates(["place"])
    return once.unionByName(repeated).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; n_chars follows the text."""
    redact = redaction(vocabulary_bytes(spark, tokenizer_path("byte_bpe_50k.tiktoken")))
    rest = docs.withColumn("n_chars", F.col("n_chars") - F.length("text"))
    clean = rest.withColumn("text", redact(F.col("text").cast("string")))
    return clean.withColumn("n_chars", (F.col("n_chars") + F.length("text")).cast(docs.schema["n_chars"].dataType))


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, lang, source, n_tokens, token_ids."""
    encode = bpe_ids(vocabulary_bytes(spark, tokenizer_path("word_bpe_49k.json")))
    encoded = docs.select("doc_id", "lang", "source", encode(F.col("text").cast("string")).alias("token_ids"))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("encoding", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    source, target = sys.argv[1:]
    run(SparkSession.builder.getOrCreate(), source).write.parquet(target)

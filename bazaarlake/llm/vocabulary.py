"""Reading a tokenizer's vocabulary file."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def vocabulary_bytes(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file's content, a megabyte or two, to be sent with the tasks.

    A path with a scheme (``hdfs://``, ``s3a://``) is read by Spark, any other
    is a file of the machine that runs the driver.
    """
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as file:
        return file.read()


def tokenizer_path(name: str) -> str:
    """``name`` within the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

"""A warehouse of Parquet tables under one root folder.

Parquet tables have no transactions, so loads are written to stay correct
when a job is retried: full refreshes overwrite, dimension inserts only add
members that are still missing, and fact appends write one folder per load
batch in overwrite mode, so rerunning a batch replaces it instead of
doubling it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


class Warehouse:
    """Paths and read/write helpers for the warehouse tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException:
            return False

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents; earlier rows vanish."""
        df.write.mode("overwrite").parquet(self.path(table))
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Add rows to the table, keeping earlier ones."""
        df.write.mode("append").parquet(self.path(table))
        return self.read(table)

    def write_batch(self, table: str, batch: str, df: DataFrame) -> DataFrame:
        """Write one load batch of an appended table, replacing an earlier
        write of the same batch; other batches are kept."""
        df.write.mode("overwrite").parquet(os.path.join(self.path(table), f"load_batch={batch}"))
        return self.read(table)

    def ensure(self, table: str, empty: DataFrame) -> DataFrame:
        """Create the table from an empty frame when it does not exist yet."""
        if not self.exists(table):
            empty.limit(0).write.mode("overwrite").parquet(self.path(table))
        return self.read(table)

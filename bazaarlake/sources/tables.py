"""Access to the catalog's Parquet tables and to shared storage folders."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw staging rows of listings."""
    return read_table(spark, tables_dir, "listings")


def shared_root(spark: SparkSession) -> str:
    """A folder on storage every executor sees: the session's ``spark.checkpoint.dir``.

    In local mode, where one machine does all the work, the warehouse folder
    serves where that is unset. A cluster must name the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to.

    The session's own checkpoint folder is kept when set.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_root(spark), "_checkpoints"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "bazaarlake_runs", f"{job}-{uuid.uuid4().hex[:12]}")

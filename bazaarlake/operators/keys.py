"""Dense, increasing sequence numbers without a single-task window.

A global ``row_number()`` moves every row into one task.  Instead the rows
are range-partitioned and sorted on the order key; each partition numbers
its own rows in place, and a small table of per-partition counts supplies
the offset of every partition.

Range bounds come from sampling the input, and a shuffle's output order is
not fixed, so two evaluations of the same plan may cut the ranges
differently.  The range-partitioned frame is therefore materialised once
with ``checkpoint()`` (in the session's shared checkpoint folder) and both
the counts and the numbering read that one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlake.sources.tables import ensure_checkpoint_dir


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def range_partitions(df: DataFrame, order: Sequence) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, with ``_pid`` (the
    partition) and ``_local`` (1-based position inside it), checkpointed."""
    ensure_checkpoint_dir(df.sparkSession)
    order_cols = [_as_column(c) for c in order]
    parts = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    # Within a sorted partition, monotonically_increasing_id is
    # (partition id << 33) + position, which gives the local number without
    # another shuffle.
    parts = parts.withColumns(
        {"_pid": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}
    ).withColumn(
        "_local", F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33) + 1
    ).drop("_mono")
    return parts.checkpoint(eager=True)


def sequence_numbers(
    df: DataFrame, order: Sequence, name: str, start: int | Column = 1
) -> DataFrame:
    """Add ``name``: start, start + 1, ... following ``order``.

    Rows equal on the whole order key get distinct numbers in an arbitrary
    order among themselves, so give a total order when the numbering must
    be reproducible.
    """
    parts = range_partitions(df, order)
    counts = parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: the offsets table is bounded by the partition count.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = parts.join(F.broadcast(offsets), on="_pid", how="inner")
    return out.withColumn(name, (start_col + F.col("_off") + F.col("_local") - 1).cast("bigint")).drop(
        "_pid", "_local", "_off"
    )

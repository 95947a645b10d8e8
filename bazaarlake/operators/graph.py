"""Connected components of a link table, for any number of nodes and any shape."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bazaarlake.sources.tables import ensure_checkpoint_dir


# So many links are followed within one task; more take part in rounds first.
LINKS_IN_ONE_TASK = 200_000


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node that each node of the task's links can reach."""
    up: dict = {}
    schema = None

    def root(node):
        while up[node] != node:
            up[node] = up[up[node]]
            node = up[node]
        return node

    for batch in batches:
        schema = batch.schema
        for a, b in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            up.setdefault(a, a)
            up.setdefault(b, b)
            a, b = root(a), root(b)
            up[max(a, b)] = min(a, b)
    if up:
        kind = schema.field(0).type
        yield pa.RecordBatch.from_arrays([pa.array(list(up), kind), pa.array([root(n) for n in list(up)], kind)], ["a", "to"])


def connected_components(
    links: DataFrame, src: str = "src", dst: str = "dst", in_one_task: int = LINKS_IN_ONE_TASK
) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every linked node.

    Each round every node gives way to its first neighbour and the links move
    along, which keeps what is connected connected. "First" is by value in even
    rounds, which settles stars and cliques at once, and by a fresh hash in odd
    ones, which shortens chains by a constant share whatever their numbering.
    So the number of rounds grows with the logarithm of the longest chain. Once
    ``in_one_task`` links or fewer are left, one task follows them to the end.
    Links to NULL are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    left = links.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b").distinct().checkpoint()
    steps: list[DataFrame] = []
    while count := left.count():
        if count <= in_one_task:
            kind = left.schema["a"].dataType
            steps.append(left.repartition(1).mapInArrow(_follow, StructType([StructField("a", kind), StructField("to", kind)])).checkpoint())
            break
        order = F.lit(0) if len(steps) % 2 == 0 else F.xxhash64("b", F.lit(len(steps)))
        own = left.select("a", F.col("a").alias("b")).union(left.select(F.col("b").alias("a"), "b"))
        near = left.union(left.select("b", "a")).union(own)
        step = near.groupBy("a").agg(F.min(F.struct(order.alias("o"), "b")).alias("first")).select("a", F.col("first.b").alias("to")).checkpoint()
        steps.append(step)
        moved = left.join(step, "a").select(F.col("to").alias("x"), F.col("b").alias("a")).join(step, "a").select(F.col("x").alias("a"), F.col("to").alias("b"))
        left = moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("a").alias("to"), F.col("to").alias("last"))
        found = steps.pop().join(later, "to", "left").select("a", F.coalesce("last", "to").alias("to"))
    smallest = found.groupBy("to").agg(F.min("a").alias("component"))
    return found.join(smallest, "to").select(F.col("a").alias("node"), "component")

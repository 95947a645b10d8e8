"""Near-duplicate vectors by a pigeonhole join over subspaces.

Two unit vectors whose cosine reaches the threshold lie within a known squared
distance. After a rotation that spreads every vector evenly, its coordinates
are cut into blocks, and in at least one block the pair is within that block's
share of the distance. So each block is joined on its own: its space is cut
into square cells, a vector is at home in one cell and visits those within
reach, and the vectors that meet are compared exactly, in full.

A pair may be close in several blocks; it counts in the first of them. Crowded
cells are compared in tiles of bounded size, and a tile returns sums and a
spanning set of links, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from bazaarlake.operators.graph import connected_components
from bazaarlake.sources.tables import ensure_checkpoint_dir, read_table

MIN_COSINE = 0.93
BLOCKS = 4
CELL_AXES = 2
TILE_ROWS = 8192

# Rows of a tile that are compared at once.
STRIP_ROWS = 256

# Coordinates are rounded to this fraction, so that sums are whole numbers and
# two tasks always agree on how far apart a pair is.
SCALE = float(1 << 20)


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Whole-number coordinates after random sign changes and a Hadamard transform.

    Distances grow by SCALE and by the square root of the number of columns,
    which is the next power of two.
    """
    width = 1 << max(int(np.ceil(np.log2(max(vectors.shape[1], BLOCKS * CELL_AXES)))), 0)
    signs = np.random.default_rng(31).choice([-1.0, 1.0], vectors.shape[1])
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = np.rint(vectors * SCALE) * signs
    step = 1
    while step < width:
        parts = turned.reshape(len(vectors), -1, 2, step)
        turned = np.stack([parts[:, :, 0] + parts[:, :, 1], parts[:, :, 0] - parts[:, :, 1]], 2).reshape(len(vectors), width)
        step *= 2
    return turned


def block_budget(width: int, min_cosine: float) -> float:
    """A block's share of the squared distance, in rotated units, with room for rounding."""
    return (2 - 2 * min_cosine + 1e-4) * SCALE**2 * width / BLOCKS


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


@F.arrow_udf(BinaryType())
def unit_vector(column: pa.Array) -> pa.Array:
    """The vector at length 1, as packed doubles; NULL if it is NULL, empty, zero or not finite throughout."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    values, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes)
    filled = np.flatnonzero(sizes)
    starts, usable = (ends - sizes)[filled], np.zeros(len(sizes), bool)
    if len(filled):
        with np.errstate(invalid="ignore", divide="ignore"):
            largest = np.maximum.reduceat(np.abs(values), starts)
            values = values / np.repeat(largest, sizes[filled])
            values = values / np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), sizes[filled])
        usable[filled] = np.isfinite(largest) & (largest > 0)
    packed = values.tobytes()
    return pa.array([packed[8 * (end - size) : 8 * end] if ok else None for end, size, ok in zip(ends.tolist(), sizes.tolist(), usable.tolist(), strict=True)], pa.binary())


def cells(min_cosine: float):
    """A column function: unit vector in, the (block, cell, whether at home) it takes part in out."""

    @F.arrow_udf("array<struct<block:int,cell:bigint,home:boolean>>")
    def place(column: pa.Array) -> pa.Array:
        kind = pa.struct([("block", pa.int32()), ("cell", pa.int64()), ("home", pa.bool_())])
        widths = pc.binary_length(column).to_numpy()
        choices = 1 << CELL_AXES
        found = np.zeros((len(column), BLOCKS, choices), np.int64)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            turned = rotate(_matrix(column.take(pa.array(rows))))
            reach = np.sqrt(block_budget(turned.shape[1], min_cosine))
            at = turned.reshape(len(rows), BLOCKS, -1)[:, :, :CELL_AXES] / (2 * reach)
            home = np.floor(at)
            # With cells two reaches wide, only the nearer neighbour on each axis is within reach.
            near = home + np.where(at - home < 0.5, -1, 1)
            for choice in range(choices):
                for axis in range(CELL_AXES):
                    own = near if choice >> axis & 1 else home
                    found[rows, :, choice] = found[rows, :, choice] * (1 << 16) + own[:, :, axis].astype(np.int64)
        blocks = np.broadcast_to(np.arange(BLOCKS, dtype=np.int32)[:, None], found.shape)
        at_home = np.broadcast_to(np.arange(choices) == 0, found.shape)
        structs = pa.StructArray.from_arrays([pa.array(blocks.ravel()), pa.array(found.ravel()), pa.array(at_home.ravel())], fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1, dtype=np.int32) * BLOCKS * choices), structs)

    return place


def join_groups(group: np.ndarray, linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Groups, each named by its first member, after linking ``rows`` with ``columns`` where ``linked`` is true."""
    while True:
        left, right = group[rows], group[columns]
        for_left = np.minimum(left, np.where(linked, right, len(group)).min(1))
        for_right = np.minimum(right, np.where(linked, left[:, None], len(group)).min(0))
        if (for_left == left).all() and (for_right == right).all():
            return group
        group = group.copy()
        np.minimum.at(group, left, for_left)
        np.minimum.at(group, right, for_right)
        while (group[group] != group).any():
            group = group[group]


def compare_tile(table: pa.Table, min_cosine: float) -> pa.Table:
    """Per vector at home in the tile: how many others it is linked with here, and a link that leads to its group."""
    table = table.combine_chunks()
    vectors, nodes = _matrix(table["vector"]), table["node"]
    part, weight = table["part"].to_numpy(), table["copies"].to_numpy()
    block, across = table["block"][0].as_py(), table["i"][0].as_py() != table["j"][0].as_py()
    group, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
    at_home = np.flatnonzero(table["home"].to_numpy())
    for start in range(0, len(at_home), STRIP_ROWS):
        rows = at_home[start : start + STRIP_ROWS]
        linked = vectors[rows] @ vectors.T >= min_cosine
        linked[np.arange(len(rows)), rows] = False
        # Few rows have links at all; the rest of the work is for them.
        own, others = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        linked, rows = linked[np.ix_(own, others)], rows[own]
        if across:
            linked &= part[rows][:, None] != part[others]
        if not linked.any():
            continue
        group = join_groups(group, linked, rows, others)
        left, right = (rotate(vectors[x]).reshape(len(x), BLOCKS, -1) for x in (rows, others))
        budget = block_budget(left.shape[1] * left.shape[2], min_cosine)
        for k in range(block + 1):
            a, b = left[:, k], right[:, k]
            close = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T) <= budget
            linked &= close if k == block else ~close
        links[rows] = linked @ weight[others]
    told = pa.array(np.flatnonzero((links > 0) | (group != np.arange(len(group)))))
    return pa.table({"node": nodes.take(told), "links": pa.array(links).take(told), "other": nodes.take(pa.array(group).take(told))})


def near_vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Rows are linked if their labels are equal and not NULL and their cosine is
    ``min_cosine`` or more. Vectors that are NULL, zero or not finite throughout
    are linked with nothing, and so are vectors of different lengths. Repeated
    rows are linked with each other. component_id is the smallest vec_id that
    links reach.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    packed = vectors.select("vec_id", F.col("label").cast("string").alias("label"), unit_vector(F.col("embedding").cast("array<double>")).alias("vector"))
    node = F.when(F.col("label").isNotNull() & F.col("vector").isNotNull(), F.md5(F.concat("vector", F.lit(b"|"), F.col("label").cast("binary"))))
    packed = packed.withColumn("node", node).checkpoint()
    distinct = packed.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    ).checkpoint()

    place = ["label", "width", "block", "cell"]
    placed = distinct.select("node", "label", F.length("vector").alias("width"), F.explode(cells(min_cosine)("vector")).alias("c")).select("node", "label", "width", "c.*")
    crowd = placed.groupBy(*place).agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"), F.max("home").alias("lived")).where("lived").drop("lived")
    placed = placed.join(crowd, place).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "node", *place, "home", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")
    )
    told = (
        tiles.join(distinct.select("node", "vector", "copies"), "node")
        .groupBy(*place, "i", "j")
        .applyInArrow(lambda table: compare_tile(table, min_cosine), "node string, links bigint, other string")
        .checkpoint()
    )
    links = told.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(told, "node", "other")
    found = distinct.select("node", "vec_id", "copies").join(links, "node", "left").join(groups, "node", "left")
    found = found.select("node", "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")).checkpoint()
    smallest = found.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    of_node = found.join(smallest, "component").select("node", "n_links", "component_id")
    out = packed.select("vec_id", "node").join(of_node, "node", "left")
    component = F.when(F.col("node").isNotNull(), F.col("component_id")).otherwise(F.col("vec_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings of the same label nearly coincide?"""
    return near_vector_groups(read_table(spark, tables_dir, "embeddings"))

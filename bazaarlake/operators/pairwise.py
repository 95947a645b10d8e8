"""Exact pairwise work in bounded blocks.

Silhouettes and density reachability need distances
between many pairs of points.  Points are grouped into blocks of at most a
few thousand rows (``collect_list`` per block, so no group is unbounded);
blocks that have to meet are paired, and one Arrow task computes the block pair's
distances with NumPy and emits only a small summary per query point
(per-label sums, a count, or a spanning forest).  Silhouettes are
quadratic by nature, but memory per task is bounded and the output is much
smaller than the number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaarlake.sources.tables import ensure_checkpoint_dir

DEFAULT_BLOCK = 2048
# Distances held at once while they are summed.
STRIP_VALUES = 1 << 16
# Points in one group of blocks, at most about: a task holds the sums of two groups.
GROUP_POINTS = 200_000
# Squared distances below this share of a point's squared length are taken from differences.
CLOSE = 1e-6


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of ``x`` and ``y``.

    Every job that compares a distance with a radius uses this one formula,
    so a radius equal to an observed distance is treated the same way
    everywhere.
    """
    acc = np.zeros((x.shape[0], y.shape[0]))
    for k in range(x.shape[1]):
        d = x[:, k, None] - y[None, :, k]
        acc += d * d
    return np.sqrt(acc)


def pair_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distance of each row of ``x`` from the same row of ``y``, to the last digit that of ``distances``."""
    acc = np.zeros(len(x))
    for k in range(x.shape[1]):
        d = x[:, k] - y[:, k]
        acc += d * d
    return np.sqrt(acc)


def _block_arrays(value, names: Sequence[str]) -> dict[str, np.ndarray]:
    values = value.values
    return {n: values.field(n).to_numpy(zero_copy_only=False) for n in names}


def map_block_pairs(
    pairs: DataFrame, query_cols: Sequence[str], ref_cols: Sequence[str], fn: Callable[[dict, dict], dict | None], schema: str | StructType
) -> DataFrame:
    """Apply ``fn`` to the blocks ``q`` and ``r`` of every row, as dicts of NumPy arrays."""
    q_names, r_names = list(query_cols), list(ref_cols)
    out_schema = pairs.sparkSession.createDataFrame([], schema).schema
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType.simpleString())) for f in out_schema.fields])

    def run(batches):
        for batch in batches:
            qcol = batch.column("q")
            rcol = batch.column("r")
            for i in range(batch.num_rows):
                out = fn(_block_arrays(qcol[i], q_names), _block_arrays(rcol[i], r_names))
                if out is not None and len(next(iter(out.values()))) > 0:
                    yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return pairs.select("q", "r").mapInArrow(run, out_schema)


def _label_blocks(points: DataFrame, cols: Sequence[str], block_size: int) -> DataFrame:
    """Blocks of about ``block_size`` points: pieces of one large label, or several whole small ones."""
    n_small = max(1, math.ceil(points.count() / block_size))
    pieces = F.ceil(F.count(F.lit(1)) / block_size).alias("_pieces")
    sized = points.join(points.groupBy("label").agg(pieces), on="label")
    large = F.col("_pieces") > 1
    part = F.when(large, F.pmod(F.xxhash64("_id"), "_pieces")).otherwise(F.pmod(F.xxhash64("label"), F.lit(n_small)))
    return sized.groupBy(F.when(large, F.col("label")).alias("_large"), part.alias("_part")).agg(F.sort_array(F.collect_list(F.struct("label", *cols))).alias("pts"))


def _run_starts(labels: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, labels[1:] != labels[:-1]))


def label_sums(x: np.ndarray, y: np.ndarray, wx: np.ndarray, wy: np.ndarray, x_starts: np.ndarray, y_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted distance sums from each row of ``x`` to every run of ``y``, and from each row of ``y`` to every run of ``x``.

    Squared distances come from inner products, a strip at a time that stays in
    the processor's cache. Where that would cancel too many digits, for points
    close to each other, they come from the differences.
    """
    to_y, to_x = np.empty((len(x), len(y_starts))), np.zeros((len(x_starts), len(y)))
    xx, yy = (x * x).sum(1), (y * y).sum(1)
    left = np.column_stack([x, xx, np.ones(len(x))])
    right = np.ascontiguousarray(np.column_stack([-2 * y, np.ones(len(y)), yy]).T)
    strip = max(1, STRIP_VALUES // len(y))
    held, run_of = np.empty((strip, len(y))), np.repeat(np.arange(len(x_starts)), np.diff(np.append(x_starts, len(x))))
    for start in range(0, len(x), strip):
        rows = slice(start, min(start + strip, len(x)))
        d = held[: rows.stop - start]
        np.matmul(left[rows], right, out=d)
        i, j = np.divmod(np.flatnonzero(d <= CLOSE * xx[rows, None]), len(y))
        d[i, j] = ((x[start + i] - y[j]) ** 2).sum(1)
        np.sqrt(d, out=d)
        to_y[rows] = (d @ wy)[:, None] if len(y_starts) == 1 else np.add.reduceat(d * wy, y_starts, axis=1)
        runs = run_of[rows]
        for run in range(runs[0], runs[-1] + 1):
            to_x[run] += np.where(runs == run, wx[rows], 0.0) @ d
    return to_y, to_x.T


def distance_sums(points: DataFrame, feats: Sequence[str], query: DataFrame | None = None, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """(qid, label, dsum): the weighted sum of distances from each query point to the points of every label.

    ``points`` and ``query`` are weighted points (_id, feats, label, w). Without
    ``query`` all points ask, and each distance is computed once for both its ends.
    """
    found = partial_sums(points, feats, query, block_size)
    # By point alone, so that what is made of a point's sums needs no further shuffle.
    return found.repartition("qid").groupBy("qid", "label").agg(F.sum("dsum").alias("dsum"))


def partial_sums(points: DataFrame, feats: Sequence[str], query: DataFrame | None = None, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """The sums of ``distance_sums`` in parts, one from each task that met the point.

    All pairs are compared, but no block is copied to disk for its pairs: tasks
    read the two groups of blocks that they compare from the checkpoint, and hand on
    one sum for each of their points and labels, not one for each pair of blocks.
    """
    feats = list(feats)
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    cols = ["_id", *feats, "w"]
    # Half of the group pairs have work, a few for each slot.
    groups = max(math.ceil(math.sqrt(8 * max(1, spark.sparkContext.defaultParallelism))), math.ceil(points.count() / GROUP_POINTS))

    def placed(df: DataFrame) -> DataFrame:
        blocks = _label_blocks(df.select("label", *cols), cols, block_size)
        return blocks.repartition(groups).select(F.monotonically_increasing_id().alias("_b"), "pts").checkpoint()

    mutual = query is None
    ref = placed(points)
    asking = ref if mutual else placed(query)
    pairs = asking.select(F.col("_b").alias("_qb"), F.col("pts").alias("q")).hint("shuffle_replicate_nl").crossJoin(
        ref.select(F.col("_b").alias("_rb"), F.col("pts").alias("r"))
    )
    if mutual:
        pairs = pairs.where("_qb <= _rb")

    names = ["label", *cols]

    def sums(batches):
        # By side and block: the points' ids, and their sums by label.
        held = {}

        def add(place: tuple, ids: np.ndarray, labels: np.ndarray, found: np.ndarray) -> None:
            by_label = held.setdefault(place, (ids, {}))[1]
            for label, values in zip(labels.tolist(), found.T, strict=True):
                by_label[label] = by_label[label] + values if label in by_label else values.copy()

        for batch in batches:
            for qb, rb, q, r in zip(*batch.columns, strict=True):
                qb, rb, q, r = qb.as_py(), rb.as_py(), _block_arrays(q, names), _block_arrays(r, names)
                starts = [_run_starts(side["label"]) for side in (q, r)]
                found = label_sums(feature_matrix(q, feats), feature_matrix(r, feats), q["w"].astype(np.float64), r["w"].astype(np.float64), *starts)
                add(("q", qb), q["_id"], r["label"][starts[1]], found[0])
                # A block met with itself has every distance twice already.
                if mutual and qb != rb:
                    add(("r", rb), r["_id"], q["label"][starts[0]], found[1])
        for ids, by_label in held.values():
            for label, values in by_label.items():
                yield pa.RecordBatch.from_pydict({"qid": ids, "label": np.full(len(ids), label, np.int32), "dsum": values})

    return pairs.select("_qb", "_rb", "q", "r").mapInArrow(sums, "qid bigint, label int, dsum double")


def _arrow_type(simple: str):
    return {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "string": pa.string(),
        "boolean": pa.bool_(),
    }[simple]


def feature_matrix(block: dict, feats: Sequence[str]) -> np.ndarray:
    return np.column_stack([block[f].astype(np.float64) for f in feats]) if len(block["_id"]) else np.zeros((0, len(feats)))


def _cell(feats: Sequence[str], side: float):
    return F.array(*[F.floor(F.col(f) / F.lit(side)).cast("bigint") for f in feats])


def _cell_blocks(df: DataFrame, cols: Sequence[str], block_size: int, salt: int) -> DataFrame:
    """Points grouped by grid cell, a large cell split into sub-blocks of at
    most about ``block_size`` points (so no group is unbounded)."""
    sizes = df.groupBy("_cell").agg(F.count(F.lit(1)).alias("_n"))
    nsub = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("bigint")
    sized = df.join(sizes.select("_cell", nsub.alias("_nsub")), on="_cell")
    sub = F.pmod(F.xxhash64(F.lit(salt), F.col("_id")), F.col("_nsub"))
    return sized.withColumn("_sub", sub).groupBy("_cell", "_sub", "_nsub").agg(
        F.collect_list(F.struct(*cols)).alias("pts")
    )


def grid_pair_map(
    query: DataFrame,
    ref: DataFrame,
    feats: Sequence[str],
    radius: float,
    query_cols: Sequence[str],
    ref_cols: Sequence[str],
    fn: Callable[[dict, dict], dict | None],
    schema: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Apply ``fn(q, r)`` to pairs of blocks: a query block meets the reference blocks
    of its own and the adjacent grid cells (side ``radius``), which hold
    every reference point within ``radius`` of it.  The work grows with the
    number of points times the local density instead of with all pairs.
    """
    import itertools

    feats = list(feats)
    q = query.withColumn("_cell", _cell(feats, radius))
    r = ref.withColumn("_cell", _cell(feats, radius))
    qb = _cell_blocks(q, query_cols, block_size, 17).select(
        F.col("_cell").alias("_qc"), F.col("_sub").alias("_qs"), F.col("pts").alias("q")
    )
    rb = _cell_blocks(r, ref_cols, block_size, 29)
    offsets = F.array(*[F.array(*[F.lit(o) for o in off]) for off in itertools.product((-1, 0, 1), repeat=len(feats))])
    # Most adjacent cells are empty: find the pairs by key, then add the points.
    near = qb.select("_qc", "_qs", F.explode(offsets).alias("_off"))
    near = near.select("_qc", "_qs", F.zip_with("_qc", "_off", lambda a, b: a + b).alias("_cell"))
    pairs = near.join(rb.select("_cell", "_sub"), on="_cell").join(qb, on=["_qc", "_qs"]).join(rb, on=["_cell", "_sub"])
    slots = max(1, query.sparkSession.sparkContext.defaultParallelism)
    pairs = pairs.repartition(4 * slots)
    return map_block_pairs(pairs.withColumnRenamed("pts", "r"), query_cols, ref_cols, fn, schema)

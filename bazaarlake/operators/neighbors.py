"""Exact nearest neighbours: k-NN joins and k-distances.

Space is split into leaves of about as many reference points each. A query
point first searches its own leaf, which bounds how far away its k nearest can
be, and then only the leaves that reach within that bound. Results are exact,
and the same steps run at every size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from bazaarlake.operators.pairwise import STRIP_VALUES, distances, feature_matrix, map_block_pairs, pair_distances
from bazaarlake.sources.tables import ensure_checkpoint_dir

LEAF_ROWS = 1024
# Bounds what the driver holds: the cuts and boxes, and the sample they are fitted on.
MAX_DEPTH = 14
SAMPLE_PER_LEAF = 32


@dataclass(frozen=True)
class SpaceSplit:
    """Cuts of a k-d tree: node i has the children 2i + 1 (below its cut) and 2i + 2."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        rows = np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, self.axis[node]] >= self.cut[node])
        return node - (2**self.depth - 1)


def split_space(points: DataFrame, feats: Sequence[str], leaf_rows: int = LEAF_ROWS) -> SpaceSplit:
    """Cut the space of ``points`` so that leaves hold about ``leaf_rows`` of them.

    The cuts are medians of a sample, at most 2^14 x 32 rows. Where a leaf ends up
    larger, its points are searched in several blocks.

    Each cut takes the column whose values lie farthest from their median on
    average. By full range, a few extreme values would draw the cuts to a column in
    which most points are close together, and searches would reach into many leaves.
    """
    rows = points.count()
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(rows, 1) / leaf_rows))))
    inner = 2**depth - 1
    axis, cut = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
    if inner:
        share = min(1.0, SAMPLE_PER_LEAF * 2**depth / rows)
        parts = [points.select(*feats).sample(share, seed=42).toPandas().to_numpy(dtype=np.float64)]
        for node in range(inner):
            part, parts[node] = parts[node], None
            if len(part) > 1 and np.ptp(part, axis=0).max() > 0:
                axis[node] = np.argmax(np.abs(part - np.median(part, axis=0)).mean(axis=0))
                v = part[:, axis[node]]
                middle = np.partition(v, len(v) // 2)[len(v) // 2]
                above = middle if middle > v.min() else v[v > middle].min()
                # Between two values: rounding may differ for query points, which belong with equal reference points.
                cut[node] = (v[v < above].max() + above) / 2
            below = part[:, axis[node]] < cut[node]
            parts += [part[below], part[~below]]
    return SpaceSplit(depth, axis, cut)


def _placed(points: DataFrame, feats: Sequence[str], split: SpaceSplit) -> DataFrame:
    """``points`` with their leaf, ``_leaf``."""

    @F.pandas_udf(LongType())
    def leaf(*cols: pd.Series) -> pd.Series:
        return pd.Series(split.leaf_of(np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])))

    return points.withColumn("_leaf", leaf(*[F.col(f) for f in feats])).checkpoint()


def box_distances(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest distance that a point of each box can have from each row of ``x``.

    Terms are added as in ``distances``, so that rounding never puts a point of a
    box nearer or farther than these bounds.
    """
    near, far = np.zeros((len(x), len(low))), np.zeros((len(x), len(low)))
    for a in range(x.shape[1]):
        to_low, to_high = low[None, :, a] - x[:, a, None], x[:, a, None] - high[None, :, a]
        gap = np.maximum(np.maximum(to_low, to_high), 0.0)
        reach = np.maximum(np.abs(to_low), np.abs(to_high))
        near += gap * gap
        far += reach * reach
    return np.sqrt(near), np.sqrt(far)


def _k_smallest(d: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k smallest values of each row; of equal ones the first columns."""
    if k >= d.shape[1]:
        return np.nonzero(np.ones(d.shape, dtype=bool))
    cut = np.partition(d, k - 1, axis=1)[:, k - 1, None]
    keep = d <= cut
    crowded = np.nonzero(keep.sum(axis=1) > k)[0]
    if len(crowded):
        less, tied = d[crowded] < cut[crowded], d[crowded] == cut[crowded]
        keep[crowded] = less | (tied & (np.cumsum(tied, axis=1) <= k - less.sum(axis=1, keepdims=True)))
    return np.nonzero(keep)


def closest(x: np.ndarray, y: np.ndarray, k: int, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k rows of ``y`` nearest to each row of ``x`` and no farther than its bound: row of x, row of y, distance.

    Of equally distant rows the first count. Inner products, a strip at a time that
    stays in the processor's cache, leave few pairs whose distances are then computed.
    """
    xx, yy = (x * x).sum(1), (y * y).sum(1)
    left = np.column_stack([x, xx, np.ones(len(x))])
    right = np.ascontiguousarray(np.column_stack([-2 * y, np.ones(len(y)), yy]).T)
    # More than rounding can move a squared distance that comes from inner products.
    slack = 1e-12 * (xx + yy.max(initial=0.0))
    limit = bound * bound + slack
    strip, found = max(1, STRIP_VALUES // max(1, len(y))), []
    for start in range(0, len(x), strip):
        rows = slice(start, start + strip)
        squares = left[rows] @ right
        within = squares <= limit[rows, None]
        many = np.flatnonzero(within.sum(1) > k)
        if len(many):
            kth = np.partition(squares[many], k - 1, axis=1)[:, k - 1]
            within[many] &= squares[many] <= (kth + 2 * slack[rows][many])[:, None]
        i, j = np.divmod(np.flatnonzero(within), max(1, len(y)))
        found.append((start + i, j))
    i, j = (np.concatenate([pair[side] for pair in found]) if found else np.zeros(0, dtype=np.int64) for side in range(2))
    d = pair_distances(x[i], y[j])
    i, j, d = (v[d <= bound[i]] for v in (i, j, d))
    first, counts = np.searchsorted(i, np.arange(len(x))), np.bincount(i, minlength=len(x))
    near = np.full((len(x), counts.max(initial=0)), np.inf)
    near[i, np.arange(len(i)) - first[i]] = d
    row, place = _k_smallest(near, k)
    at = (first[row] + place)[place < counts[row]]
    return i[at], j[at], d[at]


def _in_pieces(points: DataFrame, rows: int, leaves: DataFrame | None = None) -> DataFrame:
    """Split each leaf's points into pieces of about ``rows`` points."""
    if leaves is None:
        leaves = _piece_counts(points, rows)
    # One row a leaf: at most 2^14.
    sized = points.join(F.broadcast(leaves), on="_leaf")
    return sized.withColumn("_piece", F.pmod(F.xxhash64("_id"), F.col("_pieces"))).drop("_pieces")


def _piece_counts(points: DataFrame, rows: int) -> DataFrame:
    return points.groupBy("_leaf").agg(F.ceil(F.count(F.lit(1)) / rows).alias("_pieces"))


def _search(visits: DataFrame, ref: DataFrame, feats: Sequence[str], k: int, carry: str, carry_type: str) -> DataFrame:
    """The k nearest points of leaf ``_leaf`` for each row of ``visits``, or k of each block of a large leaf.

    Points farther away than the row's ``_bound`` are left out.
    """
    feats = list(feats)
    counts = _piece_counts(visits, LEAF_ROWS)
    slots = 4 * visits.sparkSession.sparkContext.defaultParallelism
    shuffle = max(slots, int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Blocks are few bytes but much work, so their number of tasks is set here.
    queries = (
        _in_pieces(visits, LEAF_ROWS, counts)
        .repartition(shuffle, "_leaf", "_piece")
        .groupBy("_leaf", "_piece")
        .agg(F.collect_list(F.struct("_id", *feats, "_bound")).alias("q"))
    )
    blocks = (
        _in_pieces(ref, LEAF_ROWS)
        .groupBy("_leaf", "_piece")
        .agg(F.collect_list(F.struct("_id", *feats, carry)).alias("r"))
        .drop("_piece")
        .join(F.broadcast(counts), on="_leaf")
        .select("_leaf", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_pieces") - 1)).alias("_piece"), "r")
        .repartition(shuffle, "_leaf", "_piece")
    )

    def nearest(q: dict, r: dict) -> dict:
        order = np.argsort(r["_id"], kind="stable")
        r = {name: values[order] for name, values in r.items()}
        qi, ri, dist = closest(feature_matrix(q, feats), feature_matrix(r, feats), k, q["_bound"])
        return {"qid": q["_id"][qi], "rid": r["_id"][ri], "dist": dist, carry: r[carry][ri]}

    schema = f"qid bigint, rid bigint, dist double, {carry} {carry_type}"
    return map_block_pairs(queries.join(blocks, on=["_leaf", "_piece"]), ["_id", *feats, "_bound"], ["_id", *feats, carry], nearest, schema)


def _k_best(found: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy("dist", "rid")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _nearest(query: DataFrame, ref: DataFrame, feats: Sequence[str], k: int, carry: str, carry_type: str, leaf_rows: int) -> DataFrame:
    """(qid, rid, dist, carry, rank) of the k reference points nearest to each query point."""
    ensure_checkpoint_dir(query.sparkSession)
    feats = list(feats)
    split = split_space(ref, feats, leaf_rows)
    ref = _placed(ref.select("_id", *feats, carry), feats, split)
    query = _placed(query.select("_id", *feats), feats, split)
    home = _k_best(_search(query.withColumn("_bound", F.lit(math.inf)), ref, feats, k, carry, carry_type), k).drop("rank").checkpoint()

    boxes = ref.groupBy("_leaf").agg(
        F.count(F.lit(1)).alias("n"), *[F.min(f).alias(f"low{i}") for i, f in enumerate(feats)],
        *[F.max(f).alias(f"high{i}") for i, f in enumerate(feats)],
    ).toPandas()
    leaves, full = boxes["_leaf"].to_numpy(), boxes["n"].to_numpy() >= k
    low = boxes[[f"low{i}" for i in range(len(feats))]].to_numpy(dtype=np.float64)
    high = boxes[[f"high{i}" for i in range(len(feats))]].to_numpy(dtype=np.float64)
    strip = max(1, 1_000_000 // max(1, len(leaves)))

    def other_leaves(batches):
        for batch in batches:
            for start in range(0, len(batch), strip):
                rows = batch.iloc[start : start + strip]
                near, far = box_distances(rows[feats].to_numpy(dtype=np.float64), low, high)
                # A leaf of k points or more has k within its farthest corner.
                bound = np.fmin(rows["_bound"].to_numpy(dtype=np.float64), np.min(far[:, full], axis=1, initial=np.inf))
                qi, li = np.nonzero((near <= bound[:, None]) & (leaves[None, :] != rows["_leaf"].to_numpy()[:, None]))
                yield rows.iloc[qi][["_id", *feats]].assign(_leaf=leaves[li], _bound=bound[qi])

    bounds = home.groupBy(F.col("qid").alias("_id")).agg(F.when(F.count(F.lit(1)) >= k, F.max("dist")).alias("_bound"))
    schema = "_id bigint, " + "".join(f"`{f}` double, " for f in feats) + "_leaf bigint, _bound double"
    visits = query.join(bounds, on="_id", how="left").mapInPandas(other_leaves, schema).checkpoint()
    return _k_best(home.unionByName(_search(visits, ref, feats, k, carry, carry_type)), k)


def knn(
    query: DataFrame,
    ref: DataFrame,
    feats: Sequence[str],
    k: int,
    payload: str | None = None,
    payload_type: str = "double",
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """The k nearest reference rows of every query row.

    ``query`` and ``ref`` carry a unique ``_id`` and the features, which are
    finite doubles; ``ref`` may carry a ``payload`` column (a target). Equal
    distances go to the lower reference id. Returns (qid, rank, rid, dist[,
    payload]), fewer than k rows a query only where ``ref`` has fewer.

    Equal query rows are searched once, and of equal reference rows only the k
    lowest ids can be in a result, so repeated values cost little.
    """
    feats = list(feats)
    ensure_checkpoint_dir(query.sparkSession)
    points, members = weighted_points(query.withColumnRenamed("_id", "_row"), feats, "_row")
    same = Window.partitionBy(*feats).orderBy("_id")
    kept = ref.select("_id", *feats, (F.col(payload) if payload else F.lit(None).cast(payload_type)).alias("payload"))
    kept = kept.withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= k).drop("_copy").checkpoint()
    found = _nearest(points, kept, feats, k, "payload", payload_type, leaf_rows)
    out = members.join(found, members["_id"] == found["qid"]).select(F.col("_row").alias("qid"), "rank", "rid", "dist", "payload")
    return out if payload else out.drop("payload")


def weighted_points(df: DataFrame, feats: Sequence[str], id_col: str = "row_index") -> tuple[DataFrame, DataFrame]:
    """Collapse identical vectors into weighted points.

    Returns (points: _id, feats..., w) and (members: id_col, _id) mapping
    every input row to its point.  A value repeated across a third of the
    rows becomes one point, so dense duplicates cost nothing later.
    """
    feats = list(feats)
    pts = df.groupBy(*feats).agg(F.min(id_col).alias("_id"), F.count(F.lit(1)).alias("w"))
    members = df.join(pts.select(*feats, "_id"), on=feats, how="inner").select(id_col, "_id")
    return pts, members


def near_points(df: DataFrame, feats: Sequence[str], k: int, id_col: str = "row_index", leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """The k points nearest to each point, itself included: (qid, rid, dist, w, rank).

    Ids and weights are those of ``weighted_points``. Points of k rows or more
    are not asked for: their k nearest rows are their own copies.
    """
    ensure_checkpoint_dir(df.sparkSession)
    pts = weighted_points(df, feats, id_col)[0].checkpoint()
    return _nearest(pts.where(F.col("w") < k), pts, feats, k, "w", "bigint", leaf_rows).checkpoint()


def k_distances(
    df: DataFrame, feats: Sequence[str], k: int = 5, id_col: str = "row_index", leaf_rows: int = LEAF_ROWS, near: DataFrame | None = None
) -> DataFrame:
    """Distance from each row to its k-th nearest row, counting itself.

    Rows with equal vectors are the same point with a weight; the k-th
    distance is where the cumulative weight of the sorted neighbours reaches
    k.  NULL when there are fewer than k rows.  One row per input row.
    ``near`` is the result of ``near_points`` where that is known already.
    """
    ensure_checkpoint_dir(df.sparkSession)
    pts, members = weighted_points(df, feats, id_col)
    pts = pts.checkpoint()
    if (pts.agg(F.sum("w")).first()[0] or 0) < k:
        return members.select(id_col, F.lit(None).cast("double").alias("k_distance"))
    # A point of k rows or more has its k-th row at distance 0.
    repeated = pts.where(F.col("w") >= k).select(F.col("_id").alias("qid"), F.lit(0.0).alias("k_distance"))
    found = near if near is not None else _nearest(pts.where(F.col("w") < k), pts, feats, k, "w", "bigint", leaf_rows)
    up_to = Window.partitionBy("qid").orderBy("rank")
    reached = found.withColumn("rows", F.sum("w").over(up_to)).where(F.col("rows") >= k)
    kd = repeated.unionByName(reached.groupBy("qid").agg(F.min("dist").alias("k_distance")))
    return members.join(kd, members["_id"] == kd["qid"], "left").select(id_col, "k_distance")


def _zorder_key(cols: Sequence, bits: int = 15):
    """Interleave the top ``bits`` bits of each column (already scaled to
    [0, 2^bits)) into one bigint, a Z-order (Morton) key."""
    key = F.lit(0).cast("bigint")
    dims = len(cols)
    for b in range(bits):
        for d, c in enumerate(cols):
            bit = F.shiftright(c.cast("bigint"), b).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(bit, b * dims + d))
    return key


def k_distances_approx(
    df: DataFrame,
    feats: Sequence[str],
    k: int = 5,
    rounds: int = 3,
    chunk: int = 2048,
    seed: int = 42,
    id_col: str = "row_index",
) -> DataFrame:
    """Upper-bound estimates of the k-distance, linear in the data size.

    Each round rotates and shifts the points at random, orders them along a
    Z-order curve and cuts the order into range partitions of about
    ``chunk`` points; the k-distance inside each partition is exact for its
    members, so every estimate is a true distance to a k-th found point and
    never below the exact value.  The smallest estimate over the rounds is
    kept.  No pair of points crosses the network.
    """
    feats = list(feats)
    pts, members = weighted_points(df, feats, id_col)
    pts = pts.cache()
    n = pts.count()
    parts = max(1, -(-n // chunk))
    rng = np.random.default_rng(seed)
    bounds = pts.agg(*[F.min(f).alias(f"lo_{f}") for f in feats], *[F.max(f).alias(f"hi_{f}") for f in feats]).first()
    span = max(float(bounds[f"hi_{f}"] - bounds[f"lo_{f}"]) for f in feats) or 1.0
    estimates = None
    schema = "_id bigint, est double"
    for r in range(rounds):
        rot, _ = np.linalg.qr(rng.normal(size=(len(feats), len(feats))))
        shift = rng.uniform(0, span, len(feats))
        proj = [
            sum(F.col(f) * float(rot[i, j]) for i, f in enumerate(feats)) + float(shift[j]) for j in range(len(feats))
        ]
        scale = float(2**15 - 1) / (2.0 * span * np.sqrt(len(feats)) + 1e-12)
        lo = -span * np.sqrt(len(feats))
        q = [F.greatest(F.lit(0.0), F.least(F.lit(2.0**15 - 1), (p - lo) * scale)) for p in proj]
        keyed = pts.withColumn("_z", _zorder_key(q)).repartitionByRange(parts, "_z", "_id")

        def local(batches, feats=feats, k=k):
            frames = [b for b in batches]
            if not frames:
                return
            pdf = pd.concat(frames, ignore_index=True)
            x = pdf[feats].to_numpy(dtype=np.float64)
            w = pdf["w"].to_numpy(dtype=np.int64)
            if w.sum() < k:
                return
            d = distances(x, x)
            order = np.argsort(d, axis=1, kind="stable")
            cum = np.cumsum(w[order], axis=1)
            pos = np.argmax(cum >= k, axis=1)
            est = d[np.arange(len(x)), order[np.arange(len(x)), pos]]
            yield pd.DataFrame({"_id": pdf["_id"].to_numpy(dtype=np.int64), "est": est})

        est = keyed.select("_id", *feats, "w").mapInPandas(local, schema)
        estimates = est if estimates is None else estimates.unionByName(est)
    best = estimates.groupBy("_id").agg(F.min("est").alias("k_distance"))
    return members.join(best, on="_id", how="left").select(id_col, "k_distance")

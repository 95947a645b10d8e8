"""Neighbour search, silhouettes and DBSCAN against worked examples and
brute-force NumPy on small inputs."""

import numpy as np
import pytest
from bazaarlake.operators.neighbors import _k_smallest, closest, k_distances, k_distances_approx, knn, near_points, split_space
from bazaarlake.operators.pairwise import distance_sums

LINE = [0.0, 1.0, 2.0, 3.0, 4.0, 10.0]


def _line(spark, values, extra=None):
    rows = [(i, float(v), 0.0) + ((extra[i],) if extra else ()) for i, v in enumerate(values)]
    schema = "row_index bigint, x double, y double" + (", label string" if extra else "")
    return spark.createDataFrame(rows, schema)


def test_k_distance_counts_the_point_itself(spark):
    got = {r.row_index: r.k_distance for r in k_distances(_line(spark, LINE), ["x", "y"], 5).collect()}
    assert [got[i] for i in range(6)] == [4.0, 3.0, 2.0, 3.0, 4.0, 9.0]


def test_k_distance_fewer_points_than_k(spark):
    got = k_distances(_line(spark, [0.0, 1.0]), ["x", "y"], 5).collect()
    assert all(r.k_distance is None for r in got)


def _brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        out.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def _brute_dbscan(x, eps, min_samples):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    core = (d <= eps).sum(1) >= min_samples
    comp = -np.ones(n, dtype=int)
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], i
            while stack:
                j = stack.pop()
                for m in np.nonzero((d[j] <= eps) & core & (comp < 0))[0]:
                    comp[m] = i
                    stack.append(m)
    roots = sorted({comp[i] for i in range(n) if core[i]})
    number = {r: k for k, r in enumerate(roots)}
    lab = np.full(n, -1)
    for i in range(n):
        if core[i]:
            lab[i] = number[comp[i]]
        else:
            adj = [number[comp[j]] for j in np.nonzero((d[i] <= eps) & core)[0]]
            lab[i] = min(adj) if adj else -1
    return lab, core


def _clusters(rng):
    return np.vstack([rng.normal(0, 0.3, (40, 2)), rng.normal(3, 0.3, (40, 2)), rng.uniform(-3, 6, (15, 2))])


def _core_with_outliers(rng):
    return np.vstack([rng.normal(0, 0.2, (300, 2)), rng.normal(1.6, 0.1, (60, 2)), rng.uniform(-400, 400, (40, 2)), [[0.9, 0.9]] * 5])


def test_knn_ties_go_to_lower_id(spark):
    ref = spark.createDataFrame([(5, 1.0, 10.0), (3, -1.0, 20.0), (9, 2.0, 30.0)], "_id bigint, x double, t double")
    q = spark.createDataFrame([(100, 0.0)], "_id bigint, x double")
    got = knn(q, ref, ["x"], 2, "t").orderBy("rank").collect()
    assert [r.rid for r in got] == [3, 5]


def test_k_distance_estimates_bound_the_exact_values(spark):
    rng = np.random.default_rng(2)
    x = np.round(np.vstack([rng.normal(0, 1, (300, 3)), rng.normal(5, 0.2, (200, 3))]), 2)
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "row_index bigint, a double, b double, c double")
    exact = {r.row_index: r.k_distance for r in k_distances(df, ["a", "b", "c"], 5).collect()}
    approx = {r.row_index: r.k_distance for r in k_distances_approx(df, ["a", "b", "c"], 5, chunk=64).collect()}
    e = np.array([exact[i] for i in range(len(x))])
    a = np.array([approx[i] for i in range(len(x))])
    assert np.all(a >= e - 1e-12)
    assert np.mean(a <= 1.1 * e + 1e-12) >= 0.9


def _uneven_points(rng, dims):
    """Dense and loose groups, far outliers, repeated rows and one value held by a third of all rows."""
    x = np.vstack([
        rng.normal(0, 0.05, (200, dims)), rng.normal(3, 1.0, (150, dims)), rng.uniform(-400, 400, (20, dims)),
        np.full((200, dims), 1.5),
    ])
    x = np.round(np.vstack([x, x[:30]]), 2)
    return x[rng.permutation(len(x))]


def _all_distances(x, y):
    return np.sqrt(sum((x[:, None, a] - y[None, :, a]) ** 2 for a in range(x.shape[1])))


@pytest.mark.parametrize("leaf_rows", [16, 100, 1024])
def test_k_distances_equal_brute_force(spark, leaf_rows):
    x = _uneven_points(np.random.default_rng(9), 2)
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "row_index bigint, x double, y double")
    got = {r.row_index: r.k_distance for r in k_distances(df, ["x", "y"], 5, leaf_rows=leaf_rows).collect()}
    want = np.sort(_all_distances(x, x), axis=1)[:, 4]
    assert [got[i] for i in range(len(x))] == pytest.approx(list(want), abs=1e-12)


@pytest.mark.parametrize("leaf_rows", [16, 1024])
def test_knn_equals_brute_force(spark, leaf_rows):
    rng = np.random.default_rng(4)
    x = _uneven_points(rng, 3)
    q, r = x[:150], x[150:]
    cols = ["a", "b", "c"]
    schema = "_id bigint, a double, b double, c double"
    query = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(q)], schema)
    ref = spark.createDataFrame([(i, *map(float, v), float(i) / 2) for i, v in enumerate(r)], schema + ", t double")
    found = knn(query, ref, cols, 5, "t", leaf_rows=leaf_rows).collect()
    d = _all_distances(q, r)
    want = {(i, n + 1, int(j), j / 2) for i in range(len(q)) for n, j in enumerate(np.lexsort((np.arange(len(r)), d[i]))[:5])}
    assert len(found) == len(want)
    assert {(f.qid, f["rank"], f.rid, f.payload) for f in found} == want


def test_extreme_values_do_not_draw_the_cuts(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(scale=0.01, size=400), rng.uniform(size=400), np.zeros(400)])
    x[::50, 0] = 5.0
    rows = [(i, *map(float, r)) for i, r in enumerate(x)]
    ref = spark.createDataFrame(rows, "_id bigint, x double, y double, z double")
    assert split_space(ref, ["x", "y", "z"], leaf_rows=100).axis[0] == 1
    got = {(r.qid, r["rank"]): r.rid for r in knn(ref, ref, ["x", "y", "z"], 3, leaf_rows=100).collect()}
    order = np.argsort(((x[:, None] - x[None]) ** 2).sum(-1), axis=1, kind="stable")[:, :3]
    assert got == {(i, n + 1): order[i, n] for i in range(len(x)) for n in range(3)}


def test_rounding_does_not_part_equal_values(spark):
    ref = spark.createDataFrame([(i, i % 7 / 3) for i in range(300)], "_id bigint, x double")
    split = split_space(ref, ["x"], leaf_rows=50)
    x = np.arange(7)[:, None] / 3
    assert len(set(split.leaf_of(x))) > 1
    assert (split.leaf_of(x - 1e-12) == split.leaf_of(x)).all() and (split.leaf_of(x + 1e-12) == split.leaf_of(x)).all()


def test_knn_with_fewer_references_than_k(spark):
    ref = spark.createDataFrame([(1, 0.0), (2, 500.0)], "_id bigint, x double")
    query = spark.createDataFrame([(7, 1.0), (8, 400.0)], "_id bigint, x double")
    found = knn(query, ref, ["x"], 5).collect()
    assert {(f.qid, f["rank"], f.rid) for f in found} == {(7, 1, 1), (7, 2, 2), (8, 1, 2), (8, 2, 1)}
    assert knn(query, ref.where("_id < 0"), ["x"], 5).count() == 0


def test_equal_distances_yield_k_rows_a_block():
    d = np.ones((3, 4000))
    d[1, 3000] = 0.5
    rows, cols = _k_smallest(d, 5)
    assert list(np.bincount(rows)) == [5, 5, 5]
    assert list(cols[rows == 0]) == [0, 1, 2, 3, 4]
    assert list(cols[rows == 1]) == [0, 1, 2, 3, 3000]


def test_closest_rows_within_a_bound():
    rng = np.random.default_rng(7)
    x, y = (np.round(rng.normal(size=(n, 3)) * 10) for n in (200, 500))
    d = np.sqrt(((x[:, None] - y) ** 2).sum(2))
    bound = np.where(np.arange(200) % 2 == 0, np.inf, 4.0)
    rows, cols, dist = closest(x, y, 5, bound)
    for i in range(200):
        nearest = [j for j in np.argsort(d[i], kind="stable")[:5] if d[i, j] <= bound[i]]
        assert list(cols[rows == i]) == sorted(nearest)
    assert list(dist) == list(d[rows, cols])


def test_distance_sums_shuffle_sums_and_no_blocks(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(300, 2)), 2) + 1000
    x[150:] = x[:150]
    label = np.arange(300) % 2 + 2 * (np.arange(300) < 20) * (np.arange(300) % 5)
    rows = [(i, float(a), float(b), int(c), 1 + i % 3) for i, ((a, b), c) in enumerate(zip(x, label, strict=True))]
    points = spark.createDataFrame(rows, "_id bigint, x double, y double, label int, w bigint")
    sums = distance_sums(points, ["x", "y"], block_size=40)
    plan = sums._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" in plan and "SortMergeJoin" not in plan and "Repartition" not in plan
    found = {(r.qid, r.label): r.dsum for r in sums.collect()}
    d, w = np.sqrt(((x[:, None] - x) ** 2).sum(2)), np.array([r[4] for r in rows])
    for c in np.unique(label):
        expected = d[:, label == c] @ w[label == c]
        assert [found[i, c] for i in range(300)] == pytest.approx(expected, rel=1e-9, abs=1e-12)
    some = points.where("_id % 7 = 0")
    assert {(r.qid, r.label): r.dsum for r in distance_sums(points, ["x", "y"], some).collect()} == pytest.approx({k: v for k, v in found.items() if k[0] % 7 == 0})

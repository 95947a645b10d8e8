"""Segmentation jobs: standardised features, K-Means with k chosen by
silhouette, k-distances, DBSCAN, their summaries and exports."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.operators import cleaning, clustering, features, neighbors, segments
from bazaarlake.operators.features import CLUSTER_Z
from bazaarlake.operators.stats import global_quantiles
from bazaarlake.plans.sql_text import RATING_CLASS, with_cleaned
from bazaarlake.sources.csv_io import write_csv
from bazaarlake.sources.tables import listings, new_run_dir
from bazaarlake.sources.warehouse_store import Warehouse

Z = list(CLUSTER_Z)
K_RANGE = range(2, 8)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_listings(listings(spark, tables_dir))


def _points(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return features.clustering_features(_clean(spark, tables_dir), keep).cache()


def clustering_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four z-scored features of every cleaned listing."""
    return features.clustering_features(_clean(spark, tables_dir))


_Z_CTE = """
, raw AS (SELECT row_index, price_segment,
    coalesce(CAST(price AS DOUBLE), 0) AS p, coalesce(rating_average, 0) AS r,
    coalesce(CAST(quantity_sold AS DOUBLE), 0) AS q, coalesce(CAST(favourite_count AS DOUBLE), 0) AS f FROM cleaned)
, st AS (SELECT avg(p) mp, stddev_pop(p) sp, avg(r) mr, stddev_pop(r) sr, avg(q) mq, stddev_pop(q) sq,
                avg(f) mf, stddev_pop(f) sf FROM raw)
, z AS (SELECT row_index, price_segment,
    CASE WHEN sp > 0 THEN (p - mp) / sp ELSE 0 END AS z_price,
    CASE WHEN sr > 0 THEN (r - mr) / sr ELSE 0 END AS z_rating,
    CASE WHEN sq > 0 THEN (q - mq) / sq ELSE 0 END AS z_quantity,
    CASE WHEN sf > 0 THEN (f - mf) / sf ELSE 0 END AS z_favourites FROM raw, st)
"""

CLUSTERING_FEATURES_SQL = with_cleaned(_Z_CTE + "SELECT row_index, z_price, z_rating, z_quantity, z_favourites FROM z")

# Brute-force pairs for the reference queries: every point against every point.
_PAIRS_CTE = """
, zi AS (SELECT row_number() OVER () AS pid, * FROM z)
, pairs AS (SELECT a.pid, a.row_index, a.price_segment AS la, b.price_segment AS lb,
    sqrt((a.z_price - b.z_price) ^ 2 + (a.z_rating - b.z_rating) ^ 2 + (a.z_quantity - b.z_quantity) ^ 2
         + (a.z_favourites - b.z_favourites) ^ 2) AS d, a.pid = b.pid AS same
    FROM zi a, zi b)
"""

_KDIST_CTE = """
, ranked AS (SELECT pid, row_index, d, row_number() OVER (PARTITION BY pid ORDER BY d) AS rn FROM pairs)
, kd AS (SELECT pid, any_value(row_index) AS row_index, max(d) FILTER (WHERE rn = 5) AS k_distance FROM ranked GROUP BY pid)
"""


def label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand, category and seller codes in sorted string order."""
    return features.label_codes(_clean(spark, tables_dir)).select(
        "row_index", "brand_encoded", "category_encoded", "seller_encoded"
    )


LABEL_CODES_SQL = with_cleaned("""
SELECT row_index,
  CAST(dense_rank() OVER (ORDER BY coalesce(brand, 'nan')) - 1 AS INTEGER) AS brand_encoded,
  CAST(dense_rank() OVER (ORDER BY coalesce(category, 'nan')) - 1 AS INTEGER) AS category_encoded,
  CAST(dense_rank() OVER (ORDER BY coalesce(current_seller, 'nan')) - 1 AS INTEGER) AS seller_encoded
FROM cleaned
""")


def supervised_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight features, revenue and rating class per cleaned listing."""
    return features.supervised_features(_clean(spark, tables_dir))


SUPERVISED_FEATURES_SQL = with_cleaned(f"""
SELECT row_index, coalesce(CAST(price AS DOUBLE), 0) AS price, coalesce(rating_average, 0) AS rating_average,
  coalesce(CAST(review_count AS DOUBLE), 0) AS review_count, coalesce(CAST(quantity_sold AS DOUBLE), 0) AS quantity_sold,
  CAST(dense_rank() OVER (ORDER BY coalesce(brand, 'nan')) - 1 AS DOUBLE) AS brand_encoded,
  CAST(dense_rank() OVER (ORDER BY coalesce(category, 'nan')) - 1 AS DOUBLE) AS category_encoded,
  CAST(dense_rank() OVER (ORDER BY coalesce(current_seller, 'nan')) - 1 AS DOUBLE) AS seller_encoded,
  coalesce(discount_rate, 0) AS discount_rate, CAST(revenue AS DOUBLE) AS revenue, {RATING_CLASS} AS rating_class
FROM cleaned
""")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of cleaned listings."""
    return features.train_test_split(_clean(spark, tables_dir).select("row_index")).select("row_index", "is_test")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split keeping rating-class shares."""
    sup = features.supervised_features(_clean(spark, tables_dir)).select("row_index", "rating_class")
    return features.stratified_split(sup, "rating_class").select("row_index", "rating_class", "is_test")


def _labels(labelled: DataFrame, col: str) -> DataFrame:
    return labelled.select("row_index", col).distinct()


def kmeans_segments(spark: SparkSession, tables_dir: str, k: int = 7) -> DataFrame:
    """K-Means labels for k = 7 on the standardised features."""
    labelled, _ = clustering.kmeans(_points(spark, tables_dir), Z, k)
    return _labels(labelled, "cluster")


def kmeans_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scatter points of every cleaned listing with its K-Means cluster (k = 7)."""
    rows = _clean(spark, tables_dir).join(kmeans_segments(spark, tables_dir), on="row_index")
    return segments.cluster_points(rows, "cluster")


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact silhouette of the price-segment labelling."""
    return clustering.silhouette(_points(spark, tables_dir, ["price_segment"]), Z, "price_segment")


SILHOUETTE_SCORE_SQL = with_cleaned(_Z_CTE + _PAIRS_CTE + """
, per AS (SELECT pid, la, lb, sum(d) AS ds, count(*) AS n FROM pairs GROUP BY pid, la, lb)
, sizes AS (SELECT price_segment AS l, count(*) AS n FROM z GROUP BY 1)
, ab AS (SELECT p.pid, p.la,
    max(CASE WHEN p.lb = p.la THEN p.ds END) AS own_sum, max(CASE WHEN p.lb = p.la THEN p.n END) AS own_n,
    min(CASE WHEN p.lb <> p.la THEN p.ds / p.n END) AS b FROM per p GROUP BY p.pid, p.la)
, s AS (SELECT CASE WHEN own_n <= 1 THEN 0
                    WHEN own_sum / (own_n - 1) = 0 AND b = 0 THEN 0
                    ELSE (b - own_sum / (own_n - 1)) / greatest(own_sum / (own_n - 1), b) END AS s FROM ab)
SELECT (SELECT count(DISTINCT price_segment) FROM z) AS clusters,
  CASE WHEN (SELECT count(DISTINCT price_segment) FROM z) >= 2 THEN avg(s) END AS silhouette FROM s
""")


def silhouette_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled silhouette of the price-segment labelling."""
    return clustering.silhouette_sampled(_points(spark, tables_dir, ["price_segment"]), Z, "price_segment")


def k_select(points: DataFrame, ks=K_RANGE):
    """K-Means for every k with its exact silhouette; the best k (lowest on ties).

    All silhouettes come from one pass over the distances. Labels are returned as
    a column of the features for every k.
    """
    labels = {k: clustering.fit_kmeans(points, Z, k)[0] for k in ks}
    found = clustering.silhouettes(points.select(*Z, "row_index", *[c.alias(f"k{k}") for k, c in labels.items()]), Z, {f"k{k}": k for k in ks})
    results = [(k, found[f"k{k}"]) for k in ks]
    best = max(results, key=lambda t: (t[1] if t[1] is not None else -2.0, -t[0]))[0]
    return results, best, labels


def clustered(clean: DataFrame, label: Column) -> DataFrame:
    """Cleaned rows with their ``cluster``, a column of the features, worked out in place.

    Joining labels by row_index instead would send every whole row through a shuffle.
    """
    rest = [c for c in clean.columns if c != "row_index"]
    return features.clustering_features(clean, rest).select("row_index", *rest, label.alias("cluster"))


def select_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette per k in 2..7 and the chosen k."""
    results, best, _ = k_select(_points(spark, tables_dir))
    rows = [(k, s, k == best) for k, s in results]
    return spark.createDataFrame(rows, "k int, silhouette double, chosen boolean")


def k_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifth-nearest-neighbour distance of every cleaned row (itself counted)."""
    return neighbors.k_distances(_points(spark, tables_dir), Z, 5)


K_DISTANCES_SQL = with_cleaned(_Z_CTE + _PAIRS_CTE + _KDIST_CTE + """
SELECT row_index, CASE WHEN (SELECT count(*) FROM z) >= 5 THEN k_distance END AS k_distance FROM kd
""")


def k_distances_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear-cost upper-bound estimates of the fifth-neighbour distances."""
    return neighbors.k_distances_approx(_points(spark, tables_dir), Z, 5)


def eps_from(points: DataFrame, q: float = 0.9, near: DataFrame | None = None) -> float | None:
    kd = neighbors.k_distances(points, Z, 5, near=near)
    return global_quantiles(kd, "k_distance", [q], ["eps"]).first().eps


def dbscan_eps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DBSCAN radius: the 0.9 quantile of the fifth-neighbour distances."""
    kd = neighbors.k_distances(_points(spark, tables_dir), Z, 5)
    return global_quantiles(kd, "k_distance", [0.9], ["eps"])


DBSCAN_EPS_SQL = with_cleaned(_Z_CTE + _PAIRS_CTE + _KDIST_CTE + "SELECT quantile_cont(k_distance, 0.9) AS eps FROM kd")


def _dbscan(points: DataFrame) -> tuple[DataFrame, float]:
    near = neighbors.near_points(points, Z, 5)
    eps = eps_from(points, near=near)
    return clustering.dbscan(points, Z, eps, 5, near=near), eps


def dbscan_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DBSCAN labels with the radius from the k-distances."""
    labels, _ = _dbscan(_points(spark, tables_dir))
    return labels


def dbscan_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scatter points of every cleaned listing with its DBSCAN cluster, -1 for noise."""
    rows = _clean(spark, tables_dir).join(dbscan_segments(spark, tables_dir), on="row_index")
    return segments.cluster_points(rows, "dbscan_cluster")


def noise_summary_of(rows: DataFrame) -> DataFrame:
    lab = F.col("dbscan_cluster")
    total = F.count(F.lit(1))
    return rows.agg(
        F.count_distinct(F.when(lab >= 0, lab)).alias("clusters"),
        F.count_if(lab == -1).alias("noise_rows"),
        (F.count_if(lab == -1) * 100.0 / total).alias("noise_pct"),
        F.count_if(lab >= 0).alias("valid_rows"),
        (F.count_if(lab >= 0) * 100.0 / total).alias("valid_pct"),
    )


def noise_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster count and noise share of the DBSCAN labelling."""
    points = _points(spark, tables_dir)
    labels, _ = _dbscan(points)
    return noise_summary_of(points.select("row_index").join(labels, on="row_index"))


def _method_row(rows: DataFrame, label: str, method: str, has_noise: bool, silhouette: float | None) -> DataFrame:
    spark = rows.sparkSession
    valid = rows.where(F.col(label) >= 0)
    sizes = valid.groupBy(label).count()
    stats = sizes.agg(F.count(F.lit(1)).alias("clusters"), F.max("count").alias("largest")).first()
    noise = rows.where(F.col(label) < 0).count() if has_noise else 0
    return spark.createDataFrame(
        [(method, stats.clusters, stats.largest or 0, noise, silhouette)],
        "method string, clusters bigint, largest_cluster_rows bigint, noise_rows bigint, silhouette double",
    )


def clustering_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-Means (k chosen by silhouette) beside DBSCAN."""
    points = _points(spark, tables_dir)
    scores, best, labels_of = k_select(points)
    km = _method_row(points.withColumn("cluster", labels_of[best]), "cluster", "kmeans", False, dict(scores)[best])
    labels, _ = _dbscan(points)
    db = points.join(labels, on="row_index").checkpoint()
    valid = clustering.silhouette(db.where(F.col("dbscan_cluster") >= 0), Z, "dbscan_cluster").first().silhouette
    return km.unionByName(_method_row(db, "dbscan_cluster", "dbscan", True, valid))


def kmeans_segmentation_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-Means with k chosen by silhouette; labelled rows exported as CSV."""
    clean = _clean(spark, tables_dir)
    points = features.clustering_features(clean).cache()
    results, best, labels_of = k_select(points)
    out = Warehouse(spark, new_run_dir(spark, "kmeans_export"))
    out.overwrite("silhouette_by_k", spark.createDataFrame([(k, s, k == best) for k, s in results], "k int, silhouette double, chosen boolean"))
    labels = _labels(points.withColumn("cluster", labels_of[best]), "cluster")
    rows = clustered(clean, labels_of[best]).withColumn("revenue", F.col("price") * F.col("quantity_sold"))
    write_csv(rows, os.path.join(out.root, "clustered_listings_csv"))
    out.overwrite("cluster_sizes", segments.cluster_sizes(rows, "cluster"))
    out.overwrite("cluster_profile", segments.cluster_profile(rows, "cluster"))
    return labels


def dbscan_segmentation_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DBSCAN with eps from the 5-NN distances; labels exported as CSV."""
    clean = _clean(spark, tables_dir)
    points = features.clustering_features(clean).cache()
    labels, eps = _dbscan(points)
    out = Warehouse(spark, new_run_dir(spark, "dbscan_export"))
    rows = clean.join(labels.drop("is_core"), on="row_index")
    out.overwrite("noise_summary", noise_summary_of(rows))
    write_csv(rows, os.path.join(out.root, "dbscan_listings_csv"))
    return labels.select("row_index", "dbscan_cluster", F.lit(eps).cast("double").alias("eps"))


def cluster_value_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value metrics and score per K-Means cluster, exported as CSV."""
    clean = _clean(spark, tables_dir)
    points = features.clustering_features(clean).cache()
    _, best, labels_of = k_select(points)
    rows = clustered(clean, labels_of[best])
    value = segments.cluster_value(rows, "cluster", "cluster")
    path = os.path.join(new_run_dir(spark, "cluster_value"), "cluster_value_csv")
    write_csv(value, path)
    return value


# The seeded splits in SQL: rows ordered by md5('42:' || row_index).
_SPLIT_CTE = """
, ordered AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(row_index AS VARCHAR)), row_index) AS seq,
                     count(*) OVER () AS n FROM cleaned)
, split AS (SELECT *, seq <= ceil(0.2 * n) AS is_test FROM ordered)
"""

TRAIN_TEST_SPLIT_SQL = with_cleaned(_SPLIT_CTE + "SELECT row_index, is_test FROM split")

_STRATIFIED_CTE = f"""
, rc AS (SELECT *, {RATING_CLASS} AS rating_class FROM cleaned)
, counts AS (SELECT rating_class, count(*) AS n FROM rc GROUP BY 1)
, tot AS (SELECT sum(n) AS total, CAST(ceil(0.2 * sum(n)) AS BIGINT) AS target FROM counts)
, shares AS (SELECT rating_class, n, (n * target) % total AS remainder, (n * target) // total AS base, target FROM counts, tot)
, extra AS (SELECT *, row_number() OVER (ORDER BY remainder DESC, rating_class) AS r,
                  target - sum(base) OVER () AS leftover FROM shares)
, quotas AS (SELECT rating_class, least(base + CASE WHEN r <= leftover THEN 1 ELSE 0 END, n) AS quota FROM extra)
, ranked AS (SELECT rc.*, row_number() OVER (PARTITION BY rating_class
             ORDER BY md5('42:' || CAST(row_index AS VARCHAR)), row_index) AS rk FROM rc)
, strat AS (SELECT ranked.*, rk <= quota AS is_test FROM ranked JOIN quotas USING (rating_class))
"""

STRATIFIED_SPLIT_SQL = with_cleaned(_STRATIFIED_CTE + "SELECT row_index, rating_class, is_test FROM strat")

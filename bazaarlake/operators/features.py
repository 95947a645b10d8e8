"""Feature preparation: standardised clustering features, label codes,
supervised feature rows and seeded splits.

Statistics used for scaling (means and standard deviations) are one-row
aggregates referenced as scalar subqueries, so they are computed once by the
cluster and never pass through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlake.functions import rating_class
from bazaarlake.operators.keys import sequence_numbers

CLUSTER_FEATURES = (
    ("z_price", "price"),
    ("z_rating", "rating_average"),
    ("z_quantity", "quantity_sold"),
    ("z_favourites", "favourite_count"),
)

SUPERVISED_FEATURES = (
    "price",
    "rating_average",
    "review_count",
    "quantity_sold",
    "brand_encoded",
    "category_encoded",
    "seller_encoded",
    "discount_rate",
)

CODED_COLUMNS = (("brand", "brand_encoded"), ("category", "category_encoded"), ("current_seller", "seller_encoded"))


def zero_filled(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def standardize(fit: DataFrame, df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """z-score ``cols`` of ``df`` with the mean and population std of ``fit``.

    A constant column (std 0) becomes 0.
    """
    names = list(names) if names else list(cols)
    stats = fit.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
    )
    out = {}
    for i, (c, n) in enumerate(zip(cols, names)):
        m = stats.select(f"m_{i}").scalar()
        s = stats.select(f"s_{i}").scalar()
        out[n] = F.when(s > 0, (F.col(c) - m) / s).otherwise(F.lit(0.0))
    return df.withColumns(out)


CLUSTER_Z = tuple(z for z, _ in CLUSTER_FEATURES)


def clustering_features(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """row_index, ``keep`` columns and the four z-scored clustering
    features (NULL as 0), one row per cleaned row."""
    raw = clean.select("row_index", *keep, *[zero_filled(c).alias(z) for z, c in CLUSTER_FEATURES])
    names = [z for z, _ in CLUSTER_FEATURES]
    return standardize(raw, raw, names)


def label_codes(clean: DataFrame) -> DataFrame:
    """Codes 0..n-1 in ascending code-point order for brand, category, seller.

    NULL is coded as the text 'nan'.  Each vocabulary is numbered with the
    range-partitioned sequence helper and joined back on the value.
    """
    out = clean
    for col, name in CODED_COLUMNS:
        value = F.coalesce(F.col(col), F.lit("nan"))
        vocab = clean.select(value.alias("_v")).distinct()
        coded = sequence_numbers(vocab, ["_v"], "_code", 0).select(
            F.col("_v").alias(f"_{name}_v"), F.col("_code").cast("int").alias(name)
        )
        out = out.withColumn(f"_{name}_v", value).join(coded, on=f"_{name}_v", how="inner").drop(f"_{name}_v")
    return out


def supervised_features(clean: DataFrame) -> DataFrame:
    """The eight features as doubles (NULL as 0), revenue and rating class."""
    coded = label_codes(clean)
    return coded.select(
        "row_index",
        *[zero_filled(c).alias(c) for c in SUPERVISED_FEATURES],
        (F.col("price") * F.col("quantity_sold")).cast("double").alias("revenue"),
        rating_class(F.col("rating_average")).alias("rating_class"),
    )


def split_key(seed: int) -> Column:
    """A seeded pseudo-random order key that depends only on row_index:
    the hex MD5 of '<seed>:<row_index>', which any SQL engine reproduces."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("row_index").cast("string")))


def train_test_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: exactly ceil(test_fraction x n) rows are test rows.

    Rows are ordered by a seeded hash of row_index and numbered without a
    single-task window; the first ceil(f n) numbers are the test rows.  The
    split depends only on the seed and the rows, not on partitioning.
    """
    n = df.agg(F.count(F.lit(1))).scalar()
    quota = F.ceil(n * F.lit(test_fraction))
    keyed = df.withColumn("_k", split_key(seed))
    numbered = sequence_numbers(keyed, ["_k", "row_index"], "_seq", 1)
    return numbered.withColumn("is_test", F.col("_seq") <= quota).drop("_k", "_seq")


def class_quotas(df: DataFrame, label: str, test_fraction: float = 0.2) -> DataFrame:
    """Test rows per class: shares of ceil(f n), largest remainders first."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    # One row per class: these windows hold a handful of rows.
    total = F.sum("_n").over(Window.partitionBy())
    q = counts.select(label, "_n", total.alias("_total"), F.ceil(total * F.lit(test_fraction)).alias("_target"))
    # Whole-number remainders, so that equal shares tie exactly.
    remainder = (F.col("_n") * F.col("_target")) % F.col("_total")
    q = q.select(label, "_n", "_target", remainder.alias("_rest"), F.expr("(_n * _target) div _total").alias("_base"))
    left = F.col("_target") - F.sum("_base").over(Window.partitionBy())
    order = Window.orderBy(F.desc("_rest"), F.asc(label))
    q = q.withColumn("_extra", (F.row_number().over(order) <= left).cast("long"))
    return q.select(label, "_n", F.least(F.col("_base") + F.col("_extra"), F.col("_n")).alias("_quota"))


def stratified_split(df: DataFrame, label: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test`` keeping class proportions (largest-remainder quotas).

    Within a class, rows are taken in seeded hash order.  The rank within a
    class comes from one global numbering minus the class's first number, so
    a class holding most rows is still spread over many tasks.
    """
    quotas = class_quotas(df, label, test_fraction)
    keyed = df.withColumn("_k", split_key(seed))
    numbered = sequence_numbers(keyed, [label, "_k", "row_index"], "_seq", 1)
    firsts = numbered.groupBy(label).agg(F.min("_seq").alias("_first"))
    # One row per class in each; the planner broadcasts them by measured size.
    ranked = numbered.join(firsts, on=label).join(quotas.select(label, "_quota"), on=label)
    return ranked.withColumn("is_test", (F.col("_seq") - F.col("_first")) < F.col("_quota")).drop(
        "_k", "_seq", "_first", "_quota"
    )

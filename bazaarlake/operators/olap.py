"""OLAP reports over cleaned listings.

Every report starts from the cleaned frame (``cleaning.clean_listings``) and
adds revenue where it needs it.  Group-bys use partial aggregation, so a
brand holding a large share of the rows is pre-aggregated on the map side
before it is shuffled.  Top-n reports sort aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlake.functions import (
    PRICE_CATEGORY_LABELS,
    fold_key,
    rating_class,
    revenue_per_item,
    round_half_even,
    strip_unicode_space,
)
from bazaarlake.operators.cleaning import branded, with_revenue
from bazaarlake.operators.keys import sequence_numbers
from bazaarlake.operators.stats import exact_quantiles


def brand_revenue(clean: DataFrame) -> DataFrame:
    """(brand, revenue_sum decimal, rows) per non-empty brand."""
    return (
        with_revenue(branded(clean))
        .groupBy("brand")
        .agg(F.sum("revenue").alias("revenue_sum"), F.count(F.lit(1)).alias("rows"))
    )


def top_brands(clean: DataFrame, n: int) -> DataFrame:
    """The ``n`` brands with the largest revenue sums, ties by brand."""
    return brand_revenue(clean).orderBy(F.desc("revenue_sum"), F.asc("brand")).limit(n)


def revenue_by_brand(clean: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` brands by rounded total revenue, with mean revenue and count."""
    agg = brand_revenue(clean).select(
        "brand",
        round_half_even(F.col("revenue_sum").cast("double") / F.col("rows")).alias("mean_revenue"),
        F.bround("revenue_sum", 0).cast("double").alias("total_revenue"),
        F.col("rows").alias("product_count"),
    )
    return agg.orderBy(F.desc("total_revenue"), F.asc("brand")).limit(n)


def top_brands_by_revenue(clean: DataFrame, n: int = 10) -> DataFrame:
    """Rank 1..n of the largest exact revenue sums."""
    top = top_brands(clean, n)
    w = Window.orderBy(F.desc("revenue_sum"), F.asc("brand"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "brand",
        F.col("revenue_sum").cast("decimal(38,2)").alias("revenue"),
    )


def rating_by_fulfillment(clean: DataFrame) -> DataFrame:
    """Mean rating (zeros included) and rating count per fulfillment type."""
    return (
        clean.where(F.col("fulfillment_type") != "")
        .groupBy("fulfillment_type")
        .agg(
            round_half_even(F.avg("rating_average"), 2).alias("mean_rating"),
            F.count("rating_average").alias("rating_count"),
        )
    )


def favourites_by_segment(clean: DataFrame) -> DataFrame:
    """Mean, sum and non-NULL count of favourites per price segment."""
    return (
        clean.where(F.col("price_segment").isNotNull())
        .groupBy("price_segment")
        .agg(
            round_half_even(F.avg("favourite_count"), 1).alias("mean_favourites"),
            F.coalesce(F.sum("favourite_count"), F.lit(0)).cast("double").alias("total_favourites"),
            F.count("favourite_count").alias("favourite_count_rows"),
        )
    )


def top_brand_rows(clean: DataFrame, n: int = 5) -> DataFrame:
    """Cleaned rows whose brand is among the ``n`` largest by revenue."""
    keep = top_brands(clean, n).select("brand")
    # ``keep`` has at most n rows, so broadcasting it is bounded.
    return with_revenue(clean).join(F.broadcast(keep), on="brand", how="left_semi")


def brand_fulfillment_pivot(clean: DataFrame, n: int = 5) -> DataFrame:
    """Revenue of the top ``n`` brands by fulfillment type, in long form.

    Every (top brand, fulfillment type seen among the top rows) pair is
    present; pairs without rows carry 0.
    """
    rows = top_brand_rows(clean, n)
    sums = rows.groupBy("brand", "fulfillment_type").agg(F.sum("revenue").alias("revenue"))
    types = sums.agg(F.array_sort(F.collect_set("fulfillment_type"))).scalar()
    brands = top_brands(clean, n).select("brand")
    grid = brands.select("brand", F.explode(types).alias("fulfillment_type"))
    return grid.join(sums, on=["brand", "fulfillment_type"], how="left").select(
        "brand",
        "fulfillment_type",
        F.bround(F.coalesce(F.col("revenue"), F.lit(0)), 0).cast("double").alias("revenue"),
    )


def segment_revenue_share(clean: DataFrame) -> DataFrame:
    """Revenue per price segment and its percent of the total."""
    seg = (
        with_revenue(clean)
        .where(F.col("price_segment").isNotNull())
        .groupBy("price_segment")
        .agg(F.sum("revenue").alias("rev"))
    )
    # At most four aggregated rows share the window.
    total = F.sum("rev").over(Window.partitionBy())
    share = F.when(total != 0, F.col("rev").cast("double") * 100.0 / total.cast("double"))
    return seg.select(
        "price_segment",
        F.col("rev").cast("double").alias("revenue"),
        round_half_even(share, 1).alias("share_pct"),
    )


def top_brand_revenue_share(clean: DataFrame, n: int = 10) -> DataFrame:
    """Each top-``n`` brand's percent of the top-``n`` revenue total."""
    top = top_brands(clean, n)
    total = F.sum("revenue_sum").over(Window.partitionBy())
    share = F.when(
        total != 0, F.col("revenue_sum").cast("double") * 100.0 / total.cast("double")
    )
    return top.select(
        "brand",
        F.col("revenue_sum").cast("double").alias("revenue"),
        round_half_even(share, 1).alias("share_pct"),
    )


def rating_box_stats(clean: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier count of rating per fulfillment type."""
    rated = clean.where(
        (F.col("fulfillment_type") != "") & F.col("rating_average").isNotNull()
    ).select("fulfillment_type", "rating_average")
    q = exact_quantiles(
        rated, ["fulfillment_type"], "rating_average", [0.25, 0.5, 0.75], ["q1", "median", "q3"]
    )
    iqr = F.col("q3") - F.col("q1")
    bounds = q.select(
        "*",
        (F.col("q1") - 1.5 * iqr).alias("lo_fence"),
        (F.col("q3") + 1.5 * iqr).alias("hi_fence"),
    )
    hist = rated.groupBy("fulfillment_type", "rating_average").agg(F.count(F.lit(1)).alias("w"))
    joined = hist.join(bounds, on="fulfillment_type", how="inner")
    r = F.col("rating_average")
    inside = (r >= F.col("lo_fence")) & (r <= F.col("hi_fence"))
    return joined.groupBy("fulfillment_type", "q1", "median", "q3").agg(
        F.min(F.when(inside, r)).cast("double").alias("lower_whisker"),
        F.max(F.when(inside, r)).cast("double").alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("w"))), F.lit(0)).cast("bigint").alias("outliers"),
    )


def rating_quantiles_approx(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate rating quartiles per fulfillment type (Greenwald-Khanna sketch)."""
    rated = clean.where(
        (F.col("fulfillment_type") != "") & F.col("rating_average").isNotNull()
    )
    q = F.percentile_approx("rating_average", [0.25, 0.5, 0.75], accuracy)
    return (
        rated.groupBy("fulfillment_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "fulfillment_type",
            "rows",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
        )
    )


def price_rating_points(clean: DataFrame) -> DataFrame:
    """Scatter points: price in thousands against rating, revenue as size."""
    return with_revenue(clean).select(
        "row_index",
        (F.col("price").cast("double") / 1000.0).alias("price_k"),
        "rating_average",
        "quantity_sold",
        F.col("revenue").cast("double").alias("revenue"),
    )


def listing_revenue(clean: DataFrame) -> DataFrame:
    """Exact revenue and revenue per item of each cleaned row."""
    rev = with_revenue(clean)
    return rev.select(
        "row_index",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        revenue_per_item(F.col("revenue"), F.col("quantity_sold")).alias("revenue_per_item"),
    )


def price_categories(clean: DataFrame) -> DataFrame:
    """Four equal-width, right-closed price bins over the cleaned range."""
    bounds = clean.agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    lo = bounds.select(F.col("lo").cast("double")).scalar()
    hi = bounds.select(F.col("hi").cast("double")).scalar()
    p = F.col("price").cast("double")
    w = (hi - lo) / 4.0
    labels = PRICE_CATEGORY_LABELS
    cat = (
        F.when(lo == hi, F.lit(labels[1]))
        .when(p <= lo + w, F.lit(labels[0]))
        .when(p <= lo + 2 * w, F.lit(labels[1]))
        .when(p <= lo + 3 * w, F.lit(labels[2]))
        .otherwise(F.lit(labels[3]))
    )
    return clean.select("row_index", "price", cat.alias("price_category"))


def with_rating_class(clean: DataFrame) -> DataFrame:
    return clean.withColumn("rating_class", rating_class(F.col("rating_average")))


def brand_performance(clean: DataFrame) -> DataFrame:
    """Revenue, mean rating, quantity and product count per brand, ranked."""
    agg = (
        with_revenue(branded(clean))
        .groupBy("brand")
        .agg(
            F.sum("revenue").alias("rev"),
            F.avg("rating_average").alias("rating"),
            F.sum("quantity_sold").alias("qty"),
            F.count("id").alias("product_count"),
        )
    )
    ranked = sequence_numbers(agg, [F.desc("rev"), F.asc("brand")], "rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "brand",
        round_half_even(F.col("rev").cast("double"), 2).alias("total_revenue"),
        round_half_even(F.col("rating"), 2).alias("avg_rating"),
        F.col("qty").cast("bigint").alias("total_quantity"),
        "product_count",
    )


def category_key(c) -> F.Column:
    """Category group key: trimmed, defaulted, lower-case and accent-free."""
    stripped = strip_unicode_space(c)
    named = F.when(c.isNull() | (stripped == ""), F.lit("Uncategorized")).otherwise(stripped)
    return fold_key(named)


def category_performance(clean: DataFrame) -> DataFrame:
    """Revenue, mean price, products and best-selling brand per category."""
    rev = with_revenue(clean).withColumn("category_key", category_key(F.col("category")))
    per_cat = rev.groupBy("category_key").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.avg(F.col("price").cast("double")).alias("mean_price"),
    )
    per_brand = (
        rev.where(F.col("brand") != "")
        .groupBy("category_key", "brand")
        .agg(F.sum("revenue").alias("brand_rev"))
    )
    # Largest revenue first, then the smallest brand name.
    top = per_brand.groupBy("category_key").agg(
        F.min_by("brand", F.struct(-F.col("brand_rev"), F.col("brand"))).alias("top_brand")
    )
    return per_cat.join(top, on="category_key", how="left")


def seller_performance(clean: DataFrame) -> DataFrame:
    """Revenue, distinct brands and mean positive rating per seller."""
    rev = with_revenue(clean).where(F.col("current_seller") != "")
    r = F.col("rating_average")
    return rev.groupBy(F.col("current_seller").alias("seller")).agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count_distinct(F.when(F.col("brand") != "", F.col("brand"))).alias("brands"),
        F.avg(F.when(r > 0, r)).alias("mean_rating"),
    )


def brand_market_share(clean: DataFrame) -> DataFrame:
    """Share of branded listings held by each brand, ranked."""
    per = branded(clean).groupBy("brand").agg(F.count(F.lit(1)).alias("products"))
    total = branded(clean).agg(F.count(F.lit(1))).scalar()
    ranked = sequence_numbers(per, [F.desc("products"), F.asc("brand")], "rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "brand",
        "products",
        (F.col("products") * 100.0 / total).alias("share_pct"),
    )


def engagement_by_rating_class(clean: DataFrame) -> DataFrame:
    """Reviews, favourites and units sold per rating class."""
    return (
        with_rating_class(clean)
        .groupBy("rating_class")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.avg("review_count").alias("mean_reviews"),
            F.avg("favourite_count").alias("mean_favourites"),
            F.sum("quantity_sold").cast("bigint").alias("total_quantity"),
        )
    )


def discount_by_category(clean: DataFrame) -> DataFrame:
    """Products, median and mean discount per category and price segment."""
    d = clean.withColumn("category_key", category_key(F.col("category")))
    keys = ["category_key", "price_segment"]
    agg = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("discount_rate").alias("mean_discount"),
    )
    med = exact_quantiles(d, keys, "discount_rate", [0.5], ["median_discount"])
    return agg.join(med, on=keys, how="left").select(
        "category_key", "price_segment", "products", "median_discount", "mean_discount"
    )


def distinct_sellers_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact products and HyperLogLog++ distinct sellers per category."""
    d = clean.withColumn("category_key", category_key(F.col("category")))
    return d.groupBy("category_key").agg(
        F.count(F.lit(1)).alias("products"),
        F.approx_count_distinct("current_seller", rsd).alias("sellers_approx"),
    )


__all__ = [
    "brand_fulfillment_pivot",
    "brand_market_share",
    "brand_performance",
    "category_performance",
    "discount_by_category",
    "distinct_sellers_approx",
    "engagement_by_rating_class",
    "favourites_by_segment",
    "listing_revenue",
    "price_categories",
    "price_rating_points",
    "rating_box_stats",
    "rating_by_fulfillment",
    "rating_quantiles_approx",
    "revenue_by_brand",
    "segment_revenue_share",
    "seller_performance",
    "top_brand_revenue_share",
    "top_brand_rows",
    "top_brands",
    "top_brands_by_revenue",
    "with_rating_class",
]

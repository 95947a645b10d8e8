"""Cleaning steps and OLAP reports over the listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.functions import (
    brand_type,
    conform_fulfillment,
    default_blank,
    discount_rate,
    price_segment,
    product_name,
    rating_class,
    true_flag,
)
from bazaarlake.operators import cleaning, olap
from bazaarlake.plans.sql_text import (
    CATEGORY_KEY,
    RATING_CLASS,
    defaulted,
    half_even,
    normalized,
    with_cleaned,
)
from bazaarlake.sources.schema import MEASURE_COLUMNS
from bazaarlake.sources.tables import listings


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_listings(listings(spark, tables_dir))


# --- cleaning steps ---------------------------------------------------------

def drop_missing_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with id, name and price present (blank names count as present)."""
    return cleaning.drop_missing(listings(spark, tables_dir)).select("row_index", "id", "name", "price")


DROP_MISSING_REQUIRED_SQL = """
SELECT row_index, id, name, price FROM listings
WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL
"""


def filter_valid_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with a positive price and a non-negative quantity sold."""
    return cleaning.filter_valid(listings(spark, tables_dir)).select("row_index", "price", "quantity_sold")


FILTER_VALID_MEASURES_SQL = """
SELECT row_index, price, quantity_sold FROM listings WHERE price > 0 AND quantity_sold >= 0
"""


def normalize_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand, seller and fulfillment defaulted, lower-cased and stripped, every row."""
    df = cleaning.normalize_columns(listings(spark, tables_dir))
    return df.select("row_index", "brand", "current_seller", "fulfillment_type")


NORMALIZE_TEXT_COLUMNS_SQL = f"""
SELECT row_index, {normalized('brand')} AS brand, {normalized('current_seller')} AS current_seller,
       {normalized('fulfillment_type')} AS fulfillment_type
FROM listings
"""


def discount_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount rate of every listing."""
    df = listings(spark, tables_dir)
    return df.select("row_index", discount_rate(F.col("price"), F.col("original_price")).alias("discount_rate"))


DISCOUNT_RATES_SQL = """
SELECT row_index, CASE WHEN original_price > 0
  THEN 1 - CAST(price AS DOUBLE) / CAST(original_price AS DOUBLE) ELSE 0 END AS discount_rate
FROM listings
"""


def price_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right-closed price segment of every listing."""
    df = listings(spark, tables_dir)
    return df.select("row_index", "price", price_segment(F.col("price")).alias("price_segment"))


PRICE_SEGMENTS_SQL = """
SELECT row_index, price,
  CASE WHEN price IS NULL OR price <= 0 THEN NULL
       WHEN price <= 100000 THEN '<100k' WHEN price <= 500000 THEN '100k-500k'
       WHEN price <= 2000000 THEN '500k-2M' ELSE '>2M' END AS price_segment
FROM listings
"""


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis rows: cleaned listings without de-duplication."""
    return _cleaned(spark, tables_dir).select(
        "row_index", "id", "brand", "current_seller", "fulfillment_type", "price",
        "rating_average", "quantity_sold", "discount_rate", "price_segment",
    )


CLEAN_LISTINGS_SQL = with_cleaned("""
SELECT row_index, id, brand, current_seller, fulfillment_type, price, rating_average,
       quantity_sold, discount_rate, price_segment FROM cleaned
""")


def brand_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand member name and type (OEM, Generic, Branded) of every listing."""
    df = listings(spark, tables_dir)
    return df.select(
        "row_index",
        default_blank(F.col("brand"), "Unknown").alias("brand_name"),
        brand_type(F.col("brand")).alias("brand_type"),
    )


BRAND_TYPES_SQL = f"""
SELECT row_index, {defaulted('brand', 'Unknown')} AS brand_name,
  CASE WHEN upper(trim(brand, ' ')) = 'OEM' THEN 'OEM'
       WHEN brand IS NULL OR upper(trim(brand, ' ')) IN ('NO BRAND', 'UNKNOWN', '') THEN 'Generic'
       ELSE 'Branded' END AS brand_type
FROM listings
"""


def conform_fulfillment_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star fulfillment member of every listing."""
    df = listings(spark, tables_dir)
    return df.select("row_index", conform_fulfillment(F.col("fulfillment_type")).alias("fulfillment_type"))


CONFORM_FULFILLMENT_CODES_SQL = """
SELECT row_index,
  CASE WHEN lower(rtrim(fulfillment_type, ' ')) IN ('dropship', 'platform_delivery', 'seller_delivery')
       THEN lower(rtrim(fulfillment_type, ' ')) ELSE 'unknown' END AS fulfillment_type
FROM listings
"""


def product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension names of listings with an id."""
    df = listings(spark, tables_dir).where(F.col("id").isNotNull())
    return df.select("row_index", "id", product_name(F.col("name")).alias("product_name"))


PRODUCT_NAMES_SQL = f"""
SELECT row_index, id, substring({defaulted('name', 'Unnamed Product')}, 1, 500) AS product_name
FROM listings WHERE id IS NOT NULL
"""


def video_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Has-video flag, never NULL."""
    df = listings(spark, tables_dir)
    return df.select("row_index", true_flag(F.col("has_video")).alias("has_video"))


VIDEO_FLAGS_SQL = "SELECT row_index, coalesce(has_video, false) AS has_video FROM listings"


def fill_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse measures with NULL as 0, rows with an id."""
    df = listings(spark, tables_dir).where(F.col("id").isNotNull())
    return df.select(
        "row_index",
        *[F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c) for c in MEASURE_COLUMNS],
    ).select("row_index", "original_price", "price", "quantity_sold", "review_count", "rating_average", "favourite_count")


FILL_MEASURES_SQL = """
SELECT row_index, coalesce(original_price, 0) AS original_price, coalesce(price, 0) AS price,
  coalesce(quantity_sold, 0) AS quantity_sold, coalesce(review_count, 0) AS review_count,
  coalesce(rating_average, 0) AS rating_average, coalesce(favourite_count, 0) AS favourite_count
FROM listings WHERE id IS NOT NULL
"""


def listing_dedup_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One listing per id, the first in the export, with its repeat count."""
    df = listings(spark, tables_dir).where(F.col("id").isNotNull())
    # Per-id aggregation: partial aggregates are combined map-side, so a hot
    # id never gathers its rows in one buffer.
    first = F.min_by(F.struct("row_index", "name", "price", "brand"), F.col("row_index"))
    return df.groupBy("id").agg(first.alias("f"), F.count(F.lit(1)).alias("repeats")).select(
        "id", "f.row_index", "f.name", "f.price", "f.brand", "repeats"
    )


LISTING_DEDUP_BY_ID_SQL = """
SELECT id, min(row_index) AS row_index,
  arg_min_null(name, row_index) AS name, arg_min_null(price, row_index) AS price,
  arg_min_null(brand, row_index) AS brand, count(*) AS repeats
FROM listings WHERE id IS NOT NULL GROUP BY id
"""


def staging_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five staging rows to eyeball a load (first five by row_index)."""
    df = listings(spark, tables_dir)
    return df.orderBy("row_index").limit(5).select("row_index", "id", "name", "price", "brand")


# --- derived columns over cleaned rows --------------------------------------

def listing_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and revenue per item of every cleaned listing."""
    return olap.listing_revenue(_cleaned(spark, tables_dir))


LISTING_REVENUE_SQL = with_cleaned("""
SELECT row_index, CAST(revenue AS DECIMAL(38,2)) AS revenue,
  CAST(revenue AS DOUBLE) / (CAST(quantity_sold AS DOUBLE) + 1) AS revenue_per_item FROM cleaned
""")


def price_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four equal-width price bins of cleaned listings."""
    return olap.price_categories(_cleaned(spark, tables_dir))


PRICE_CATEGORIES_SQL = with_cleaned("""
, b AS (SELECT CAST(min(price) AS DOUBLE) AS lo, CAST(max(price) AS DOUBLE) AS hi FROM cleaned)
SELECT row_index, price,
  CASE WHEN lo = hi THEN 'Gia_TB'
       WHEN price <= lo + (hi - lo) / 4 THEN 'Gia_thap'
       WHEN price <= lo + 2 * (hi - lo) / 4 THEN 'Gia_TB'
       WHEN price <= lo + 3 * (hi - lo) / 4 THEN 'Gia_cao'
       ELSE 'Gia_rat_cao' END AS price_category
FROM cleaned, b
""")


def rating_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating class of every cleaned listing."""
    df = _cleaned(spark, tables_dir)
    return df.select("row_index", "rating_average", rating_class(F.col("rating_average")).alias("rating_class"))


RATING_CLASSES_SQL = with_cleaned(f"SELECT row_index, rating_average, {RATING_CLASS} AS rating_class FROM cleaned")


def price_rating_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points behind the price-against-rating scatter."""
    return olap.price_rating_points(_cleaned(spark, tables_dir))


PRICE_RATING_POINTS_SQL = with_cleaned("""
SELECT row_index, CAST(price AS DOUBLE) / 1000 AS price_k, rating_average, quantity_sold,
       CAST(revenue AS DOUBLE) AS revenue FROM cleaned
""")


# --- OLAP reports -----------------------------------------------------------

BRAND_REVENUE_CTE = """
, br AS (SELECT brand, sum(revenue) AS rev, count(*) AS n FROM cleaned WHERE brand <> '' GROUP BY brand)
"""


def revenue_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten brands by total revenue."""
    return olap.revenue_by_brand(_cleaned(spark, tables_dir), 10)


REVENUE_BY_BRAND_SQL = with_cleaned(BRAND_REVENUE_CTE + f"""
SELECT brand, {half_even('CAST(rev AS DOUBLE) / n')} AS mean_revenue,
  CAST(round_even(rev, 0) AS DOUBLE) AS total_revenue, n AS product_count
FROM br ORDER BY total_revenue DESC, brand ASC LIMIT 10
""")


def top_brands_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank 1..10 of the largest brand revenue sums."""
    return olap.top_brands_by_revenue(_cleaned(spark, tables_dir), 10)


TOP_BRANDS_BY_REVENUE_SQL = with_cleaned(BRAND_REVENUE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY rev DESC, brand) AS INTEGER) AS rank, brand,
       CAST(rev AS DECIMAL(38,2)) AS revenue
FROM br ORDER BY rev DESC, brand LIMIT 10
""")


def rating_by_fulfillment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and rating count per fulfillment type."""
    return olap.rating_by_fulfillment(_cleaned(spark, tables_dir))


RATING_BY_FULFILLMENT_SQL = with_cleaned(f"""
SELECT fulfillment_type, {half_even('avg(rating_average)', 2)} AS mean_rating,
       count(rating_average) AS rating_count
FROM cleaned WHERE fulfillment_type <> '' GROUP BY fulfillment_type
""")


def favourites_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Favourites per price segment."""
    return olap.favourites_by_segment(_cleaned(spark, tables_dir))


FAVOURITES_BY_SEGMENT_SQL = with_cleaned(f"""
SELECT price_segment, {half_even('avg(favourite_count)', 1)} AS mean_favourites,
  CAST(coalesce(sum(favourite_count), 0) AS DOUBLE) AS total_favourites,
  count(favourite_count) AS favourite_count_rows
FROM cleaned WHERE price_segment IS NOT NULL GROUP BY price_segment
""")


def brand_fulfillment_revenue_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-five brand revenue by fulfillment type, long form."""
    return olap.brand_fulfillment_pivot(_cleaned(spark, tables_dir), 5)


BRAND_FULFILLMENT_REVENUE_PIVOT_SQL = with_cleaned(BRAND_REVENUE_CTE + """
, top AS (SELECT brand FROM br ORDER BY rev DESC, brand LIMIT 5)
, rows AS (SELECT c.brand, c.fulfillment_type, c.revenue FROM cleaned c JOIN top USING (brand))
, types AS (SELECT DISTINCT fulfillment_type FROM rows)
, sums AS (SELECT brand, fulfillment_type, sum(revenue) AS rev FROM rows GROUP BY ALL)
SELECT t.brand, y.fulfillment_type, CAST(round_even(coalesce(s.rev, 0), 0) AS DOUBLE) AS revenue
FROM top t CROSS JOIN types y
LEFT JOIN sums s ON s.brand = t.brand AND s.fulfillment_type = y.fulfillment_type
""")


def segment_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per price segment and its share."""
    return olap.segment_revenue_share(_cleaned(spark, tables_dir))


SEGMENT_REVENUE_SHARE_SQL = with_cleaned(f"""
, s AS (SELECT price_segment, sum(revenue) AS rev FROM cleaned GROUP BY price_segment)
SELECT price_segment, CAST(rev AS DOUBLE) AS revenue,
  CASE WHEN sum(rev) OVER () <> 0
       THEN {half_even('CAST(rev AS DOUBLE) * 100 / CAST(sum(rev) OVER () AS DOUBLE)', 1)} END AS share_pct
FROM s
""")


def top_brand_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each top-ten brand's share of the top-ten total."""
    return olap.top_brand_revenue_share(_cleaned(spark, tables_dir), 10)


TOP_BRAND_REVENUE_SHARE_SQL = with_cleaned(BRAND_REVENUE_CTE + f"""
, top AS (SELECT brand, rev FROM br ORDER BY rev DESC, brand LIMIT 10)
SELECT brand, CAST(rev AS DOUBLE) AS revenue,
  CASE WHEN sum(rev) OVER () <> 0
       THEN {half_even('CAST(rev AS DOUBLE) * 100 / CAST(sum(rev) OVER () AS DOUBLE)', 1)} END AS share_pct
FROM top
""")


def rating_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of rating per fulfillment type."""
    return olap.rating_box_stats(_cleaned(spark, tables_dir))


RATING_BOX_STATS_SQL = with_cleaned("""
, r AS (SELECT fulfillment_type, rating_average AS v FROM cleaned
        WHERE fulfillment_type <> '' AND rating_average IS NOT NULL)
, q AS (SELECT fulfillment_type, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3 FROM r GROUP BY fulfillment_type)
SELECT q.fulfillment_type, q1, median, q3,
  min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
  max(CASE WHEN v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN r USING (fulfillment_type) GROUP BY q.fulfillment_type, q1, median, q3
""")


def rating_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate rating quartiles per fulfillment type."""
    return olap.rating_quantiles_approx(_cleaned(spark, tables_dir))


def brand_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, rating, quantity and product count of every brand, ranked."""
    return olap.brand_performance(_cleaned(spark, tables_dir))


BRAND_PERFORMANCE_SQL = with_cleaned(f"""
SELECT CAST(row_number() OVER (ORDER BY sum(revenue) DESC, brand) AS INTEGER) AS rank, brand,
  {half_even('sum(revenue)', 2)} AS total_revenue, {half_even('avg(rating_average)', 2)} AS avg_rating,
  CAST(sum(quantity_sold) AS BIGINT) AS total_quantity, count(id) AS product_count
FROM cleaned WHERE brand <> '' GROUP BY brand
""")


def top_brand_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows of the five top-revenue brands."""
    return olap.top_brand_rows(_cleaned(spark, tables_dir), 5).select(
        "row_index", "brand", F.col("revenue").cast("decimal(38,2)").alias("revenue")
    )


TOP_BRAND_ROWS_SQL = with_cleaned(BRAND_REVENUE_CTE + """
, top AS (SELECT brand FROM br ORDER BY rev DESC, brand LIMIT 5)
SELECT row_index, brand, CAST(revenue AS DECIMAL(38,2)) AS revenue FROM cleaned JOIN top USING (brand)
""")


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, mean price, products and top brand per category."""
    return olap.category_performance(_cleaned(spark, tables_dir))


CATEGORY_PERFORMANCE_SQL = with_cleaned(f"""
, c AS (SELECT *, {CATEGORY_KEY} AS category_key FROM cleaned)
, b AS (SELECT category_key, brand, sum(revenue) AS rev FROM c WHERE brand <> '' GROUP BY ALL)
, t AS (SELECT category_key, arg_min(brand, (-rev, brand)) AS top_brand FROM b GROUP BY category_key)
SELECT category_key, count(*) AS products, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
  avg(CAST(price AS DOUBLE)) AS mean_price, any_value(t.top_brand) AS top_brand
FROM c LEFT JOIN t USING (category_key) GROUP BY category_key
""")


def seller_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, distinct brands and mean positive rating per seller."""
    return olap.seller_performance(_cleaned(spark, tables_dir))


SELLER_PERFORMANCE_SQL = with_cleaned("""
SELECT current_seller AS seller, count(*) AS products, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
  count(DISTINCT CASE WHEN brand <> '' THEN brand END) AS brands,
  avg(CASE WHEN rating_average > 0 THEN rating_average END) AS mean_rating
FROM cleaned WHERE current_seller <> '' GROUP BY current_seller
""")


def brand_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of branded listings per brand."""
    return olap.brand_market_share(_cleaned(spark, tables_dir))


BRAND_MARKET_SHARE_SQL = with_cleaned("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, brand) AS INTEGER) AS rank, brand,
  count(*) AS products, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM cleaned WHERE brand <> '' GROUP BY brand
""")


def engagement_by_rating_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, favourites and units sold per rating class."""
    return olap.engagement_by_rating_class(_cleaned(spark, tables_dir))


ENGAGEMENT_BY_RATING_CLASS_SQL = with_cleaned(f"""
SELECT {RATING_CLASS} AS rating_class, count(*) AS products, avg(review_count) AS mean_reviews,
  avg(favourite_count) AS mean_favourites, CAST(sum(quantity_sold) AS BIGINT) AS total_quantity
FROM cleaned GROUP BY 1
""")


def discount_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and median and mean discount per category and price segment."""
    return olap.discount_by_category(_cleaned(spark, tables_dir))


DISCOUNT_BY_CATEGORY_SQL = with_cleaned(f"""
SELECT {CATEGORY_KEY} AS category_key, price_segment, count(*) AS products,
  quantile_cont(discount_rate, 0.5) AS median_discount, avg(discount_rate) AS mean_discount
FROM cleaned GROUP BY 1, 2
""")


def distinct_sellers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and approximate distinct sellers per category."""
    return olap.distinct_sellers_approx(_cleaned(spark, tables_dir))


def price_distribution_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price spread per category: products, min, quartiles, max and mean."""
    from bazaarlake.operators.stats import exact_quantiles

    clean = _cleaned(spark, tables_dir).withColumn("category_key", olap.category_key(F.col("category")))
    p = F.col("price").cast("double")
    agg = clean.groupBy("category_key").agg(
        F.count(F.lit(1)).alias("products"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        F.avg(p).alias("mean_price"),
    )
    q = exact_quantiles(
        clean.select("category_key", p.alias("price")), ["category_key"], "price", [0.25, 0.5, 0.75],
        ["p25_price", "median_price", "p75_price"],
    )
    return agg.join(q, on="category_key", how="left").select(
        "category_key", "products", "min_price", "p25_price", "median_price", "p75_price", "max_price", "mean_price"
    )


PRICE_DISTRIBUTION_BY_CATEGORY_SQL = with_cleaned(f"""
SELECT {CATEGORY_KEY} AS category_key, count(*) AS products, min(CAST(price AS DOUBLE)) AS min_price,
  quantile_cont(CAST(price AS DOUBLE), 0.25) AS p25_price, quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price,
  quantile_cont(CAST(price AS DOUBLE), 0.75) AS p75_price, max(CAST(price AS DOUBLE)) AS max_price,
  avg(CAST(price AS DOUBLE)) AS mean_price
FROM cleaned GROUP BY 1
""")

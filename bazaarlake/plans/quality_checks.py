"""Data-quality reports and the monitoring page's summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlake.operators import cleaning, quality
from bazaarlake.plans.sql_text import with_cleaned
from bazaarlake.sources.schema import STAGING_NAMES
from bazaarlake.sources.tables import listings


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and NULL values per column of the raw listings."""
    return quality.missing_counts(listings(spark, tables_dir))


MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS missing FROM listings"
    for c in STAGING_NAMES
)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every listings column."""
    return quality.column_profile(listings(spark, tables_dir))


def _profile_sql() -> str:
    from bazaarlake.sources.schema import STAGING_COLUMNS

    parts = []
    for name, dtype in STAGING_COLUMNS:
        kind = dtype.simpleString()
        if kind.startswith(("bigint", "int", "decimal")):
            x = f"CAST({name} AS DOUBLE)"
            parts.append(
                f"SELECT '{name}' AS column_name, count({name}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, "
                f"min({x}) AS min, quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, "
                f"quantile_cont({x}, 0.75) AS p75, max({x}) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, "
                f"NULL::BIGINT AS freq FROM listings"
            )
        else:
            v = f"CAST({name} AS VARCHAR)" if kind != "boolean" else f"CASE WHEN {name} THEN 'true' WHEN NOT {name} THEN 'false' END"
            parts.append(
                f"SELECT '{name}' AS column_name, (SELECT count({name}) FROM listings) AS count, NULL::DOUBLE AS mean, "
                f"NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, "
                f"NULL::DOUBLE AS max, (SELECT count(DISTINCT {name}) FROM listings) AS unique, "
                f"(SELECT v FROM (SELECT {v} AS v, count(*) AS n FROM listings WHERE {name} IS NOT NULL GROUP BY 1) "
                f"ORDER BY n DESC, v LIMIT 1) AS top, "
                f"(SELECT max(n) FROM (SELECT count(*) AS n FROM listings WHERE {name} IS NOT NULL GROUP BY {name})) AS freq"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


def catalog_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct brands and distinct sellers of cleaned listings."""
    return quality.catalog_stats(cleaning.clean_listings(listings(spark, tables_dir)))


CATALOG_STATS_SQL = with_cleaned("""
SELECT count(*) AS total_products, count(DISTINCT coalesce(brand, '')) AS brands,
       count(DISTINCT coalesce(current_seller, '')) AS sellers FROM cleaned
""")


def completeness_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listings with id, name and price, graded."""
    return quality.completeness_grade(listings(spark, tables_dir))


COMPLETENESS_GRADE_SQL = """
WITH a AS (SELECT count(*) AS rows,
  count(*) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL AND name <> '' AND price IS NOT NULL) AS complete_rows
  FROM listings),
b AS (SELECT *, CASE WHEN rows > 0 THEN round(complete_rows * 100.0 / rows, 1) END AS completeness FROM a)
SELECT rows, complete_rows, CAST(completeness AS DOUBLE) AS completeness,
  CASE WHEN completeness > 95 THEN 'Excellent' WHEN completeness > 80 THEN 'Good'
       ELSE 'Needs Improvement' END AS grade
FROM b
"""


def price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest positive price of the listings."""
    return quality.price_range(listings(spark, tables_dir))


PRICE_RANGE_SQL = """
SELECT min(price) FILTER (WHERE price > 0) AS min_price, max(price) FILTER (WHERE price > 0) AS max_price
FROM listings
"""


def rating_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean positive rating, graded."""
    return quality.rating_health(listings(spark, tables_dir))


RATING_HEALTH_SQL = """
WITH a AS (SELECT count(*) FILTER (WHERE rating_average > 0) AS rated_rows,
  round(avg(CAST(rating_average AS DOUBLE)) FILTER (WHERE rating_average > 0), 1) AS avg_rating FROM listings)
SELECT rated_rows, avg_rating,
  CASE WHEN avg_rating >= 4.0 THEN 'Excellent' WHEN avg_rating >= 3.5 THEN 'Good' ELSE 'Average' END AS grade
FROM a
"""


def review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total reviews, graded high or low volume."""
    return quality.review_volume(listings(spark, tables_dir))


REVIEW_VOLUME_SQL = """
WITH a AS (SELECT CAST(coalesce(sum(coalesce(review_count, 0)), 0) AS BIGINT) AS total_reviews FROM listings)
SELECT total_reviews, CASE WHEN total_reviews > 100000 THEN 'High Volume' ELSE 'Low Volume' END AS volume FROM a
"""


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitoring page's one-row catalog and quality summary."""
    return quality.dashboard_summary(cleaning.clean_listings(listings(spark, tables_dir)))


DASHBOARD_REFRESH_SQL = with_cleaned("""
, a AS (SELECT count(*) AS total_products, count(DISTINCT coalesce(brand, '')) AS brands,
  count(DISTINCT coalesce(current_seller, '')) AS sellers,
  count(*) FILTER (WHERE id IS NOT NULL AND name IS NOT NULL AND name <> '' AND price IS NOT NULL) AS complete,
  min(price) FILTER (WHERE price > 0) AS min_price, max(price) FILTER (WHERE price > 0) AS max_price,
  round(avg(rating_average) FILTER (WHERE rating_average > 0), 1) AS avg_rating,
  CAST(coalesce(sum(coalesce(review_count, 0)), 0) AS BIGINT) AS total_reviews FROM cleaned)
, b AS (SELECT *, CAST(CASE WHEN total_products > 0 THEN round(complete * 100.0 / total_products, 1) END AS DOUBLE)
        AS completeness FROM a)
SELECT total_products, brands, sellers, completeness,
  CASE WHEN completeness > 95 THEN 'Excellent' WHEN completeness > 80 THEN 'Good'
       ELSE 'Needs Improvement' END AS completeness_grade,
  min_price, max_price, avg_rating,
  CASE WHEN avg_rating >= 4.0 THEN 'Excellent' WHEN avg_rating >= 3.5 THEN 'Good' ELSE 'Average' END AS rating_grade,
  total_reviews, CASE WHEN total_reviews > 100000 THEN 'High Volume' ELSE 'Low Volume' END AS volume
FROM b
""")

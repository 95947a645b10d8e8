"""Labelling summaries on a deterministic stand-in label.

The cluster summaries accept any label column.  These jobs label cleaned
listings by price segment, which makes every summary reproducible and
checkable; the segmentation jobs apply the same operators to K-Means and
DBSCAN labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlake.operators import cleaning, segments
from bazaarlake.plans.sql_text import half_even, with_cleaned
from bazaarlake.sources.tables import listings


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_listings(listings(spark, tables_dir))


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and percent per price-segment label."""
    return segments.cluster_sizes(_labelled(spark, tables_dir), "price_segment")


CLUSTER_SIZES_SQL = with_cleaned("""
SELECT price_segment AS label, count(*) AS rows, count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM cleaned GROUP BY price_segment
""")


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means and medians of the clustering features and revenue per label."""
    return segments.cluster_profile(_labelled(spark, tables_dir), "price_segment")


_PROFILE_COLS = (
    ("price", "price"),
    ("rating", "rating_average"),
    ("quantity", "quantity_sold"),
    ("favourites", "favourite_count"),
    ("revenue", "revenue"),
)

CLUSTER_PROFILE_SQL = with_cleaned(
    "SELECT price_segment AS label, "
    + ", ".join(
        f"{half_even(f'avg(CAST({c} AS DOUBLE))')} AS {n}_mean, "
        f"{half_even(f'quantile_cont(CAST({c} AS DOUBLE), 0.5)')} AS {n}_median"
        for n, c in _PROFILE_COLS
    )
    + " FROM cleaned GROUP BY price_segment"
)


def cluster_personas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persona of each label from its mean price and rating."""
    return segments.cluster_personas(_labelled(spark, tables_dir), "price_segment")


CLUSTER_PERSONAS_SQL = with_cleaned("""
, g AS (SELECT avg(CAST(price AS DOUBLE)) AS gp, avg(rating_average) AS gr FROM cleaned)
, l AS (SELECT price_segment AS label, avg(CAST(price AS DOUBLE)) AS price_mean,
        avg(rating_average) AS rating_mean FROM cleaned GROUP BY price_segment)
SELECT label, price_mean, rating_mean,
  CASE WHEN price_mean < gp THEN CASE WHEN rating_mean < gr THEN 'cheap_low_rated' ELSE 'good_value' END
       ELSE CASE WHEN rating_mean > gr THEN 'premium' ELSE 'mid_range' END END AS persona
FROM l, g
""")


def cluster_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded value metrics and score per label."""
    return segments.cluster_value(_labelled(spark, tables_dir), "price_segment")


CLUSTER_VALUE_SCORES_SQL = with_cleaned(f"""
, a AS (SELECT price_segment AS label,
  {half_even('CAST(sum(revenue) AS DOUBLE) / count(*)', 2)} AS revenue_mean,
  {half_even('sum(revenue)', 2)} AS revenue_sum, count(*) AS product_count,
  {half_even('avg(rating_average)', 2)} AS avg_rating,
  {half_even('avg(CAST(quantity_sold AS DOUBLE))', 2)} AS qty_mean,
  {half_even('sum(quantity_sold)', 2)} AS qty_sum,
  {half_even('avg(CAST(price AS DOUBLE))', 2)} AS price_mean
  FROM cleaned GROUP BY price_segment)
SELECT *, {half_even('revenue_mean * avg_rating * qty_mean / 1000.0')} AS clv_score FROM a
""")

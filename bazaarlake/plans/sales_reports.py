"""Sales analysis reports over the listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlake.operators import sales_analysis
from bazaarlake.operators.cleaning import clean_listings
from bazaarlake.plans.sql_text import with_cleaned
from bazaarlake.sources.tables import listings


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, products, rating and favourites by brand, fulfillment type and price segment, with all subtotals."""
    return sales_analysis.sales_cube(clean_listings(listings(spark, tables_dir)))


SALES_CUBE_SQL = with_cleaned("""
SELECT brand, fulfillment_type, price_segment, count(*) AS products,
  CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, avg(rating_average) AS mean_rating,
  coalesce(sum(favourite_count), 0) AS favourites
FROM cleaned GROUP BY CUBE (brand, fulfillment_type, price_segment) HAVING count(*) > 0
""")


def product_revenue_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How few products earn most of the revenue: products by revenue with the running share."""
    return sales_analysis.revenue_pareto(clean_listings(listings(spark, tables_dir)))


PRODUCT_REVENUE_PARETO_SQL = with_cleaned("""
, products AS (SELECT id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM cleaned GROUP BY id)
SELECT row_number() OVER by_revenue AS position, id, revenue,
  CAST(sum(revenue) OVER by_revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS cumulative_share
FROM products WINDOW by_revenue AS (ORDER BY revenue DESC, id)
""")


def brand_basket_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which brands the same sellers offer: support, confidence and lift of every pair."""
    return sales_analysis.brand_rules(clean_listings(listings(spark, tables_dir)))


BRAND_BASKET_RULES_SQL = with_cleaned("""
, offers AS (SELECT DISTINCT current_seller AS seller, brand FROM cleaned WHERE brand <> '' AND current_seller <> '')
, spread AS (SELECT brand, count(*) AS offered_by FROM offers GROUP BY brand)
, pairs AS (SELECT a.brand, b.brand AS other_brand, count(*) AS sellers
            FROM offers a JOIN offers b ON a.seller = b.seller AND a.brand <> b.brand GROUP BY 1, 2)
, n AS (SELECT count(DISTINCT seller) AS n FROM offers)
SELECT p.brand, p.other_brand, p.sellers, p.sellers / n AS support, p.sellers / s.offered_by AS confidence,
  p.sellers / s.offered_by / (o.offered_by / n) AS lift
FROM pairs p JOIN spread s ON s.brand = p.brand JOIN spread o ON o.brand = p.other_brand, n
""")

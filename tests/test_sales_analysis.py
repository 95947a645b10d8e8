"""Sales cube, revenue ranking and brand baskets on small made-up listings."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaarlake.operators import sales_analysis

COLUMNS = (
    "id bigint, brand string, current_seller string, fulfillment_type string, price_segment string, "
    "price decimal(15,2), quantity_sold bigint, rating_average double, favourite_count int"
)


def _offers(spark, baskets):
    rows = [
        (1, brand, seller, "dropship", "<100k", Decimal(1), 1, None, None) for seller, brands in baskets.items() for brand in brands
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_shares_run_up_to_one_across_partitions(spark):
    rows = [(i, "b", "s", "d", "p", Decimal(r), 1, None, None) for i, r in ((1, 30), (2, 60), (3, 10))]
    got = sales_analysis.revenue_pareto(spark.createDataFrame(rows, COLUMNS)).orderBy("position").collect()
    assert [(r.position, r.id, r.cumulative_share) for r in got] == [(1, 2, 0.6), (2, 1, 0.9), (3, 3, 1.0)]


def test_products_without_any_sales_have_no_share(spark):
    rows = [(i, "b", "s", "d", "p", Decimal(5), 0, None, None) for i in (7, 3)]
    got = sales_analysis.revenue_pareto(spark.createDataFrame(rows, COLUMNS)).orderBy("position").collect()
    assert [(r.id, r.cumulative_share) for r in got] == [(3, None), (7, None)]


def test_rule_measures(spark):
    rules = sales_analysis.brand_rules(_offers(spark, {"s1": "aab", "s2": "a", "s3": "bc", "": "ac"}))
    got = {(r.brand, r.other_brand): r for r in rules.collect()}
    assert set(got) == {("a", "b"), ("b", "a"), ("b", "c"), ("c", "b")}
    rule = got["a", "b"]
    assert (rule.sellers, rule.support, rule.confidence) == (1, pytest.approx(1 / 3), 0.5)
    assert rule.lift == pytest.approx(0.75)


def test_tiles_of_large_baskets_lose_no_pair(spark):
    brands = [f"b{i:02d}" for i in range(40)]
    offers = _offers(spark, {"big": brands, "small": brands[:5]})
    tiled, whole = (sales_analysis.brand_rules(offers, tile=t).collect() for t in (7, 1000))
    assert len(tiled) == 40 * 39
    assert sorted(tiled) == sorted(whole)


def test_cube_subtotals_add_up_and_empty_text_is_a_value(spark):
    rows = [
        (1, "", "s", "dropship", "<100k", Decimal(10), 2, 0.0, None),
        (2, "x", "s", "dropship", ">2M", Decimal(30), 1, 5.0, 4),
        (3, "x", "s", "", ">2M", Decimal(5), 0, None, 1),
    ]
    cube = sales_analysis.sales_cube(spark.createDataFrame(rows, COLUMNS)).cache()
    total = cube.where("brand IS NULL AND fulfillment_type IS NULL AND price_segment IS NULL").collect()
    assert [(r.products, r.revenue, r.mean_rating, r.favourites) for r in total] == [(3, Decimal(50), 2.5, 5)]
    by_brand = cube.where("brand IS NOT NULL AND fulfillment_type IS NULL AND price_segment IS NULL")
    assert {r.brand: r.products for r in by_brand.collect()} == {"": 1, "x": 2}
    assert cube.where(F.col("fulfillment_type") == "").agg(F.max("mean_rating")).first()[0] is None


def test_no_listings_give_no_rows(spark):
    none = spark.createDataFrame([], COLUMNS)
    for report in (sales_analysis.sales_cube, sales_analysis.revenue_pareto, sales_analysis.brand_rules):
        assert report(none).collect() == []

"""Declared warehouse tables: creation, listing, and loads that don't fit."""

import pytest
from pyspark.sql import functions as F

from bazaarlake.sources.typed_tables import SNOWFLAKE, STAR, TypedWarehouse


@pytest.mark.parametrize("tables", [STAR, SNOWFLAKE])
def test_all_tables_are_typed_and_empty(spark, tmp_path, tables):
    warehouse = TypedWarehouse(spark, f"made_{len(tables)}_{'product' in tables}", tables)
    for _ in range(2):
        warehouse.create_all(str(tmp_path))
        assert {role: warehouse.read(role).count() for role in tables} == dict.fromkeys(tables, 0)
        seller = spark.range(3).select(F.col("id").alias("seller_id"), F.lit("s").alias("seller_name"), F.current_timestamp().alias("created_date"))
        assert warehouse.load("seller", seller.withColumn("extra", F.lit(1))).count() == 3
    listed = warehouse.columns()
    assert {role for role, *_ in listed} == set(tables)
    assert ("fulfillment", 2, "fulfillment_type", "string", True) in listed and ("fulfillment", 3, "description", "string", False) in listed


def test_loads_that_do_not_fit_add_nothing(spark, tmp_path):
    warehouse = TypedWarehouse(spark, "strict", STAR)
    warehouse.create_all(str(tmp_path))
    rows = spark.range(2).select(F.col("id").alias("brand_id"), F.lit("b").alias("brand_name"), F.current_timestamp().alias("created_date"))
    with pytest.raises(TypeError, match="brand_id is string, not bigint"):
        warehouse.load("brand", rows.withColumn("brand_id", F.col("brand_id").cast("string")))
    with pytest.raises(TypeError, match="created_date is missing"):
        warehouse.load("brand", rows.drop("created_date"))
    with pytest.raises(Exception, match="brand_name is NULL"):
        warehouse.load("brand", rows.withColumn("brand_name", F.when(F.col("brand_id") == 0, "b")))
    assert warehouse.read("brand").count() == 0

"""The 19-column staging layout of a listing, in file order."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Staging columns in the order the delivered CSV files carry them.
STAGING_COLUMNS = (
    ("row_index", LongType()),
    ("id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
    ("original_price", DecimalType(15, 2)),
    ("price", DecimalType(15, 2)),
    ("fulfillment_type", StringType()),
    ("brand", StringType()),
    ("review_count", IntegerType()),
    ("rating_average", DecimalType(3, 2)),
    ("favourite_count", IntegerType()),
    ("pay_later", BooleanType()),
    ("current_seller", StringType()),
    ("date_created", IntegerType()),
    ("number_of_images", IntegerType()),
    ("vnd_cashback", IntegerType()),
    ("has_video", BooleanType()),
    ("category", StringType()),
    ("quantity_sold", IntegerType()),
)

STAGING_NAMES = tuple(name for name, _ in STAGING_COLUMNS)

STAGING_SCHEMA = StructType([StructField(n, t, True) for n, t in STAGING_COLUMNS])

# Measures the warehouse fills with 0 when missing.
MEASURE_COLUMNS = (
    "original_price",
    "price",
    "quantity_sold",
    "review_count",
    "rating_average",
    "favourite_count",
)

"""Cleaning of raw listings into analysis rows.

The steps run in a fixed order and fuse into one narrow stage: required
columns present, valid measures, normalised text, derived discount rate and
price segment, then measure casts.  Nothing is de-duplicated; repeated rows
and repeated ids stay, as they are real exports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlake.functions import discount_rate, normalize_text, price_segment, revenue

REQUIRED_COLUMNS = ("id", "name", "price")
TEXT_COLUMNS = ("brand", "current_seller", "fulfillment_type")


def drop_missing(df: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows where every column in ``cols`` is non-NULL.

    Written as IS NOT NULL predicates (not ``dropna``) so the Parquet scan
    can push them down.
    """
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep a positive price and a non-negative quantity sold; NULL fails."""
    return df.where((F.col("price") > 0) & (F.col("quantity_sold") >= 0))


def normalize_columns(df: DataFrame, cols: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Default, lower-case and strip the given text columns."""
    return df.withColumns({c: normalize_text(F.col(c)) for c in cols})


def with_derived(df: DataFrame) -> DataFrame:
    """Add discount_rate and price_segment."""
    return df.withColumns(
        {
            "discount_rate": discount_rate(F.col("price"), F.col("original_price")),
            "price_segment": price_segment(F.col("price")),
        }
    )


def cast_measures(df: DataFrame) -> DataFrame:
    """Rating as double and units sold as bigint."""
    return df.withColumns(
        {
            "rating_average": F.col("rating_average").cast("double"),
            "quantity_sold": F.col("quantity_sold").cast("bigint"),
        }
    )


def clean_listings(raw: DataFrame) -> DataFrame:
    """Full cleaning of raw listings, all columns kept."""
    return (
        raw.transform(drop_missing)
        .transform(filter_valid)
        .transform(normalize_columns)
        .transform(with_derived)
        .transform(cast_measures)
    )


def with_revenue(clean: DataFrame) -> DataFrame:
    """Add exact revenue = price x quantity sold."""
    return clean.withColumn("revenue", revenue(F.col("price"), F.col("quantity_sold")))


def branded(clean: DataFrame) -> DataFrame:
    """Rows whose normalised brand is not empty (brand reports leave blanks out)."""
    return clean.where(F.col("brand") != "")

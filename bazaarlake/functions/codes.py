"""Code lists and the rules that map raw values onto them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three delivery codes a listing may carry.
FULFILLMENT_CODES = ("dropship", "platform_delivery", "seller_delivery")

# Members of the fulfillment dimension, in key order, with descriptions.
FULFILLMENT_MEMBERS = (
    ("dropship", "Drop shipping from the seller's supplier"),
    ("platform_delivery", "Delivered by the marketplace"),
    ("seller_delivery", "Delivered by the seller"),
    ("unknown", "Unknown fulfillment type"),
)


def _code_match(c: Column) -> Column:
    """Lower-case and cut trailing spaces; leading spaces are kept."""
    return F.lower(F.rtrim(c))


def conform_fulfillment(c: Column) -> Column:
    """Star rule: a known code (ignoring case and trailing spaces), else 'unknown'."""
    folded = _code_match(c)
    return F.when(folded.isin(*FULFILLMENT_CODES), folded).otherwise(F.lit("unknown"))


def snowflake_fulfillment(c: Column) -> Column:
    """Snowflake rule: NULL reads as 'dropship'; values that are not one of
    the four members give NULL, and the fact load drops those rows."""
    members = [m for m, _ in FULFILLMENT_MEMBERS]
    folded = _code_match(F.coalesce(c, F.lit("dropship")))
    return F.when(folded.isin(*members), folded)


def brand_type(c: Column) -> Column:
    """'OEM', 'Generic' (no brand, unknown, empty or NULL) or 'Branded'."""
    up = F.upper(F.trim(c))
    return (
        F.when(up == "OEM", F.lit("OEM"))
        .when(up.isNull() | up.isin("NO BRAND", "UNKNOWN", ""), F.lit("Generic"))
        .otherwise(F.lit("Branded"))
    )


def true_flag(c: Column) -> Column:
    """True only when the value is true; NULL reads as false."""
    return F.coalesce(c.cast("boolean"), F.lit(False))

"""Measures, bins and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price segment labels for the right-closed bins (0, 100000], (100000, 500000],
# (500000, 2000000] and above 2000000.
PRICE_SEGMENTS = (
    (100_000, "<100k"),
    (500_000, "100k-500k"),
    (2_000_000, "500k-2M"),
)
PRICE_SEGMENT_TOP = ">2M"

# Labels of the four equal-width price bins, low to high.
PRICE_CATEGORY_LABELS = ("Gia_thap", "Gia_TB", "Gia_cao", "Gia_rat_cao")

# Rating classes with their right-closed upper bounds: (-0.1, 0], (0, 2],
# (2, 4] and (4, 5]; anything else is unrated.
RATING_CLASSES = (
    (0.0, "Khong_danh_gia"),
    (2.0, "Thap"),
    (4.0, "Trung_binh"),
    (5.0, "Cao"),
)
UNRATED = "Khong_danh_gia"


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round a double half to even the way NumPy does: rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    x = c.cast("double")
    return F.rint(x * scale) / scale if digits else F.rint(x)


def round_half_up(c: Column, digits: int = 0) -> Column:
    """Round half away from zero (JavaScript ``toFixed`` on the dashboard)."""
    return F.round(c.cast("double"), digits)


def discount_rate(price: Column, original_price: Column) -> Column:
    """1 - price / original_price when the list price is positive, else 0."""
    ratio = price.cast("double") / original_price.cast("double")
    return F.when(original_price > 0, F.lit(1.0) - ratio).otherwise(F.lit(0.0))


def price_segment(price: Column) -> Column:
    """Right-closed price segments; NULL for a missing or non-positive price."""
    expr = F.when(price.isNull() | (price <= 0), F.lit(None).cast("string"))
    for upper, label in PRICE_SEGMENTS:
        expr = expr.when(price <= upper, F.lit(label))
    return expr.otherwise(F.lit(PRICE_SEGMENT_TOP))


def rating_class(rating: Column) -> Column:
    """Rating class from a double rating; NULL and out-of-range are unrated."""
    r = rating.cast("double")
    expr = None
    lower = -0.1
    for upper, label in RATING_CLASSES:
        cond = (r > lower) & (r <= upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        lower = upper
    return expr.otherwise(F.lit(UNRATED))


def revenue(price: Column, quantity: Column) -> Column:
    """Exact revenue: decimal price times units sold."""
    return price * quantity


def revenue_per_item(rev: Column, quantity: Column) -> Column:
    """Revenue divided by (units sold + 1), as double."""
    return rev.cast("double") / (quantity.cast("double") + F.lit(1.0))

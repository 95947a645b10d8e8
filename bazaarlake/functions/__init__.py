"""Column expressions shared by the operators: text rules, codes and measures."""

from bazaarlake.functions.text import (
    default_blank,
    fold_key,
    normalize_text,
    product_name,
    strip_unicode_space,
)
from bazaarlake.functions.codes import (
    FULFILLMENT_CODES,
    FULFILLMENT_MEMBERS,
    brand_type,
    conform_fulfillment,
    snowflake_fulfillment,
    true_flag,
)
from bazaarlake.functions.measures import (
    PRICE_CATEGORY_LABELS,
    RATING_CLASSES,
    discount_rate,
    price_segment,
    rating_class,
    revenue,
    revenue_per_item,
    round_half_even,
    round_half_up,
)

__all__ = [
    "FULFILLMENT_CODES",
    "FULFILLMENT_MEMBERS",
    "PRICE_CATEGORY_LABELS",
    "RATING_CLASSES",
    "brand_type",
    "conform_fulfillment",
    "default_blank",
    "discount_rate",
    "fold_key",
    "normalize_text",
    "price_segment",
    "product_name",
    "rating_class",
    "revenue",
    "revenue_per_item",
    "round_half_even",
    "round_half_up",
    "snowflake_fulfillment",
    "strip_unicode_space",
    "true_flag",
]

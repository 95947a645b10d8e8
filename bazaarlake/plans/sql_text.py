"""SQL fragments shared by the DuckDB reference queries.

They restate the cleaning and warehouse rules in plain SQL so that each
reference query is self-contained.
"""

from bazaarlake.functions.text import ACCENTED_LETTERS, BASE_LETTERS, UNICODE_EDGE_SPACE


def strip_space(expr: str) -> str:
    """SQL: remove leading and trailing Unicode white space."""
    return f"regexp_replace({expr}, '{UNICODE_EDGE_SPACE}', '', 'g')"


def normalized(col: str, default: str = "Unknown") -> str:
    return strip_space(f"lower(coalesce({col}, '{default}'))")


def defaulted(col: str, default: str) -> str:
    """SQL: trim spaces, NULL or empty to a default member name."""
    return f"coalesce(nullif(trim({col}, ' '), ''), '{default}')"


def folded(expr: str) -> str:
    """SQL: lower case, accents removed, trailing spaces cut."""
    return f"rtrim(translate(lower({expr}), '{ACCENTED_LETTERS}', '{BASE_LETTERS}'), ' ')"


def half_even(expr: str, digits: int = 0) -> str:
    scale = 10**digits
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale})"


CLEANED_LISTINGS = f"""
SELECT * REPLACE (
    {normalized('brand')} AS brand,
    {normalized('current_seller')} AS current_seller,
    {normalized('fulfillment_type')} AS fulfillment_type,
    CAST(rating_average AS DOUBLE) AS rating_average,
    CAST(quantity_sold AS BIGINT) AS quantity_sold),
  CASE WHEN original_price > 0
       THEN 1 - CAST(price AS DOUBLE) / CAST(original_price AS DOUBLE) ELSE 0 END AS discount_rate,
  CASE WHEN price IS NULL OR price <= 0 THEN NULL
       WHEN price <= 100000 THEN '<100k'
       WHEN price <= 500000 THEN '100k-500k'
       WHEN price <= 2000000 THEN '500k-2M'
       ELSE '>2M' END AS price_segment,
  price * quantity_sold AS revenue
FROM listings
WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL
  AND price > 0 AND quantity_sold >= 0
"""


def with_cleaned(body: str) -> str:
    """Prefix a query with the ``cleaned`` CTE."""
    return f"WITH cleaned AS ({CLEANED_LISTINGS})\n{body}"


RATING_CLASS = """CASE WHEN rating_average > -0.1 AND rating_average <= 0 THEN 'Khong_danh_gia'
       WHEN rating_average > 0 AND rating_average <= 2 THEN 'Thap'
       WHEN rating_average > 2 AND rating_average <= 4 THEN 'Trung_binh'
       WHEN rating_average > 4 AND rating_average <= 5 THEN 'Cao'
       ELSE 'Khong_danh_gia' END"""

CATEGORY_KEY = folded(
    f"CASE WHEN category IS NULL OR {strip_space('category')} = '' THEN 'Uncategorized' "
    f"ELSE {strip_space('category')} END"
)

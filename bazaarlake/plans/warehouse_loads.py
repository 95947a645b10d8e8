"""Warehouse loads: the full-refresh star load, the incremental snowflake
load, and the reports that verify a load."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.functions import fold_key
from bazaarlake.operators import warehouse as wh_ops
from bazaarlake.operators.warehouse import BRAND, CATEGORY, SELLER
from bazaarlake.plans.sql_text import defaulted, folded
from bazaarlake.sources.schema import STAGING_COLUMNS, STAGING_NAMES
from bazaarlake.sources.tables import listings, new_run_dir, read_table
from bazaarlake.sources.typed_tables import STAR, TypedWarehouse
from bazaarlake.sources.warehouse_store import Warehouse


def as_staging(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The 19 staging columns, in order, with their staging types, after
    the ``carry`` columns."""
    missing = [n for n in STAGING_NAMES if n not in df.columns]
    if missing:
        raise ValueError(f"input lacks staging columns: {missing}")
    return df.select(*carry, *[F.col(n).cast(t).alias(n) for n, t in STAGING_COLUMNS])


@dataclass
class StarLoad:
    staging: DataFrame
    brand: DataFrame
    seller: DataFrame
    fulfillment: DataFrame
    fact: DataFrame
    row_counts: DataFrame
    integrity: DataFrame
    status: DataFrame

    def fact_named(self) -> DataFrame:
        return wh_ops.star_fact_named(self.fact, self.brand, self.seller, self.fulfillment)

    def violations(self) -> DataFrame:
        return wh_ops.constraint_violations(self.staging, self.fact, self.brand, self.seller, self.fulfillment)


def run_star_load(spark: SparkSession, batch: DataFrame, root: str) -> StarLoad:
    """Full refresh of the star warehouse under ``root`` from a staging batch.

    The input is read in full before anything is written, so an
    unreadable input leaves the warehouse as it was.  Staging, dimensions
    and fact are then overwritten in dependency order (a dimension is
    written before the fact refers to it) and verified.
    """
    staged = as_staging(batch)
    # A checksum makes Spark read every column, which a bare count does not.
    staged.agg(F.max(F.xxhash64(*staged.columns))).collect()
    wh = Warehouse(spark, root)
    staging = wh.overwrite("staging", staged)
    brand = wh.overwrite("dim_brand", wh_ops.build_dimension(staging, BRAND))
    seller = wh.overwrite("dim_seller", wh_ops.build_dimension(staging, SELLER))
    ful = wh.overwrite("dim_fulfillment", wh_ops.fulfillment_dimension(spark))
    fact = wh.overwrite("fact_product_stats", wh_ops.star_fact(staging, brand, seller, ful))
    counts = wh.overwrite(
        "report_row_counts",
        wh_ops.table_row_counts(
            {"staging": staging, "brand": brand, "seller": seller, "fulfillment": ful, "fact": fact}
        ),
    )
    integrity = wh.overwrite("report_integrity", wh_ops.etl_integrity(staging, fact))
    status = wh_ops.load_status(counts)
    return StarLoad(staging, brand, seller, ful, fact, counts, integrity, status)


def _star(spark: SparkSession, tables_dir: str) -> StarLoad:
    return run_star_load(spark, listings(spark, tables_dir), new_run_dir(spark, "star"))


STAR_FACT_COLUMNS = ("product_id", "brand_name", "seller_name", "fulfillment_type", "price", "quantity_sold", "rating_average", "review_count")


def star_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-refresh star load of the listings; returns the fact rows written."""
    return _star(spark, tables_dir).fact_named().select(*STAR_FACT_COLUMNS)


def warehouse_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each star table after a load, largest first."""
    return _star(spark, tables_dir).row_counts


_STAR_CTE = f"""
WITH s AS (SELECT *, {folded(defaulted('brand', 'Unknown'))} AS bkey,
                  {folded(defaulted('current_seller', 'Unknown Seller'))} AS skey FROM listings)
"""

WAREHOUSE_ROW_COUNTS_SQL = _STAR_CTE + """
SELECT * FROM (
  SELECT 'staging' AS table_role, count(*) AS records FROM s
  UNION ALL SELECT 'brand', count(DISTINCT bkey) FROM s
  UNION ALL SELECT 'seller', count(DISTINCT skey) FROM s
  UNION ALL SELECT 'fulfillment', 4
  UNION ALL SELECT 'fact', count(*) FROM s WHERE id IS NOT NULL)
ORDER BY records DESC, table_role
"""


def warehouse_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the typed star tables, create them anew, and list their columns with the rows before and after."""
    load = _star(spark, tables_dir)
    root = new_run_dir(spark, "typed_star")
    tables = TypedWarehouse(spark, f"star_{uuid.uuid4().hex[:12]}", STAR)
    tables.create_all(root)
    loaded = {"staging": load.staging, "brand": load.brand, "seller": load.seller, "fulfillment": load.fulfillment, "fact": load.fact}
    before = {role: tables.load(role, rows).count() for role, rows in loaded.items()}
    tables.create_all(root)
    after = {role: tables.read(role).count() for role in loaded}
    return spark.createDataFrame(
        [(*column, before[column[0]], after[column[0]]) for column in tables.columns()],
        "table_role string, position int, column_name string, data_type string, required boolean, rows_before bigint, rows_after bigint",
    )


_STAR_COLUMNS = """
  ('staging', 'row_index bigint, id bigint, name string, description string, original_price decimal(15;2), price decimal(15;2),
    fulfillment_type string, brand string, review_count int, rating_average decimal(3;2), favourite_count int, pay_later boolean,
    current_seller string, date_created int, number_of_images int, vnd_cashback int, has_video boolean, category string, quantity_sold int'),
  ('brand', 'brand_id bigint required, brand_name string required, created_date timestamp'),
  ('seller', 'seller_id bigint required, seller_name string required, created_date timestamp'),
  ('fulfillment', 'fulfillment_id bigint required, fulfillment_type string required, description string, created_date timestamp'),
  ('fact', 'fact_id bigint required, product_id bigint required, brand_id bigint required, seller_id bigint required,
    fulfillment_id bigint required, price decimal(15;2) required, quantity_sold int, rating_average decimal(3;2), review_count int,
    created_date timestamp')
"""

WAREHOUSE_REBUILD_SQL = f"""
SELECT table_role, CAST(position AS INTEGER) AS position, part[1] AS column_name, replace(part[2], ';', ',') AS data_type,
  len(part) = 3 AS required, records AS rows_before, 0 AS rows_after
FROM (SELECT table_role, unnest(range(1, len(c) + 1)) AS position, string_split(trim(unnest(c), E' \\n'), ' ') AS part
      FROM (SELECT table_role, string_split(columns, ',') AS c FROM (VALUES {_STAR_COLUMNS}) t(table_role, columns)))
JOIN ({WAREHOUSE_ROW_COUNTS_SQL}) USING (table_role)
"""


def load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status line per star table after a load."""
    return _star(spark, tables_dir).status


LOAD_STATUS_SQL = f"""
SELECT table_role, records, table_role || ' populated: ' || CAST(records AS VARCHAR) || ' records' AS status
FROM ({WAREHOUSE_ROW_COUNTS_SQL})
"""


def etl_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows reconciled against staging rows, graded."""
    return _star(spark, tables_dir).integrity


ETL_INTEGRITY_SQL = """
WITH a AS (SELECT count(*) AS staging_rows, count(*) FILTER (WHERE id IS NOT NULL) AS fact_rows FROM listings),
b AS (SELECT *, CASE WHEN staging_rows > 0 THEN fact_rows * 100.0 / staging_rows ELSE 0 END AS success_rate FROM a)
SELECT staging_rows, fact_rows, CAST(success_rate AS DOUBLE) AS success_rate,
  CASE WHEN success_rate > 90 THEN 'success' WHEN success_rate > 70 THEN 'partial_loss' ELSE 'failure' END AS status
FROM b
"""


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the key and not-null rules after a star load."""
    return _star(spark, tables_dir).violations()


CONSTRAINT_VIOLATIONS_SQL = """
SELECT * FROM (VALUES ('fact_product_id_not_null', 0), ('fact_brand_fk', 0), ('fact_seller_fk', 0),
  ('fact_fulfillment_fk', 0), ('brand_name_unique', 0), ('seller_name_unique', 0),
  ('fulfillment_type_unique', 0), ('fact_key_unique', 0)) t(rule, violations)
UNION ALL
SELECT 'staging_id_repeated', count(*) FROM (SELECT id FROM listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
"""


def price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum and mean price and count of priced star facts."""
    p = F.col("price")
    return listings(spark, tables_dir).where(F.col("id").isNotNull() & (p > 0)).agg(
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        (F.sum(p) / F.count(p)).cast("double").alias("avg_price"),
        F.count(F.lit(1)).alias("priced_products"),
    )


PRICE_STATS_SQL = """
SELECT min(price) AS min_price, max(price) AS max_price, avg(CAST(price AS DOUBLE)) AS avg_price,
  count(*) AS priced_products
FROM listings WHERE id IS NOT NULL AND coalesce(price, 0) > 0
"""


def star_fact_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star fact rows with member names, planned without writing tables."""
    staging = as_staging(listings(spark, tables_dir))
    brand = wh_ops.build_dimension(staging, BRAND)
    seller = wh_ops.build_dimension(staging, SELLER)
    ful = wh_ops.fulfillment_dimension(spark)
    fact = wh_ops.star_fact(staging, brand, seller, ful)
    return wh_ops.star_fact_named(fact, brand, seller, ful)


def star_fact_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star join of staging to its members, with member keys."""
    fact = star_fact_frame(spark, tables_dir)
    return fact.select(
        "product_id",
        fold_key(F.col("brand_name")).alias("brand_key"),
        fold_key(F.col("seller_name")).alias("seller_key"),
        "fulfillment_type",
        "price",
        "quantity_sold",
        "rating_average",
        "review_count",
    )


STAR_FACT_BUILD_SQL = _STAR_CTE + """
SELECT id AS product_id, bkey AS brand_key, skey AS seller_key,
  CASE WHEN lower(rtrim(fulfillment_type, ' ')) IN ('dropship', 'platform_delivery', 'seller_delivery')
       THEN lower(rtrim(fulfillment_type, ' ')) ELSE 'unknown' END AS fulfillment_type,
  coalesce(price, 0) AS price, coalesce(quantity_sold, 0) AS quantity_sold,
  coalesce(rating_average, 0) AS rating_average, coalesce(review_count, 0) AS review_count
FROM s WHERE id IS NOT NULL
"""


def _top_members(fact: DataFrame, name_col: str, key_name: str, n: int = 5) -> DataFrame:
    per = fact.groupBy(fold_key(F.col(name_col)).alias(key_name)).agg(F.count(F.lit(1)).alias("fact_rows"))
    top = per.orderBy(F.desc("fact_rows"), F.asc(key_name)).limit(n)
    from pyspark.sql import Window

    # At most n rows share the window.
    w = Window.orderBy(F.desc("fact_rows"), F.asc(key_name))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key_name, "fact_rows")


def _fact_members(spark: SparkSession, tables_dir: str, spec) -> DataFrame:
    """The member name of every star fact row, from the one column that holds it."""
    return listings(spark, tables_dir).where(F.col("id").isNotNull()).select(wh_ops.member_name(spec).alias(spec.name_col))


def top_brands_by_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five brand members with the most fact rows."""
    return _top_members(_fact_members(spark, tables_dir, BRAND), "brand_name", "brand_key")


TOP_BRANDS_BY_LISTINGS_SQL = _STAR_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, bkey) AS INTEGER) AS rank, bkey AS brand_key,
  count(*) AS fact_rows
FROM s WHERE id IS NOT NULL GROUP BY bkey ORDER BY fact_rows DESC, brand_key LIMIT 5
"""


def top_sellers_by_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five seller members with the most fact rows."""
    return _top_members(_fact_members(spark, tables_dir, SELLER), "seller_name", "seller_key")


TOP_SELLERS_BY_LISTINGS_SQL = _STAR_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, skey) AS INTEGER) AS rank, skey AS seller_key,
  count(*) AS fact_rows
FROM s WHERE id IS NOT NULL GROUP BY skey ORDER BY fact_rows DESC, seller_key LIMIT 5
"""


def dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense brand keys in order of first appearance."""
    dim = wh_ops.build_dimension(listings(spark, tables_dir), BRAND)
    return dim.select("brand_id", "brand_name", "first_row_index")


DIMENSION_KEYS_SQL = f"""
WITH m AS (SELECT {folded(defaulted('brand', 'Unknown'))} AS k, min(row_index) AS first_row_index,
                  arg_min({defaulted('brand', 'Unknown')}, row_index) AS brand_name
           FROM listings GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY first_row_index) AS BIGINT) AS brand_id, brand_name, first_row_index FROM m
"""


def _built_dimension(spark: SparkSession, tables_dir: str, spec, job: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, job))
    return wh.overwrite(f"dim_{job}", wh_ops.build_dimension(listings(spark, tables_dir), spec))


def dim_brand_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand dimension written with its load timestamp."""
    return _built_dimension(spark, tables_dir, BRAND, "brand").select("brand_id", "brand_name", "brand_type")


def dim_seller_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller dimension written with its load timestamp."""
    return _built_dimension(spark, tables_dir, SELLER, "seller").select("seller_id", "seller_name", "member_rows")


def dim_category_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category dimension written with its load timestamp."""
    return _built_dimension(spark, tables_dir, CATEGORY, "category").select("category_id", "category_name", "member_rows")


def staging_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the staging table with the listings; twice, as a rerun would."""
    wh = Warehouse(spark, new_run_dir(spark, "staging"))
    batch = as_staging(listings(spark, tables_dir))
    wh.overwrite("staging", batch)
    return wh.overwrite("staging", batch)


STAGING_FULL_REFRESH_SQL = "SELECT * FROM listings"


def fact_append_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append star fact rows to an existing fact table with defaults filled."""
    wh = Warehouse(spark, new_run_dir(spark, "fact_append"))
    batch_id = f"b{uuid.uuid4().hex[:12]}"
    rows = as_staging(listings(spark, tables_dir)).where(F.col("id").isNotNull())
    appended = rows.select(
        F.col("id").alias("product_id"),
        F.coalesce("price", F.lit(0).cast("decimal(15,2)")).alias("price"),
        F.coalesce("quantity_sold", F.lit(0)).alias("quantity_sold"),
        F.coalesce("rating_average", F.lit(0).cast("decimal(3,2)")).alias("rating_average"),
        F.coalesce("review_count", F.lit(0)).alias("review_count"),
        F.current_timestamp().alias("created_date"),
    )
    fact = wh.write_batch("fact_product_stats", batch_id, appended)
    return fact.where(F.col("load_batch") == batch_id).select(
        "product_id", "price", "quantity_sold", "rating_average", "review_count",
        F.col("load_batch").cast("string").alias("load_batch"), "created_date",
    )


# --- snowflake --------------------------------------------------------------

@dataclass
class SnowflakeLoad:
    brand: DataFrame
    seller: DataFrame
    category: DataFrame
    product: DataFrame
    fulfillment: DataFrame
    fact: DataFrame
    row_counts: DataFrame


def init_snowflake(
    spark: SparkSession,
    root: str,
    brand: DataFrame,
    seller: DataFrame,
    category: DataFrame,
    product: DataFrame,
) -> Warehouse:
    """Seed a snowflake warehouse with existing dimension members."""
    wh = Warehouse(spark, root)
    wh.overwrite("dim_brand", brand.select("brand_id", "brand_name", "brand_type", "created_date"))
    wh.overwrite("dim_seller", seller.select("seller_id", "seller_name", "created_date"))
    wh.overwrite("dim_category", category.select("category_id", "category_name", "created_date"))
    wh.overwrite(
        "dim_product",
        product.select(
            "product_id", "source_product_id", "product_name", "brand_id", "category_id", "has_video",
            F.current_timestamp().alias("created_date"),
        ),
    )
    wh.overwrite("dim_fulfillment", wh_ops.fulfillment_dimension(spark))
    return wh


def run_snowflake_load(
    spark: SparkSession, batch: DataFrame, root: str, batch_id: str, carry: tuple[str, ...] = ()
) -> SnowflakeLoad:
    """Incremental snowflake load of one staging batch.

    Unseen brand, seller and category names, then unseen product ids, are
    appended with ids above the current maximum; existing members keep their
    ids.  The batch's fact rows replace any earlier write of the same batch,
    so a rerun after a stop adds nothing twice.
    """
    wh = Warehouse(spark, root)
    staging = as_staging(batch, carry)
    brand = wh.append("dim_brand", wh_ops.new_members(wh.read("dim_brand"), staging, BRAND))
    seller = wh.append("dim_seller", wh_ops.new_members(wh.read("dim_seller"), staging, SELLER))
    category = wh.append("dim_category", wh_ops.new_members(wh.read("dim_category"), staging, CATEGORY))
    product = wh.append("dim_product", wh_ops.new_products(wh.read("dim_product"), staging, brand, category))
    ful = wh.read("dim_fulfillment")
    fact_rows = wh_ops.snowflake_fact(staging, product, brand, seller, category, ful, carry)
    fact_all = wh.write_batch("fact_product_sales", batch_id, fact_rows)
    fact = fact_all.where(F.col("load_batch") == batch_id).drop("load_batch")
    counts = wh_ops.table_row_counts(
        {"brand": brand, "seller": seller, "category": category, "product": product,
         "fulfillment": ful, "fact": fact_all}
    )
    counts = wh.overwrite("report_row_counts", counts)
    return SnowflakeLoad(brand, seller, category, product, ful, fact, counts)


def _members(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "brand_members"),
        read_table(spark, tables_dir, "seller_members"),
        read_table(spark, tables_dir, "category_members"),
        read_table(spark, tables_dir, "product_members"),
    )


SNOWFLAKE_FACT_COLUMNS = (
    "source_product_id", "brand_name", "seller_name", "category_name", "fulfillment_type",
    "original_price", "current_price", "quantity_sold", "review_count", "rating_average", "favourite_count",
)


def snowflake_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental snowflake load of the listings; returns the fact rows added."""
    root = new_run_dir(spark, "snowflake")
    init_snowflake(spark, root, *_members(spark, tables_dir))
    load = run_snowflake_load(spark, listings(spark, tables_dir), root, "listings")
    return load.fact.select(*SNOWFLAKE_FACT_COLUMNS)


def snowflake_load_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the same batch twice and count each dimension before and after."""
    root = new_run_dir(spark, "snowflake_rerun")
    members = _members(spark, tables_dir)
    init_snowflake(spark, root, *members)
    before = {role: df.count() for role, df in zip(("brand", "seller", "category", "product"), members)}
    batch = listings(spark, tables_dir)
    first = run_snowflake_load(spark, batch, root, "rerun")
    after1 = {"brand": first.brand.count(), "seller": first.seller.count(), "category": first.category.count(), "product": first.product.count()}
    second = run_snowflake_load(spark, batch, root, "rerun")
    after2 = {"brand": second.brand.count(), "seller": second.seller.count(), "category": second.category.count(), "product": second.product.count()}
    rows = [(r, before[r], after1[r], after2[r]) for r in ("brand", "seller", "category", "product")]
    return spark.createDataFrame(
        rows, "table_role string, rows_before bigint, rows_after_first bigint, rows_after_second bigint"
    )


def snowflake_fact_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snowflake fact rows against members completed with the batch."""
    return snowflake_incremental_load(spark, tables_dir).select(
        "source_product_id", "fulfillment_type", "original_price", "current_price",
        "quantity_sold", "review_count", "rating_average", "favourite_count",
    )


SNOWFLAKE_FACT_BUILD_SQL = """
SELECT id AS source_product_id, lower(rtrim(coalesce(fulfillment_type, 'dropship'), ' ')) AS fulfillment_type,
  coalesce(original_price, 0) AS original_price, coalesce(price, 0) AS current_price,
  coalesce(quantity_sold, 0) AS quantity_sold, coalesce(review_count, 0) AS review_count,
  coalesce(rating_average, 0) AS rating_average, coalesce(favourite_count, 0) AS favourite_count
FROM listings
WHERE id IS NOT NULL AND lower(rtrim(coalesce(fulfillment_type, 'dropship'), ' '))
      IN ('dropship', 'platform_delivery', 'seller_delivery', 'unknown')
"""


def insert_new_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brand dimension after adding the batch's unseen names."""
    current = read_table(spark, tables_dir, "brand_members")
    added = wh_ops.new_members(current, listings(spark, tables_dir), BRAND)
    return current.select("brand_id", "brand_name", "brand_type", F.lit(False).alias("is_new")).unionByName(
        added.select("brand_id", "brand_name", "brand_type", F.lit(True).alias("is_new"))
    )


def dim_product_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New product members for unseen source ids, with member names."""
    brand_m, _, cat_m, prod_m = _members(spark, tables_dir)
    staging = as_staging(listings(spark, tables_dir))
    brand = brand_m.select("brand_id", "brand_name", "brand_type").unionByName(
        wh_ops.new_members(brand_m, staging, BRAND).select("brand_id", "brand_name", "brand_type")
    )
    category = cat_m.select("category_id", "category_name").unionByName(
        wh_ops.new_members(cat_m, staging, CATEGORY).select("category_id", "category_name")
    )
    added = wh_ops.new_products(prod_m, staging, brand, category)
    return (
        added.join(brand.select("brand_id", "brand_name"), on="brand_id", how="inner")
        .join(category.select("category_id", "category_name"), on="category_id", how="inner")
        .select("product_id", "source_product_id", "product_name", "brand_name", "category_name", "has_video")
    )


def snowflake_fact_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount amount and percentage of every snowflake fact row."""
    fact = snowflake_incremental_load(spark, tables_dir)
    orig = F.col("original_price")
    cur = F.col("current_price")
    return fact.select(
        "source_product_id",
        "original_price",
        "current_price",
        (orig - cur).alias("discount_amount"),
        F.when(orig > 0, (F.lit(1.0) - cur.cast("double") / orig.cast("double")) * 100.0).alias("discount_pct"),
    )


SNOWFLAKE_FACT_DISCOUNTS_SQL = """
SELECT id AS source_product_id, coalesce(original_price, 0) AS original_price, coalesce(price, 0) AS current_price,
  coalesce(original_price, 0) - coalesce(price, 0) AS discount_amount,
  CASE WHEN coalesce(original_price, 0) > 0
       THEN (1 - CAST(coalesce(price, 0) AS DOUBLE) / CAST(original_price AS DOUBLE)) * 100 END AS discount_pct
FROM listings
WHERE id IS NOT NULL AND lower(rtrim(coalesce(fulfillment_type, 'dropship'), ' '))
      IN ('dropship', 'platform_delivery', 'seller_delivery', 'unknown')
"""


def _members_sql(col: str, default: str) -> str:
    name = defaulted(col, default)
    return f"""
SELECT {folded(name)} AS k, min(row_index) AS first_row_index, arg_min({name}, row_index) AS name,
       count(*) AS member_rows
FROM listings GROUP BY 1
"""


_BRAND_TYPE_SQL = """CASE WHEN upper(trim(name, ' ')) = 'OEM' THEN 'OEM'
  WHEN upper(trim(name, ' ')) IN ('NO BRAND', 'UNKNOWN', '') THEN 'Generic' ELSE 'Branded' END"""

DIM_BRAND_BUILD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY first_row_index) AS BIGINT) AS brand_id, name AS brand_name,
  {_BRAND_TYPE_SQL} AS brand_type
FROM ({_members_sql('brand', 'Unknown')})
"""

DIM_SELLER_BUILD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY first_row_index) AS BIGINT) AS seller_id, name AS seller_name, member_rows
FROM ({_members_sql('current_seller', 'Unknown Seller')})
"""

DIM_CATEGORY_BUILD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY first_row_index) AS BIGINT) AS category_id, name AS category_name, member_rows
FROM ({_members_sql('category', 'Uncategorized')})
"""

STAR_WAREHOUSE_LOAD_SQL = f"""
WITH b AS ({_members_sql('brand', 'Unknown')}), s AS ({_members_sql('current_seller', 'Unknown Seller')})
SELECT l.id AS product_id, b.name AS brand_name, s.name AS seller_name,
  CASE WHEN lower(rtrim(l.fulfillment_type, ' ')) IN ('dropship', 'platform_delivery', 'seller_delivery')
       THEN lower(rtrim(l.fulfillment_type, ' ')) ELSE 'unknown' END AS fulfillment_type,
  coalesce(l.price, 0) AS price, coalesce(l.quantity_sold, 0) AS quantity_sold,
  coalesce(l.rating_average, 0) AS rating_average, coalesce(l.review_count, 0) AS review_count
FROM listings l
JOIN b ON b.k = {folded(defaulted('l.brand', 'Unknown'))}
JOIN s ON s.k = {folded(defaulted('l.current_seller', 'Unknown Seller'))}
WHERE l.id IS NOT NULL
"""

INSERT_NEW_BRANDS_SQL = f"""
WITH batch AS ({_members_sql('brand', 'Unknown')}),
unseen AS (SELECT * FROM batch WHERE k NOT IN (SELECT {folded('brand_name')} FROM brand_members)),
top AS (SELECT max(brand_id) AS m FROM brand_members)
SELECT brand_id, brand_name, brand_type, false AS is_new FROM brand_members
UNION ALL
SELECT CAST(m + row_number() OVER (ORDER BY first_row_index) AS BIGINT), name, {_BRAND_TYPE_SQL}, true
FROM unseen, top
"""

SNOWFLAKE_LOAD_RERUN_SQL = f"""
WITH unseen AS (
  SELECT 'brand' AS table_role, count(*) AS n FROM ({_members_sql('brand', 'Unknown')})
    WHERE k NOT IN (SELECT {folded('brand_name')} FROM brand_members)
  UNION ALL SELECT 'seller', count(*) FROM ({_members_sql('current_seller', 'Unknown Seller')})
    WHERE k NOT IN (SELECT {folded('seller_name')} FROM seller_members)
  UNION ALL SELECT 'category', count(*) FROM ({_members_sql('category', 'Uncategorized')})
    WHERE k NOT IN (SELECT {folded('category_name')} FROM category_members)
  UNION ALL SELECT 'product', count(DISTINCT id) FROM listings
    WHERE id IS NOT NULL AND id NOT IN (SELECT source_product_id FROM product_members)),
before AS (
  SELECT 'brand' AS table_role, count(*) AS rows_before FROM brand_members
  UNION ALL SELECT 'seller', count(*) FROM seller_members
  UNION ALL SELECT 'category', count(*) FROM category_members
  UNION ALL SELECT 'product', count(*) FROM product_members)
SELECT table_role, rows_before, rows_before + n AS rows_after_first, rows_before + n AS rows_after_second
FROM before JOIN unseen USING (table_role)
"""


def _completed_members_sql(table: str, id_col: str, name_col: str, col: str, default: str) -> str:
    """Existing members plus the batch's unseen names, as (k, name)."""
    return f"""
SELECT {folded(name_col)} AS k, {name_col} AS name FROM {table}
UNION ALL
SELECT k, name FROM ({_members_sql(col, default)}) WHERE k NOT IN (SELECT {folded(name_col)} FROM {table})
"""


DIM_PRODUCT_BUILD_SQL = f"""
WITH firsts AS (SELECT id, arg_min(row_index, row_index) AS row_index, arg_min_null(name, row_index) AS name,
                       arg_min_null(brand, row_index) AS brand, arg_min_null(category, row_index) AS category,
                       arg_min_null(has_video, row_index) AS has_video
                FROM listings WHERE id IS NOT NULL GROUP BY id),
unseen AS (SELECT * FROM firsts WHERE id NOT IN (SELECT source_product_id FROM product_members)),
b AS ({_completed_members_sql('brand_members', 'brand_id', 'brand_name', 'brand', 'Unknown')}),
c AS ({_completed_members_sql('category_members', 'category_id', 'category_name', 'category', 'Uncategorized')}),
top AS (SELECT max(product_id) AS m FROM product_members)
SELECT CAST(m + row_number() OVER (ORDER BY u.row_index, u.id) AS BIGINT) AS product_id, u.id AS source_product_id,
  substring({defaulted('u.name', 'Unnamed Product')}, 1, 500) AS product_name, b.name AS brand_name,
  c.name AS category_name, coalesce(u.has_video, false) AS has_video
FROM unseen u, top
JOIN b ON b.k = {folded(defaulted('u.brand', 'Unknown'))}
JOIN c ON c.k = {folded(defaulted('u.category', 'Uncategorized'))}
"""

SNOWFLAKE_INCREMENTAL_LOAD_SQL = f"""
WITH b AS ({_completed_members_sql('brand_members', 'brand_id', 'brand_name', 'brand', 'Unknown')}),
s AS ({_completed_members_sql('seller_members', 'seller_id', 'seller_name', 'current_seller', 'Unknown Seller')}),
c AS ({_completed_members_sql('category_members', 'category_id', 'category_name', 'category', 'Uncategorized')})
SELECT l.id AS source_product_id, b.name AS brand_name, s.name AS seller_name, c.name AS category_name,
  lower(rtrim(coalesce(l.fulfillment_type, 'dropship'), ' ')) AS fulfillment_type,
  coalesce(l.original_price, 0) AS original_price, coalesce(l.price, 0) AS current_price,
  coalesce(l.quantity_sold, 0) AS quantity_sold, coalesce(l.review_count, 0) AS review_count,
  coalesce(l.rating_average, 0) AS rating_average, coalesce(l.favourite_count, 0) AS favourite_count
FROM listings l
JOIN b ON b.k = {folded(defaulted('l.brand', 'Unknown'))}
JOIN s ON s.k = {folded(defaulted('l.current_seller', 'Unknown Seller'))}
JOIN c ON c.k = {folded(defaulted('l.category', 'Uncategorized'))}
WHERE l.id IS NOT NULL AND lower(rtrim(coalesce(l.fulfillment_type, 'dropship'), ' '))
      IN ('dropship', 'platform_delivery', 'seller_delivery', 'unknown')
"""

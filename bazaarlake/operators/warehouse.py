"""Warehouse dimensions and facts.

Dimension members are names defaulted by the warehouse rule (spaces trimmed,
NULL or empty to a default).  Two names are one member when their
``fold_key`` is equal, which ignores case, accents and trailing spaces the
way the warehouse collation does.  Members are aggregated with partial
aggregation, numbered in order of first appearance, and joined back to facts
on the folded key.  Spark picks broadcast or sort-merge for those joins from
the measured dimension size; adaptive execution splits skewed join keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.functions import (
    FULFILLMENT_MEMBERS,
    brand_type,
    conform_fulfillment,
    default_blank,
    fold_key,
    product_name,
    snowflake_fulfillment,
    true_flag,
)
from bazaarlake.operators.keys import sequence_numbers


@dataclass(frozen=True)
class DimensionSpec:
    """How a staging column becomes a dimension."""

    source: str
    default: str
    id_col: str
    name_col: str


BRAND = DimensionSpec("brand", "Unknown", "brand_id", "brand_name")
SELLER = DimensionSpec("current_seller", "Unknown Seller", "seller_id", "seller_name")
CATEGORY = DimensionSpec("category", "Uncategorized", "category_id", "category_name")


def member_name(spec: DimensionSpec) -> Column:
    return default_blank(F.col(spec.source), spec.default)


def batch_members(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct members of a batch: (key, name, first_row_index, member_rows).

    The spelling kept is the one at the member's lowest row_index.
    """
    named = staging.select("row_index", member_name(spec).alias("name"))
    return named.groupBy(fold_key(F.col("name")).alias("key")).agg(
        F.min_by("name", "row_index").alias("name"),
        F.min("row_index").alias("first_row_index"),
        F.count(F.lit(1)).alias("member_rows"),
    )


def build_dimension(staging: DataFrame, spec: DimensionSpec, start: int = 1) -> DataFrame:
    """Full build: members numbered start.. in order of first appearance."""
    members = batch_members(staging, spec)
    keyed = sequence_numbers(members, ["first_row_index"], spec.id_col, start)
    out = keyed.select(
        spec.id_col,
        F.col("name").alias(spec.name_col),
        "first_row_index",
        "member_rows",
    )
    if spec is BRAND:
        out = out.withColumn("brand_type", brand_type(F.col("brand_name")))
    return out.withColumn("created_date", F.current_timestamp())


def new_members(dim: DataFrame, staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Members of the batch that match no existing member, with new ids.

    New ids continue above the current maximum id in order of first
    appearance.  Applying the same batch again yields no rows.
    """
    existing = dim.select(fold_key(F.col(spec.name_col)).alias("key")).distinct()
    unseen = batch_members(staging, spec).join(existing, on="key", how="left_anti")
    top = dim.agg(F.coalesce(F.max(spec.id_col), F.lit(0)).cast("bigint")).scalar()
    keyed = sequence_numbers(unseen, ["first_row_index"], spec.id_col, top + F.lit(1))
    out = keyed.select(spec.id_col, F.col("name").alias(spec.name_col))
    if spec is BRAND:
        out = out.withColumn("brand_type", brand_type(F.col("brand_name")))
    return out.withColumn("created_date", F.current_timestamp())


def with_member_ids(staging: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Attach the member id (and member name) to every staging row."""
    members = dim.select(
        fold_key(F.col(spec.name_col)).alias(f"_{spec.id_col}_key"),
        spec.id_col,
        F.col(spec.name_col).alias(f"_{spec.name_col}"),
    )
    keyed = staging.withColumn(f"_{spec.id_col}_key", fold_key(member_name(spec)))
    return keyed.join(members, on=f"_{spec.id_col}_key", how="inner").drop(f"_{spec.id_col}_key")


def fulfillment_dimension(spark: SparkSession) -> DataFrame:
    """The four seeded fulfillment members."""
    rows = [(i + 1, code, desc) for i, (code, desc) in enumerate(FULFILLMENT_MEMBERS)]
    return spark.createDataFrame(
        rows, "fulfillment_id bigint, fulfillment_type string, description string"
    ).withColumn("created_date", F.current_timestamp())


def star_fact(
    staging: DataFrame,
    brand: DataFrame,
    seller: DataFrame,
    fulfillment: DataFrame,
    first_id: int = 0,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Star fact rows: one per staging row with an id, measures zero-filled,
    after the ``carry`` columns of the staging row.

    ``fact_id`` comes from the row's position in its input split, so no global
    sort is needed.  It starts at ``first_id``: an append passes a number
    above those already written.
    """
    rows = staging.where(F.col("id").isNotNull()).withColumn(
        "_ftype", conform_fulfillment(F.col("fulfillment_type"))
    )
    rows = with_member_ids(rows, brand, BRAND)
    rows = with_member_ids(rows, seller, SELLER)
    # Four rows: a bounded broadcast.
    ful = F.broadcast(fulfillment.select(F.col("fulfillment_type").alias("_ftype"), "fulfillment_id"))
    rows = rows.join(ful, on="_ftype", how="inner")
    return rows.select(
        *carry,
        (F.monotonically_increasing_id() + first_id).alias("fact_id"),
        F.col("id").alias("product_id"),
        "brand_id",
        "seller_id",
        "fulfillment_id",
        F.coalesce("price", F.lit(0).cast("decimal(15,2)")).alias("price"),
        F.coalesce("quantity_sold", F.lit(0)).alias("quantity_sold"),
        F.coalesce("rating_average", F.lit(0).cast("decimal(3,2)")).alias("rating_average"),
        F.coalesce("review_count", F.lit(0)).alias("review_count"),
        F.current_timestamp().alias("created_date"),
    )


def star_fact_named(fact: DataFrame, brand: DataFrame, seller: DataFrame, fulfillment: DataFrame) -> DataFrame:
    """Fact rows joined back to member names."""
    return (
        fact.join(brand.select("brand_id", "brand_name"), on="brand_id", how="inner")
        .join(seller.select("seller_id", "seller_name"), on="seller_id", how="inner")
        .join(F.broadcast(fulfillment.select("fulfillment_id", "fulfillment_type")), on="fulfillment_id", how="inner")
    )


def first_rows_by_id(staging: DataFrame) -> DataFrame:
    """One row per non-NULL id: the values at its lowest row_index."""
    cols = [c for c in staging.columns if c != "id"]
    first = F.min_by(F.struct(*cols), F.col("row_index"))
    return staging.where(F.col("id").isNotNull()).groupBy("id").agg(first.alias("r")).select("id", "r.*")


def new_products(
    products: DataFrame, staging: DataFrame, brand: DataFrame, category: DataFrame
) -> DataFrame:
    """One product member per unseen source id, linked to brand and category.

    ``brand`` and ``category`` must already hold the batch's names.
    """
    firsts = first_rows_by_id(staging)
    known = products.select(F.col("source_product_id").alias("id")).distinct()
    unseen = firsts.join(known, on="id", how="left_anti")
    unseen = with_member_ids(unseen, brand, BRAND)
    unseen = with_member_ids(unseen, category, CATEGORY)
    top = products.agg(F.coalesce(F.max("product_id"), F.lit(0)).cast("bigint")).scalar()
    keyed = sequence_numbers(unseen, ["row_index", "id"], "product_id", top + F.lit(1))
    return keyed.select(
        "product_id",
        F.col("id").alias("source_product_id"),
        product_name(F.col("name")).alias("product_name"),
        "brand_id",
        "category_id",
        true_flag(F.col("has_video")).alias("has_video"),
        F.current_timestamp().alias("created_date"),
    )


def snowflake_fact(
    staging: DataFrame,
    products: DataFrame,
    brand: DataFrame,
    seller: DataFrame,
    category: DataFrame,
    fulfillment: DataFrame,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Five-way snowflake fact rows: NULL fulfillment reads as dropship and
    values outside the four members drop the row.  ``carry`` names staging
    columns passed through to the fact (such as a record's file and
    number)."""
    rows = staging.where(F.col("id").isNotNull()).withColumn(
        "_ftype", snowflake_fulfillment(F.col("fulfillment_type"))
    ).where(F.col("_ftype").isNotNull())
    # The product dimension grows with the fact, so its join is left to the
    # planner's size checks; one product per source id.
    prod = products.groupBy(F.col("source_product_id").alias("id")).agg(F.min("product_id").alias("product_id"))
    rows = rows.join(prod, on="id", how="inner")
    rows = with_member_ids(rows, brand, BRAND)
    rows = with_member_ids(rows, seller, SELLER)
    rows = with_member_ids(rows, category, CATEGORY)
    ful = F.broadcast(fulfillment.select(F.col("fulfillment_type").alias("_ftype"), "fulfillment_id"))
    rows = rows.join(ful, on="_ftype", how="inner")
    zero2 = F.lit(0).cast("decimal(15,2)")
    return rows.select(
        *carry,
        "product_id",
        "brand_id",
        "seller_id",
        "category_id",
        "fulfillment_id",
        F.col("id").alias("source_product_id"),
        F.col("_brand_name").alias("brand_name"),
        F.col("_seller_name").alias("seller_name"),
        F.col("_category_name").alias("category_name"),
        F.col("_ftype").alias("fulfillment_type"),
        F.coalesce("original_price", zero2).alias("original_price"),
        F.coalesce("price", zero2).alias("current_price"),
        F.coalesce("quantity_sold", F.lit(0)).alias("quantity_sold"),
        F.coalesce("review_count", F.lit(0)).alias("review_count"),
        F.coalesce("rating_average", F.lit(0).cast("decimal(3,2)")).alias("rating_average"),
        F.coalesce("favourite_count", F.lit(0)).alias("favourite_count"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of labelled counts, largest first."""
    parts = [df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(role).alias("table_role"), "records") for role, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.desc("records"), F.asc("table_role"))


def etl_integrity(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows against staging rows, graded success / partial_loss / failure."""
    spark = staging.sparkSession
    out = spark.range(1).select(
        staging.agg(F.count(F.lit(1))).scalar().alias("staging_rows"),
        fact.agg(F.count(F.lit(1))).scalar().alias("fact_rows"),
    )
    rate = F.when(F.col("staging_rows") > 0, F.col("fact_rows") * 100.0 / F.col("staging_rows")).otherwise(F.lit(0.0))
    out = out.withColumn("success_rate", rate)
    status = (
        F.when(F.col("success_rate") > 90, F.lit("success"))
        .when(F.col("success_rate") > 70, F.lit("partial_loss"))
        .otherwise(F.lit("failure"))
    )
    return out.withColumn("status", status)


def load_status(counts: DataFrame) -> DataFrame:
    """Status line per loaded table."""
    return counts.select(
        "table_role",
        "records",
        F.concat(F.col("table_role"), F.lit(" populated: "), F.col("records").cast("string"), F.lit(" records")).alias("status"),
    )


def constraint_violations(
    staging: DataFrame, fact: DataFrame, brand: DataFrame, seller: DataFrame, fulfillment: DataFrame
) -> DataFrame:
    """Violation count per warehouse rule; a correct load gives 0 everywhere."""

    def orphans(key: str, dim: DataFrame) -> DataFrame:
        return fact.select(key).join(dim.select(key), on=key, how="left_anti")

    def name_dupes(dim: DataFrame, col: str) -> Column:
        keyed = dim.groupBy(fold_key(F.col(col)).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        return keyed.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")).scalar()

    fact_key_dupes = (
        fact.groupBy("fact_id").agg(F.count(F.lit(1)).alias("n")).agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")).scalar()
    )
    id_repeats = (
        staging.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).cast("bigint")).scalar()
    )
    spark = fact.sparkSession
    one = spark.range(1)
    rules = [
        ("fact_product_id_not_null", fact.agg(F.count_if(F.col("product_id").isNull()).cast("bigint")).scalar()),
        ("fact_brand_fk", orphans("brand_id", brand).agg(F.count(F.lit(1)).cast("bigint")).scalar()),
        ("fact_seller_fk", orphans("seller_id", seller).agg(F.count(F.lit(1)).cast("bigint")).scalar()),
        ("fact_fulfillment_fk", orphans("fulfillment_id", fulfillment).agg(F.count(F.lit(1)).cast("bigint")).scalar()),
        ("brand_name_unique", name_dupes(brand, "brand_name")),
        ("seller_name_unique", name_dupes(seller, "seller_name")),
        ("fulfillment_type_unique", name_dupes(fulfillment, "fulfillment_type")),
        ("fact_key_unique", fact_key_dupes),
        ("staging_id_repeated", id_repeats),
    ]
    return one.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), v.alias("violations")) for r, v in rules])).alias("e")
    ).select("e.rule", "e.violations")

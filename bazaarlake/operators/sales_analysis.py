"""Sales analysis over cleaned listings: cube, revenue ranking, brand baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlake.operators.keys import range_partitions
from bazaarlake.sources.tables import ensure_checkpoint_dir

CUBE_DIMENSIONS = ("brand", "fulfillment_type", "price_segment")

# Brands of one basket that a task pairs with each other at once.
BASKET_TILE = 512


def sales_cube(clean: DataFrame) -> DataFrame:
    """Products, revenue, mean rating and favourites over every subset of the
    three dimensions; NULL in a dimension stands for all its values.

    Rows are summed by the finest grouping first, so that only its groups,
    not the listings, are multiplied by the eight subsets.
    """
    cells = clean.groupBy(*CUBE_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(F.col("price") * F.col("quantity_sold")).alias("revenue"),
        F.sum("rating_average").alias("rating_sum"),
        F.count("rating_average").alias("rated"),
        F.coalesce(F.sum("favourite_count"), F.lit(0)).alias("favourites"),
    )
    return cells.cube(*CUBE_DIMENSIONS).agg(
        F.sum("products").alias("products"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating"),
        F.sum("favourites").alias("favourites"),
    )


def revenue_pareto(clean: DataFrame) -> DataFrame:
    """Products by falling revenue (ties by lower id) with the running share of
    all revenue; the share is NULL when nothing was sold.

    The ranking is spread over range partitions: each ranks and sums its own
    products, and one row a partition carries what comes before it.
    """
    products = clean.groupBy("id").agg(
        F.sum(F.col("price") * F.col("quantity_sold")).cast("decimal(38,2)").alias("revenue")
    )
    parts = range_partitions(products, [F.col("revenue").desc(), F.col("id")])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("subtotal"))
    # One row per partition: bounded by the partition count.
    offsets = sums.select(
        "_pid",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("subtotal").over(before), F.lit(0)).alias("revenue_before"),
        F.sum("subtotal").over(Window.partitionBy(F.lit(0))).alias("total"),
    )
    within = F.sum("revenue").over(Window.partitionBy("_pid").orderBy("_local"))
    ranked = parts.withColumn("within", within).join(F.broadcast(offsets), on="_pid")
    running = (F.col("revenue_before") + F.col("within")).cast("double")
    return ranked.select(
        (F.col("rows_before") + F.col("_local")).cast("bigint").alias("position"),
        "id",
        "revenue",
        F.try_divide(running, F.col("total").cast("double")).alias("cumulative_share"),
    )


def brand_rules(clean: DataFrame, tile: int = BASKET_TILE) -> DataFrame:
    """Ordered pairs of brands that the same sellers offer, with support,
    confidence and lift.

    A basket is the set of brands of one seller.  The brands of a large basket
    are dealt to tiles, and every pair of tiles is a join key of its own, so no
    task pairs more than ``tile`` brands with ``tile`` others for one key.
    Rows without a brand or seller name are left out.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    offers = (
        clean.where((F.col("brand") != "") & (F.col("current_seller") != ""))
        .select(F.col("current_seller").alias("seller"), "brand")
        .distinct()
        .checkpoint()
    )
    sizes = offers.groupBy("seller").agg(F.count(F.lit(1)).alias("size"))
    baskets = sizes.agg(F.count(F.lit(1))).scalar()
    tiles = F.ceil(F.col("size") / tile).cast("int")
    dealt = (
        offers.join(sizes.where(F.col("size") > 1), on="seller")
        .withColumn("home", F.pmod(F.xxhash64("brand"), tiles).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    )
    low = dealt.where(F.col("home") <= F.col("other")).select(
        "seller", F.col("home").alias("i"), F.col("other").alias("j"), F.col("brand").alias("a")
    )
    high = dealt.where(F.col("other") <= F.col("home")).select(
        "seller", F.col("other").alias("i"), F.col("home").alias("j"), F.col("brand").alias("b")
    )
    pairs = (
        low.join(high, on=["seller", "i", "j"])
        .where((F.col("i") < F.col("j")) | (F.col("a") < F.col("b")))
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.count(F.lit(1)).alias("sellers"))
    )
    both_ways = F.array(
        F.struct(F.col("a").alias("brand"), F.col("b").alias("other_brand")),
        F.struct(F.col("b").alias("brand"), F.col("a").alias("other_brand")),
    )
    spread = offers.groupBy("brand").agg(F.count(F.lit(1)).alias("offered_by"))
    rules = (
        pairs.select("sellers", F.inline(both_ways))
        .join(spread, on="brand")
        .join(spread.select(F.col("brand").alias("other_brand"), F.col("offered_by").alias("other_by")), on="other_brand")
        .withColumn("baskets", baskets)
    )
    confidence = F.col("sellers") / F.col("offered_by")
    return rules.select(
        "brand",
        "other_brand",
        "sellers",
        (F.col("sellers") / F.col("baskets")).alias("support"),
        confidence.alias("confidence"),
        (confidence * F.col("baskets") / F.col("other_by")).alias("lift"),
    )

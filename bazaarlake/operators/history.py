"""Products over time: price versions, and catalog figures for every day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlake.functions import normalize_text
from bazaarlake.sources.tables import ensure_checkpoint_dir


def price_history(base: DataFrame, records: DataFrame) -> DataFrame:
    """Every price a product has had, with the period it was valid.

    The base row of an id (its highest ``row_index``) holds from the beginning,
    so its ``valid_from`` is NULL; a delivered record holds from its extraction.
    Of records of one id extracted at the same time the one with the higher
    record number counts, then the one of the lower file id.  A price equal to
    the one before it starts no version, and two missing prices are equal.

    Rows are first reduced to one per id and extraction time, before anything
    is shuffled, so a product in every record costs a row per delivery at most.
    """
    start = base.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.max_by(F.struct("price"), "row_index").alias("at"),
    )
    later = records.where(F.col("id").isNotNull()).groupBy("id", F.col("extracted_at").alias("valid_from")).agg(
        F.max_by(F.struct("price"), F.struct("record_number", -F.col("file_id"))).alias("at")
    )
    prices = start.unionByName(later).select("id", "valid_from", F.col("at.price").alias("price"))
    timeline = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    changes = prices.withColumns(
        {"place": F.row_number().over(timeline), "previous": F.lag("price").over(timeline)}
    ).where((F.col("place") == 1) | ~F.col("price").eqNullSafe(F.col("previous")))
    both_paid = (F.col("price") > 0) & (F.col("previous") > 0)
    ratio = F.col("price").cast("double") / F.col("previous").cast("double")
    valid_to = F.lead("valid_from").over(timeline)
    return changes.select(
        "id",
        F.row_number().over(timeline).alias("version"),
        "price",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        F.when(both_paid, 100 * (ratio - 1)).alias("change_pct"),
    )


def _running(changes: DataFrame, columns: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum the changes of each day, then carry the sums forward from day to day."""
    daily = changes.groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in columns])
    order = Window.partitionBy(*(keys or (F.lit(0),))).orderBy("day")
    return daily.select(*keys, "day", *[F.sum(c).over(order).alias(c) for c in columns], F.lead("day").over(order).alias("next_day"))


def _edges(since: Column, until: Column) -> Column:
    """A period as two changes: +1 on its first day, -1 on the day after its last."""
    return F.inline(F.array(F.struct(since.alias("day"), F.lit(1).alias("sign")), F.struct(until.alias("day"), F.lit(-1).alias("sign"))))


def _periods(states: DataFrame, value: str) -> DataFrame:
    """(value, since, until): the periods between changes in which some state holds the value."""
    changes = states.select(F.col(value).alias("value"), _edges(F.col("since"), F.col("until")))
    held = _running(changes, ["sign"], ("value",)).where(F.col("sign") > 0)
    return held.select("value", F.col("day").alias("since"), F.col("next_day").alias("until"))


def daily_catalog(versions: DataFrame, days: DataFrame) -> DataFrame:
    """Catalog figures for every day in ``days``, as the catalog stood when the day ended.

    ``versions`` holds for each product and day of change the state it had when
    that day ended: id, day, name, price, quantity_sold, rating_average,
    review_count, brand and current_seller.

    A state adds its figures on its first day and takes them back on the day
    after its last, so the work grows with the changes, not with products times
    days.  What remains in one task has a row for each calendar day.
    """
    ensure_checkpoint_dir(versions.sparkSession)
    end = days.agg(F.date_add(F.max("day"), 1)).scalar()
    next_change = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    states = versions.select("*", F.coalesce(next_change, end).alias("until")).withColumnRenamed("day", "since").checkpoint()
    named = F.col("name").isNotNull() & F.col("price").isNotNull()
    listed = F.coalesce(named & (F.col("price") > 0) & (F.col("quantity_sold") >= 0), F.lit(False))
    rated = listed & F.coalesce(F.col("rating_average") > 0, F.lit(False))
    figures = {
        "states": F.lit(1),
        "complete": named.cast("int"),
        "products": listed.cast("int"),
        "ratings": F.when(rated, F.col("rating_average")).otherwise(0),
        "rated": rated.cast("int"),
        "total_reviews": F.when(listed, F.coalesce("review_count", F.lit(0))).otherwise(0).cast("bigint"),
    }
    edges = states.select(*[v.alias(c) for c, v in figures.items()], _edges(F.col("since"), F.col("until")))
    totals = _running(edges.select("day", *[(F.col(c) * F.col("sign")).alias(c) for c in figures]), list(figures))

    shown = states.where(listed).withColumns({c: normalize_text(F.col(c)) for c in ("brand", "current_seller")})
    each_day = F.explode(F.sequence("since", F.date_sub("until", 1))).alias("day")
    names = {
        out: _periods(shown, column).select(each_day).groupBy("day").agg(F.count(F.lit(1)).alias(out))
        for out, column in (("brands", "brand"), ("sellers", "current_seller"))
    }
    prices = _periods(shown, "price").select("value", each_day).groupBy("day").agg(
        F.min("value").alias("min_price"), F.max("value").alias("max_price")
    )
    # Days without a change keep the figures of the last day that had one.
    spread = totals.where(F.col("day") < end).select(
        F.explode(F.sequence("day", F.date_sub(F.coalesce("next_day", end), 1))).alias("day"), *figures
    )
    trend = days.join(spread, on="day", how="left")
    for table in (*names.values(), prices):
        trend = trend.join(table, on="day", how="left")
    return trend.select(
        "day",
        F.try_divide(100.0 * F.col("complete"), F.col("states")).alias("completeness"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("products", "brands", "sellers")],
        "min_price",
        "max_price",
        F.try_divide(F.col("ratings").cast("double"), F.col("rated")).alias("avg_rating"),
        F.coalesce("total_reviews", F.lit(0)).cast("bigint").alias("total_reviews"),
    )

"""How far the values of later records have moved away from a base set of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlake.operators.keys import range_partitions

NUMBERS = ("price", "rating_average", "review_count", "quantity_sold", "discount_rate")
TEXTS = ("brand", "category", "current_seller")
FEATURES = tuple(sorted(NUMBERS + TEXTS))


def _values(rows: DataFrame, month) -> DataFrame:
    """One row per row and feature: the value as a number or a text, missing ones as 0 or 'nan'."""
    cells = [
        F.struct(
            F.lit(name).alias("feature"),
            (F.coalesce(F.col(name).cast("double"), F.lit(0.0)) if name in NUMBERS else F.lit(0.0)).alias("number"),
            (F.coalesce(F.col(name), F.lit("nan")) if name in TEXTS else F.lit("")).alias("text"),
        )
        for name in FEATURES
    ]
    return rows.select(month.alias("month"), F.inline(F.array(*cells)))


def monthly_drift(base: DataFrame, records: DataFrame) -> DataFrame:
    """Per month of ``records`` and feature: the largest gap between the
    cumulative shares of base rows and of the month's records, and the share of
    records with a value the base does not cover.

    Values are counted first, then all features share one sorted order that is
    spread over range partitions.  Every row has one value per feature, so what
    earlier features add to a running count is a multiple of the row count, and
    no feature needs a task of its own.
    """
    spark = base.sparkSession
    # Calendar months: a short list however many records there are.
    months = sorted(row.month for row in records.select("month").distinct().collect())
    if not months:
        return spark.createDataFrame([], "month date, feature string, records bigint, drift double, unseen_share double")
    columns = ["base", *[f"m{i}" for i in range(len(months))]]
    of_column = [F.col("month").isNull(), *[F.col("month") == F.lit(m) for m in months]]
    values = _values(base, F.lit(None).cast("date")).unionByName(_values(records, F.col("month")))
    counts = values.groupBy("feature", "number", "text").agg(*[F.count_if(w).alias(c) for c, w in zip(columns, of_column)])

    parts = range_partitions(counts, ["feature", "number", "text"])
    sums = parts.groupBy("_pid").agg(*[F.sum(c).alias(c) for c in columns])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    # One row per partition: bounded by the partition count.
    offsets = sums.select(
        "_pid",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in columns],
        *[(F.sum(c).over(everything) / len(FEATURES)).alias(f"{c}_rows") for c in columns],
    )
    within = Window.partitionBy("_pid").orderBy("_local")
    placed = parts.withColumns({f"{c}_within": F.sum(c).over(within) for c in columns}).join(F.broadcast(offsets), on="_pid")
    earlier = F.array_position(F.array(*[F.lit(f) for f in FEATURES]), F.col("feature")) - 1

    def reached(c: str):
        return F.col(f"{c}_before") + F.col(f"{c}_within") - earlier * F.col(f"{c}_rows")

    outside = (reached("base") == 0) | (reached("base") == F.col("base_rows"))
    unseen = (F.col("base") == 0) & (F.col("feature").isin(*TEXTS) | outside)
    base_share = F.try_divide(reached("base"), F.col("base_rows"))
    measures = []
    for c, month in zip(columns[1:], months):
        rows = F.max(f"{c}_rows")
        covered = F.max("base_rows") > 0
        measures.append(
            F.struct(
                F.lit(month).alias("month"),
                rows.cast("bigint").alias("records"),
                F.max(F.abs(reached(c) / F.col(f"{c}_rows") - base_share)).alias("drift"),
                F.when(covered, F.sum(F.when(unseen, F.col(c)).otherwise(0)) / rows).alias("unseen_share"),
            )
        )
    return placed.groupBy("feature").agg(F.array(*measures).alias("by_month")).select("feature", F.inline("by_month")).select(
        "month", "feature", "records", "drift", "unseen_share"
    )

"""Jobs that follow deliveries over time: monthly summaries, the load log,
price history, seller status, the dashboard's daily trend and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.functions import fold_key, normalize_text
from bazaarlake.operators import drift, history
from bazaarlake.operators import warehouse as wh_ops
from bazaarlake.operators.cleaning import clean_listings
from bazaarlake.operators.warehouse import BRAND, SELLER
from bazaarlake.plans.feed_jobs import (
    GOOD_RECORDS_SQL,
    UPSERT_COLUMNS,
    brand_months,
    export_day,
    feed_files,
    good_feed_records,
    merge_latest_by_id,
    sold_records,
)
from bazaarlake.plans.sql_text import CLEANED_LISTINGS, defaulted, folded, normalized
from bazaarlake.sources import feed_csv
from bazaarlake.sources.schema import STAGING_NAMES
from bazaarlake.sources.tables import ensure_checkpoint_dir, listings, new_run_dir, read_table
from bazaarlake.sources.warehouse_store import Warehouse

# What the monthly summaries read of a record.
SUMMARISED_COLUMNS = (
    "extracted_at", "id", "name", "price", "quantity_sold", "brand", "current_seller", "rating_average", "review_count",
)
# A seller seen within this many days of the latest export is active.
ACTIVE_DAYS = 30


def product_months(records: DataFrame) -> DataFrame:
    """Records, sellers, revenue, mean rating and reviews per export month and product."""
    seller = normalize_text(F.col("current_seller"))
    rating = F.col("rating_average").cast("double")
    return (
        sold_records(records)
        .groupBy(F.trunc(export_day(), "month").alias("month"), F.col("id").alias("product_id"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.when(seller != "", seller)).alias("sellers"),
            F.sum(F.col("price") * F.col("quantity_sold")).cast("decimal(38,2)").alias("revenue"),
            F.avg(F.when(rating > 0, rating)).alias("mean_rating"),
            F.coalesce(F.sum("review_count"), F.lit(0)).alias("reviews"),
        )
    )


def current_summary(wh: Warehouse, table: str) -> DataFrame:
    """Rows of a monthly summary, each month as its last finished refresh left it."""
    last = wh.read("refreshed_months").groupBy("month").agg(F.max("load_batch").alias("load_batch"))
    return wh.read(table).join(last, on=["month", "load_batch"]).drop("load_batch")


def refresh_monthly_summaries(feed: DataFrame, wh: Warehouse) -> None:
    """Bring the product and brand summaries up to date with all files in ``feed``.

    Only months touched by files not seen before are computed again, from all
    their files, so a late file corrects its own month.  A month also counts as
    touched when another delivery of a new file's name lies in it, since
    the first one received may have changed.

    Each refresh writes a batch of its own, and the list of refreshed months
    comes last: a refresh that stops halfway changes nothing, and is overwritten by the next.
    """
    month = F.trunc(export_day(), "month")
    fresh, done = feed, 0
    if wh.exists("refreshed_months"):
        finished = wh.read("refreshed_months").select("load_batch").distinct()
        done = finished.count()
        fresh = feed.join(wh.read("summarised_files").join(finished, on="load_batch"), on="file_id", how="left_anti")
    names = fresh.select("file_name").distinct()
    touched = feed.select("file_name", month.alias("month")).join(names, on="file_name", how="left_semi")
    # Calendar months: a short list however many files there are.
    months = [row.month for row in touched.select("month").distinct().collect()]
    if not months:
        return
    batch = f"refresh{done:08d}"
    wh.write_batch("summarised_files", batch, fresh.select("file_id"))
    # Both summaries read the parsed rows, so the files' text is moved and parsed once.
    ensure_checkpoint_dir(wh.spark)
    records = feed_csv.good_records(feed_csv.first_deliveries(feed).where(month.isin(months))).select(*SUMMARISED_COLUMNS).checkpoint()
    wh.write_batch("product_months", batch, product_months(records))
    wh.write_batch("brand_months", batch, brand_months(records))
    wh.write_batch("refreshed_months", batch, wh.spark.createDataFrame([(m,) for m in months], "month date"))


def monthly_summary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly summary per product, refreshed together with the one per brand from all delivered files."""
    wh = Warehouse(spark, new_run_dir(spark, "monthly_summaries"))
    refresh_monthly_summaries(feed_files(spark, tables_dir), wh)
    if not wh.exists("refreshed_months"):
        return product_months(good_feed_records(spark, tables_dir))
    return current_summary(wh, "product_months")


_MONTH_SQL = "CAST(date_trunc('month', CAST(timezone('UTC', extracted_at) AS DATE)) AS DATE)"

MONTHLY_SUMMARY_REFRESH_SQL = GOOD_RECORDS_SQL + f"""
SELECT {_MONTH_SQL} AS month, id AS product_id, count(*) AS records,
  count(DISTINCT nullif({normalized('current_seller')}, '')) AS sellers,
  CAST(sum(price * quantity_sold) AS DECIMAL(38,2)) AS revenue,
  avg(CAST(rating_average AS DOUBLE)) FILTER (WHERE rating_average > 0) AS mean_rating,
  coalesce(sum(review_count), 0) AS reviews
FROM good WHERE id IS NOT NULL AND name IS NOT NULL AND price > 0 AND quantity_sold >= 0
GROUP BY 1, 2
"""


def run_tracked_loads(feed: DataFrame, wh: Warehouse) -> None:
    """Load every file not logged yet as a batch of its own, and log the outcome.

    Of several files of one name only the first received is loaded.  Good
    records become star facts and rejected ones go to quarantine, both with
    their file's id.  The log is written last and names the files that are
    done: what a stopped run wrote before is overwritten by the next.
    """
    fresh, loads = feed, 0
    logged = wh.read("load_log") if wh.exists("load_log") else None
    if logged is not None:
        fresh = feed.join(logged, on="file_id", how="left_anti")
        loads = logged.select("load_batch").distinct().count()
    if fresh.isEmpty():
        return
    first = fresh.groupBy("file_name").agg(F.min_by("file_id", F.struct("received_at", "file_id")).alias("first_id"))
    if logged is not None:
        first = first.join(logged, on="file_name", how="left_anti")
    files = fresh.select("file_id", "file_name").join(first, on="file_name", how="left")
    files = files.select("file_id", "file_name", F.coalesce(F.col("file_id") != F.col("first_id"), F.lit(True)).alias("skipped"))
    # Redeliveries are few, so leaving them out moves less than picking the rest.
    skipped = files.where("skipped").select("file_id")
    batch = f"load{loads:08d}"

    def of_batch(table: str, rows: DataFrame) -> DataFrame:
        return wh.write_batch(table, batch, rows).where(F.col("load_batch") == batch).drop("load_batch")

    judged = of_batch(
        "delivered_records",
        feed_csv.parsed_records(fresh.join(skipped, on="file_id", how="left_anti")).select(
            "file_id", "record_number", "reason", F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw"), *STAGING_NAMES
        ),
    )
    of_batch("quarantine", judged.where("reason IS NOT NULL").select("file_id", "record_number", "reason", "raw"))

    good = judged.where("reason IS NULL AND id IS NOT NULL")
    # Members are numbered by the place of their first record, which is never missing.
    placed = good.withColumn("row_index", F.col("record_number").cast("bigint"))
    members = []
    for table, spec in (("dim_brand", BRAND), ("dim_seller", SELLER)):
        dim = wh.ensure(table, wh_ops.build_dimension(placed.limit(0), spec).drop("first_row_index", "member_rows"))
        members.append(wh.append(table, wh_ops.new_members(dim, placed, spec)))
    last = wh.read("fact_product_stats").agg(F.max("fact_id")).first()[0] if wh.exists("fact_product_stats") else None
    of_batch(
        "fact_product_stats",
        wh_ops.star_fact(
            good, *members, wh_ops.fulfillment_dimension(wh.spark), 0 if last is None else last + 1, carry=("file_id", "record_number")
        ),
    )

    counts = judged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("reason").alias("rejected"),
        F.count_if(F.col("reason").isNull() & F.col("id").isNotNull()).alias("fact_rows"),
    )
    unread = feed_csv.feed_records(fresh.join(skipped, on="file_id", how="left_semi")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"), F.lit(0).alias("rejected"), F.lit(0).alias("fact_rows")
    )
    log = files.join(counts.unionByName(unread), on="file_id", how="left").na.fill(0, ["records", "rejected", "fact_rows"])
    rate = F.coalesce(F.try_divide(100.0 * F.col("fact_rows"), F.col("records")), F.lit(0.0))
    grade = F.when(F.col("skipped"), "skipped").when(rate > 90, "success").when(rate > 70, "partial_loss").otherwise("failure")
    of_batch(
        "load_log",
        log.select("file_id", "file_name", "records", "rejected", "fact_rows", rate.alias("success_rate"), grade.alias("status")),
    )


def feed_load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file loaded as a tracked batch: what was read, rejected and loaded, with a grade."""
    wh = Warehouse(spark, new_run_dir(spark, "tracked_loads"))
    feed = feed_files(spark, tables_dir)
    run_tracked_loads(feed, wh)
    if not wh.exists("load_log"):
        return spark.createDataFrame([], LOAD_LOG_SCHEMA)
    return wh.read("load_log").drop("load_batch")


LOAD_LOG_SCHEMA = (
    "file_id bigint, file_name string, records bigint, rejected bigint, fact_rows bigint, success_rate double, status string"
)

FEED_LOAD_LOG_SQL = GOOD_RECORDS_SQL + """
, n AS (SELECT file_id, count(*) AS records FROM fields GROUP BY file_id)
, g AS (SELECT file_id, count(*) AS good, count(id) AS facts FROM good GROUP BY file_id)
, l AS (SELECT f.file_id, f.file_name, s.file_id IS NULL AS skipped, coalesce(records, 0) AS records,
          CASE WHEN s.file_id IS NULL THEN 0 ELSE coalesce(records, 0) - coalesce(good, 0) END AS rejected,
          coalesce(facts, 0) AS fact_rows
        FROM feed_files f LEFT JOIN firsts s USING (file_id) LEFT JOIN n USING (file_id) LEFT JOIN g USING (file_id))
, r AS (SELECT *, coalesce(100.0 * fact_rows / nullif(records, 0), 0) AS success_rate FROM l)
SELECT file_id, file_name, records, rejected, fact_rows, CAST(success_rate AS DOUBLE) AS success_rate,
  CASE WHEN skipped THEN 'skipped' WHEN success_rate > 90 THEN 'success' WHEN success_rate > 70 THEN 'partial_loss'
       ELSE 'failure' END AS status FROM r
"""


def listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price of every product with its period, over the listings and all deliveries."""
    rows = history.price_history(listings(spark, tables_dir), good_feed_records(spark, tables_dir))
    return Warehouse(spark, new_run_dir(spark, "price_history")).overwrite("price_history", rows)


LISTING_PRICE_HISTORY_SQL = GOOD_RECORDS_SQL + """
, p AS (
  SELECT id, NULL::TIMESTAMPTZ AS valid_from, arg_max_null(price, row_index) AS price FROM listings
  WHERE id IS NOT NULL GROUP BY id
  UNION ALL
  SELECT id, extracted_at, arg_max_null(price, (record_number, -file_id)) FROM good WHERE id IS NOT NULL GROUP BY id, extracted_at)
, o AS (SELECT *, row_number() OVER t AS place, lag(price) OVER t AS previous FROM p
        WINDOW t AS (PARTITION BY id ORDER BY valid_from NULLS FIRST))
, c AS (SELECT * FROM o WHERE place = 1 OR price IS DISTINCT FROM previous)
SELECT id, CAST(row_number() OVER t AS INTEGER) AS version, price, valid_from, lead(valid_from) OVER t AS valid_to,
  lead(valid_from) OVER t IS NULL AS is_current,
  CASE WHEN price > 0 AND previous > 0 THEN 100 * (CAST(price AS DOUBLE) / CAST(previous AS DOUBLE) - 1) END AS change_pct
FROM c WINDOW t AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
"""


def refresh_sellers(members: DataFrame, feed: DataFrame, wh: Warehouse) -> DataFrame:
    """Add delivered sellers to the dimension and date every seller's appearances.

    ``members`` fills the dimension on the first run.  Known sellers keep id and
    name, and running again on the same files adds nobody.
    """
    if not wh.exists("dim_seller"):
        wh.overwrite("dim_seller", members)
    known = wh.read("dim_seller")
    records = feed_csv.good_records(feed_csv.first_deliveries(feed))
    placed = records.withColumn("row_index", F.unix_micros("extracted_at"))
    dim = wh.append("dim_seller", wh_ops.new_members(known, placed, SELLER).select(*known.columns))
    seen = records.groupBy(fold_key(wh_ops.member_name(SELLER)).alias("seller_key")).agg(
        F.count(F.lit(1)).alias("records"), F.min("extracted_at").alias("first_seen"), F.max("extracted_at").alias("last_seen")
    )
    latest = feed.agg(F.max("extracted_at")).scalar()
    recent = F.col("last_seen") >= latest - F.expr(f"INTERVAL {ACTIVE_DAYS * 24} HOURS")
    sellers = dim.withColumn("seller_key", fold_key(F.col("seller_name"))).join(seen, on="seller_key", how="left")
    return wh.overwrite(
        "seller_status",
        sellers.select(
            "seller_key",
            "seller_id",
            "seller_name",
            F.coalesce("records", F.lit(0)).alias("records"),
            "first_seen",
            "last_seen",
            F.when(recent, "Active").otherwise("Inactive").alias("seller_status"),
        ),
    )


def seller_status_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seller dimension after all deliveries, with first and last appearance and status."""
    members = read_table(spark, tables_dir, "seller_members")
    status = refresh_sellers(members, feed_files(spark, tables_dir), Warehouse(spark, new_run_dir(spark, "seller_status")))
    earlier = members.select("seller_id", F.lit(False).alias("is_new"))
    return status.join(earlier, on="seller_id", how="left").select(
        "seller_key", "seller_id", "seller_name", F.coalesce("is_new", F.lit(True)).alias("is_new"),
        "records", "first_seen", "last_seen", "seller_status",
    )


# The ids and spellings of new sellers are free, so the statement leaves them out.
SELLER_STATUS_SQL = GOOD_RECORDS_SQL + f"""
, seen AS (SELECT {folded(defaulted('current_seller', 'Unknown Seller'))} AS seller_key, count(*) AS records,
             min(extracted_at) AS first_seen, max(extracted_at) AS last_seen FROM good GROUP BY 1)
, known AS (SELECT {folded('seller_name')} AS seller_key FROM seller_members)
SELECT seller_key, k.seller_key IS NULL AS is_new, coalesce(records, 0) AS records, first_seen, last_seen,
  CASE WHEN last_seen >= (SELECT max(extracted_at) FROM feed_files) - INTERVAL 720 HOUR THEN 'Active' ELSE 'Inactive' END
    AS seller_status
FROM known k FULL JOIN seen USING (seller_key)
"""


def dashboard_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's figures for every day of the deliveries, over the catalog at the end of that day."""
    span = feed_files(spark, tables_dir).agg(F.min(export_day()).alias("first"), F.max(export_day()).alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    versions = merge_latest_by_id(
        listings(spark, tables_dir).withColumn("day", span.select("first").scalar()),
        good_feed_records(spark, tables_dir).withColumn("day", export_day()),
        columns=(*UPSERT_COLUMNS, "review_count"),
        keys=("id", "day"),
    )
    return Warehouse(spark, new_run_dir(spark, "dashboard_trend")).overwrite("dashboard_trend", history.daily_catalog(versions, days))


_STATE_SQL = ", ".join(
    f"arg_max_null({c}, rk) AS {c}" for c in ("name", "price", "quantity_sold", "rating_average", "review_count", "brand", "current_seller")
)

DASHBOARD_TREND_SQL = GOOD_RECORDS_SQL + f"""
, span AS (SELECT min(CAST(timezone('UTC', extracted_at) AS DATE)) AS lo, max(CAST(timezone('UTC', extracted_at) AS DATE)) AS hi
           FROM feed_files)
, days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
, cand AS (
  SELECT id, lo AS since, name, price, quantity_sold, rating_average, review_count, brand, current_seller,
    (0, NULL::TIMESTAMPTZ, row_index, 0::BIGINT) AS rk FROM listings, span WHERE id IS NOT NULL
  UNION ALL
  SELECT id, CAST(timezone('UTC', extracted_at) AS DATE), name, price, quantity_sold, rating_average, review_count, brand,
    current_seller, (1, extracted_at, CAST(record_number AS BIGINT), -file_id) FROM good WHERE id IS NOT NULL)
, states AS (SELECT day, id, {_STATE_SQL} FROM days JOIN cand ON since <= day GROUP BY day, id)
, marked AS (SELECT *, name IS NOT NULL AND price IS NOT NULL AS complete,
    coalesce(name IS NOT NULL AND price > 0 AND quantity_sold >= 0, false) AS listed FROM states)
SELECT day, 100.0 * count(id) FILTER (WHERE complete) / nullif(count(id), 0) AS completeness,
  count(id) FILTER (WHERE listed) AS products,
  count(DISTINCT {normalized('brand')}) FILTER (WHERE listed) AS brands,
  count(DISTINCT {normalized('current_seller')}) FILTER (WHERE listed) AS sellers,
  min(price) FILTER (WHERE listed) AS min_price, max(price) FILTER (WHERE listed) AS max_price,
  avg(CAST(rating_average AS DOUBLE)) FILTER (WHERE listed AND rating_average > 0) AS avg_rating,
  coalesce(sum(review_count) FILTER (WHERE listed), 0) AS total_reviews
FROM days LEFT JOIN marked USING (day) GROUP BY day
"""


def delivery_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's delivered records have moved from the listings the models learn from."""
    records = clean_listings(good_feed_records(spark, tables_dir)).withColumn("month", F.trunc(export_day(), "month"))
    return drift.monthly_drift(clean_listings(listings(spark, tables_dir)), records)


_VALUES_SQL = "unnest([" + ", ".join(
    f"{{'feature': '{c}', 'number': coalesce(CAST({c} AS DOUBLE), 0), 'text': ''}}"
    if c in drift.NUMBERS
    else f"{{'feature': '{c}', 'number': CAST(0 AS DOUBLE), 'text': coalesce({c}, 'nan')}}"
    for c in drift.FEATURES
) + "])"

DELIVERY_DRIFT_REPORT_SQL = GOOD_RECORDS_SQL + f"""
, base AS (SELECT {_VALUES_SQL} AS v FROM ({CLEANED_LISTINGS}))
, recent AS (SELECT {_MONTH_SQL} AS month, {_VALUES_SQL} AS v FROM ({CLEANED_LISTINGS.replace("FROM listings", "FROM good")}))
, months AS (SELECT DISTINCT month FROM recent)
, n AS (SELECT month, v, count(*) FILTER (WHERE is_base) AS b, count(*) FILTER (WHERE NOT is_base) AS m
        FROM (SELECT month, v, true AS is_base FROM base, months UNION ALL SELECT month, v, false FROM recent) GROUP BY month, v)
, c AS (SELECT month, v.feature AS feature, b, m, sum(b) OVER up AS cb, sum(m) OVER up AS cm,
          sum(b) OVER (PARTITION BY month, v.feature) AS nb, sum(m) OVER (PARTITION BY month, v.feature) AS nm
        FROM n WINDOW up AS (PARTITION BY month, v.feature ORDER BY v.number, v.text))
SELECT month, feature, CAST(max(nm) AS BIGINT) AS records, max(abs(cm / nm - cb / nullif(nb, 0))) AS drift,
  CASE WHEN max(nb) > 0 THEN
    coalesce(sum(m) FILTER (WHERE b = 0 AND (feature IN {drift.TEXTS} OR cb = 0 OR cb = nb)), 0) / max(nm) END AS unseen_share
FROM c GROUP BY month, feature
"""

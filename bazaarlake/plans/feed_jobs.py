"""Jobs over delivered CSV files: typed and tolerant reads, quarantine,
delivery reports, the listing state merge and the script-driven star load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlake.functions import normalize_text
from bazaarlake.operators import warehouse as wh_ops
from bazaarlake.operators.keys import range_partitions
from bazaarlake.operators.warehouse import BRAND, SELLER
from bazaarlake.plans.sql_text import normalized
from bazaarlake.plans.warehouse_loads import STAR_FACT_COLUMNS, as_staging
from bazaarlake.sources import feed_csv
from bazaarlake.sources.schema import STAGING_COLUMNS, STAGING_NAMES
from bazaarlake.sources.tables import listings, new_run_dir, read_table
from bazaarlake.sources.warehouse_store import Warehouse


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_files")


def staging_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed load of every delivered record into the staging columns.

    The parsed rows are written once as a Parquet staging table and read
    back, so later steps reuse them instead of re-parsing the text.
    """
    wh = Warehouse(spark, new_run_dir(spark, "feed_staging"))
    return wh.overwrite("staging", feed_csv.staging_load(feed_files(spark, tables_dir)))


# RE2 forms of the record and field patterns (RE2 needs no possessive
# quantifiers: it never backtracks).
_SQL_RECORD = r'(?:"(?:[^"]|"")*"|[^"\r\n])+'
_SQL_FIELD = r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'

FEED_FIELDS_SQL = f"""
WITH recs AS (SELECT file_id, file_name, extracted_at, received_at,
                     regexp_extract_all(body, '{_SQL_RECORD}') AS rs FROM feed_files),
ex AS (SELECT file_id, file_name, extracted_at, received_at, unnest(rs) AS raw,
              unnest(range(0, len(rs))) AS pos FROM recs),
fl AS (SELECT *, CAST(pos - 1 AS INTEGER) AS record_number,
              list_transform(regexp_extract_all(raw, '{_SQL_FIELD}', 1),
                 lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fs
       FROM ex WHERE pos > 0),
fields AS (SELECT *, len(fs) AS n_fields,
  list_transform(fs, lambda f: CASE WHEN f IN ('', 'NA', 'nan') THEN NULL ELSE f END) AS v FROM fl)
"""


def _sql_typed(i: int, dtype) -> str:
    t = f"v[{i + 1}]"
    s = dtype.simpleString()
    if s == "boolean":
        return f"CASE WHEN upper({t}) IN ('TRUE', '1') THEN true WHEN upper({t}) IN ('FALSE', '0') THEN false END"
    if s == "string":
        return t
    return f"TRY_CAST({t} AS {s.upper()})"


_SQL_TYPED_COLS = ",\n  ".join(f"{_sql_typed(i, t)} AS {n}" for i, (n, t) in enumerate(STAGING_COLUMNS))
_SQL_BAD = " OR ".join(
    f"({f'v[{i + 1}]'} IS NOT NULL AND {_sql_typed(i, t)} IS NULL)"
    for i, (_, t) in enumerate(STAGING_COLUMNS)
    if t.simpleString() != "string"
)
_SQL_REASON = f"""CASE WHEN n_fields < 19 THEN 'too_few_fields' WHEN n_fields > 19 THEN 'too_many_fields'
  WHEN {_SQL_BAD} THEN 'bad_value' END"""

STAGING_CSV_LOAD_SQL = FEED_FIELDS_SQL + f"SELECT file_id, record_number,\n  {_SQL_TYPED_COLS}\nFROM fields"


def feed_tolerant_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text fields of delivered records, long records skipped, short ones padded."""
    return feed_csv.tolerant_read(feed_files(spark, tables_dir))


FEED_TOLERANT_READ_SQL = FEED_FIELDS_SQL + "SELECT file_id, record_number,\n  " + ",\n  ".join(
    f"v[{i + 1}] AS {n}" for i, n in enumerate(STAGING_NAMES)
) + "\nFROM fields WHERE n_fields <= 19"


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected delivered records with the reason."""
    return feed_csv.quarantine(feed_files(spark, tables_dir))


FEED_QUARANTINE_SQL = FEED_FIELDS_SQL + f"""
SELECT file_id, record_number, reason, raw FROM (SELECT *, {_SQL_REASON} AS reason FROM fields)
WHERE reason IS NOT NULL
"""

GOOD_RECORDS_SQL = FEED_FIELDS_SQL + f"""
, firsts AS (SELECT file_name, arg_min(file_id, (received_at, file_id)) AS file_id FROM feed_files GROUP BY file_name)
, good AS (SELECT file_id, file_name, extracted_at, received_at, record_number,
  {_SQL_TYPED_COLS}
  FROM fields SEMI JOIN firsts USING (file_name, file_id) WHERE ({_SQL_REASON}) IS NULL)
"""


def feed_inferred_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered records with header names and inferred types."""
    return feed_csv.inferred_read(feed_files(spark, tables_dir))


def _epoch_seconds(c) -> F.Column:
    return F.unix_micros(c).cast("double") / 1e6


def feed_late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries received more than a day after extraction, with an
    out-of-order flag (an earlier-received file was extracted later)."""
    feed = feed_files(spark, tables_dir).select("file_id", "file_name", "extracted_at", "received_at")
    recv = F.unix_micros("received_at")
    ext = F.unix_micros("extracted_at")
    # Running maximum of extraction time over strictly earlier arrivals,
    # computed per range partition plus the maxima of earlier partitions.
    parts = range_partitions(feed.withColumns({"_r": recv, "_e": ext}), ["_r"])
    local = Window.partitionBy("_pid").orderBy("_r").rangeBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_local_max", F.max("_e").over(local))
    per = parts.groupBy("_pid").agg(F.max("_e").alias("_pmax"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per.select("_pid", F.max("_pmax").over(before).alias("_prev_max"))
    # One row per partition: bounded by the partition count.
    joined = parts.join(F.broadcast(prefix), on="_pid", how="inner")
    latest_earlier = F.greatest(F.col("_local_max"), F.col("_prev_max"))
    delay = (_epoch_seconds(F.col("received_at")) - _epoch_seconds(F.col("extracted_at"))) / 3600.0
    return joined.select(
        "file_id",
        "file_name",
        delay.alias("delay_hours"),
        F.coalesce(latest_earlier > F.col("_e"), F.lit(False)).alias("out_of_order"),
    ).where(F.col("delay_hours") > 24)


FEED_LATE_FILES_SQL = """
WITH f AS (SELECT *, epoch_us(received_at) AS r, epoch_us(extracted_at) AS e FROM feed_files)
SELECT file_id, file_name, (r - e) / 3600e6 AS delay_hours,
  coalesce((SELECT max(g.e) FROM f g WHERE g.r < f.r) > e, false) AS out_of_order
FROM f WHERE (r - e) / 3600e6 > 24
"""


def feed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names delivered more than once; bodies are compared by digest, so no text is shuffled."""
    feed = feed_files(spark, tables_dir).withColumn("digest", F.sha2("body", 256))
    return (
        feed.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min_by("file_id", F.struct("received_at", "file_id")).alias("first_file_id"),
            (F.min("digest") == F.max("digest")).alias("same_body"),
        )
        .where(F.col("deliveries") > 1)
    )


FEED_REDELIVERIES_SQL = """
SELECT file_name, count(*) AS deliveries, arg_min(file_id, (received_at, file_id)) AS first_file_id,
  min(body) = max(body) AS same_body
FROM feed_files GROUP BY file_name HAVING count(*) > 1
"""


def good_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good records of first deliveries, with their file's timestamps."""
    return feed_csv.good_records(feed_csv.first_deliveries(feed_files(spark, tables_dir)))


UPSERT_COLUMNS = ("name", "price", "quantity_sold", "rating_average", "brand", "current_seller")


def merge_latest_by_id(
    base: DataFrame, records: DataFrame, columns: tuple[str, ...] = UPSERT_COLUMNS, keys: tuple[str, ...] = ("id",)
) -> DataFrame:
    """Latest version of each product id, or of each combination of ``keys``.

    A delivered record beats the base row; among records the latest
    extraction wins, then the higher record number, then the lower file id.
    The base version of an id is its row with the highest row_index.  The
    result does not depend on the order or repetition of deliveries.  It keeps
    extracted_at and record_number, by which later deliveries are ranked.
    """
    cols = list(columns)
    b = base.where(F.col("id").isNotNull()).select(
        *keys,
        F.lit("base").alias("source"),
        F.lit(None).cast("bigint").alias("file_id"),
        *cols,
        F.struct(
            F.lit(0).alias("is_feed"),
            F.lit(None).cast("timestamp").alias("ts"),
            F.col("row_index").alias("seq"),
            F.lit(0).cast("bigint").alias("neg_file"),
        ).alias("rank"),
    )
    r = records.where(F.col("id").isNotNull()).select(
        *keys,
        F.lit("feed").alias("source"),
        "file_id",
        *cols,
        F.struct(
            F.lit(1).alias("is_feed"),
            F.col("extracted_at").alias("ts"),
            F.col("record_number").cast("bigint").alias("seq"),
            (-F.col("file_id")).alias("neg_file"),
        ).alias("rank"),
    )
    both = b.unionByName(r)
    ranking = (F.col("rank.ts").alias("extracted_at"), F.col("rank.seq").alias("record_number"))
    win = F.max_by(F.struct("source", "file_id", *cols, *ranking), F.col("rank"))
    return both.groupBy(*keys).agg(win.alias("w")).select(*keys, "w.*")


def listing_upsert_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing state with each id's latest record; the state table is rewritten."""
    state = merge_latest_by_id(listings(spark, tables_dir), good_feed_records(spark, tables_dir))
    wh = Warehouse(spark, new_run_dir(spark, "listing_state"))
    return wh.overwrite("listing_state", state).select("id", "source", "file_id", *UPSERT_COLUMNS)


LISTING_UPSERT_BY_ID_SQL = GOOD_RECORDS_SQL + """
, cand AS (
  SELECT id, 'base' AS source, NULL::BIGINT AS file_id, name, price, quantity_sold, rating_average, brand,
         current_seller, (0, NULL::TIMESTAMPTZ, row_index, 0::BIGINT) AS rk FROM listings WHERE id IS NOT NULL
  UNION ALL
  SELECT id, 'feed', file_id, name, price, quantity_sold, rating_average, brand, current_seller,
         (1, extracted_at, CAST(record_number AS BIGINT), -file_id) FROM good WHERE id IS NOT NULL)
SELECT id, arg_max(source, rk) AS source, arg_max_null(file_id, rk) AS file_id, arg_max_null(name, rk) AS name,
  arg_max_null(price, rk) AS price, arg_max_null(quantity_sold, rk) AS quantity_sold,
  arg_max_null(rating_average, rk) AS rating_average, arg_max_null(brand, rk) AS brand,
  arg_max_null(current_seller, rk) AS current_seller
FROM cand GROUP BY id
"""


def export_day() -> F.Column:
    """UTC day of extraction, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("extracted_at") / 86400).cast("int"))


def sold_records(records: DataFrame) -> DataFrame:
    """Records that name a product with a price and a number of units sold."""
    return records.where(
        F.col("id").isNotNull() & F.col("name").isNotNull() & (F.col("price") > 0) & (F.col("quantity_sold") >= 0)
    )


def brand_months(records: DataFrame) -> DataFrame:
    """Records, mean price and revenue per export month and brand."""
    return (
        sold_records(records)
        .withColumn("brand", normalize_text(F.col("brand")))
        .where(F.col("brand") != "")
        .groupBy(F.trunc(export_day(), "month").alias("month"), "brand")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg(F.col("price").cast("double")).alias("mean_price"),
            F.sum(F.col("price") * F.col("quantity_sold")).cast("decimal(38,2)").alias("revenue"),
        )
    )


def monthly_brand_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, mean price and revenue per export month and brand."""
    return brand_months(good_feed_records(spark, tables_dir))


MONTHLY_BRAND_SNAPSHOT_SQL = GOOD_RECORDS_SQL + f"""
, v AS (SELECT *, {normalized('brand')} AS nb FROM good
        WHERE id IS NOT NULL AND name IS NOT NULL AND price > 0 AND quantity_sold >= 0)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', extracted_at) AS DATE)) AS DATE) AS month, nb AS brand,
  count(*) AS records, avg(CAST(price AS DOUBLE)) AS mean_price,
  CAST(sum(price * quantity_sold) AS DECIMAL(38,2)) AS revenue
FROM v WHERE nb <> '' GROUP BY 1, 2
"""


def run_scripted_star_load(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Script-style star load from delivered files.

    Tables are created when missing; staging is emptied and reloaded from
    the parsed files; dimension inserts skip names already present; the
    fact is appended.  Returns the fact rows this run appended.
    """
    import uuid

    wh = Warehouse(spark, root)
    staged = as_staging(feed_csv.staging_load(feed))
    staging = wh.overwrite("staging", staged)
    empty_brand = wh_ops.build_dimension(staging.limit(0), BRAND).drop("first_row_index", "member_rows")
    empty_seller = wh_ops.build_dimension(staging.limit(0), SELLER).drop("first_row_index", "member_rows")
    brand = wh.ensure("dim_brand", empty_brand)
    brand = wh.append("dim_brand", wh_ops.new_members(brand, staging, BRAND))
    seller = wh.ensure("dim_seller", empty_seller)
    seller = wh.append("dim_seller", wh_ops.new_members(seller, staging, SELLER))
    ful = wh.read("dim_fulfillment") if wh.exists("dim_fulfillment") else wh.overwrite(
        "dim_fulfillment", wh_ops.fulfillment_dimension(spark)
    )
    # The letter keeps Spark from reading a batch name as a number.
    batch = f"b{uuid.uuid4().hex[:12]}"
    last = wh.read("fact_product_stats").agg(F.max("fact_id")).first()[0] if wh.exists("fact_product_stats") else None
    fact_rows = wh_ops.star_fact(staging, brand, seller, ful, 0 if last is None else last + 1)
    fact_all = wh.write_batch("fact_product_stats", batch, fact_rows)
    fact = fact_all.where(F.col("load_batch") == batch).drop("load_batch")
    counts = wh_ops.table_row_counts(
        {"staging": staging, "brand": brand, "seller": seller, "fulfillment": ful, "fact": fact_all}
    )
    wh.overwrite("report_row_counts", counts)
    wh.overwrite("report_status", wh_ops.load_status(counts))
    return wh_ops.star_fact_named(fact, brand, seller, ful)


def scripted_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Script-driven star load of every delivered file; the appended fact rows."""
    root = new_run_dir(spark, "scripted_star")
    return run_scripted_star_load(spark, feed_files(spark, tables_dir), root).select(*STAR_FACT_COLUMNS)


def dim_date_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension covering every day from the first to the last export.

    Days are UTC calendar days of ``extracted_at``; one row per day with
    its key (yyyymmdd), year, quarter, month, day, ISO weekday and a
    weekend flag.
    """
    feed = feed_files(spark, tables_dir)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("extracted_at") / 86400).cast("int"))
    span = feed.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    d = F.col("date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("date_key"),
        "date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        ((F.dayofweek(d) + 5) % 7 + 1).alias("iso_weekday"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


DIM_DATE_BUILD_SQL = """
WITH b AS (SELECT min(CAST(timezone('UTC', extracted_at) AS DATE)) AS lo,
                  max(CAST(timezone('UTC', extracted_at) AS DATE)) AS hi FROM feed_files),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, date,
  CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month,
  CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) AS INTEGER) AS iso_weekday, dayofweek(date) IN (0, 6) AS is_weekend
FROM d
"""

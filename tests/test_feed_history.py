"""Jobs over deliveries give the same whether files come at once or one by one,
in any order (made-up deliveries for the test)."""

import datetime

import pytest
from pyspark.sql import functions as F

from bazaarlake.plans import feed_history
from bazaarlake.plans.feed_history import current_summary, refresh_monthly_summaries, refresh_sellers, run_tracked_loads
from bazaarlake.sources import feed_csv
from bazaarlake.sources.schema import STAGING_NAMES
from bazaarlake.sources.warehouse_store import Warehouse
from tests.compare import assert_same

HEADER = ",".join(STAGING_NAMES)


def _record(product, price, seller="Shop A", quantity=1):
    return f",{product},Balo,,,{price},dropship,OEM,3,4.50,2,True,{seller},12,5,0,False,Balo,{quantity}"


def _file(file_id, name, extracted, received, *records):
    return file_id, name, datetime.datetime(2026, *extracted), datetime.datetime(2026, *received), "\n".join([HEADER, *records])


FILES = [
    _file(1, "jan.csv", (1, 5), (1, 5), _record(7, 100), _record(7, 120, "Shop B")),
    _file(2, "feb.csv", (2, 3), (2, 3), _record(7, 200), _record(8, 50)),
    _file(3, "late.csv", (1, 20), (2, 9), _record(7, 150, "shop a ")),
    _file(4, "feb.csv", (2, 3), (2, 4), _record(7, 999)),
    _file(5, "bad.csv", (2, 5), (2, 5), "#### export interrupted ####", "1,2"),
    _file(6, "empty.csv", (2, 6), (2, 6)),
]


def _feed(spark, files):
    return spark.createDataFrame(files, feed_csv.FEED_SCHEMA)


def _in_steps(spark, order, refresh):
    for n in range(1, len(order) + 1):
        refresh(_feed(spark, [FILES[i] for i in order[:n]]))


def test_monthly_summaries_file_by_file_equal_one_refresh(spark, tmp_path):
    whole, steps = Warehouse(spark, str(tmp_path / "whole")), Warehouse(spark, str(tmp_path / "steps"))
    refresh_monthly_summaries(_feed(spark, FILES), whole)
    # The second delivery of feb.csv comes first here, and must give way.
    _in_steps(spark, [3, 0, 1, 2], lambda feed: refresh_monthly_summaries(feed, steps))
    for table in ("product_months", "brand_months"):
        want = current_summary(whole, table)
        assert sorted(current_summary(steps, table).select(want.columns).collect()) == sorted(want.collect())
    january = current_summary(steps, "product_months").where("month = '2026-01-01'").first()
    assert (january.records, january.sellers, float(january.revenue)) == (3, 2, 370.0)
    batches = steps.read("refreshed_months").count()
    refresh_monthly_summaries(_feed(spark, FILES[:4]), steps)
    assert steps.read("refreshed_months").count() == batches


def test_monthly_summaries_share_the_parsed_records(spark, tmp_path, monkeypatch):
    plans = []
    for name in ("product_months", "brand_months"):
        def summary(records, build=getattr(feed_history, name)):
            plans.append(records._jdf.queryExecution().optimizedPlan().toString())
            return build(records)

        monkeypatch.setattr(feed_history, name, summary)
    refresh_monthly_summaries(_feed(spark, FILES), Warehouse(spark, str(tmp_path)))
    assert len(plans) == 2 and not any("from_csv" in plan for plan in plans)


def test_stopped_refresh_changes_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    refresh_monthly_summaries(_feed(spark, FILES[:1]), wh)
    before = current_summary(wh, "product_months").collect()
    # What a refresh leaves behind that stopped before it listed its months.
    wh.write_batch("summarised_files", "refresh00000001", spark.createDataFrame([(3,)], "file_id bigint"))
    wh.write_batch("product_months", "refresh00000001", wh.read("product_months").drop("load_batch").limit(0))
    assert current_summary(wh, "product_months").collect() == before
    refresh_monthly_summaries(_feed(spark, [FILES[0], FILES[2]]), wh)
    assert current_summary(wh, "product_months").first().records == 3


def test_tracked_loads_load_nothing_twice(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    run_tracked_loads(_feed(spark, FILES[:2]), wh)
    run_tracked_loads(_feed(spark, FILES), wh)
    run_tracked_loads(_feed(spark, FILES), wh)
    log = {r.file_id: (r.records, r.rejected, r.fact_rows, r.success_rate, r.status) for r in wh.read("load_log").collect()}
    assert log == {
        1: (2, 0, 2, 100.0, "success"),
        2: (2, 0, 2, 100.0, "success"),
        3: (1, 0, 1, 100.0, "success"),
        4: (1, 0, 0, 0.0, "skipped"),
        5: (2, 2, 0, 0.0, "failure"),
        6: (0, 0, 0, 0.0, "failure"),
    }
    facts = wh.read("fact_product_stats")
    assert {r.file_id: r["count"] for r in facts.groupBy("file_id").count().collect()} == {1: 2, 2: 2, 3: 1}
    assert facts.select("fact_id").distinct().count() == 5
    assert {(r.file_id, r.reason) for r in wh.read("quarantine").collect()} == {(5, "too_few_fields")}


def test_price_history_puts_a_late_file_in_its_place(spark):
    base = spark.createDataFrame([(0, 7, None), (1, 7, 100)], "row_index bigint, id bigint, price int")
    base = base.withColumn("price", F.col("price").cast("decimal(15,2)"))
    records = feed_csv.good_records(feed_csv.first_deliveries(_feed(spark, FILES)))
    rows = feed_history.history.price_history(base, records).where("id = 7").orderBy("version").collect()
    assert [(r.version, float(r.price), r.is_current) for r in rows] == [(1, 100, False), (2, 120, False), (3, 150, False), (4, 200, True)]
    assert rows[0].valid_from is None and rows[-1].valid_to is None
    assert all(a.valid_to == b.valid_from for a, b in zip(rows, rows[1:]))
    assert rows[1].change_pct == pytest.approx(20)


def test_sellers_keep_their_ids_and_join_once(spark, tmp_path):
    members = spark.createDataFrame(
        [(4, "SHOP A", datetime.datetime(2025, 1, 1)), (9, "Quiet", datetime.datetime(2025, 1, 1))],
        "seller_id bigint, seller_name string, created_date timestamp",
    )
    wh = Warehouse(spark, str(tmp_path))
    first, again = (sorted(refresh_sellers(members, _feed(spark, FILES), wh).collect()) for _ in range(2))
    assert first == again
    got = {r.seller_key: (r.seller_id, r.seller_name, r.records, r.seller_status) for r in first}
    assert got == {"quiet": (9, "Quiet", 0, "Inactive"), "shop a": (4, "SHOP A", 4, "Active"), "shop b": (10, "Shop B", 1, "Inactive")}


def test_seller_status_matches_sql(spark, sf_small, odd):
    for tables_dir in (sf_small, odd):
        status = feed_history.seller_status_refresh(spark, tables_dir).cache()
        assert status.select("seller_id").distinct().count() == status.count()
        assert_same(status.drop("seller_id", "seller_name"), feed_history.SELLER_STATUS_SQL, tables_dir)

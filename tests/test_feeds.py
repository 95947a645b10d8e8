"""Delivered-CSV parsing on bodies built here (made-up listings for the test)."""

import datetime

from bazaarlake.sources import feed_csv
from bazaarlake.sources.schema import STAGING_NAMES

HEADER = ",".join(STAGING_NAMES)


def _record(row_index, name='Balo "Pro", 15 inch', price="102000.0", extra=None, drop=0):
    fields = [
        str(row_index), "1001", '"' + name.replace('"', '""') + '"', '"dòng 1\ndòng 2"', "120000", price,
        "dropship", "OEM", "3", "4.50", "2", "True", "Shop A", "12", "5", "0", "False", "Balo", "7",
    ]
    if drop:
        fields = fields[:-drop]
    if extra is not None:
        fields.append(extra)
    return ",".join(fields)


def _feed(spark, body, sep="\n"):
    ts = datetime.datetime(2026, 3, 1, 12, 0)
    text = sep.join([HEADER, *body]) + sep
    return spark.createDataFrame([(1, "f.csv", ts, ts, text)], feed_csv.FEED_SCHEMA)


def test_records_keep_quoted_commas_quotes_and_newlines(spark):
    for sep in ("\n", "\r\n"):
        df = feed_csv.staging_load(_feed(spark, [_record(0), _record(1, price="NA")], sep))
        rows = df.orderBy("record_number").collect()
        assert [r.record_number for r in rows] == [0, 1]
        assert rows[0].name == 'Balo "Pro", 15 inch'
        assert rows[0].description == "dòng 1\ndòng 2"
        assert float(rows[0].price) == 102000.0 and rows[1].price is None
        assert rows[0].pay_later is True and rows[0].has_video is False


def test_quarantine_reasons(spark):
    body = [_record(0), _record(1, drop=2), _record(2, extra="x"), _record(3, price="12k"), "#### export interrupted ####"]
    got = {r.record_number: r.reason for r in feed_csv.quarantine(_feed(spark, body)).collect()}
    assert got == {1: "too_few_fields", 2: "too_many_fields", 3: "bad_value", 4: "too_few_fields"}


def test_each_record_is_parsed_once(spark):
    good = feed_csv.good_records(_feed(spark, [_record(0), _record(1, price="12k")]))
    assert good._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
    assert [r.record_number for r in good.collect()] == [0]


def test_tolerant_read_pads_short_and_skips_long(spark):
    body = [_record(0), _record(1, drop=2), _record(2, extra="x")]
    rows = {r.record_number: r for r in feed_csv.tolerant_read(_feed(spark, body)).collect()}
    assert set(rows) == {0, 1}
    assert rows[1].category is None and rows[1].quantity_sold is None and rows[1].has_video == "False"


def test_typed_load_keeps_junk_lines_as_null_rows(spark):
    body = [_record(0), "#### export interrupted ####"]
    rows = feed_csv.staging_load(_feed(spark, body)).orderBy("record_number").collect()
    assert rows[1].row_index is None and rows[1].id is None


def test_first_delivery_wins(spark):
    t0 = datetime.datetime(2026, 1, 1)
    rows = [(5, "a.csv", t0, t0 + datetime.timedelta(days=2), "x"), (3, "a.csv", t0, t0 + datetime.timedelta(days=1), "x")]
    feed = spark.createDataFrame(rows, feed_csv.FEED_SCHEMA)
    assert [r.file_id for r in feed_csv.first_deliveries(feed).collect()] == [3]

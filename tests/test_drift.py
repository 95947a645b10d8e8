"""Drift between made-up base rows and monthly records."""

import datetime

import pytest

from bazaarlake.operators.drift import FEATURES, monthly_drift

COLUMNS = (
    "price double, rating_average double, review_count int, quantity_sold bigint, discount_rate double, "
    "brand string, category string, current_seller string"
)
MAY, JUNE = datetime.date(2026, 5, 1), datetime.date(2026, 6, 1)


def _row(price, brand):
    return price, 4.0, None, 1, 0.0, brand, None, "shop"


def _report(spark, base, records):
    months = spark.createDataFrame([(m, *_row(p, b)) for m, p, b in records], f"month date, {COLUMNS}")
    rows = monthly_drift(spark.createDataFrame([_row(*b) for b in base], COLUMNS), months).collect()
    return {(r.month, r.feature): (r.records, r.drift, r.unseen_share) for r in rows}


def test_largest_gap_and_unseen_values(spark):
    base = [(1.0, "a"), (2.0, "a"), (4.0, "c"), (5.0, "c")]
    got = _report(spark, base, [(MAY, 3.0, "b"), (MAY, 9.0, "a"), (JUNE, 1.0, "a")])
    assert len(got) == 2 * len(FEATURES)
    # Price 3 lies within the range of the base although no row has it; 9 lies outside.
    assert got[MAY, "price"] == (2, 0.5, 0.5)
    assert got[MAY, "brand"] == (2, 0.5, 0.5)
    assert got[JUNE, "price"] == (1, 0.75, 0.0)
    assert got[JUNE, "review_count"] == (1, 0.0, 0.0)


def test_without_base_rows_or_records(spark):
    assert _report(spark, [], [(MAY, 3.0, "b")])[MAY, "price"] == (1, None, None)
    assert _report(spark, [(1.0, "a")], []) == {}


def test_equal_rows_do_not_drift(spark):
    rows = [(float(i % 7), "abc"[i % 3]) for i in range(50)]
    got = _report(spark, rows, [(MAY, *r) for r in rows])
    assert all(drift == pytest.approx(0) and unseen == 0 for _, drift, unseen in got.values())

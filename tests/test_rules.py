"""Edge cases of the column rules, warehouse members, splits and metrics on
small rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlake.functions import (
    brand_type,
    conform_fulfillment,
    discount_rate,
    fold_key,
    normalize_text,
    price_segment,
    product_name,
    rating_class,
    round_half_even,
    snowflake_fulfillment,
)
from bazaarlake.operators import features, models, warehouse
from bazaarlake.operators.warehouse import BRAND


def _col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"row_index bigint, v {dtype}")


def _apply(spark, values, expr, dtype="string"):
    df = _col(spark, values, dtype)
    return [r.out for r in df.select("row_index", expr(F.col("v")).alias("out")).orderBy("row_index").collect()]


def test_normalize_text(spark):
    assert _apply(spark, [" OEM\t", None, "  ", " Balo　"], normalize_text) == ["oem", "unknown", "", "balo"]


def test_discount_rate(spark):
    df = spark.createDataFrame(
        [(75.0, 100.0), (150.0, 100.0), (75.0, 0.0), (75.0, None), (None, 100.0)], "p double, o double"
    )
    got = [r.d for r in df.select(discount_rate(F.col("p"), F.col("o")).alias("d")).collect()]
    assert got[:4] == [0.25, -0.5, 0.0, 0.0] and got[4] is None


def test_price_segment(spark):
    from decimal import Decimal

    vals = [Decimal(v) if v is not None else None for v in ("0", "100000", "100000.01", "500000", "2000000", "2000001")] + [None]
    got = _apply(spark, vals, price_segment, "decimal(15,2)")
    assert got == [None, "<100k", "100k-500k", "100k-500k", "500k-2M", ">2M", None]


def test_brand_type(spark):
    assert _apply(spark, [" oem ", "No Brand", "", None, "Acme", "OEM\t"], brand_type) == [
        "OEM", "Generic", "Generic", "Generic", "Branded", "Branded",
    ]


def test_product_name(spark):
    long = "é" * 501
    got = _apply(spark, [long, "  ", None, " a\tb "], product_name)
    assert got[0] == "é" * 500 and got[1:] == ["Unnamed Product", "Unnamed Product", "a\tb"]


def test_rating_class(spark):
    got = _apply(spark, [0.0, 2.0, 4.0, 5.0, 5.5, None, 0.01], rating_class, "double")
    assert got == ["Khong_danh_gia", "Thap", "Trung_binh", "Cao", "Khong_danh_gia", "Khong_danh_gia", "Thap"]


def test_fulfillment_rules(spark):
    vals = [None, "pickup", "DROPSHIP", " dropship", "seller_delivery  ", "Unknown"]
    assert _apply(spark, vals, conform_fulfillment) == [
        "unknown", "unknown", "dropship", "unknown", "seller_delivery", "unknown",
    ]
    assert _apply(spark, vals, snowflake_fulfillment) == ["dropship", None, "dropship", None, "seller_delivery", "unknown"]


def test_fold_key_ignores_case_accents_and_trailing_spaces(spark):
    assert _apply(spark, ["Túi", "TUI  ", "Đồ", "tui\t"], fold_key) == ["tui", "tui", "do", "tui\t"]


def test_rounding_half_even(spark):
    df = spark.createDataFrame([(2.5, 1.015, 3.5)], "a double, b double, c double")
    r = df.select(round_half_even(F.col("a")), round_half_even(F.col("b"), 2), round_half_even(F.col("c"))).first()
    assert tuple(r) == (2.0, 1.01, 4.0)


def _staging(spark, brands):
    rows = [(i, 100 + i, b) for i, b in enumerate(brands)]
    return spark.createDataFrame(rows, "row_index bigint, id bigint, brand string")


def test_dimension_merges_spellings_and_keeps_first(spark):
    dim = warehouse.build_dimension(_staging(spark, ["Túi", "TUI", " tui ", None, ""]), BRAND)
    got = sorted((r.brand_id, r.brand_name) for r in dim.collect())
    assert got == [(1, "Túi"), (2, "Unknown")]


def test_new_members_are_idempotent(spark):
    batch = _staging(spark, ["Acme", "acme ", "Zeta"])
    dim = warehouse.build_dimension(batch, BRAND).select("brand_id", "brand_name", "brand_type")
    assert warehouse.new_members(dim, batch, BRAND).count() == 0
    more = _staging(spark, ["ZETA", "Nova"])
    added = warehouse.new_members(dim, more, BRAND).collect()
    assert [(r.brand_id, r.brand_name) for r in added] == [(3, "Nova")]


@pytest.mark.parametrize("facts,status", [(91, "success"), (90, "partial_loss"), (70, "failure")])
def test_etl_integrity_grades(spark, facts, status):
    staging = spark.range(100)
    fact = spark.range(facts)
    row = warehouse.etl_integrity(staging, fact).first()
    assert row.status == status and row.success_rate == pytest.approx(facts)


def test_etl_integrity_empty_staging(spark):
    row = warehouse.etl_integrity(spark.range(0), spark.range(0)).first()
    assert row.success_rate == 0.0 and row.status == "failure"


def test_standardize_population_std_and_constant(spark):
    df = spark.createDataFrame([(0.0, 5.0), (1.0, 5.0), (4.0, 5.0), (6.0, 5.0)], "x double, c double")
    out = features.standardize(df, df, ["x", "c"]).collect()
    std = float(np.std([0, 1, 4, 6]))
    assert std == pytest.approx(2.384848, abs=1e-6)
    assert [r.x for r in out] == pytest.approx([(v - 2.75) / std for v in (0, 1, 4, 6)])
    assert all(r.c == 0.0 for r in out)


def test_label_codes_sorted_with_nan(spark):
    df = spark.createDataFrame(
        [(0, "z", "c", "s"), (1, "a", None, "s"), (2, None, "c", "s")],
        "row_index bigint, brand string, category string, current_seller string",
    )
    got = {r.row_index: r.brand_encoded for r in features.label_codes(df).collect()}
    assert got == {0: 2, 1: 0, 2: 1}


def test_split_sizes_and_reproducibility(spark):
    df = spark.range(5361).withColumnRenamed("id", "row_index")
    a = features.train_test_split(df)
    assert a.where("is_test").count() == 1073
    b = features.train_test_split(df.repartition(7))
    assert a.where("is_test").select("row_index").exceptAll(b.where("is_test").select("row_index")).count() == 0


def test_stratified_split_quotas(spark):
    rows = [(i, "A" if i < 70 else ("B" if i < 95 else "C")) for i in range(100)]
    df = spark.createDataFrame(rows, "row_index bigint, rating_class string")
    got = {r.rating_class: r.n for r in features.stratified_split(df, "rating_class").where("is_test").groupBy("rating_class").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"A": 14, "B": 5, "C": 1}


def test_regression_metrics_against_numpy(spark):
    rng = np.random.default_rng(1)
    y = rng.normal(10, 3, 50)
    p = y + rng.normal(0, 1, 50)
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(y, p))], "row_index bigint, actual double, prediction double")
    m = models.regression_metrics(df).first()
    assert m.r2 == pytest.approx(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert m.rmse == pytest.approx(math.sqrt(((y - p) ** 2).mean()))


def test_knn_regression_against_brute_force(spark):
    rng = np.random.default_rng(5)
    cols = models.FEATS
    x = np.round(rng.normal(size=(80, len(cols))), 1)
    t = rng.normal(size=80)
    rows = [(i, *map(float, x[i]), float(t[i])) for i in range(80)]
    df = spark.createDataFrame(rows, "row_index bigint, " + ", ".join(f"{c} double" for c in cols) + ", revenue double")
    train, test = df.where("row_index < 60"), df.where("row_index >= 60")
    got = {r.row_index: r.prediction for r in models.knn_regress(train, test)[0].collect()}
    mu, sd = x[:60].mean(0), x[:60].std(0)
    z = (x - mu) / np.where(sd > 0, sd, 1)
    for i in range(60, 80):
        d = np.sqrt(((z[:60] - z[i]) ** 2).sum(1))
        order = np.lexsort((np.arange(60), d))[:5]
        assert got[i] == pytest.approx(t[order].mean())

"""Cases that once went wrong, on small rows made up for the tests."""

import datetime

import numpy as np
import pytest

from bazaarlake.operators import cleaning, features
from bazaarlake.operators.graph import connected_components
from bazaarlake.plans import feed_jobs, segmentation
from bazaarlake.sources import feed_csv
from bazaarlake.sources.schema import STAGING_NAMES
from bazaarlake.sources.tables import listings
from tests.conftest import data_root


def _feed(spark, *records):
    body = "\n".join([",".join(STAGING_NAMES), *records]) + "\n"
    now = datetime.datetime(2026, 2, 1)
    return spark.createDataFrame([(1, "a.csv", now, now, body)], feed_csv.FEED_SCHEMA)


def _record(name, product=10):
    return f"0,{product},{name},text,200000,150000,dropship,Acme,1,4.00,2,True,Shop,10,3,0,False,Balo,1"


def test_a_quote_within_a_field_is_text(spark):
    feed = _feed(spark, _record('Balo 15" den'), _record('"Balo, ""16"" \nden"'), _record('Vali 20" do'))
    assert [r.name for r in feed_csv.good_records(feed).orderBy("record_number").collect()] == ['Balo 15" den', 'Balo, "16" \nden', 'Vali 20" do']


def test_inferred_read_pads_short_records(spark):
    rows = feed_csv.inferred_read(_feed(spark, _record("Balo"), "1,11,Vali")).orderBy("record_number").collect()
    assert [(r.id, r.name, r.price) for r in rows] == [(10, "Balo", 150000), (11, "Vali", None)]


def test_fact_keys_stay_unique_over_appends(spark, tmp_path):
    for product in (10, 11):
        feed_jobs.run_scripted_star_load(spark, _feed(spark, *[_record("Balo", product)] * 3), str(tmp_path))
    fact = spark.read.parquet(str(tmp_path / "fact_product_stats"))
    assert fact.count() == fact.select("fact_id").distinct().count() == 6


def test_equal_class_remainders_go_to_the_first_name(spark):
    table = spark.createDataFrame([("A",)] + [("B",)] * 2 + [("C",)] * 22, "c string")
    assert {r.c: r._quota for r in features.class_quotas(table, "c").collect()} == {"A": 0, "B": 1, "C": 4}


@pytest.mark.parametrize(("shape", "in_one_task"), [("chain", 1000), ("star", 1000), ("random", 1000), ("chain", 8), ("star", 0)])
def test_components_of_any_shape(spark, shape, in_one_task):
    random = np.random.default_rng(1)
    links = {
        "chain": [(i, i + 1) for i in range(60)],
        "star": [(0, i) for i in range(1, 60)],
        "random": [tuple(map(int, pair)) for pair in random.integers(0, 400, (250, 2))],
    }[shape]
    smallest = {n: n for pair in links for n in pair if pair[0] != pair[1]}
    for _ in smallest:
        before = dict(smallest)
        for a, b in links:
            if a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if before == smallest:
            break
    found = connected_components(spark.createDataFrame(links, "src bigint, dst bigint"), in_one_task=in_one_task)
    assert {r.node: r.component for r in found.collect()} == smallest


@pytest.mark.parametrize(("points", "labels"), [("kmeans_points", "kmeans_segments"), ("dbscan_points", "dbscan_segments")])
def test_scatter_points_are_the_cleaned_rows_with_their_cluster(spark, points, labels):
    folder = f"{data_root()}/sf0.001"
    cluster = {r[0]: r[1] for r in getattr(segmentation, labels)(spark, folder).collect()}
    clean = cleaning.clean_listings(listings(spark, folder)).collect()
    found = getattr(segmentation, points)(spark, folder).collect()
    expected = [(r.row_index, cluster[r.row_index], r.price / 1000, r.quantity_sold, r.rating_average, r.favourite_count) for r in clean]
    assert found and sorted(map(tuple, found)) == sorted(expected)

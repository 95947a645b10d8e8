"""Physical plans of the report jobs: JVM-only expressions, filters pushed
into the Parquet scan and only the needed columns read."""

import pytest

from bazaarlake.plans import quality_checks, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.clean_listings,
        reports.revenue_by_brand,
        reports.rating_by_fulfillment,
        reports.brand_fulfillment_revenue_pivot,
        reports.category_performance,
        reports.seller_performance,
        quality_checks.dashboard_refresh,
        quality_checks.missing_counts,
    ],
)
def test_report_plans_stay_in_the_jvm(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_cleaning_filters_reach_the_scan(spark, sf_small):
    # Plans must read the files, not a cache left by another test.
    spark.catalog.clearCache()
    # Print the scan's metadata in full instead of cutting it at 100 characters.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(reports.revenue_by_brand(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for pushed in ("IsNotNull(id)", "IsNotNull(name)", "IsNotNull(price)", "GreaterThan(price", "GreaterThanOrEqual(quantity_sold"):
        assert pushed in plan, plan
    scan = plan[plan.index("ReadSchema"):]
    assert "description" not in scan.split("\n")[0]


@pytest.mark.parametrize(
    "job",
    [
        reports.brand_fulfillment_revenue_pivot,
        reports.top_brand_rows,
        reports.price_categories,
        quality_checks.catalog_stats,
    ],
)
def test_no_cartesian_or_nested_loop_joins(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, plan


def test_star_fact_joins_are_equi_joins(spark, sf_small):
    from bazaarlake.plans import warehouse_loads

    plan = _plan(warehouse_loads.star_fact_build(spark, sf_small))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan

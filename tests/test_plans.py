"""Physical plans of the core jobs: filters reach the scan, lookups broadcast, no Python in the models."""

from __future__ import annotations

import pytest

from ridelake.plans import facts, revenue, staging, trip_questions
from ridelake.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def fact_plan(spark, sf01):
    green = staging.stage_green(read_table(spark, sf01, "green_trips"))
    yellow = staging.stage_yellow(read_table(spark, sf01, "yellow_trips"))
    dim = staging.dim_zones(read_table(spark, sf01, "taxi_zones"))
    return revenue.monthly_zone_revenue(facts.fact_trips(green, yellow, dim))


def test_models_run_without_python(fact_plan):
    plan = executed(fact_plan)
    assert not any(node in plan for node in PYTHON_NODES)


def test_zone_roles_are_broadcast(fact_plan):
    plan = executed(fact_plan)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_dedup_limits_rows_before_the_shuffle(fact_plan):
    plan = executed(fact_plan)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_vendor_filter_is_pushed_to_the_scan(fact_plan):
    assert "PushedFilters: [IsNotNull(VendorID)]" in executed(fact_plan)


def test_date_range_is_pushed_and_columns_pruned(spark, sf01):
    df = trip_questions.longest_distance_by_day_job(spark, sf01)
    plan = executed(df)
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in plan


def test_top_k_without_a_full_sort(spark, sf01):
    plan = executed(trip_questions.least_frequent_zones_job(spark, sf01))
    assert "TakeOrderedAndProject" in plan


def test_aggregates_combine_map_side(spark, sf01):
    plan = executed(trip_questions.top_boroughs_job(spark, sf01, threshold=0.0))
    assert "partial_sum" in plan and "BroadcastHashJoin" in plan

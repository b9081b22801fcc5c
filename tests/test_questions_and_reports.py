"""Trip questions and revenue reports against reference SQL, on the scale tables and the odd-rows tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck, rows_from_duck, rows_from_spark
from ridelake.plans import reports, trip_questions
from ridelake.plans.sql import model_sql

RAW_QUERIES = {
    "trips_on_day": trip_questions.trips_on_day_job,
    "longest_distance_by_day": trip_questions.longest_distance_by_day_job,
    "top_boroughs": trip_questions.top_boroughs_job,
    "largest_tip_by_dropoff": trip_questions.largest_tip_by_dropoff_job,
    "longest_duration_by_day": trip_questions.longest_duration_by_day_job,
    "least_frequent_zones": trip_questions.least_frequent_zones_job,
    "base_id_code": trip_questions.base_id_code_job,
    "trip_counts": trip_questions.trip_counts_job,
    "distinct_pickup_zones": trip_questions.distinct_pickup_zones_job,
    "monthly_revenue_report": reports.monthly_revenue_report_job,
    "hourly_zone_revenue": reports.hourly_zone_revenue_job,
    "service_revenue_compare": reports.service_revenue_compare_job,
}


def test_service_monthly_trips(spark, sf01):
    df = reports.service_monthly_trips_job(spark, sf01)
    assert_same_rows(rows_from_spark(df), rows_from_duck(duck(sf01), model_sql("service_monthly_trips")))


def test_small_threshold_lists_boroughs(spark, sf01):
    from pyspark.sql import functions as F
    from ridelake.sources.tables import read_table
    busiest = (read_table(spark, sf01, "green_trips").groupBy(F.to_date("lpep_pickup_datetime").alias("d"))
               .count().orderBy(F.col("count").desc(), "d").first().d)
    df = trip_questions.top_boroughs_job(spark, sf01, day=busiest, threshold=100.0)
    got = df.collect()
    assert got and all(r.sum_total_amount > 100.0 for r in got)
    assert [r.sum_total_amount for r in got] == sorted([r.sum_total_amount for r in got], reverse=True)


def test_base_id_examples(spark):
    from ridelake.functions.expressions import base_id
    df = spark.createDataFrame([("B00123",), ("B04410",), ("b02682 ",), ("Bxyz",), (None,), ("B",)], "b string")
    got = [r[0] for r in df.select(base_id("b")).collect()]
    assert got == ["a/07b", "s/113a", "a/a7a", None, None, None]


def test_dashboard_tiles_totals(spark, sf01):
    df = reports.dashboard_tiles_job(spark, sf01)
    rows = df.collect()
    total = [r.trips for r in rows if r.tile == "total"][0]
    for tile in ("day_service", "service", "zone", "month"):
        assert sum(r.trips for r in rows if r.tile == tile) == total
    assert abs(sum(r.share for r in rows if r.tile == "service") - 1.0) < 1e-9


def test_dashboard_tiles_match_reference_sql(spark, sf01):
    df = reports.dashboard_tiles_job(spark, sf01)
    assert_same_rows(rows_from_spark(df), rows_from_duck(duck(sf01), model_sql("dashboard_tiles")))

"""Fleet reports against reference SQL on the scale tables and the odd-rows tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck, rows_from_duck, rows_from_spark
from ridelake.plans import fleet_reports
from ridelake.plans.sql import model_sql, query_sql

RAW = {"hvfhv_monthly_trips": fleet_reports.hvfhv_monthly_trips,
       "fhv_base_monthly_trips": fleet_reports.fhv_base_monthly_trips,
       "trip_anomaly_counts": fleet_reports.trip_anomaly_counts}


@pytest.mark.parametrize("name", sorted(RAW))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_raw_reports(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(rows_from_spark(RAW[name](spark, path)), rows_from_duck(duck(path), query_sql(name)))


def test_borough_flows(spark, sf01):
    df = fleet_reports.borough_flows_job(spark, sf01)
    assert_same_rows(rows_from_spark(df), rows_from_duck(duck(sf01), model_sql("borough_flows")))


def test_base_normalization(spark):
    df = spark.createDataFrame([("b01234 ", None, None), ("B01234", None, 5)],
                               "dispatching_base_num string, pickup_datetime timestamp_ntz, PUlocationID long")
    rows = fleet_reports.base_monthly_trips(df).collect()
    assert [(r.base_num, r.trips, r.trips_without_pickup_zone) for r in rows] == [("B01234", 2, 1)]

"""Zone, airport, booking and travel-time reports and the warehouse load against plain SQL in DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck, rows_from_duck, rows_from_spark
from ridelake.plans import travel_times, warehouse, zone_reports
from ridelake.plans.sql import query_sql

JOBS = {"hvfhv_zone_demand": zone_reports.hvfhv_zone_demand, "airport_trips_report": zone_reports.airport_trips_report,
        "zone_pair_travel_times": travel_times.zone_pair_travel_times, "lake_to_warehouse_append": warehouse.lake_to_warehouse_append}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(rows_from_spark(JOBS[name](spark, path)), rows_from_duck(duck(path), query_sql(name)))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_raw_trip_is_accounted_for(spark, request, folder):
    from ridelake.plans.models import fact_trips

    path = request.getfixturevalue(folder)
    rows = zone_reports.fact_load_reconciliation(spark, path).collect()
    assert all(r.raw_rows == r.missing_vendor + r.repeated_key + r.unknown_zone + r.fact_rows for r in rows)
    facts = {(r.service_type, str(r.m)): r["count"] for r in fact_trips(spark, path).groupBy("service_type", spark_month()).count().collect()}
    assert {(r.service_type, str(r.trip_month)): r.fact_rows for r in rows if r.fact_rows} == facts
    con = duck(path)
    for service, prefix in (("Green", "lpep"), ("Yellow", "tpep")):
        table = f"{service.lower()}_trips"
        total, missing, pairs = con.execute(f"SELECT count(*), count(*) - count(VendorID), (SELECT count(*) FROM (SELECT DISTINCT VendorID, {prefix}_pickup_datetime FROM {table} WHERE VendorID IS NOT NULL)) FROM {table}").fetchone()
        own = [r for r in rows if r.service_type == service]
        assert (sum(r.raw_rows for r in own), sum(r.missing_vendor for r in own), sum(r.repeated_key for r in own)) == (total, missing, total - missing - pairs)


def spark_month():
    from pyspark.sql import functions as F

    return F.trunc(F.to_date("pickup_datetime"), "month").alias("m")

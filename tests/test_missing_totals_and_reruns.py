"""Groups without a total, months converted or emptied before, and columns that keep their type."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from ridelake.plans import data_tests, models, reports, revenue
from ridelake.sinks.tables import append_evolving
from ridelake.sources.tables import read_table
from ridelake.workspace import Workspace


def facts_with_a_missing_total(run):
    """Made-up facts, one group of which has no total."""
    columns = "pickup_zone string, pickup_datetime timestamp_ntz, service_type string, trip_id string, passenger_count long, trip_distance decimal(38,9)"
    rows = [("Here", dt.datetime(2020, 1, 5), "Green", "a", 1, None), ("There", dt.datetime(2020, 1, 5), "Green", "b", 2, None)]
    facts = run.spark.createDataFrame(rows, columns)
    for measure in revenue.ZONE_REVENUE_MEASURES:
        facts = facts.selectExpr("*", f"cast(case when pickup_zone = 'Here' then 1 end as decimal(38,9)) as {measure}")
    run._model_fact_trips = facts
    return run


def test_a_group_without_a_total_stays_and_is_reported(spark, sf01, caplog):
    run = facts_with_a_missing_total(models.TripModels.for_run(spark, sf01, "missing_total"))
    with caplog.at_level(logging.ERROR):
        assert [r.revenue_zone for r in run.revenue_errors().collect()] == ["There"]
    assert "There" in caplog.text and run.monthly_zone_revenue().count() == 2


def test_a_failed_build_returns_its_test_rows(spark, sf01, monkeypatch):
    whole = models.TripModels.for_run.__func__
    runs = []
    monkeypatch.setattr(models.TripModels, "for_run", classmethod(lambda cls, *a: runs.append(facts_with_a_missing_total(whole(cls, *a))) or runs[-1]))
    found = {r.test_name: r.status for r in data_tests.build_models_with_tests(spark, sf01).collect()}
    assert len(found) == 6 and found["not_null_monthly_zone_revenue_revenue_monthly_total_amount"] == "error"
    assert spark.table(runs[0].workspace.table("build_state")).first().state == "failed"


def test_backfill_empties_months_without_trips(spark, sf01, tmp_path):
    green, yellow = (read_table(spark, sf01, f"{s}_trips") for s in ("green", "yellow"))
    report = revenue.monthly_revenue_report(revenue.report_input(green, yellow))
    report.write.partitionBy("revenue_month").parquet(f"{tmp_path}/report")
    for name, trips, pickup in (("green", green, "lpep_pickup_datetime"), ("yellow", yellow, "tpep_pickup_datetime")):
        trips.where(f"date_trunc('month', {pickup}) <> timestamp '2020-02-01'").write.parquet(f"{tmp_path}/{name}")
    before = reports.read_report_table(spark, f"{tmp_path}/report").groupBy("revenue_month").count().collect()
    after = reports.backfill_revenue_report(spark, f"{tmp_path}/green", f"{tmp_path}/yellow", f"{tmp_path}/report", f"{tmp_path}/staged", "2020-01", "2020-03")
    assert {tuple(r) for r in before if r[0] != dt.datetime(2020, 2, 1)} == {tuple(r) for r in after.groupBy("revenue_month").count().collect()} != {tuple(r) for r in before}


def test_appends_add_columns_and_refuse_types_that_do_not_fit(spark):
    table = Workspace.for_run(spark, "appends").table("t")
    append_evolving(spark.createDataFrame([(1, "a")], "n long, s string"), table)
    append_evolving(spark.createDataFrame([(2.5, 2)], "x double, N int"), table)
    assert {tuple(r) for r in spark.table(table).collect()} == {(1, "a", None), (2, None, 2.5)}
    with pytest.raises(ValueError, match="doesn't fit"):
        append_evolving(spark.createDataFrame([("b",)], "n string"), table)

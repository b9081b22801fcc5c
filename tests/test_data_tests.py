"""Data tests and profiles against reference SQL and planted faults."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, duck, rows_from_duck, rows_from_spark
from ridelake.operators import quality
from ridelake.plans import data_tests
from ridelake.plans.sql import model_sql, query_sql


@pytest.mark.parametrize("name", ["dq_zone_relationships", "dq_accepted_payment_types", "source_freshness"])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_raw_checks_match_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    df = getattr(data_tests, name)(spark, path)
    assert_same_rows(rows_from_spark(df), rows_from_duck(duck(path), query_sql(name)))


@pytest.mark.parametrize("name", ["dq_unique_trip_id", "model_build_with_tests"])
def test_model_checks_match_reference_sql(spark, sf01, name):
    fn = data_tests.build_models_with_tests if name == "model_build_with_tests" else getattr(data_tests, name)
    df = fn(spark, sf01)
    assert_same_rows(rows_from_spark(df), rows_from_duck(duck(sf01), model_sql(name)))


def test_table_profile(spark, sf01):
    rows = data_tests.table_profile(spark, sf01).orderBy("position").collect()
    assert len(rows) == 18
    assert rows[0].column_name == "VendorID" and rows[0].data_type == "int"
    assert rows[1].data_type == "timestamp_ntz"
    con = duck(sf01)
    total = con.execute("SELECT count(*) FROM yellow_trips").fetchall()[0][0]
    nn = con.execute("SELECT count(VendorID), count(total_amount) FROM yellow_trips").fetchall()[0]
    assert all(r.rows == total for r in rows)
    assert rows[0].non_null == nn[0] and rows[16].non_null == nn[1]


def test_planted_faults_are_found(spark):
    df = spark.createDataFrame([(1, 1), (1, 9), (2, None), (None, 3), (3, 7)], "id int, pay int")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    assert sorted(r.id for r in quality.find_repeats(df, "id").collect()) == [1]
    assert sorted((r.id, r.rows) for r in quality.find_orphans(df, "id", parent, "id").collect()) == [(3, 1)]
    assert sorted(r.pay for r in quality.find_unaccepted(df, "pay", [1, 3]).collect()) == [7, 9]
    checks = [(quality.Check("not_null", "m", "id", severity="error"), df),
              (quality.Check("unique", "m", "id"), df)]
    got = {r.test_name: (r.failures, r.status) for r in quality.run_checks(checks).collect()}
    assert got == {"not_null_m_id": (1, "error"), "unique_m_id": (1, "warn")}


def test_freshness_thresholds(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 20, 6, 0),)], "t timestamp_ntz")
    row = quality.freshness(df, "s", "t", dt.datetime(2021, 1, 21), 12, 24).first()
    assert row.age_hours == 18.0 and row.status == "warn"


def test_row_assertion_fails_the_job(spark):
    from pyspark.sql.functions import col
    df = spark.createDataFrame([(1,), (0,)], "n int")
    with pytest.raises(Exception):
        quality.assert_no_rows(df, col("n") == 0, "zero found").count()
    assert quality.assert_no_rows(df, col("n") < 0, "negative").count() == 2

"""The trip model chain (staging, zone dimension, facts, monthly zone revenue) against reference SQL."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, rows_from_duck, rows_from_spark
from ridelake.plans import incremental, models
from ridelake.plans.models import TripModels
from ridelake.plans.sql import model_sql

MODELS = ["stg_green", "stg_yellow", "dim_zones", "fact_trips", "monthly_zone_revenue"]


@pytest.mark.parametrize("name", MODELS)
def test_model_matches_reference_sql(spark, sf01, name):
    df = getattr(models, name)(spark, sf01)
    expected = rows_from_duck(duck(sf01), model_sql(name))
    assert_same_rows(rows_from_spark(df), expected)


@pytest.mark.parametrize("name", MODELS)
def test_model_on_odd_rows(spark, odd, name):
    df = getattr(models, name)(spark, odd)
    expected = rows_from_duck(duck(odd), model_sql(name))
    assert_same_rows(rows_from_spark(df), expected)


def test_model_columns(spark, sf01):
    df = models.fact_trips(spark, sf01)
    assert df.columns[:3] == ["trip_id", "vendor_id", "service_type"]
    assert len(df.columns) == 27
    assert dict(df.dtypes)["trip_distance"] == "decimal(38,9)"
    assert dict(df.dtypes)["pickup_datetime"] == "timestamp_ntz"


def test_fact_rows_have_known_zones(spark, sf01):
    df = models.fact_trips(spark, sf01)
    assert df.where("pickup_borough = 'Unknown' OR dropoff_borough = 'Unknown'").count() == 0
    assert df.where("pickup_zone IS NULL OR dropoff_zone IS NULL").count() == 0


def test_staging_keeps_one_row_per_vendor_and_pickup(spark, sf01):
    df = models.stg_green(spark, sf01)
    assert df.groupBy("vendor_id", "pickup_datetime").count().where("count > 1").count() == 0
    assert df.where("vendor_id IS NULL").count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_incremental_facts_equal_full_facts(spark, request, folder):
    path = request.getfixturevalue(folder)
    df = incremental.fact_trips_incremental(spark, path)
    assert_same_rows(rows_from_spark(df), rows_from_duck(duck(path), model_sql("fact_trips")))


@pytest.mark.parametrize("name", ["stg_fhv", "fact_fhv_trips"])
def test_fhv_models(spark, sf01, name):
    df = getattr(models, name)(spark, sf01)
    assert_same_rows(rows_from_spark(df), rows_from_duck(duck(sf01), model_sql(name)))

"""Cleaning jobs: median imputation, name normalization, approximate stats, previews, batch scoring."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from compare import assert_same_rows, duck, rows_from_duck, rows_from_spark
from ridelake.operators import cleaning
from ridelake.plans import trip_cleaning
from ridelake.plans.sql import query_sql
from ridelake.sources.tables import read_table


def test_upper_median_rule(spark):
    df = spark.createDataFrame([(1, 4.0), (2, float("nan")), (3, None), (4, 2.0), (None, 9.0), (None, None)],
                               "a int, b double")
    out = cleaning.impute_median(df).collect()
    assert [r.a for r in out] == [1, 2, 3, 4, 3, 3]
    assert [r.b for r in out][5] == 4.0
    assert math.isnan(out[1].b)


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "a int, b double")
    assert [r.b for r in cleaning.impute_median(df).collect()] == [None, None]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_impute_median_matches_pandas(spark, request, folder):
    path = request.getfixturevalue(folder)
    out = trip_cleaning.impute_median_job(spark, path)
    raw = pd.read_parquet(f"{path}/green_trips.parquet")
    got = out.toPandas()
    assert len(got) == len(raw)
    for c in ["passenger_count", "RatecodeID", "congestion_surcharge", "payment_type", "trip_type"]:
        values = sorted(v for v in raw[c].dropna().tolist() if not (isinstance(v, float) and math.isnan(v)))
        fill = values[len(values) // 2] if values else None
        assert got[c].isna().sum() == (0 if fill is not None else raw[c].isna().sum())
        assert got[c].fillna(-1).sum() == pytest.approx(raw[c].fillna(fill if fill is not None else -1).sum())
    assert got["ehail_fee"].isna().all()


def test_normalize_names(spark, sf01):
    df = trip_cleaning.normalize_column_names_job(spark, sf01)
    assert_same_rows(rows_from_spark(df), rows_from_duck(duck(sf01), query_sql("normalize_column_names")))
    assert df.columns[0] == "vendorid" and df.columns[7] == "pulocationid"


def test_normalize_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_B` int")
    with pytest.raises(ValueError):
        cleaning.normalize_names(df)


def test_approx_zone_stats_within_bounds(spark, sf01):
    got = {r.PULocationID: r for r in trip_cleaning.approx_zone_stats_job(spark, sf01).collect()}
    raw = pd.read_parquet(f"{sf01}/yellow_trips.parquet")
    raw = raw[raw.PULocationID.notna()]
    for zone, g in raw.groupby("PULocationID"):
        r = got[zone]
        assert r.trips == len(g)
        exact = g.DOLocationID.dropna().nunique()
        assert abs(r.approx_dropoff_zones - exact) <= 0.05 * exact + 1e-9
        d = sorted(g.trip_distance.dropna())
        lo = sum(1 for v in d if v < r.approx_median_distance)
        hi = sum(1 for v in d if v <= r.approx_median_distance) - 1
        assert lo <= hi, "the estimate must be a value of the group"
        mid = (len(d) - 1) / 2
        assert max(0.0, lo - mid, mid - hi) <= 0.01 * len(g) + 0.5


def test_preview_rows(spark, sf01, odd):
    assert trip_cleaning.preview_rows_job(spark, sf01).count() == 100
    n = read_table(spark, odd, "yellow_trips").count()
    assert trip_cleaning.preview_rows_job(spark, odd, n + 5).count() == n


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_batch_score(spark, request, folder):
    path = request.getfixturevalue(folder)
    df = trip_cleaning.batch_score_distance(spark, path)
    assert_same_rows(rows_from_spark(df), rows_from_duck(duck(path), query_sql("batch_score_distance")))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_impute_median_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    df = trip_cleaning.impute_median_job(spark, path)
    assert_same_rows(rows_from_spark(df), rows_from_duck(duck(path), query_sql("impute_median")))

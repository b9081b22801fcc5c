"""Generic operators on small frames built by the tests, including odd rows (nulls, repeats, NaN)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ridelake.functions import udfs
from ridelake.functions.expressions import duration_hours, payment_type_description, surrogate_key
from ridelake.operators import aggregates, cleaning, relational, windows
from ridelake.sinks import tables
from ridelake.sources import files


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sql_over_named_frames(spark):
    trips = spark.createDataFrame([(1, 10.0), (1, 5.0), (2, 1.0)], "zone int, amount double")
    out = aggregates.sql_over(spark, "WITH t AS (SELECT * FROM {trips}) SELECT zone, sum(amount) s FROM t "
                                     "GROUP BY zone ORDER BY zone", trips=trips)
    assert [(r.zone, r.s) for r in out.collect()] == [(1, 15.0), (2, 1.0)]


def test_rows_per_task(spark):
    df = spark.range(0, 100, numPartitions=4)
    rows = aggregates.rows_per_task(df).collect()
    assert sum(r.rows for r in rows) == 100 and len(rows) == 4


def test_write_table_appends(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "a int")
    tables.write_table(df, "append_check", mode="overwrite", fmt="parquet")
    tables.write_table(df, "append_check")
    assert spark.table("append_check").count() == 2


def test_parse_trip_times(spark):
    df = spark.createDataFrame([("2019-01-01 10:00:00", "2019-01-01 10:30:00", 1)],
                               "lpep_pickup_datetime string, lpep_dropoff_datetime string, x int")
    out = cleaning.parse_trip_times(df)
    assert dict(out.dtypes)["lpep_pickup_datetime"] == "timestamp_ntz"
    assert out.select(duration_hours("lpep_pickup_datetime", "lpep_dropoff_datetime")).first()[0] == 0.5
    with pytest.raises(ValueError):
        cleaning.parse_trip_times(spark.createDataFrame([(1,)], "x int"))


def test_python_column_functions(spark):
    df = spark.createDataFrame([(1.0,), (None,), (4.0,)], "x double")
    double_it = udfs.vectorized(lambda s: s * 2, "double")
    root = udfs.elementwise(lambda v: v ** 0.5, "double")
    got = df.select(double_it("x").alias("a"), root("x").alias("b")).collect()
    assert [r.a for r in got][0] == 2.0 and [r.b for r in got] == [1.0, None, 2.0]


def test_sql_macro_matches_column_function(spark):
    udfs.register_macros(spark)
    df = spark.createDataFrame([(1,), (6,), (7,), (None,)], "c bigint")
    df.createOrReplaceTempView("codes_check")
    via_sql = [r[0] for r in spark.sql("SELECT payment_type_description(c) FROM codes_check").collect()]
    via_col = [r[0] for r in df.select(payment_type_description("c")).collect()]
    assert via_sql == via_col == ["Credit card", "Voided trip", None, None]


def test_read_jsonl_skips_blank_lines(spark, tmp_path):
    path = tmp_path / "x.jsonl"
    # Made-up lines for the test: two records, a blank line and a deliberately truncated record.
    path.write_text('{"a": 1}\n\n{"a": 2}\n{"a": \n')
    df = files.read_jsonl(spark, str(path), "a long, _corrupt_record string")
    rows = df.collect()
    assert [r.a for r in rows if r._corrupt_record is None] == [1, 2]
    assert sum(r._corrupt_record is not None for r in rows) == 1


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "ResolvedHint (strategy=broadcast)" in relational.broadcast_if_small(small, 100)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in relational.broadcast_if_small(big, 100)._jdf.queryExecution().analyzed().toString()


def test_unions(spark):
    a = spark.createDataFrame([(1, "x", 1.0)], "k int, s string, v double")
    b = spark.createDataFrame([(2.0, 2, "extra")], "v double, k int, e string")
    common = relational.union_common([a, b])
    assert common.columns == ["k", "v"] and common.count() == 2
    stacked = relational.concat_by_name([a, b])
    assert set(stacked.columns) == {"k", "s", "v", "e"} and stacked.where("e IS NULL").count() == 1
    tagged = relational.union_tagged([("A", a.select("k")), ("B", b.select("k"))])
    assert sorted((r.k, r.service_type) for r in tagged.collect()) == [(1, "A"), (2, "B")]


def test_dedup_keeps_first_row_and_limits_before_shuffle(spark):
    df = spark.createDataFrame([(1, "b", None), (1, "a", 2.0), (1, "a", None), (2, None, 1.0)],
                               "k int, s string, v double")
    out = windows.dedup_by_key(df, ["k"])
    assert sorted(out.collect(), key=lambda r: r.k) == [(1, "a", None), (2, None, 1.0)]
    plan = plan_text(out)
    assert "WindowGroupLimit" in plan


def test_surrogate_key_is_stable_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "a int, b string")
    keys = {r[0] for r in df.select(surrogate_key(F.col("a"), F.col("b"))).collect()}
    assert len(keys) == 1


def test_clean_trips_counts_in_one_pass(spark):
    df = spark.createDataFrame([(0, 1.0), (1, 0.0), (None, 2.0), (2, float("nan")), (3, 4.0)],
                               "passenger_count int, trip_distance double")
    cleaned, observation = cleaning.clean_trips(df, distance="trip_distance")
    rows = cleaned.collect()
    counts = observation.get
    assert [r.passenger_count for r in rows] == [3]
    assert counts["zero_passengers"] == 1 and counts["zero_distance"] == 1 and counts["rows_in"] == 5
    assert counts["rows_removed"] == 5 - len(rows)


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"), 1)], "x double, y int")
    assert cleaning.nan_to_null(df).first().x is None


def test_cut_lineage_uses_the_shared_checkpoint_folder(spark):
    from ridelake.workspace import cut_lineage
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    out = cut_lineage(df)
    assert out.count() == 100
    assert spark.sparkContext.getCheckpointDir()


def test_period_label(spark):
    from ridelake.functions.expressions import period_label
    df = spark.createDataFrame([(2020, 3)], "y int, m int")
    assert df.select(period_label(F.col("y"), F.col("m"))).first()[0] == "2020-03"
    assert df.select(period_label(2021, 12)).first()[0] == "2021-12"


def test_hot_key_is_reduced_before_the_shuffle(spark):
    # A third of the rows share one key; each map task keeps one row of it before the exchange.
    rows = [(0, i % 7, float(i)) for i in range(3000)] + [(k, 1, float(k)) for k in range(1, 6001)]
    df = spark.createDataFrame(rows, "k int, a int, v double").repartition(8)
    out = windows.dedup_by_key(df, ["k"])
    got = {r.k: (r.a, r.v) for r in out.collect()}
    assert len(got) == 6001 and got[0] == (0, 0.0)
    plan = plan_text(out)
    partial = plan.find("WindowGroupLimit")
    assert partial != -1 and "Partial" in plan and "Final" in plan


def test_small_report_is_one_file(spark, tmp_path):
    import os
    df = spark.range(0, 50, numPartitions=5).withColumn("v", F.col("id") * 2)
    out = str(tmp_path / "report")
    tables.write_small_report(df, out, fmt="csv")
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 1
    assert spark.read.option("header", True).csv(out).count() == 50


def test_csv_by_header_name(spark, tmp_path):
    path = tmp_path / "trips.csv"
    path.write_text("B,A,T\n2,x,2019-01-01 10:00:00\n,y,\n")
    df = files.read_csv_by_name(spark, str(path), {"B": "int", "T": "timestamp_ntz"})
    rows = df.collect()
    assert df.columns == ["B", "A", "T"] and dict(df.dtypes)["T"] == "timestamp_ntz"
    assert rows[0].B == 2 and rows[1].B is None and rows[1].T is None
    with pytest.raises(ValueError):
        files.read_csv_by_name(spark, str(path), {"VendorId": "int"})


def test_work_root_prefers_the_session_setting(spark):
    from ridelake.workspace import Workspace, work_root
    root = work_root(spark)
    assert root == spark.conf.get("spark.ridelake.workRoot").rstrip("/")
    ws = Workspace.for_run(spark, "work root check")
    assert ws.root.startswith(root + "/runs/work_root_check/")
    assert ws.table("t").startswith("`rl_work_root_check_")
    other = Workspace.for_run(spark, "work root check")
    assert other.root != ws.root and other.database != ws.database

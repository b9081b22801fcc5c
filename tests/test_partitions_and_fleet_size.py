"""Tables partitioned for range queries, and trips underway at once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, rows_from_duck, rows_from_spark
from ridelake.plans.fleet_size import peak_trips_underway, peak_underway
from ridelake.plans.sql import query_sql
from ridelake.plans.warehouse import warehouse_partition_kinds
from ridelake.sinks.partitions import PartitionedBy, read_between, store_partitioned


@pytest.mark.parametrize("job", [warehouse_partition_kinds, peak_trips_underway])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_jobs_match_reference_sql(spark, request, job, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(rows_from_spark(job(spark, path)), rows_from_duck(duck(path), query_sql(job.__name__)))


@pytest.mark.parametrize("by,low,high,partitions", [
    (PartitionedBy("t", "hour"), "2020-01-01 05:30:00", "2020-01-01 07:00:00", 3),
    (PartitionedBy("t", "day"), "2020-01-31 23:00:00", "2020-02-01 00:30:00", 2),
    (PartitionedBy("t", "month"), "2020-02-03 00:00:00", "2020-02-04 00:00:00", 1),
    (PartitionedBy("n", "range", 50), -1, 49, 2)])
def test_a_filter_on_the_column_reads_only_its_partitions(spark, by, low, high, partitions):
    rows = spark.range(1000).select((F.col("id") - 20).alias("n"), (F.lit("2020-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("t"))
    name = f"split_by_{by.kind}"
    store_partitioned(rows, name, by)
    part = read_between(spark, name, by, low, high)
    assert part.columns == ["n", "t"]
    expected = rows.where(F.col(by.column).between(F.lit(low).cast(rows.schema[by.column].dataType), F.lit(high).cast(rows.schema[by.column].dataType)))
    assert sorted(part.collect()) == sorted(expected.collect()) and not part.isEmpty()
    plan = part._jdf.queryExecution().executedPlan()
    part.collect()
    assert f"PartitionFilters: [isnotnull({by.name}" in plan.toString()
    starts = spark.table(name).select(by.name).distinct().where(F.col(by.name).between(*[by.start(F.lit(v).cast(rows.schema[by.column].dataType)) for v in (low, high)]))
    assert starts.count() == partitions


def test_trips_underway_over_midnight_and_at_the_same_second(spark):
    at = lambda day, hour, minute=0: dt.datetime(2020, 1, day, hour, minute)
    trips = spark.createDataFrame([
        ("x", at(1, 10), at(1, 11)), ("x", at(1, 11), at(1, 12)),  # one ends as the other starts
        ("x", at(1, 23), at(2, 1)), ("x", at(1, 23, 30), at(2, 0)), ("x", at(2, 5), at(2, 6)),
        ("x", at(3, 5), at(4, 5)), ("x", at(3, 5), at(3, 5)), ("x", at(3, 5), None),  # a full day, no time, no end
        ("y", at(5, 22), at(6, 3))], "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    assert sorted(map(tuple, peak_underway(trips).collect())) == [
        ("x", dt.date(2020, 1, 1), 4, 2, at(1, 23, 30)), ("x", dt.date(2020, 1, 2), 1, 1, at(2, 0)), ("y", dt.date(2020, 1, 5), 1, 1, at(5, 22))]

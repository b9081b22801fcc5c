"""Report jobs: revenue reports written to the warehouse or lake, and dashboard data.

* ``monthly_revenue_report_job`` takes input and output locations as arguments and
  writes a small report as a few files (``coalesce``, not one file per shuffle partition).
* ``hourly_zone_revenue_job`` writes the hourly report as a fixed number of Parquet files.
* ``service_monthly_trips`` and ``dashboard_tiles`` aggregate the fact tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.expressions import in_days
from ridelake.plans import revenue
from ridelake.plans.models import TripModels
from ridelake.sinks.lake import swap_partitions
from ridelake.sinks.tables import write_parquet
from ridelake.sources.tables import read_parquet, read_table, table_path
from ridelake.workspace import Workspace

REPORT_FILES = 1
HOURLY_REPORT_FILES = 20


def monthly_revenue_report_to_table(spark: SparkSession, green_input: str, yellow_input: str,
                                    output_table: str, files: int = REPORT_FILES) -> DataFrame:
    """Read raw green and yellow trips from the given locations and replace the named report table."""
    trips = revenue.report_input(read_parquet(spark, green_input), read_parquet(spark, yellow_input))
    report = revenue.monthly_revenue_report(trips)
    # Only the finished report moves into so few tasks; coalesce would take the aggregate along.
    report.repartition(files).write.mode("overwrite").format("parquet").saveAsTable(output_table)
    return spark.table(output_table)


def monthly_revenue_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per pickup zone id and service from raw trips, into a warehouse table."""
    ws = Workspace.for_run(spark, "monthly_revenue_report")
    return monthly_revenue_report_to_table(spark, table_path(folder, "green_trips"),
                                           table_path(folder, "yellow_trips"),
                                           ws.table("revenue_report"))


def hourly_zone_revenue_to_lake(spark: SparkSession, green_input: str, output: str,
                                files: int = HOURLY_REPORT_FILES) -> DataFrame:
    """Hourly green revenue per zone from 2020 on, written as ``files`` Parquet files."""
    green = read_parquet(spark, green_input)
    report = revenue.hourly_zone_revenue(green, "lpep_pickup_datetime")
    write_parquet(report, output, mode="overwrite", files=files)
    return read_parquet(spark, output)


def hourly_zone_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly green revenue per zone from 2020 on, written as 20 Parquet files."""
    ws = Workspace.for_run(spark, "hourly_zone_revenue")
    return hourly_zone_revenue_to_lake(spark, table_path(folder, "green_trips"),
                                       ws.path("report", "revenue", "green"))


def service_revenue_compare_job(spark: SparkSession, folder: str) -> DataFrame:
    """Green and yellow hourly revenue side by side per zone, with the zone's names."""
    green = read_table(spark, folder, "green_trips")
    yellow = read_table(spark, folder, "yellow_trips")
    zones = read_table(spark, folder, "taxi_zones")
    return revenue.service_revenue_compare(
        revenue.hourly_zone_revenue(green, "lpep_pickup_datetime"),
        revenue.hourly_zone_revenue(yellow, "tpep_pickup_datetime"),
        zones)


def service_monthly_trips(facts: Sequence[DataFrame]) -> DataFrame:
    """Trips per service and month; ``busiest`` marks every service with the month's top count."""
    rows = None
    for df in facts:
        part = df.select("service_type", "pickup_datetime")
        rows = part if rows is None else rows.unionByName(part)
    monthly = (rows.groupBy("service_type",
                            F.trunc(F.to_date("pickup_datetime"), "month").alias("trip_month"))
               .agg(F.count(F.lit(1)).alias("trips")))
    # Each month holds one row per service, so this window partition is tiny.
    top = F.max("trips").over(Window.partitionBy("trip_month"))
    return monthly.withColumn("busiest", F.col("trips") == top)


def service_monthly_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trips of green, yellow and for-hire facts, marking each month's busiest service."""
    models = TripModels.for_run(spark, folder, "service_monthly_trips")
    return service_monthly_trips([models.fact_trips(), models.fact_fhv_trips()])


def dashboard_tiles(facts: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None,
                    services: Sequence[str] | None = None) -> DataFrame:
    """The numbers behind the trip dashboard, in one grouping-sets aggregate.

    Tiles (column ``tile``): ``day_service`` trips per pickup date and service,
    ``total`` all trips, ``service`` trips per service with ``share`` of the total,
    ``zone`` trips per pickup zone, ``month`` trips per pickup year and month.
    The date range (both days whole) and the service list filter every tile.
    """
    df = facts
    if first_day is not None and last_day is not None:
        df = df.where(in_days(df, "pickup_datetime", first_day, last_day))
    if services:
        df = df.where(F.col("service_type").isin(list(services)))
    base = df.select(
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.year("pickup_datetime").alias("trip_year"),
        F.month("pickup_datetime").alias("trip_month"),
        "service_type", "pickup_zone")
    agg = base.groupingSets(
        [["pickup_date", "service_type"], [], ["service_type"], ["pickup_zone"], ["trip_year", "trip_month"]],
        "pickup_date", "service_type", "pickup_zone", "trip_year", "trip_month",
    ).agg(F.count(F.lit(1)).alias("trips"), F.grouping_id().alias("gid"))
    # grouping_id bits follow the column order: pickup_date, service_type, pickup_zone, trip_year, trip_month.
    tile = (F.when(F.col("gid") == 0b00111, "day_service")
            .when(F.col("gid") == 0b11111, "total")
            .when(F.col("gid") == 0b10111, "service")
            .when(F.col("gid") == 0b11011, "zone")
            .when(F.col("gid") == 0b11100, "month"))
    tiles = agg.withColumn("tile", tile).drop("gid")
    # The service tile has one row per service: a tiny window partition.
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("tile"))
    return tiles.withColumn("share", F.when(F.col("tile") == "service", share)).select(
        "tile", "service_type", "pickup_date", "pickup_zone", "trip_year", "trip_month", "trips", "share")


def dashboard_tiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """The trip dashboard's tiles over the fact table, without filters."""
    models = TripModels.for_run(spark, folder, "dashboard_tiles")
    return dashboard_tiles(models.fact_trips())


def month_range(first_month: str, last_month: str) -> tuple[dt.date, dt.date]:
    """``yyyy-MM`` bounds to [first day of first month, first day after last month)."""
    y1, m1 = (int(p) for p in first_month.split("-"))
    y2, m2 = (int(p) for p in last_month.split("-"))
    return dt.date(y1, m1, 1), dt.date(y2 + (m2 == 12), m2 % 12 + 1, 1)


def backfill_revenue_report(spark: SparkSession, green_input: str, yellow_input: str, report_path: str,
                            staging_path: str, first_month: str, last_month: str) -> DataFrame:
    """Recompute the monthly revenue report for a month range and replace only those months.

    The report table is partitioned by ``revenue_month``. Only trips picked up in the
    range are read (the range filter reaches the scan); the recomputed months are staged
    in full, then swapped in with dynamic partition overwrite; months of the range that have
    no trips any more are emptied. Running it again gives the same table.
    """
    start, end = month_range(first_month, last_month)
    frames = []
    for path, pickup in ((green_input, "lpep_pickup_datetime"), (yellow_input, "tpep_pickup_datetime")):
        df = read_parquet(spark, path)
        frames.append(df.where(in_days(df, pickup, start, end - dt.timedelta(days=1))))
    report = revenue.monthly_revenue_report(revenue.report_input(*frames))
    # Static: months that an earlier run staged must not be swapped in again.
    report.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("revenue_month").parquet(staging_path)
    swap_partitions(spark, staging_path, report_path, ["revenue_month"])
    old = spark.read.parquet(report_path)
    months = report.select("revenue_month").distinct()
    stored = (old.where((F.col("revenue_month") >= F.lit(start)) & (F.col("revenue_month") < F.lit(end)))
              .select("revenue_month", F.url_decode(F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1)).alias("folder")).distinct())
    gone = stored.join(months, "revenue_month", "left_anti")
    for row in gone.collect():  # one for each month of the range at most
        spark.createDataFrame([], old.drop("revenue_month").schema).write.mode("overwrite").parquet(row.folder)
    return read_report_table(spark, report_path)


REPORT_COLUMNS = ("revenue_zone", "revenue_month", "service_type", "revenue_monthly_fare", "revenue_monthly_extra",
                  "revenue_monthly_mta_tax", "revenue_monthly_tip_amount", "revenue_monthly_tolls_amount",
                  "revenue_monthly_improvement_surcharge", "revenue_monthly_total_amount",
                  "revenue_monthly_congestion_surcharge", "avg_monthly_passenger_count", "avg_monthly_trip_distance")


def read_report_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The month-partitioned report, columns in report order, month as a timestamp."""
    df = spark.read.parquet(table_path).withColumn("revenue_month", F.col("revenue_month").cast("timestamp"))
    return df.select(*REPORT_COLUMNS)

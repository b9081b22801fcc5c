"""Fleet reports: high-volume for-hire licenses, dispatching bases, borough flows, trip anomalies.

All are single aggregates with a partial (map-side) step, so a license or base holding a
large share of the trips is combined inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.expressions import duration_hours
from ridelake.plans.models import TripModels
from ridelake.sources.tables import read_table

def license_monthly_trips(hvfhv: DataFrame) -> DataFrame:
    """Per license and pickup month: trips, shared-ride trips and their share, mean duration in hours."""
    shared = F.upper(F.trim(F.col("SR_Flag"))) == "Y"
    hours = duration_hours("pickup_datetime", "dropoff_datetime")
    return (hvfhv.groupBy("hvfhs_license_num",
                          F.trunc(F.to_date("pickup_datetime"), "month").alias("trip_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.coalesce(shared, F.lit(False))).alias("shared_trips"),
                 F.avg(hours).alias("avg_duration_h"))
            .withColumn("shared_share", F.col("shared_trips") / F.col("trips")))


def hvfhv_monthly_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly high-volume for-hire trips per license."""
    return license_monthly_trips(read_table(spark, folder, "hvfhv_trips"))


def normalized_base(col: str = "dispatching_base_num"):
    """A dispatching base number as reported, trimmed and upper-cased (``b01234 `` is ``B01234``)."""
    return F.upper(F.trim(F.col(col)))


def base_monthly_trips(fhv: DataFrame) -> DataFrame:
    """Per normalized dispatching base and pickup month: trips, and trips without a pickup zone."""
    return (fhv.groupBy(normalized_base().alias("base_num"),
                        F.trunc(F.to_date("pickup_datetime"), "month").alias("trip_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("PUlocationID").isNull()).alias("trips_without_pickup_zone")))


def fhv_base_monthly_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly for-hire trips per normalized dispatching base."""
    return base_monthly_trips(read_table(spark, folder, "fhv_trips"))


def borough_flows(facts: DataFrame) -> DataFrame:
    """Trips and revenue per service, pickup month and (pickup borough, drop-off borough)."""
    return (facts.groupBy("service_type", F.trunc(F.to_date("pickup_datetime"), "month").alias("trip_month"),
                          "pickup_borough", "dropoff_borough")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount")))


def borough_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per service, month and borough pair of the trip fact table."""
    return borough_flows(TripModels.for_run(spark, folder, "borough_flows").fact_trips())


def trip_anomalies(trips: DataFrame, service: str, pickup: str, dropoff: str) -> DataFrame:
    """One row per service: counts of dirty trips by kind, in one pass over the raw table."""
    hours = duration_hours(pickup, dropoff)
    year = F.year(pickup)
    checks = {
        "rows": F.lit(True),
        "dropoff_not_after_pickup": hours <= 0,
        "longer_than_a_day": hours > 24,
        "pickup_outside_2019_2020": (year < 2019) | (year > 2020),
        "zero_distance": F.col("trip_distance") == 0,
        "over_1000_miles": F.col("trip_distance") > 1000,
        "no_passengers": F.col("passenger_count") == 0,
        "over_6_passengers": F.col("passenger_count") > 6,
        "negative_total": F.col("total_amount") < 0,
        "nan_total": F.isnan("total_amount"),
        "without_vendor": F.col("VendorID").isNull(),
    }
    counts = trips.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in checks.items()])
    return counts.select(F.lit(service).alias("service"), "*")


def trip_anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of dirty raw yellow and green trips by kind."""
    yellow = trip_anomalies(read_table(spark, folder, "yellow_trips"), "yellow",
                            "tpep_pickup_datetime", "tpep_dropoff_datetime")
    green = trip_anomalies(read_table(spark, folder, "green_trips"), "green",
                           "lpep_pickup_datetime", "lpep_dropoff_datetime")
    return yellow.unionByName(green)

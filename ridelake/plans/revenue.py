"""Revenue reports.

* ``monthly_zone_revenue``: from the trip fact table, per pickup zone *name*, month and
  service; exact decimal sums, a trip count and two averages.
* ``monthly_revenue_report``: from raw green and yellow trips restricted to their shared
  columns, per pickup zone *id*, month and lower-case service; double sums, no count.
* ``hourly_zone_revenue``: revenue and trips per pickup hour and zone from a start time on.
* ``service_revenue_compare``: green and yellow hourly revenue side by side, with zone names.

Every aggregate is a hash aggregate with a partial (map-side) step, so a hot zone is
combined inside each map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.expressions import hour_start, month_start, time_literal
from ridelake.operators.relational import broadcast_if_small, union_common

ZONE_REVENUE_MEASURES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                         "ehail_fee", "improvement_surcharge", "total_amount")

REPORT_MEASURES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                   "improvement_surcharge", "total_amount", "congestion_surcharge")


def _measure_name(measure: str) -> str:
    return "revenue_monthly_fare" if measure == "fare_amount" else f"revenue_monthly_{measure}"


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name and service; zones sharing a name merge.

    A group whose totals are all missing or NaN stays, with a null total.
    """
    aggs = [F.sum(m).alias(_measure_name(m)) for m in ZONE_REVENUE_MEASURES]
    aggs += [
        F.count("trip_id").alias("total_monthly_trips"),
        F.avg("passenger_count").cast(T.DoubleType()).alias("avg_monthly_passenger_count"),
        (F.sum("trip_distance").cast(T.DoubleType()) / F.count("trip_distance"))
        .alias("avg_monthly_trip_distance"),
    ]
    return (facts.groupBy(F.col("pickup_zone").alias("revenue_zone"),
                          month_start("pickup_datetime").alias("revenue_month"),
                          F.col("service_type"))
            .agg(*aggs))


def service_trips(trips: DataFrame, service: str) -> DataFrame:
    """Raw trips of one service with plain pickup and drop-off names, tagged with the service."""
    prefix = {"green": "lpep", "yellow": "tpep"}[service]
    return (trips.withColumnRenamed(f"{prefix}_pickup_datetime", "pickup_datetime")
            .withColumnRenamed(f"{prefix}_dropoff_datetime", "dropoff_datetime")
            .withColumn("service_type", F.lit(service)))


def report_input(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Raw green and yellow trips on their shared columns, times renamed, service tagged."""
    return union_common([service_trips(green, "green"), service_trips(yellow, "yellow")])


def monthly_revenue_report(trips: DataFrame) -> DataFrame:
    """Per pickup zone id, month and service: eight sums and two averages (NaN propagates)."""
    aggs = [F.sum(m).alias(_measure_name(m)) for m in REPORT_MEASURES]
    aggs += [F.avg("passenger_count").alias("avg_monthly_passenger_count"),
             F.avg("trip_distance").alias("avg_monthly_trip_distance")]
    return (trips.groupBy(F.col("PULocationID").alias("revenue_zone"),
                          month_start("pickup_datetime").alias("revenue_month"),
                          F.col("service_type"))
            .agg(*aggs))


def hourly_zone_revenue(trips: DataFrame, pickup: str, since: dt.datetime | str = "2020-01-01 00:00:00",
                        zone: str = "PULocationID", amount: str = "total_amount") -> DataFrame:
    """Revenue (sum of ``amount``) and row count per pickup hour and zone, pickups from ``since``."""
    start = time_literal(trips.schema[pickup].dataType, since)
    return (trips.where(F.col(pickup) >= start)
            .groupBy(hour_start(pickup).alias("hour"), F.col(zone).alias("revenue_zone"))
            .agg(F.sum(amount).alias("amount"), F.count(F.lit(1)).alias("number_records")))


def service_revenue_compare(green_hourly: DataFrame, yellow_hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Full outer join of two hourly revenues on (hour, zone), then the zone's attributes."""
    g = (green_hourly.withColumnRenamed("amount", "green_amount")
         .withColumnRenamed("number_records", "green_number_records"))
    y = (yellow_hourly.withColumnRenamed("amount", "yellow_amount")
         .withColumnRenamed("number_records", "yellow_number_records"))
    both = g.join(y, ["hour", "revenue_zone"], "full")
    lookup = broadcast_if_small(zones.select(F.col("LocationID").alias("revenue_zone"),
                                             "Borough", "Zone", "service_zone"))
    joined = both.join(lookup, "revenue_zone", "inner")
    return joined.select("hour", "green_amount", "green_number_records", "yellow_amount",
                         "yellow_number_records", "Borough", "Zone", "service_zone")

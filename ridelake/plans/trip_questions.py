"""Questions asked of the raw trip tables: daily counts, longest trips, top boroughs and zones.

Each function takes DataFrames and parameters and returns a DataFrame; the ``*_job``
functions at the end read the raw tables from a folder and apply the standard
parameters. Date ranges are half-open timestamp ranges, so the filters reach the
Parquet scan as pushed predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.expressions import as_date, base_id, duration_hours, in_days
from ridelake.operators.relational import broadcast_if_small
from ridelake.sources.tables import read_table


def trips_on_day(trips: DataFrame, pickup: str, dropoff: str, day) -> DataFrame:
    """Trips starting on ``day``, and those that both start and end on it (one row)."""
    ended = in_days(trips, dropoff, day, day)
    return (trips.where(in_days(trips, pickup, day, day))
            .agg(F.count(F.lit(1)).alias("started"),
                 F.count_if(ended).alias("started_and_ended")))


def longest_distance_by_day(trips: DataFrame, pickup: str, first_day, last_day,
                            distance: str = "trip_distance") -> DataFrame:
    """Largest distance per pickup date in a range, longest first (ties by date)."""
    return (trips.where(in_days(trips, pickup, first_day, last_day))
            .groupBy(F.to_date(pickup).alias("pickup_date"))
            .agg(F.max(distance).alias("max_trip_distance"))
            .orderBy(F.col("max_trip_distance").desc(), F.col("pickup_date").asc()))


def top_boroughs(trips: DataFrame, zones: DataFrame, pickup: str, day, threshold: float) -> DataFrame:
    """Known pickup boroughs whose revenue on ``day`` is strictly above ``threshold``."""
    lookup = broadcast_if_small(zones.where(F.col("Borough") != "Unknown")
                                .select("LocationID", "Borough"))
    day_trips = trips.where(in_days(trips, pickup, day, day)).select("PULocationID", "total_amount")
    joined = day_trips.join(lookup, day_trips["PULocationID"] == lookup["LocationID"], "inner")
    return (joined.groupBy(F.col("Borough").alias("borough"))
            .agg(F.sum("total_amount").alias("sum_total_amount"))
            .where(F.col("sum_total_amount") > F.lit(float(threshold)))
            .orderBy(F.col("sum_total_amount").desc(), F.col("borough")))


def largest_tip_by_dropoff(trips: DataFrame, zones: DataFrame, pickup: str, pickup_zone_id: int,
                           first_day, last_day) -> DataFrame:
    """Largest tip per drop-off zone for trips from the pickup zone *name* of ``pickup_zone_id``.

    Every zone id carrying that name counts as the pickup zone; drop-offs are left
    joined, so unmatched ones form one group with a null zone.
    """
    name = zones.where(F.col("LocationID") == pickup_zone_id).select("Zone")
    pick = broadcast_if_small(zones.join(name, "Zone", "left_semi")
                              .select(F.col("LocationID").alias("pu_id"), F.col("Zone").alias("pickup_zone")))
    drop = broadcast_if_small(zones.select(F.col("LocationID").alias("do_id"),
                                           F.col("Zone").alias("dropoff_zone")))
    in_range = trips.where(in_days(trips, pickup, first_day, last_day))
    joined = (in_range.join(pick, in_range["PULocationID"] == pick["pu_id"], "inner")
              .join(drop, F.col("DOLocationID") == drop["do_id"], "left"))
    return (joined.groupBy("pickup_zone", "dropoff_zone")
            .agg(F.max("tip_amount").alias("max_tip"))
            .orderBy(F.col("max_tip").desc(), F.col("dropoff_zone").asc_nulls_last()))


def longest_duration_by_day(trips: DataFrame, pickup: str, dropoff: str, k: int = 5) -> DataFrame:
    """The ``k`` pickup dates with the longest trip in hours (not clamped), descending."""
    hours = duration_hours(pickup, dropoff)
    return (trips.select(F.to_date(pickup).alias("pickup_date"), hours.alias("h"))
            .where(F.col("h").isNotNull())
            .groupBy("pickup_date").agg(F.max("h").alias("longest_trip_duration_h"))
            .orderBy(F.col("longest_trip_duration_h").desc(), F.col("pickup_date").asc())
            .limit(k))


def least_frequent_zones(trips: DataFrame, zones: DataFrame, zone_col: str = "PUlocationID",
                         k: int = 5) -> DataFrame:
    """The ``k`` pickup zone names with the fewest trips; unmatched trips form the null-name group."""
    lookup = broadcast_if_small(zones.select("LocationID", "Zone"))
    joined = trips.select(zone_col).join(lookup, trips[zone_col] == lookup["LocationID"], "left")
    return (joined.groupBy("Zone").agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.col("trips").asc(), F.col("Zone").asc_nulls_last())
            .limit(k))


def base_id_code(fhv: DataFrame) -> DataFrame:
    """Each for-hire trip with its coded base identifier."""
    return fhv.select(base_id("dispatching_base_num").alias("base_id"), "pickup_datetime",
                      "dropOff_datetime", "PUlocationID", "DOlocationID")


def trip_counts(trips: DataFrame, fare: str = "fare_amount") -> DataFrame:
    """All rows, and rows with a zero fare (negative zero included, nulls not)."""
    return trips.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col(fare) == 0).alias("zero_fare_rows"))


def distinct_pickup_zones(trips: DataFrame, zone_col: str = "PULocationID") -> DataFrame:
    """Exact number of distinct non-null pickup zone ids."""
    return trips.agg(F.count_distinct(zone_col).alias("zones"))


# Standard parameters of the recurring questions.
QUESTION_DAY = dt.date(2019, 9, 18)
SEPTEMBER_2019 = (dt.date(2019, 9, 1), dt.date(2019, 9, 30))
TOP_BOROUGH_THRESHOLD = 50000.0
TIP_PICKUP_ZONE_ID = 74


def trips_on_day_job(spark: SparkSession, folder: str, day=QUESTION_DAY) -> DataFrame:
    """Green trips starting on 2019-09-18, and those also ending on it."""
    green = read_table(spark, folder, "green_trips")
    return trips_on_day(green, "lpep_pickup_datetime", "lpep_dropoff_datetime", as_date(day))


def longest_distance_by_day_job(spark: SparkSession, folder: str, days=SEPTEMBER_2019) -> DataFrame:
    """Longest green trip per pickup day of September 2019, longest first."""
    green = read_table(spark, folder, "green_trips")
    return longest_distance_by_day(green, "lpep_pickup_datetime", *days)


def top_boroughs_job(spark: SparkSession, folder: str, day=QUESTION_DAY,
                     threshold: float = TOP_BOROUGH_THRESHOLD) -> DataFrame:
    """Known pickup boroughs whose green revenue on one day exceeds a threshold."""
    green = read_table(spark, folder, "green_trips")
    zones = read_table(spark, folder, "taxi_zones")
    return top_boroughs(green, zones, "lpep_pickup_datetime", day, threshold)


def largest_tip_by_dropoff_job(spark: SparkSession, folder: str, zone_id: int = TIP_PICKUP_ZONE_ID,
                               days=SEPTEMBER_2019) -> DataFrame:
    """Largest green tip per drop-off zone for pickups in one zone name during September 2019."""
    green = read_table(spark, folder, "green_trips")
    zones = read_table(spark, folder, "taxi_zones")
    return largest_tip_by_dropoff(green, zones, "lpep_pickup_datetime", zone_id, *days)


def longest_duration_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five pickup days with the longest for-hire trip, in hours."""
    fhv = read_table(spark, folder, "fhv_trips")
    return longest_duration_by_day(fhv, "pickup_datetime", "dropOff_datetime")


def least_frequent_zones_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five pickup zone names with the fewest for-hire pickups."""
    fhv = read_table(spark, folder, "fhv_trips")
    zones = read_table(spark, folder, "taxi_zones")
    return least_frequent_zones(fhv, zones)


def base_id_code_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each for-hire trip with the coded identifier of its dispatching base."""
    return base_id_code(read_table(spark, folder, "fhv_trips"))


def trip_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """All green trips and those with a zero fare."""
    return trip_counts(read_table(spark, folder, "green_trips"))


def distinct_pickup_zones_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pickup zone ids of green trips."""
    return distinct_pickup_zones(read_table(spark, folder, "green_trips"))

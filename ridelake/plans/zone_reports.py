"""Reports by zone: for-hire demand, airport traffic, and what becomes of raw trips on their way into the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.expressions import hour_start
from ridelake.operators.relational import lookup_join
from ridelake.plans import staging
from ridelake.plans.facts import known_zones
from ridelake.plans.revenue import report_input
from ridelake.sources.tables import read_table


def _month(ts: str) -> Column:
    return F.trunc(F.to_date(ts), "month")


def zone_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups and shared rides per hour, zone and license; zones missing from the lookup have no name."""
    demand = trips.groupBy(hour_start("pickup_datetime").alias("pickup_hour"), F.col("PULocationID").alias("pu_location_id"), "hvfhs_license_num").agg(
        F.count("*").alias("pickups"), F.count_if(F.col("SR_Flag").eqNullSafe("Y")).alias("shared_pickups"))
    return lookup_join(demand, zones, "pu_location_id", "LocationID", {"Zone": "pickup_zone"}, "left").select(
        "pickup_hour", "pu_location_id", "pickup_zone", "hvfhs_license_num", "pickups", "shared_pickups",
        (F.col("shared_pickups") / F.col("pickups")).alias("shared_share"))


def hvfhv_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly high-volume for-hire pickups per zone and license."""
    return zone_demand(read_table(spark, folder, "hvfhv_trips"), read_table(spark, folder, "taxi_zones"))


def airport_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips, fares and tips between each airport and the rest of the city, per service and direction."""
    ends = zones.select("LocationID", "Zone", (F.col("service_zone") == "Airports").alias("airport"), (F.col("Borough") != "Unknown").alias("known"))
    for role, key in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        trips = lookup_join(trips, ends, key, "LocationID", {"Zone": f"{role}_zone", "airport": f"{role}_airport", "known": f"{role}_known"})
    leaves = F.col("pickup_airport") & ~F.col("dropoff_airport") & F.col("dropoff_known")
    arrives = F.col("dropoff_airport") & ~F.col("pickup_airport") & F.col("pickup_known")
    here = lambda out, into: F.when(leaves, F.col(out)).otherwise(F.col(into))
    return trips.where(leaves | arrives).groupBy(
        "service_type", _month("pickup_datetime").alias("trip_month"), here("PULocationID", "DOLocationID").alias("airport_location_id"),
        here("pickup_zone", "dropoff_zone").alias("airport_zone"), F.when(leaves, "from_airport").otherwise("to_airport").alias("direction"),
    ).agg(F.count("*").alias("trips"), F.sum("fare_amount").alias("total_fare"), F.sum("tip_amount").alias("total_tip"))


def airport_trips_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly green and yellow trips between airports and the rest of the city."""
    trips = report_input(read_table(spark, folder, "green_trips"), read_table(spark, folder, "yellow_trips"))
    return airport_trips(trips, read_table(spark, folder, "taxi_zones"))


def load_reconciliation(raw: DataFrame, pickup: str, staged: DataFrame, zones: DataFrame, service: str) -> DataFrame:
    """Per pickup month, how many raw trips of a service staging drops and why, and how many reach the fact table."""
    counts = raw.groupBy(_month(pickup).alias("trip_month")).agg(F.count("*").alias("raw_rows"), F.count_if(F.col("VendorID").isNull()).alias("missing_vendor"))
    known = known_zones(zones).select("locationid", F.lit(True).alias("known"))
    for role in ("pu", "do"):
        staged = lookup_join(staged, known, f"{role}_location_id", "locationid", {"known": f"{role}_known"}, "left")
    kept = staged.groupBy(_month("pickup_datetime").alias("trip_month")).agg(
        F.count("*").alias("staged"), F.count_if(F.col("pu_known").isNotNull() & F.col("do_known").isNotNull()).alias("fact_rows"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    return counts.join(kept, "trip_month", "left").select(
        F.lit(service).alias("service_type"), "trip_month", "raw_rows", "missing_vendor",
        (F.col("raw_rows") - F.col("missing_vendor") - count("staged")).alias("repeated_key"),
        (count("staged") - count("fact_rows")).alias("unknown_zone"), count("fact_rows").alias("fact_rows"))


def fact_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What becomes of every raw green and yellow trip, per service and month."""
    zones = staging.dim_zones(read_table(spark, folder, "taxi_zones"))
    green, yellow = read_table(spark, folder, "green_trips"), read_table(spark, folder, "yellow_trips")
    return load_reconciliation(green, "lpep_pickup_datetime", staging.stage_green(green), zones, "Green").unionByName(
        load_reconciliation(yellow, "tpep_pickup_datetime", staging.stage_yellow(yellow), zones, "Yellow"))

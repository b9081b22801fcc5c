"""Travel times between zones, from the trips of all services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.quantiles import MEDIAN, at_least, exact_quantiles
from ridelake.operators.relational import lookup_join
from ridelake.plans.warehouse import SERVICES, common_columns
from ridelake.sources.tables import read_table


def zone_pair_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, median and 90th-percentile minutes for each ordered pair of known zones.

    ``trips`` has ``pu_location_id, do_location_id, pickup_datetime, dropoff_datetime``. Trips that don't end after
    they start count nowhere, and neither do those with an unknown zone.
    """
    seconds = F.unix_micros(F.col("dropoff_datetime").cast("timestamp")) - F.unix_micros(F.col("pickup_datetime").cast("timestamp"))
    timed = trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime")).select("pu_location_id", "do_location_id", (seconds / 1e6 / 60).alias("minutes"))
    known = zones.where("Borough != 'Unknown'")
    pairs = exact_quantiles(timed, ["pu_location_id", "do_location_id"], "minutes", {"median_minutes": MEDIAN, "p90_minutes": at_least(90)})
    named = lookup_join(lookup_join(pairs, known, "pu_location_id", "LocationID", {"Zone": "pickup_zone"}), known, "do_location_id", "LocationID", {"Zone": "dropoff_zone"})
    return named.select("pu_location_id", "do_location_id", "pickup_zone", "dropoff_zone", F.col("n").alias("trips"), "median_minutes", "p90_minutes")


def zone_pair_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and slow travel times between every pair of zones."""
    columns = ["pu_location_id", "do_location_id", "pickup_datetime", "dropoff_datetime"]
    trips = None
    for service in SERVICES:
        some = common_columns(read_table(spark, folder, f"{service}_trips"), service).select(*columns)
        trips = some if trips is None else trips.unionByName(some)
    return zone_pair_times(trips, read_table(spark, folder, "taxi_zones"))

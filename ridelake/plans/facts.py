"""Fact tables: staged trips joined to the zone dimension as pickup and drop-off zones.

A trip is kept only when both zones exist and neither lies in borough ``Unknown``.
The zone dimension is tiny and fixed in size, so both role joins are broadcast
after a bounded size check; the trip side is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.relational import lookup_join, union_tagged

FACT_COLUMNS = (
    "trip_id", "vendor_id", "service_type", "ratecode_id", "pu_location_id", "pickup_borough",
    "pickup_zone", "do_location_id", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
    "congestion_surcharge",
)

FHV_FACT_COLUMNS = (
    "dispatching_base_num", "service_type", "pu_location_id", "pickup_borough", "pickup_zone",
    "dropoff_borough", "dropoff_zone", "pickup_datetime", "dropoff_datetime", "sr_flag",
)


def known_zones(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("borough") != F.lit("Unknown"))


def with_zone_roles(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner-join pickup and drop-off zones (role-playing dimension), both known."""
    zones = known_zones(dim)
    out = lookup_join(trips, zones, "pu_location_id", "locationid",
                      {"borough": "pickup_borough", "zone": "pickup_zone"})
    return lookup_join(out, zones, "do_location_id", "locationid",
                       {"borough": "dropoff_borough", "zone": "dropoff_zone"})


def fact_trips(stg_green: DataFrame, stg_yellow: DataFrame, dim: DataFrame) -> DataFrame:
    trips = union_tagged([("Green", stg_green), ("Yellow", stg_yellow)])
    return with_zone_roles(trips, dim).select(*FACT_COLUMNS)


def fact_fhv_trips(stg_fhv: DataFrame, dim: DataFrame) -> DataFrame:
    trips = stg_fhv.withColumn("service_type", F.lit("Fhv"))
    return with_zone_roles(trips, dim).select(*FHV_FACT_COLUMNS)

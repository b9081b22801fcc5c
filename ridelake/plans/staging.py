"""Staging models: raw trip tables conformed to one typed layout.

* ``stage_green`` / ``stage_yellow``: drop trips without a vendor, keep one row per
  (vendor, pickup time), add the trip key, cast ids and counts to 64-bit integers and
  money and distance to exact decimals, and decode the payment type.
* ``stage_fhv``: for-hire trips picked up in one calendar year, conformed names and types.
* ``dim_zones``: the zone lookup, with service zone ``Boro`` renamed ``Green``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import datetime as dt

from ridelake.functions.expressions import in_days, money, payment_type_description, trip_key
from ridelake.operators.windows import dedup_by_key

STAGED_COLUMNS = (
    "trip_id", "vendor_id", "ratecode_id", "pu_location_id", "do_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description", "congestion_surcharge",
)

MONEY_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount", "congestion_surcharge")


def bigint(c: str) -> Column:
    return F.col(c).cast(T.LongType())


def _stage(raw: DataFrame, pickup: str, dropoff: str, trip_type: Column, ehail_fee: Column) -> DataFrame:
    with_vendor = raw.where(F.col("VendorID").isNotNull())
    deduped = dedup_by_key(with_vendor, ["VendorID", pickup])
    return deduped.select(
        trip_key(deduped, "VendorID", pickup).alias("trip_id"),
        bigint("VendorID").alias("vendor_id"),
        bigint("RatecodeID").alias("ratecode_id"),
        bigint("PULocationID").alias("pu_location_id"),
        bigint("DOLocationID").alias("do_location_id"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        bigint("passenger_count").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        trip_type.alias("trip_type"),
        money("fare_amount").alias("fare_amount"),
        money("extra").alias("extra"),
        money("mta_tax").alias("mta_tax"),
        money("tip_amount").alias("tip_amount"),
        money("tolls_amount").alias("tolls_amount"),
        ehail_fee.alias("ehail_fee"),
        money("improvement_surcharge").alias("improvement_surcharge"),
        money("total_amount").alias("total_amount"),
        bigint("payment_type").alias("payment_type"),
        payment_type_description(F.col("payment_type")).alias("payment_type_description"),
        money("congestion_surcharge").alias("congestion_surcharge"),
    )


def stage_green(green: DataFrame) -> DataFrame:
    return _stage(green, "lpep_pickup_datetime", "lpep_dropoff_datetime",
                  trip_type=F.col("trip_type").cast(T.LongType()),
                  ehail_fee=money("ehail_fee"))


def stage_yellow(yellow: DataFrame) -> DataFrame:
    return _stage(yellow, "tpep_pickup_datetime", "tpep_dropoff_datetime",
                  trip_type=F.lit(1).cast(T.LongType()),
                  ehail_fee=F.lit(0).cast(T.DecimalType(38, 9)))


def stage_fhv(fhv: DataFrame, year: int = 2019) -> DataFrame:
    """For-hire trips picked up in ``year``; no dedup, no key, repeats kept."""
    in_year = in_days(fhv, "pickup_datetime", dt.date(year, 1, 1), dt.date(year, 12, 31))
    return fhv.where(in_year).select(
        F.col("dispatching_base_num"),
        F.col("PUlocationID").cast(T.LongType()).alias("pu_location_id"),
        F.col("DOlocationID").cast(T.LongType()).alias("do_location_id"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("SR_Flag").cast(T.LongType()).alias("sr_flag"),
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: ids as 64-bit integers, ``Boro`` replaced by ``Green`` in service_zone."""
    return zones.select(
        F.col("LocationID").cast(T.LongType()).alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )

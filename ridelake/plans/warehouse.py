"""Warehouse tables: the lake's trips of all services under common column names, and tables partitioned for range queries."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.relational import union_tagged
from ridelake.sinks.partitions import PartitionedBy, partition_sizes, store_partitioned
from ridelake.sinks.tables import append_evolving
from ridelake.sources.tables import read_table
from ridelake.workspace import Workspace

SERVICES = ("yellow", "green", "fhv", "hvfhv")
#: Names that aren't just the source's in lower case.
COMMON_NAMES = {"vendorid": "vendor_id", "ratecodeid": "ratecode_id", "pulocationid": "pu_location_id", "dolocationid": "do_location_id"}
TABLE_COLUMNS = (
    "service_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "ratecode_id", "store_and_fwd_flag",
    "pu_location_id", "do_location_id", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge", "ehail_fee", "trip_type", "hvfhs_license_num", "dispatching_base_num", "affiliated_base_number", "sr_flag")


def common_columns(trips: DataFrame, service: str) -> DataFrame:
    """A service's raw trips under the names and types that all services share, with ``service_type``; values stay as they are."""
    columns = [F.lit(service).alias("service_type")]
    for field in trips.schema.fields:
        name = re.sub("^[tl]pep_", "", field.name.lower())
        name = COMMON_NAMES.get(name, name)
        kind = field.dataType
        if name == "sr_flag":  # a code in one service, Y or N in another
            kind = T.StringType()
        elif isinstance(kind, T.IntegralType):
            kind = T.LongType()
        elif isinstance(kind, T.TimestampType):
            kind = T.TimestampNTZType()
        columns.append(F.col(f"`{field.name}`").cast(kind).alias(name))
    return trips.select(*columns)


def lake_to_warehouse_append(spark: SparkSession, folder: str) -> DataFrame:
    """The trips of all four services, appended to one warehouse table load by load."""
    table = Workspace.for_run(spark, "lake_to_warehouse_append").table("trips")
    for service in SERVICES:
        append_evolving(common_columns(read_table(spark, folder, f"{service}_trips"), service), table)
    return spark.table(table).select(*TABLE_COLUMNS)


#: Table name -> its source and how it is partitioned. Bookings go by the day on which they were loaded.
PARTITIONED_TABLES = {
    "rides_by_hour": ("ride_messages", PartitionedBy("timestamp", "hour")),
    "trips_by_month": ("yellow_trips", PartitionedBy("tpep_pickup_datetime", "month")),
    "trips_by_zone_range": ("yellow_trips", PartitionedBy("PULocationID", "range", 50)),
    "bookings_by_load_day": ("booking_lines", PartitionedBy("received_at", "day")),
}


def warehouse_partition_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Tables partitioned by hour, month, zone range and load day, and the rows in each of their partitions."""
    workspace = Workspace.for_run(spark, "warehouse_partition_kinds")
    sizes = []
    for name, (source, by) in PARTITIONED_TABLES.items():
        store_partitioned(read_table(spark, folder, source), workspace.table(name), by)
        sizes.append((name, partition_sizes(spark, workspace.table(name), by)))
    return union_tagged(sizes, "table_name").select("table_name", "partition_start", "total_rows")

"""Reading the raw trip tables that land as one Parquet data set per table.

A folder holds ``<name>.parquet`` for each table (yellow_trips, green_trips,
fhv_trips, hvfhv_trips, taxi_zones, ride_messages, booking_lines, people_batches).
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import use_utc

TABLES = (
    "yellow_trips",
    "green_trips",
    "fhv_trips",
    "hvfhv_trips",
    "taxi_zones",
    "ride_messages",
    "booking_lines",
    "people_batches",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of the folder, as a lazily scanned Parquet DataFrame.

    Trip and message times are wall-clock values; the session zone is pinned to UTC so
    that turning them into instants (months, hours, windows) keeps the wall clock.
    """
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, *paths: str, merge_schema: bool = False) -> DataFrame:
    """Parquet from folders, files, globs or any Hadoop URI (object stores included); session zone UTC."""
    use_utc(spark)
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(*paths)

"""How many trips are underway at once, to size the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.relational import concat_by_name
from ridelake.plans.warehouse import SERVICES, common_columns
from ridelake.sources.tables import read_table


def peak_underway(trips: DataFrame) -> DataFrame:
    """The busiest moment of every service and day on which a trip starts.

    A trip is underway from its pickup until just before its drop-off. Trips without drop-off, or that don't last more than
    0 and less than 24 hours, are left out. A trip over midnight is underway on both days, so each day stands alone; its
    changes are summed by moment before they are put in order, so a day's order never holds more rows than the day has moments.
    """
    day = F.date_trunc("day", "pickup_datetime").cast("timestamp_ntz")
    kept = trips.where("dropoff_datetime > pickup_datetime and dropoff_datetime < pickup_datetime + interval 24 hours")
    midnight = (day + F.expr("interval 1 day")).alias("midnight")
    change = lambda at, underway, started: F.struct(at.alias("at"), F.lit(underway).alias("underway"), F.lit(started).alias("started"))
    timed = kept.select("service_type", "pickup_datetime", "dropoff_datetime", midnight)
    end = F.col("dropoff_datetime")
    later = F.when(end > F.col("midnight"), F.array(change(F.col("midnight"), 1, 0), change(end, -1, 0)))
    same_day = F.when(end < F.col("midnight"), F.array(change(end, -1, 0)))
    changes = F.concat(F.array(change(F.col("pickup_datetime"), 1, 1)), F.coalesce(later, same_day, F.array().cast("array<struct<at:timestamp_ntz,underway:int,started:int>>")))
    moments = (timed.select("service_type", F.inline(changes)).groupBy("service_type", "at")
               .agg(F.sum("underway").alias("change"), F.sum("started").alias("started")).withColumn("trip_date", F.to_date("at")))
    so_far = Window.partitionBy("service_type", "trip_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    busiest = F.max(F.struct("underway", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("earlier"), "at"))
    return (moments.withColumn("underway", F.sum("change").over(so_far)).groupBy("service_type", "trip_date")
            .agg(F.sum("started").alias("trips_started"), busiest.alias("peak")).where("trips_started > 0")
            .select("service_type", "trip_date", "trips_started", F.col("peak.underway").alias("peak_trips"), F.col("peak.at").alias("peak_at")))


def peak_trips_underway(spark: SparkSession, folder: str) -> DataFrame:
    """Most trips underway at once per service and day, and when."""
    times = ("service_type", "pickup_datetime", "dropoff_datetime")
    return peak_underway(concat_by_name(common_columns(read_table(spark, folder, f"{s}_trips"), s).select(*times) for s in SERVICES))

"""Cleaning and profiling jobs over raw trip tables.

* ``impute_median_job``: fill numeric nulls of green trips with upper medians.
* ``normalize_column_names_job``: safe, lower-case column names for yellow trips.
* ``approx_zone_stats``: approximate distinct drop-off zones and median distance per pickup zone.
* ``preview_rows_job``: any n rows, as staging test runs use.
* ``batch_score_distance``: score trips batch by batch with a user's pandas model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.cleaning import impute_median, normalize_names
from ridelake.session import ship_package
from ridelake.sources.tables import read_table

# Relative error target of the distinct-count sketch (HyperLogLog++), and rank accuracy of the quantile sketch.
APPROX_DISTINCT_RSD = 0.01
APPROX_QUANTILE_ACCURACY = 10_000


def impute_median_job(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips with each numeric column's nulls filled by its upper median."""
    return impute_median(read_table(spark, folder, "green_trips"))


def normalize_column_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow trips with safe, lower-case column names."""
    return normalize_names(read_table(spark, folder, "yellow_trips"))


def approx_zone_stats(trips: DataFrame, zone: str = "PULocationID", other_zone: str = "DOLocationID",
                      distance: str = "trip_distance") -> DataFrame:
    """Per zone: exact trips, approximate distinct other zones and approximate median distance."""
    return (trips.where(F.col(zone).isNotNull())
            .groupBy(zone)
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct(other_zone, APPROX_DISTINCT_RSD).alias("approx_dropoff_zones"),
                 F.percentile_approx(distance, 0.5, APPROX_QUANTILE_ACCURACY).alias("approx_median_distance")))


def approx_zone_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct drop-off zones and median distance per pickup zone of yellow trips."""
    return approx_zone_stats(read_table(spark, folder, "yellow_trips"))


PREVIEW_ROWS = 100


def preview_rows(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` rows (all of them when there are fewer): a cap for test runs, not for production."""
    return df.limit(n)


def preview_rows_job(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any 100 yellow trips, as a capped test run reads."""
    return preview_rows(read_table(spark, folder, "yellow_trips"), n)


def distance_times_five(batch: pd.DataFrame) -> pd.Series:
    """Stand-in duration model: five times the trip distance."""
    return batch["trip_distance"] * 5


def score_in_batches(df: DataFrame, model: Callable[[pd.DataFrame], pd.Series], keep: list[str],
                     output: str, output_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Apply a pandas model to Arrow batches of each partition (``mapInPandas``).

    Only the ``keep`` columns travel to Python, and a batch is bounded by
    ``spark.sql.execution.arrow.maxRecordsPerBatch``, never a whole partition.
    """
    ship_package(df.sparkSession)
    selected = df.select(*keep)
    schema = T.StructType(selected.schema.fields + [T.StructField(output, output_type, True)])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{output: model(batch)})

    return selected.mapInPandas(score, schema)


def batch_score_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips scored batch by batch with the stand-in duration model."""
    green = read_table(spark, folder, "green_trips")
    keep = ["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance"]
    return score_in_batches(green, distance_times_five, keep, "predicted_duration")

"""Aggregates about how data is laid out, and SQL over named frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def rows_per_task(df: DataFrame) -> DataFrame:
    """Rows in each execution partition of ``df``, largest first, to show uneven splits."""
    return (df.groupBy(F.spark_partition_id().alias("partition_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), "partition_id"))


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL (CTEs allowed) over DataFrames named in the text as ``{name}``, without global views."""
    return spark.sql(query, **frames)

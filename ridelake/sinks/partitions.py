"""Warehouse tables partitioned by a value derived from one column: its hour, day, month or number range.

Queries filter the column itself; ``read_between`` turns that filter into one on the partitions, so that only the
folders it touches are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text that sorts as the times do.
TIME_FORMATS = {"hour": "yyyy-MM-dd HH", "day": "yyyy-MM-dd", "month": "yyyy-MM"}


@dataclass(frozen=True)
class PartitionedBy:
    """How a table is split: by the ``kind`` (hour, day, month or range) of ``column``; ranges start at multiples of ``width``."""

    column: str
    kind: str
    width: int = 1

    @property
    def name(self) -> str:
        """The partition column."""
        return f"{self.column}_{self.kind}"

    def start(self, value: Column) -> Column:
        """The first value of the partition that holds ``value``: text for times, a number for ranges."""
        if self.kind == "range":
            return (F.floor(value / self.width) * self.width).cast("long")
        return F.date_format(value, TIME_FORMATS[self.kind])


def store_partitioned(df: DataFrame, name: str, by: PartitionedBy) -> DataFrame:
    """Replace the table ``name`` by the rows of ``df``; a partition with many rows is shared among several writers."""
    split = df.withColumn(by.name, by.start(F.col(by.column))).hint("rebalance", by.name)
    split.write.mode("overwrite").option("partitionOverwriteMode", "static").format("parquet").partitionBy(by.name).saveAsTable(name)
    return df.sparkSession.table(name)


def read_between(spark: SparkSession, name: str, by: PartitionedBy, low, high) -> DataFrame:
    """The rows whose column lies from ``low`` to ``high``, both included, without the partition column."""
    table = spark.table(name)
    bounds = [F.lit(v).cast(table.schema[by.column].dataType) for v in (low, high)]
    rows = table.where(F.col(by.column).between(*bounds) & F.col(by.name).between(*[by.start(b) for b in bounds]))
    return rows.drop(by.name)


def partition_sizes(spark: SparkSession, name: str, by: PartitionedBy) -> DataFrame:
    """``partition_start`` as text and ``total_rows`` of every partition that holds rows."""
    return spark.table(name).groupBy(F.col(by.name).cast("string").alias("partition_start")).agg(F.count("*").alias("total_rows"))

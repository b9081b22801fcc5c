"""Parquet copies of intermediate results in the run's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ridelake.workspace import work_root


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder name on shared storage that no other run uses."""
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither recompute it nor lose it with an executor."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Incremental maintenance of the trip fact table.

Each run reads only raw trips picked up after the largest pickup time already in the
table (the filter reaches the Parquet scan), stages them, applies the fact rules and
merges them on (service_type, trip_id), replacing whole rows. A run with nothing new
leaves the table as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.expressions import time_literal
from ridelake.operators import loading
from ridelake.plans import facts, staging
from ridelake.plans.models import TripModels
from ridelake.sinks.keyed import KeyedStore

FACT_KEYS = ["service_type", "trip_id"]
RAW = (("green_trips", "lpep_pickup_datetime", staging.stage_green),
       ("yellow_trips", "tpep_pickup_datetime", staging.stage_yellow))


def new_trips(models: TripModels, table: str, pickup: str, after: dt.datetime | None, before: dt.datetime | None) -> DataFrame:
    """Raw trips picked up in (after, before)."""
    raw = models.raw(table)
    dtype = raw.schema[pickup].dataType
    if after is not None:
        raw = raw.where(F.col(pickup) > time_literal(dtype, after))
    if before is not None:
        raw = raw.where(F.col(pickup) < time_literal(dtype, before))
    return raw


def new_facts(models: TripModels, after: dt.datetime | None, before: dt.datetime | None) -> DataFrame:
    """Fact rows of raw trips picked up in (after, before)."""
    staged = {table: stage(new_trips(models, table, pickup, after, before)) for table, pickup, stage in RAW}
    return facts.fact_trips(staged["green_trips"], staged["yellow_trips"], models.dim_zones())


def one_per_key(models: TripModels, after: dt.datetime | None, before: dt.datetime | None) -> bool:
    """Whether the trip keys of these trips can't repeat once they are staged.

    Staging leaves one trip for each vendor and pickup time. Trip keys tell times apart by the second, so this holds
    when no pickup time has a fraction.
    """
    return all(new_trips(models, table, pickup, after, before).where(F.col(pickup) != F.date_trunc("second", pickup)).isEmpty()
               for table, pickup, _ in RAW)


def run_increment(models: TripModels, name: str, root: str, before: dt.datetime | None = None) -> DataFrame:
    spark = models.spark
    store = KeyedStore(spark, root)
    stored = store.read(name) if store.exists(name) else None
    cursor = stored.agg(F.max("pickup_datetime")).first()[0] if stored is not None else None
    batch = new_facts(models, cursor, before)
    if stored is not None and batch.isEmpty():
        return stored
    return loading.load_merge(spark, batch, name, root, FACT_KEYS, one_per_key=one_per_key(models, cursor, before))


FIRST_RUN_BEFORE = dt.datetime(2020, 7, 1)


def fact_trips_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact table built from trips before July 2020, then extended with newer trips only."""
    models = TripModels.for_run(spark, folder, "fact_trips_incremental")
    name, root = "fact_trips", models.workspace.path("fact_trips")
    run_increment(models, name, root, before=FIRST_RUN_BEFORE)
    run_increment(models, name, root)
    out = run_increment(models, name, root)
    return out.select(*facts.FACT_COLUMNS)

"""Data tests on trip tables and models, and the model build that runs them.

``build_models_with_tests`` builds seed, staging, fact and revenue models in
dependency order, then runs the declared tests: warnings on green staging and an
error on the revenue model. An error-severity failure marks the stored build as failed.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.quality import Check, find_orphans, find_repeats, find_unaccepted, freshness, profile, run_checks
from ridelake.plans.models import TripModels
from ridelake.sinks.tables import materialize
from ridelake.sources.tables import read_table

log = logging.getLogger(__name__)

ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)

SERVICES = (("yellow", "yellow_trips"), ("green", "green_trips"))


def build_models_with_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Build seed, staging, fact and revenue models, and run their data tests.

    Returns a row for each test, which ``data_test_results`` keeps. ``build_state`` has one row: ``failed`` if a test of
    severity error fails, else ``passed``."""
    models = TripModels.for_run(spark, folder, "model_build_with_tests")
    seed = models.zone_seed()
    stg_green = models.stg_green()
    models.fact_trips()
    revenue = models.monthly_zone_revenue()
    checks = [
        (Check("unique", "stg_green", "trip_id"), stg_green),
        (Check("not_null", "stg_green", "trip_id"), stg_green),
        (Check("relationships", "stg_green", "pu_location_id", parent=seed, parent_column="LocationID"), stg_green),
        (Check("relationships", "stg_green", "do_location_id", parent=seed, parent_column="LocationID"), stg_green),
        (Check("accepted_values", "stg_green", "payment_type", values=ACCEPTED_PAYMENT_TYPES), stg_green),
        (Check("not_null", "monthly_zone_revenue", "revenue_monthly_total_amount", severity="error"), revenue),
    ]
    results = materialize(run_checks(checks), "table", models.workspace.table("data_test_results"))
    errors = F.count_if(F.col("status") == "error")
    state = materialize(results.agg(F.when(errors > 0, "failed").otherwise("passed").alias("state"), errors.alias("errors")),
                        "table", models.workspace.table("build_state")).first()
    if state.errors:
        log.error("the build failed %d data tests; see %s", state.errors, models.workspace.table("data_test_results"))
    return results


def dq_unique_trip_id(spark: SparkSession, folder: str) -> DataFrame:
    """Trip keys repeated in the fact table (a green and a yellow trip can share one)."""
    facts = TripModels.for_run(spark, folder, "dq_unique_trip_id").fact_trips()
    return find_repeats(facts, "trip_id")


def dq_zone_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids of raw yellow and green trips that are missing from the zone lookup."""
    zones = read_table(spark, folder, "taxi_zones")
    out = None
    for service, table in SERVICES:
        trips = read_table(spark, folder, table)
        for column in ("PULocationID", "DOLocationID"):
            found = find_orphans(trips, column, zones, "LocationID").select(
                F.lit(service).alias("service"), F.lit(column).alias("column_name"),
                F.col(column).cast(T.IntegerType()).alias("location_id"), "rows")
            out = found if out is None else out.unionByName(found)
    return out


def dq_accepted_payment_types(spark: SparkSession, folder: str) -> DataFrame:
    """Payment type codes of raw yellow and green trips outside the accepted list."""
    out = None
    for service, table in SERVICES:
        found = find_unaccepted(read_table(spark, folder, table), "payment_type", ACCEPTED_PAYMENT_TYPES).select(
            F.lit(service).alias("service"), F.col("payment_type").cast(T.IntegerType()).alias("payment_type"),
            "rows")
        out = found if out is None else out.unionByName(found)
    return out


FRESHNESS_AS_OF = dt.datetime(2021, 1, 21, 0, 0, 0)


def source_freshness(spark: SparkSession, folder: str, as_of: dt.datetime = FRESHNESS_AS_OF,
                     warn_after_hours: float = 12, error_after_hours: float = 24) -> DataFrame:
    """Freshness of the booking source by its received_at load time."""
    lines = read_table(spark, folder, "booking_lines")
    return freshness(lines, "booking_lines", "received_at", as_of, warn_after_hours, error_after_hours)


def table_profile(spark: SparkSession, folder: str, table: str = "yellow_trips") -> DataFrame:
    """Row count, type and non-null count of every column of a raw trip table."""
    return profile(read_table(spark, folder, table))

"""The trip model chain as runnable jobs: seed -> staging -> facts -> revenue.

Each job takes a SparkSession and the folder holding the raw tables, stores its
model the way the model is declared (views for staging, tables for the zone
dimension, facts and revenue) in a fresh per-run workspace, and returns the stored
model as a DataFrame.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans import facts as fact_models
from ridelake.plans import revenue, staging
from ridelake.sinks.tables import materialize
from ridelake.sources.tables import read_table
from ridelake.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass
class TripModels:
    """Builds the models of one run, each at most once, in dependency order."""

    spark: SparkSession
    folder: str
    workspace: Workspace

    @classmethod
    def for_run(cls, spark: SparkSession, folder: str, job: str) -> "TripModels":
        return cls(spark, folder, Workspace.for_run(spark, job))

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def _cached(self, name: str, build, kind: str) -> DataFrame:
        attr = f"_model_{name}"
        if not hasattr(self, attr):
            target = name if kind == "view" else self.workspace.table(name)
            setattr(self, attr, materialize(build(), kind, target))
        return getattr(self, attr)

    def zone_seed(self) -> DataFrame:
        return self._cached("taxi_zone_lookup", lambda: self.raw("taxi_zones"), "table")

    def dim_zones(self) -> DataFrame:
        return self._cached("dim_zones", lambda: staging.dim_zones(self.zone_seed()), "table")

    def stg_green(self) -> DataFrame:
        return self._cached("stg_green", lambda: staging.stage_green(self.raw("green_trips")), "view")

    def stg_yellow(self) -> DataFrame:
        return self._cached("stg_yellow", lambda: staging.stage_yellow(self.raw("yellow_trips")), "view")

    def stg_fhv(self) -> DataFrame:
        return self._cached("stg_fhv", lambda: staging.stage_fhv(self.raw("fhv_trips")), "view")

    def fact_trips(self) -> DataFrame:
        return self._cached("fact_trips", lambda: fact_models.fact_trips(
            self.stg_green(), self.stg_yellow(), self.dim_zones()), "table")

    def fact_fhv_trips(self) -> DataFrame:
        return self._cached("fact_fhv_trips", lambda: fact_models.fact_fhv_trips(
            self.stg_fhv(), self.dim_zones()), "table")

    def monthly_zone_revenue(self) -> DataFrame:
        return self._cached("monthly_zone_revenue", lambda: revenue.monthly_zone_revenue(self.fact_trips()), "table")

    def revenue_errors(self) -> DataFrame:
        """The revenue groups without a total, stored in a table of their own and named in the log."""
        errors = self._cached("monthly_zone_revenue_errors", lambda: self.monthly_zone_revenue().where(
            "revenue_monthly_total_amount is null").select("revenue_zone", "revenue_month", "service_type"), "table")
        for row in errors.toLocalIterator():
            log.error("no total amount for %s, %s, %s", row.revenue_zone, row.revenue_month, row.service_type)
        return errors


def stg_green(spark: SparkSession, folder: str) -> DataFrame:
    """Staged green trips (one per vendor and pickup time, typed, keyed), stored as a view."""
    return TripModels.for_run(spark, folder, "stg_green").stg_green()


def stg_yellow(spark: SparkSession, folder: str) -> DataFrame:
    """Staged yellow trips, with constant trip type and e-hail fee, stored as a view."""
    return TripModels.for_run(spark, folder, "stg_yellow").stg_yellow()


def stg_fhv(spark: SparkSession, folder: str) -> DataFrame:
    """Staged for-hire trips picked up in 2019 with conformed names and types, stored as a view."""
    return TripModels.for_run(spark, folder, "stg_fhv").stg_fhv()


def dim_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension from the seed, Boro service zones renamed Green, stored as a table."""
    return TripModels.for_run(spark, folder, "dim_zones").dim_zones()


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Green and yellow trips whose two zones are known, with zone names, stored as a table."""
    return TripModels.for_run(spark, folder, "fact_trips").fact_trips()


def fact_fhv_trips(spark: SparkSession, folder: str) -> DataFrame:
    """2019 for-hire trips whose two zones are known, with zone names, stored as a table."""
    return TripModels.for_run(spark, folder, "fact_fhv_trips").fact_fhv_trips()


def monthly_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per pickup zone name and service, stored as a table; groups without a total are reported as errors."""
    models = TripModels.for_run(spark, folder, "monthly_zone_revenue")
    models.revenue_errors()
    return models.monthly_zone_revenue()

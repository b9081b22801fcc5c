"""Portable reference SQL for the trip models, runnable on any engine with views named
after the raw tables (green_trips, yellow_trips, taxi_zones, ...).

``trip_models.sql`` holds the staged trips, the zone dimension and the fact table as
common table expressions; a model's own file is a SELECT over them.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def over_trip_models(select: str) -> str:
    """A SELECT over the trip model CTEs, as one statement."""
    return load("trip_models") + "\n" + select


def query_sql(name: str) -> str:
    """Reference SQL of a query over the raw tables alone."""
    return load(name)


def model_sql(name: str) -> str:
    """The reference SQL of one model: its file when it has one, else a SELECT of the CTE."""
    try:
        return over_trip_models(load(name))
    except FileNotFoundError:
        return over_trip_models(f"SELECT * FROM {name}")

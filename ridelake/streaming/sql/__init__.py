"""Portable reference SQL of the ride-topic jobs, over a ``ride_messages`` table in broker layout."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def over_valid_rides(select: str) -> str:
    """A SELECT over the ``valid_rides`` common table expression."""
    return load("valid_rides") + "\n" + select


def query_sql(name: str) -> str:
    return over_valid_rides(load(name))

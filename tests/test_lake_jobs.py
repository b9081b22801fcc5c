"""Ingestion and export jobs: what they write, read back, equals the reference SQL over the raw tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest


def test_refuses_unknown_extension(spark):
    from ridelake.sources.files import load_by_extension
    with pytest.raises(ValueError):
        load_by_extension(spark, "trips.json")

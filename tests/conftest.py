"""Shared fixtures: one local SparkSession, the test table folders, and DuckDB helpers."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from ridelake.session import build_session

    work = tmp_path_factory.mktemp("ridelake-work")
    spark = build_session("local[8]", 8, extra={
        "spark.ridelake.workRoot": str(work),
        "spark.sql.warehouse.dir": str(work / "warehouse"),
    })
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")

"""Comparing a Spark result with a DuckDB result of reference SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("yellow_trips", "green_trips", "fhv_trips", "hvfhv_trips", "taxi_zones",
          "ride_messages", "booking_lines", "people_batches")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_text(v) -> str:
    if isinstance(v, float):
        return f"{v:.6g}"
    return str(v)


def _key(row):
    return tuple((v is None, _sort_text(v)) for v in row)


def rows_from_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_from_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9) -> None:
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    left = sorted(spark_rows, key=_key)
    right = sorted(duck_rows, key=_key)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)

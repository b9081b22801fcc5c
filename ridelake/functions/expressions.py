"""Column expressions used across the trip models.

All of them are built from Spark's native functions, so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Payment type codes and their names, as the trip record layout defines them.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

NULL_KEY_PART = "_null_"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payment_type_description(code: str | Column) -> Column:
    """Name of a payment type code; null for codes outside 1..6 (no ``otherwise``)."""
    c = col(code)
    expr = None
    for value, name in PAYMENT_TYPES.items():
        expr = F.when(c == value, F.lit(name)) if expr is None else expr.when(c == value, F.lit(name))
    return expr


def key_text(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Text form of a key part: timestamps as ``yyyy-MM-dd HH:mm:ss``, numbers as decimal text."""
    c = col(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def surrogate_key(*parts: Column) -> Column:
    """Deterministic key: lower-case hex MD5 of the parts' text joined by '-' (nulls as a sentinel)."""
    texts = [F.coalesce(p.cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def trip_key(df: DataFrame, vendor: str, pickup: str) -> Column:
    """The staging trip key: MD5 of vendor id and pickup time as ``yyyy-MM-dd HH:mm:ss``."""
    return surrogate_key(key_text(vendor), key_text(pickup, df.schema[pickup].dataType))


def base_id(base_num: str | Column) -> Column:
    """Coded base identifier of a dispatching base number.

    Drop the first character, trim spaces and read a decimal integer n; prefix
    ``s/`` when 7 divides n, else ``a/`` when 3 does, else ``e/``; then n in
    lower-case hex with at least three digits. Unparsable text gives null.
    """
    text = F.trim(F.substring(col(base_num), 2, 1 << 30))
    n = text.try_cast("bigint")
    digits = F.lower(F.hex(n))
    padded = F.when(F.length(digits) < 3, F.lpad(digits, 3, "0")).otherwise(digits)
    prefix = F.when(n % 7 == 0, F.lit("s/")).when(n % 3 == 0, F.lit("a/")).otherwise(F.lit("e/"))
    return F.when(n.isNotNull(), F.concat(prefix, padded))


def duration_hours(start: str | Column, end: str | Column) -> Column:
    """(end - start) in hours from epoch seconds; not clamped, null when either side is null."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(3_600_000_000.0)


def money(c: str | Column) -> Column:
    """Exact decimal for money and distance. NaN and infinities have no decimal value and become null."""
    return col(c).try_cast(T.DecimalType(38, 9))


def time_literal(dtype: T.DataType, value) -> Column:
    """A literal of the column's own timestamp type, so comparisons stay pushable to the scan."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f" if value.microsecond else "%Y-%m-%d %H:%M:%S")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(text).cast("timestamp_ntz")
    if isinstance(dtype, T.DateType):
        return F.lit(text[:10]).cast("date")
    return F.lit(text).cast("timestamp")


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def in_days(df: DataFrame, ts: str, first_day, last_day) -> Column:
    """Rows whose ``ts`` lies on the days first_day..last_day, both whole: ts >= a AND ts < b + 1 day."""
    dtype = df.schema[ts].dataType
    start = as_date(first_day)
    end = as_date(last_day) + _dt.timedelta(days=1)
    return (F.col(ts) >= time_literal(dtype, start)) & (F.col(ts) < time_literal(dtype, end))


def in_month(df: DataFrame, ts: str, year: int, month: int) -> Column:
    """Rows whose ``ts`` falls in one calendar month (half-open range)."""
    dtype = df.schema[ts].dataType
    start = _dt.date(year, month, 1)
    end = _dt.date(year + (month == 12), month % 12 + 1, 1)
    return (F.col(ts) >= time_literal(dtype, start)) & (F.col(ts) < time_literal(dtype, end))


def period_label(year: int | Column, month: int | Column) -> Column:
    """Zero-padded ``yyyy-MM`` label of a period."""
    return F.format_string("%04d-%02d", F.lit(year) if isinstance(year, int) else year,
                           F.lit(month) if isinstance(month, int) else month)


def month_start(ts: str | Column) -> Column:
    """First instant of the month (a timestamp)."""
    return F.date_trunc("month", col(ts))


def hour_start(ts: str | Column) -> Column:
    return F.date_trunc("hour", col(ts))

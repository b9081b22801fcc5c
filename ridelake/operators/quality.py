"""Data-quality checks: queries for the rows that break an assumption.

Each finder returns the offending values with their row counts. Values are
aggregated before any join, so a check against a parent table joins one row per
distinct value instead of one row per trip. Nulls never fail ``relationships`` or
``accepted_values``; they are the business of ``not_null``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.expressions import time_literal
from ridelake.operators.relational import broadcast_if_small


def find_repeats(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their number of rows."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def find_orphans(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null values of ``column`` missing from ``parent[parent_column]``, with their row counts."""
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))
    keys = broadcast_if_small(parent.select(F.col(parent_column).alias("__parent_key")).distinct())
    return counts.join(keys, counts[column] == keys["__parent_key"], "left_anti")


def find_unaccepted(df: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """Non-null values of ``column`` outside ``accepted``, with their row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))



@dataclass(frozen=True)
class Check:
    """A declared data test on one column of one model."""

    kind: str  # unique, not_null, relationships, accepted_values
    model: str
    column: str
    severity: str = "warn"  # warn or error
    parent: DataFrame | None = None
    parent_column: str | None = None
    values: tuple = ()

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.model}_{self.column}"


RESULT_SCHEMA = "test_name string, model string, column_name string, severity string, failures bigint"


def _failures(check: Check, df: DataFrame) -> DataFrame:
    if check.kind == "unique":
        found = find_repeats(df, check.column).agg(F.count(F.lit(1)).alias("failures"))
    elif check.kind == "not_null":
        found = df.agg(F.count_if(F.col(check.column).isNull()).alias("failures"))
    elif check.kind == "relationships":
        found = find_orphans(df, check.column, check.parent, check.parent_column).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast(T.LongType()).alias("failures"))
    elif check.kind == "accepted_values":
        found = df.agg(F.count_if(F.col(check.column).isNotNull()
                                  & ~F.col(check.column).isin(list(check.values))).alias("failures"))
    else:
        raise ValueError(f"unknown check kind {check.kind!r}")
    return found.select(F.lit(check.name).alias("test_name"), F.lit(check.model).alias("model"),
                        F.lit(check.column).alias("column_name"), F.lit(check.severity).alias("severity"),
                        F.col("failures").cast(T.LongType()).alias("failures"))


def run_checks(checks: Sequence[tuple[Check, DataFrame]]) -> DataFrame:
    """One row per check: failures and a status of pass, warn or error (by severity)."""
    out = None
    for check, df in checks:
        row = _failures(check, df)
        out = row if out is None else out.unionByName(row)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return out.withColumn("status", status)


def freshness(df: DataFrame, source: str, loaded_at: str, as_of: dt.datetime,
              warn_after_hours: float, error_after_hours: float) -> DataFrame:
    """Newest load time of a source, its age at ``as_of`` in hours, and pass / warn / error."""
    as_of_lit = time_literal(df.schema[loaded_at].dataType, as_of)
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), as_of_lit) / F.lit(3_600_000_000.0)
    status = (F.when(F.col("age_hours") > error_after_hours, F.lit("error"))
              .when(F.col("age_hours") > warn_after_hours, F.lit("warn"))
              .otherwise(F.lit("pass")))
    return (newest.select(F.lit(source).alias("source"), "max_loaded_at", age.alias("age_hours"))
            .withColumn("status", status))


def profile(df: DataFrame) -> DataFrame:
    """Row count, SQL type and non-null count of every column, in one scan (NaN counts as a value)."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"__nn{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"__nn{i}").cast(T.LongType()).alias("non_null"),
                     F.col("__rows").cast(T.LongType()).alias("rows"))
            for i, f in enumerate(fields)]
    return agg.select(F.inline(F.array(*rows)))


def assert_no_rows(df: DataFrame, predicate: Column, message: str) -> DataFrame:
    """``df`` unchanged, but evaluating it fails the job when any row matches ``predicate``.

    The check is a filter that keeps every row, so it runs inside the same scan and
    cannot be pruned away like an unused column.
    """
    return df.where(F.when(F.coalesce(predicate, F.lit(False)), F.raise_error(F.lit(message)))
                    .otherwise(F.lit(True)))


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail early, at plan time, when required columns are missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df

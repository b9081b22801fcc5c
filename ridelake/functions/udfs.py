"""User functions: Python functions over columns, and named SQL expressions.

Python runs in Arrow batches (``pandas_udf``), never row by row. Named expressions
are SQL functions, so they stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.expressions import PAYMENT_TYPES


def vectorized(fn: Callable[[pd.Series], pd.Series], return_type: T.DataType | str) -> Callable[..., Column]:
    """Wrap a function of pandas Series as a column function applied batch by batch."""
    return F.pandas_udf(fn, return_type)


def elementwise(fn: Callable, return_type: T.DataType | str) -> Callable[..., Column]:
    """Wrap a function of single values; it is mapped over Arrow batches, not called per row from the JVM."""
    def batch(*series: pd.Series) -> pd.Series:
        return pd.Series([None if any(pd.isna(v) for v in values) else fn(*values) for values in zip(*series)],
                         dtype="object")
    return F.pandas_udf(batch, return_type)


def payment_type_macro_sql(name: str = "payment_type_description") -> str:
    """SQL that defines a temporary SQL function naming payment type codes (null for other codes)."""
    cases = " ".join(f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_TYPES.items())
    return (f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(code BIGINT) RETURNS STRING "
            f"RETURN CASE code {cases} END")


def register_macros(spark: SparkSession) -> None:
    """Make the named expressions callable from SQL in this session."""
    spark.sql(payment_type_macro_sql())

"""Loading batches into tables: replace, append with schema evolution, merge, history, cursors.

A replaced table is a catalog name over a Parquet location: each load writes a fresh
location and then points the table at it (``ALTER TABLE .. SET LOCATION``), so readers
see either the old state or the new one and a failed load leaves the old one intact.
Merged tables lie in a keyed store (``ridelake.sinks.keyed``), which rewrites only what
a load touches and gives the same guarantee.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.expressions import time_literal
from ridelake.operators.windows import dedup_by_key
from ridelake.sinks.keyed import Change, KeyedStore
from ridelake.sources.files import path_exists


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def point_table_at(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Create the table over ``location``, or repoint an existing one there."""
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return spark.table(name)


def new_location(root: str) -> str:
    return f"{root.rstrip('/')}/state-{uuid.uuid4().hex[:12]}"


def write_state(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Write the table's next full state to a fresh location under ``root`` and switch to it."""
    location = new_location(root)
    df.write.parquet(location)
    return point_table_at(spark, name, location)


def load_replace(spark: SparkSession, batch: DataFrame, name: str, root: str) -> DataFrame:
    """Replace the table's contents with the batch."""
    return write_state(spark, batch, name, root)


def load_append(spark: SparkSession, batch: DataFrame, location: str) -> DataFrame:
    """Append the batch, duplicates kept; columns new in the batch are null in older rows.

    Appends add files to one location; reads merge the files' schemas.
    """
    batch.write.mode("append").parquet(location)
    return spark.read.option("mergeSchema", "true").parquet(location)


def load_merge(spark: SparkSession, batch: DataFrame, name: str, root: str, keys: Sequence[str],
               one_per_key: bool = False) -> DataFrame:
    """Upsert: each row of the batch (one per key) replaces the stored row with its key whole.

    The table ``name`` lies in the keyed store below ``root``; only parts that hold replaced rows are rewritten.
    ``one_per_key`` says that the batch was shuffled so that no key repeats, which saves another shuffle of its whole rows.
    """
    store = KeyedStore(spark, root)
    store.merge({name: Change(batch if one_per_key else dedup_by_key(batch, keys), keys, gathered=True)})
    return store.read(name)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def change_history(versions: DataFrame, keys: Sequence[str], order: str, tracked: Sequence[str]) -> DataFrame:
    """Slowly changing dimension from successive loads.

    Per key, ordered by ``order``, a version starts where any ``tracked`` column differs
    from the previous load (nulls equal to nulls); unchanged reloads extend it.
    ``valid_from`` is where a version starts, ``valid_to`` where the next one starts
    (null for the current one), ``is_current`` marks the last version. Exact repeats
    count once. The window per key spans one row per load, so it stays small.
    """
    rows = versions.select(*keys, order, *tracked).distinct()
    rows = dedup_by_key(rows, [*keys, order])
    w = Window.partitionBy(*keys).orderBy(order)
    unchanged = None
    for c in tracked:
        same = _same(F.col(c), F.lag(c).over(w))
        unchanged = same if unchanged is None else unchanged & same
    flagged = rows.withColumn("__start", F.lag(order).over(w).isNull() | ~unchanged)
    starts = flagged.where(F.col("__start"))
    w2 = Window.partitionBy(*keys).orderBy(order)
    return (starts.withColumn("valid_from", F.col(order))
            .withColumn("valid_to", F.lead(order).over(w2))
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(*keys, *tracked, "valid_from", "valid_to", "is_current"))


def cursor_filter(df: DataFrame, cursor_col: str, cursor_value) -> DataFrame:
    """Rows strictly past the stored cursor (all rows when there is no cursor yet)."""
    if cursor_value is None:
        return df
    if isinstance(cursor_value, dt.datetime):
        value = time_literal(df.schema[cursor_col].dataType, cursor_value)
    else:
        value = F.lit(cursor_value)
    return df.where(F.col(cursor_col) > value)


def read_cursor(spark: SparkSession, location: str, source: str):
    """The stored cursor of ``source``, or None before the first load."""
    if not _readable(spark, location):
        return None
    row = spark.read.parquet(location).where(F.col("source") == source).agg(F.max("cursor").alias("c")).first()
    return row.c


def _readable(spark: SparkSession, location: str) -> bool:
    return path_exists(spark, location)


def store_cursor(spark: SparkSession, df: DataFrame, cursor_col: str, location: str, source: str) -> None:
    """Record ``max(cursor_col)`` of the loaded rows; cursors only move forward.

    Each load appends one small row, so earlier cursors are never rewritten.
    """
    newest = df.agg(F.max(cursor_col).alias("cursor")).first().cursor
    if newest is None:
        return
    dtype = df.schema[cursor_col].dataType.simpleString()
    row = spark.createDataFrame([(source, newest)], f"source string, cursor {dtype}")
    row.write.mode("append").parquet(location)

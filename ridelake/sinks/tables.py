"""Storing models and reports: views, catalog tables and Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType, StructType

#: Types of new rows that a stored column of another type takes as they are.
WIDER = {(ShortType(), IntegerType()), (ShortType(), LongType()), (IntegerType(), LongType()), (IntegerType(), DoubleType()), (FloatType(), DoubleType())}


def materialize(df: DataFrame, kind: str, name: str) -> DataFrame:
    """Store a model as a ``view`` (temp view), a ``table`` (catalog table, replaced) or ``ephemeral``.

    ``name`` is the view name or the (qualified) table name. Returns the stored
    model read back, so later steps read the stored table rather than recompute it.
    """
    if kind == "ephemeral":
        return df
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        df.write.mode("overwrite").format("parquet").saveAsTable(name)
        return df.sparkSession.table(name)
    raise ValueError(f"unknown materialization {kind!r}; use view, table or ephemeral")


def append_evolving(df: DataFrame, name: str) -> None:
    """Append rows to a warehouse table by column name, creating it if needed; stored rows are never rewritten.

    Columns that the table lacks are added to it and are null in earlier rows; columns that ``df`` lacks are null in
    its own. A column whose type doesn't fit the stored one without loss of range fails the load before it writes.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.write.format("parquet").saveAsTable(name)
        return
    stored = {f.name.lower(): f for f in spark.table(name).schema.fields}
    for f in df.schema.fields:
        known = stored.get(f.name.lower())
        if known and known.dataType != f.dataType and (f.dataType, known.dataType) not in WIDER:
            raise ValueError(f"{name}.{f.name} is {known.dataType.simpleString()}; {f.dataType.simpleString()} doesn't fit")
    new = [f for f in df.schema.fields if f.name.lower() not in stored]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in new)})")
    given = {c.lower() for c in df.columns}
    rows = [(F.col(f"`{f.name}`") if f.name.lower() in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in spark.table(name).schema.fields]
    df.select(*rows).write.insertInto(name)


def create_table_as(df: DataFrame, name: str, ddl: str | None = None) -> DataFrame:
    """CREATE OR REPLACE TABLE name [(typed columns)] AS SELECT: cast to the declared DDL, then replace."""
    if ddl:
        schema = StructType.fromDDL(ddl)
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return materialize(df, "table", name)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None,
                  partition_by: list[str] | None = None) -> None:
    """Parquet writer; fails when the target exists unless ``mode`` says otherwise.

    ``files`` fixes the file count with a full shuffle into that many even
    partitions (``repartition``), for data sets read later in parallel.
    """
    if files is not None:
        df = df.repartition(files)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_small_report(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                       files: int = 1, header: bool = True) -> None:
    """Write a small, already aggregated report as ``files`` files (``coalesce``: no shuffle)."""
    writer = df.coalesce(files).write.mode(mode)
    if fmt == "csv":
        writer.option("header", header).csv(path)
    else:
        writer.format(fmt).save(path)


def write_table(df: DataFrame, name: str, mode: str = "append", fmt: str | None = None,
                options: dict[str, str] | None = None) -> None:
    """Write to a named warehouse table, appending by default; format and options pass through
    to the table's connector (for example a warehouse connector's staging settings)."""
    writer = df.write.mode(mode)
    if fmt:
        writer = writer.format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.saveAsTable(name)

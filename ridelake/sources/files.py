"""File sources: typed and inferred CSV, Parquet, JSON lines, period scans and name-based loads.

CSV schemas bind by *position*: a declared schema names the columns in file order.
``read_csv_by_name`` binds by header name instead and rejects unknown names.
Compressed CSV (gzip) is read transparently, but a gzip file is one split: repartition
after reading when one file is large.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

SIMPLE_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "float": T.FloatType(),
    "string": T.StringType(), "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(), "boolean": T.BooleanType(), "binary": T.BinaryType(),
}


def schema_of(columns: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` with simple type names (no session needed)."""
    fields = []
    for part in columns.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, SIMPLE_TYPES[dtype], True))
    return T.StructType(fields)


# Declared schemas of the monthly trip files, in file column order.
YELLOW_SCHEMA = schema_of(
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double")

GREEN_SCHEMA = schema_of(
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID int, PULocationID int, DOLocationID int, passenger_count int, "
    "trip_distance double, fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, ehail_fee double, improvement_surcharge double, total_amount double, "
    "payment_type int, trip_type int, congestion_surcharge double")

FHV_SCHEMA = schema_of(
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
    "PUlocationID bigint, DOlocationID bigint, SR_Flag int, Affiliated_base_number string")

HVFHV_SCHEMA = schema_of(
    "hvfhs_license_num string, dispatching_base_num string, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, SR_Flag string")

SERVICE_SCHEMAS = {"yellow": YELLOW_SCHEMA, "green": GREEN_SCHEMA, "fhv": FHV_SCHEMA, "hvfhv": HVFHV_SCHEMA}


def read_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Header CSV (plain or gzip) with a declared schema, bound by position; times parsed."""
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("timestampFormat", timestamp_format)
              .option("timestampNTZFormat", timestamp_format)
              .schema(schema))
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def read_csv_by_name(spark: SparkSession, paths: str | Sequence[str], types: Mapping[str, str],
                     timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Header CSV read as text, then named columns cast; names absent from the header are an error."""
    raw = spark.read.option("header", True).csv(paths if isinstance(paths, str) else list(paths))
    unknown = [c for c in types if c not in raw.columns]
    if unknown:
        raise ValueError(f"columns not in the file header: {unknown}")
    cols = []
    for c in raw.columns:
        if c not in types:
            cols.append(F.col(f"`{c}`"))
        elif types[c] in ("timestamp", "timestamp_ntz"):
            parse = F.to_timestamp_ntz if types[c] == "timestamp_ntz" else F.to_timestamp
            cols.append(parse(F.col(f"`{c}`"), F.lit(timestamp_format)).alias(c))
        else:
            cols.append(F.col(f"`{c}`").cast(types[c]).alias(c))
    return raw.select(*cols)


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str], infer: bool = True,
                      sampling_ratio: float | None = None) -> DataFrame:
    """Header CSV with every column as text (``infer=False``) or with types inferred.

    Inference reads the data once more; ``sampling_ratio`` limits it to a sample.
    """
    reader = spark.read.option("header", True).option("inferSchema", infer)
    if infer:
        reader = reader.option("timestampFormat", TIMESTAMP_FORMAT)
    if sampling_ratio is not None:
        reader = reader.option("samplingRatio", sampling_ratio)
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def schema_ddl(df: DataFrame, table: str | None = None) -> str:
    """The schema as DDL: a column list, or a CREATE TABLE statement when ``table`` is given."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in df.schema.fields)
    return f"CREATE TABLE `{table}` ({columns})" if table else columns


def read_jsonl(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | str | None = None) -> DataFrame:
    """One JSON record per line; blank lines are skipped, unparsable ones kept in _corrupt_record."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths if isinstance(paths, str) else list(paths))


def format_of(name: str) -> str:
    """``csv`` or ``parquet`` from an object name; anything else is refused."""
    lowered = name.lower().rstrip("/")
    if lowered.endswith((".csv", ".csv.gz")):
        return "csv"
    if lowered.endswith(".parquet"):
        return "parquet"
    raise ValueError(f"cannot tell the format of {name!r}: expected .csv, .csv.gz or .parquet")


def load_by_extension(spark: SparkSession, uri: str, csv_schema: T.StructType | None = None) -> DataFrame:
    """Load an object as CSV (with the declared schema) or Parquet, chosen by its name."""
    fmt = format_of(uri)
    if fmt == "csv":
        if csv_schema is None:
            return read_csv_inferred(spark, uri)
        return read_csv_typed(spark, uri, csv_schema)
    return spark.read.parquet(uri)


def path_exists(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> bool:
    """Whether a file source can be opened at ``path`` (missing paths raise at plan time)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        reader.load(path)
        return True
    except AnalysisException:
        return False


def scan_periods(spark: SparkSession, path_template: str, periods: Iterable[tuple[int, int]],
                 fmt: str = "parquet", schema: T.StructType | None = None,
                 csv_header: bool = True) -> tuple[DataFrame | None, list[str]]:
    """Read one file per (year, month) period, tagging rows with ``period`` (``yyyy-MM``).

    ``path_template`` is formatted with ``year`` and ``month``. Periods without a
    readable file are skipped and returned in the second element.
    """
    frames, skipped = [], []
    for year, month in periods:
        label = f"{year:04d}-{month:02d}"
        path = path_template.format(year=year, month=month)
        if not path_exists(spark, path, fmt, schema):
            log.warning("no file for period %s at %s; skipped", label, path)
            skipped.append(label)
            continue
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        if fmt == "csv":
            reader = (reader.option("header", csv_header).option("timestampFormat", TIMESTAMP_FORMAT)
                      .option("timestampNTZFormat", TIMESTAMP_FORMAT))
        frames.append(reader.load(path).withColumn("period", F.lit(label)))
    out = None
    for df in frames:
        out = df if out is None else out.unionByName(df)
    return out, skipped


def schema_report(spark: SparkSession, path: str, table: str, sample_ratio: float = 0.1) -> DataFrame:
    """How a header CSV reads as text, with types inferred from a sample, and fully inferred.

    One row per read mode: the schema as DDL (a CREATE TABLE statement), its column
    count and the rows read under it.
    """
    modes = (("text", read_csv_inferred(spark, path, infer=False), None),
             ("inferred_sample", read_csv_inferred(spark, path, infer=True, sampling_ratio=sample_ratio),
              sample_ratio),
             ("inferred_full", read_csv_inferred(spark, path, infer=True), 1.0))
    out = None
    for mode, df, ratio in modes:
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(mode).alias("mode"), F.lit(ratio).cast("double").alias("sampling_ratio"),
            F.lit(schema_ddl(df, table)).alias("ddl"), F.lit(len(df.columns)).alias("columns"), "rows")
        out = row if out is None else out.unionByName(row)
    return out

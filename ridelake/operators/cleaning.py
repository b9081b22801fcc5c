"""Cleaning operators: renames, casts, trip filters with counts, and median imputation."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.quantiles import MEDIAN, exact_quantiles

# Raw trip column names and their snake_case forms.
TRIP_RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "ratecode_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "PUlocationID": "pu_location_id",
    "DOlocationID": "do_location_id",
    "dropOff_datetime": "dropoff_datetime",
    "SR_Flag": "sr_flag",
    "Affiliated_base_number": "affiliated_base_number",
}


def rename_columns(df: DataFrame, mapping: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Rename by map. With ``strict``, names in the map that the frame lacks are an error."""
    missing = [c for c in mapping if c not in df.columns]
    if strict and missing:
        raise ValueError(f"columns to rename are missing: {missing}")
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def safe_name(name: str) -> str:
    """Spaces to underscores, then lower case; CamelCase is not split."""
    return re.sub(" ", "_", name).lower()


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its safe name, keeping order; colliding names are an error."""
    names = [safe_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType], lenient: bool = False) -> DataFrame:
    """Cast named columns; with ``lenient``, values that do not convert become null (try_cast)."""
    cols = []
    for c in df.columns:
        if c in types:
            cast = F.col(f"`{c}`").try_cast(types[c]) if lenient else F.col(f"`{c}`").cast(types[c])
            cols.append(cast.alias(c))
        else:
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


TRIP_TIME_PAIRS = (("tpep_pickup_datetime", "tpep_dropoff_datetime"),
                   ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
                   ("pickup_datetime", "dropoff_datetime"),
                   ("pickup_datetime", "dropOff_datetime"))


def parse_trip_times(df: DataFrame, time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Parse whichever pickup / drop-off pair the trips carry (yellow, green or for-hire names)."""
    for pickup, dropoff in TRIP_TIME_PAIRS:
        if pickup in df.columns and dropoff in df.columns:
            return df.withColumns({
                c: F.to_timestamp_ntz(F.col(c).cast("string"), F.lit(time_format))
                if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)
                for c in (pickup, dropoff)})
    raise ValueError(f"no pickup and drop-off time columns among {df.columns}")


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into null in floating columns, so comparisons drop them like missing values."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = [c for c in (columns or df.columns) if c in floating]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in targets})


def clean_trips(df: DataFrame, passengers: str = "passenger_count", distance: str | None = None,
                name: str = "clean_trips") -> tuple[DataFrame, Observation]:
    """Keep trips with passengers (and, when ``distance`` is given, a positive distance).

    Nulls (and NaN distances) fail the test and are dropped. The returned Observation reports, after the
    first action on the result, the rows with zero passengers, with zero distance,
    and the rows removed, counted in the same pass that filters them.
    """
    keep = F.col(passengers) > 0
    metrics = [F.count_if(F.col(passengers) == 0).alias("zero_passengers")]
    if distance is not None:
        # NaN compares greater than every number in Spark; a NaN distance fails the test like a null.
        keep = keep & (F.nanvl(F.col(distance), F.lit(None).cast("double")) > 0)
        metrics.append(F.count_if(F.col(distance) == 0).alias("zero_distance"))
    keep = F.coalesce(keep, F.lit(False))
    metrics += [F.count(F.lit(1)).alias("rows_in"), F.count_if(~keep).alias("rows_removed")]
    observation = Observation(name)
    return df.observe(observation, *metrics).where(keep), observation


NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def upper_medians(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, object]:
    """The upper median (sorted[n // 2]) of each numeric column's non-null, non-NaN values; columns without any are left out.

    Floating-point columns are searched together, and so are exact numbers."""
    numeric = [f for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and (columns is None or f.name in columns)]
    found: dict[str, object] = {}
    for floating, kind in ((True, "double"), (False, "decimal(38,9)")):
        some = [f.name for f in numeric if isinstance(f.dataType, (T.DoubleType, T.FloatType)) == floating]
        if some:
            value = lambda name: F.nanvl(F.col(f"`{name}`"), F.lit(None)) if floating else F.col(f"`{name}`")
            values = df.select(F.explode(F.array(*[F.struct(F.lit(name).alias("column"), value(name).cast(kind).alias("value")) for name in some])).alias("v")).select("v.*")
            found |= {r["column"]: r["median"] for r in exact_quantiles(values, ["column"], "value", {"median": MEDIAN}).collect()}
    return found


def impute_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill each numeric column's nulls with its upper median; NaN and non-numeric columns unchanged.

    There is one median for each column; they become literals of the fill
    expression, so the fill itself is a narrow projection with no join.
    """
    medians = upper_medians(df, columns)
    fills: dict[str, Column] = {}
    for name, value in medians.items():
        if value is not None:
            dtype = df.schema[name].dataType
            fills[name] = F.coalesce(F.col(f"`{name}`"), F.lit(value).cast(dtype))
    return df.withColumns(fills) if fills else df

"""Joins and unions over trip tables.

Lookups are broadcast only after their size is proven small; otherwise the join
is left to Catalyst and AQE (sort-merge with skew splitting), so a lookup that
grows with the data never gets shipped whole to every executor.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast when it has at most this many rows (the zone lookup has 265).
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count proves it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap whatever the size.
    Larger inputs are returned unmarked and joined by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def union_tagged(frames: Sequence[tuple[str, DataFrame]], tag_col: str = "service_type") -> DataFrame:
    """UNION ALL of same-shape inputs by column name, each tagged with its source name."""
    out = None
    for tag, df in frames:
        tagged = df.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def common_columns(frames: Sequence[DataFrame]) -> list[str]:
    """Columns present in every input, in the first input's order."""
    names = list(frames[0].columns)
    for df in frames[1:]:
        present = set(df.columns)
        names = [c for c in names if c in present]
    return names


def union_common(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of only the shared columns, in the first input's column order."""
    cols = common_columns(frames)
    out = frames[0].select(*cols)
    for df in frames[1:]:
        out = out.unionByName(df.select(*cols))
    return out


def concat_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is null there."""
    out = None
    for df in frames:
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
                fields: dict[str, str], how: str = "inner") -> DataFrame:
    """Join ``df`` to a lookup on one key, adding the lookup's ``fields`` under new names.

    ``fields`` maps lookup column -> output column. The lookup key is not kept.
    Used once per role for role-playing dimensions (pickup and drop-off zones).
    """
    renamed = lookup.select(F.col(right_key).alias("__lookup_key"),
                            *[F.col(src).alias(dst) for src, dst in fields.items()])
    joined = df.join(broadcast_if_small(renamed), df[left_key] == renamed["__lookup_key"], how)
    return joined.drop("__lookup_key")

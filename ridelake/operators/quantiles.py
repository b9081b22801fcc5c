"""Exact medians and other quantiles, found without gathering a group's values in one task.

Approximate quantiles, whose error is bounded, bracket each wanted value between two others. One more pass counts
how many values lie below the bracket and how often each one in it occurs; a running total over these few finds the
value at the exact position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: An approximate quantile is off by one part in so many at most.
ACCURACY = 10_000


def upper_median(n: Column) -> Column:
    """The position of the upper median among ``n`` sorted values, counted from 0."""
    return F.floor(n / 2)


def at_least(percent: int) -> Mapping[str, object]:
    """Where the smallest value is that at least ``percent`` % of all values don't exceed."""
    return {"share": percent / 100, "position": lambda n: F.floor((n * percent + 99) / 100) - 1}


MEDIAN = {"share": 0.5, "position": upper_median}


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, wanted: Mapping[str, Mapping]) -> DataFrame:
    """A row for each group of ``keys`` with ``n``, its values that aren't null, and a column for each one ``wanted``.

    ``wanted`` maps column names to :data:`MEDIAN` or :func:`at_least`. Groups without values have no row.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("value"))
    margin = 3 / ACCURACY
    shares = [min(max(w["share"] + side * margin, 0.0), 1.0) for w in wanted.values() for side in (-1, 1)]
    brackets = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.percentile_approx("value", shares, ACCURACY).alias("b"))
    seeks = F.array(*[F.struct(F.lit(name).alias("name"), F.col("b")[2 * i].alias("low"), F.col("b")[2 * i + 1].alias("high"),
                               w["position"](F.col("n")).cast("long").alias("position")) for i, (name, w) in enumerate(wanted.items())])
    brackets = brackets.select(*[F.col(k).alias(f"b_{k}") for k in keys], "n", seeks.alias("seeks"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"b_{k}"))
    # Values below a bracket only count, so they become one row without a value.
    near = rows.groupBy(*keys, "value").agg(F.count("*").alias("times")).join(brackets, same).select(*keys, "value", "times", "n", F.explode("seeks").alias("s"))
    counted = near.where(F.col("value") <= F.col("s.high")).groupBy(
        *keys, "n", "s.name", "s.position", F.when(F.col("value") >= F.col("s.low"), F.col("value")).alias("value")).agg(F.sum("times").alias("times"))
    upto = F.sum("times").over(Window.partitionBy(*keys, "name").orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0))
    found = counted.withColumn("upto", upto).where((F.col("upto") > F.col("position")) & F.col("value").isNotNull())
    return found.groupBy(*keys, "n").agg(*[F.min(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in wanted])

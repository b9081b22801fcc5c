"""Whitening of embeddings with a covariance over distinct vectors.

Equal vectors are grouped first, so a vector that fills a third of the table costs as much as any other. The
covariance is fitted on the distinct vectors, each weighted by its copies or by one: exact integer sums give the
mean, and every task multiplies its weighted, centred rows with themselves. Each distinct vector is whitened once,
and the rows get its result by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.staging import stored
from ridelake.session import ship_package

#: Eigenvalues below this share of their sum are rounding errors of zero.
FLAT = 1e-12
LARGEST = 10**38


def _matrix(lists: pa.Array) -> np.ndarray:
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def covariance(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The covariance of ``values`` (arrays as long as ``mean``), each row counted ``weight`` times."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weights = np.zeros((len(mean), len(mean))), 0.0
        for batch in batches:
            if batch.num_rows:
                centred, weight = _matrix(batch.column("values")) - mean, np.asarray(batch.column("weight"), np.float64)
                total += (centred * weight[:, None]).T @ centred
                weights += weight.sum()
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(mean)), pa.int32()), "weights": [weights] * len(mean), "products": list(total)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, weights, products = None, 0.0, np.zeros(len(mean))
        for batch in batches:
            row, weights = batch.column("row")[0], weights + np.asarray(batch.column("weights")).sum()
            products = products + _matrix(batch.column("products")).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"row": [row.as_py()], "weights": [weights], "products": [products]}, schema=shape)

    shape = pa.schema([("row", pa.int32()), ("weights", pa.float64()), ("products", pa.list_(pa.float64()))])
    schema = "row int, weights double, products array<double>"
    rows = vectors.select("values", "weight").mapInArrow(multiply, schema).groupBy("row").applyInArrow(add, schema).orderBy("row").toArrow()
    return _matrix(rows["products"].combine_chunks()) / np.asarray(rows["weights"])[:, None]


def _exact_product(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Inner products of integers without overflow."""
    largest = [max(abs(int(x.min())), abs(int(x.max()))) for x in (rows, vector)]
    if largest[0] * largest[1] * len(vector) < 1 << 62:
        return (rows.astype(np.int64) @ vector.astype(np.int64)).astype(object)
    return rows.astype(object) @ vector.astype(object)


def _key(values: str) -> Column:
    """Tells vectors apart by 128 bits."""
    return F.struct(F.xxhash64(F.lit(1), values).alias("a"), F.xxhash64(F.lit(2), values).alias("b"))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, by_copies: bool = False) -> DataFrame:
    """``vec_id`` and its whitened values for every row of ``vectors`` (``vec_id``, ``embedding``; others are ignored).

    Each entry c becomes the integer x = floor(``scale`` * c). The fit takes every distinct x vector once, or as often
    as it occurs with ``by_copies``. Returns for each row and ``component``, counted from 1 by falling variance: ``n``
    (weight of the fit), ``deviation`` (squared distance of n * x from the sum of all vectors, exact; null if it has
    over 38 digits), ``whitened``, ``explained`` (share of the total variance) and ``identity_error``, one value: how far
    the covariance of the whitened vectors is from the identity. Rows with a null vector or with null, NaN or infinite
    entries are left out. Shorter vectors count as if filled up with zeros. Repeated and missing ids are kept.
    A component without variance is 0 for all rows; an empty table gives none.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    usable = vectors.where(F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    dims = usable.agg(F.max(F.size("embedding"))).first()[0]
    if not dims:
        return spark.createDataFrame([], schema)
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("embedding")))
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), filled.alias("values"))
    weight = F.count("*") if by_copies else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("values").agg(weight.alias("weight")), "distinct-vectors")

    number = F.col("weight").cast("decimal(38,0)")
    sums = distinct.select("weight", F.posexplode("values")).groupBy("pos").agg(F.sum(F.col("col") * number).alias("s"), F.sum("weight").alias("n")).orderBy("pos").collect()
    n, total = int(sums[0].n), np.array([int(r.s) for r in sums], object)
    mean = np.array([s / n for s in total], np.float64)
    values, axes = np.linalg.eigh(covariance(distinct, mean))
    values, axes = np.maximum(values[::-1], 0), axes[:, ::-1]
    spread = values.sum()
    kept = min(components, dims)
    scales = np.array([e ** -0.5 if e > FLAT * spread else 0 for e in values[:kept]])
    if max(map(abs, total)) < 1 << 62:
        total = total.astype(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("values"))
                squares = np.array([_exact_product(v[None], v)[0] for v in x], object)
                deviations = n * n * squares - 2 * n * _exact_product(x, total) + _exact_product(total[None], total)[0]
                yield pa.RecordBatch.from_arrays([
                    batch.column("a"), batch.column("b"), batch.column("weight"), pa.array([Decimal(d) if d < LARGEST else None for d in deviations], pa.decimal128(38, 0)),
                    pa.array(list((x - mean) @ axes[:, :kept] * scales), pa.list_(pa.float64()))], ["a", "b", "weight", "deviation", "values"])

    placed = stored(distinct.select(_key("values").alias("key"), "values", "weight").select("key.*", "values", "weight").mapInArrow(
        project, "a long, b long, weight long, deviation decimal(38,0), values array<double>"), "whitened-vectors")
    centre = placed.select("weight", F.posexplode("values")).groupBy("pos").agg((F.sum(F.col("col") * F.col("weight")) / n).alias("m")).orderBy("pos").collect()
    error = float(np.abs(covariance(placed, np.array([r.m for r in centre])) - np.eye(kept)).max())
    shares = F.array(*[F.lit(float(e / spread) if spread else 0.0) for e in values[:kept]])
    found = rows.select("vec_id", _key("values").alias("key")).select("vec_id", "key.*").join(placed.drop("weight"), ["a", "b"])
    return found.select("vec_id", "deviation", F.posexplode("values").alias("pos", "whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("pos") + 1).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of all ``embeddings`` of ``folder``."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))

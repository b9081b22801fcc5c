"""Exact search for the vectors with the highest inner product, pruned a block at a time.

Candidates lie in blocks of consecutive ids, each stored as one matrix (its forward index) with the
largest and smallest value of every dimension. For a query, the larger product of its value with either
bound, summed over the dimensions, caps every score in the block. A query's blocks are taken by falling
cap, and the rest is left out once the cap drops below the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.session import ship_package

BLOCK_ROWS = 512
#: Candidates that one task holds at a time; queries are copied to each such group.
GROUP_ROWS = 1 << 15
QUERY_ROWS = 256


def scaled_integers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(scale * x). Vectors that are null or empty or hold
    null, NaN or infinite components are left out, and so are rows without an id."""
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return vectors.where("vec_id is not null").where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


class Blocks:
    """A group of candidates in blocks of ascending id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        starts = np.arange(0, len(ids), BLOCK_ROWS)
        self.highest = np.maximum.reduceat(self.vectors, starts)
        self.lowest = np.minimum.reduceat(self.vectors, starts)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its best ids and scores in this group, without the query's own id."""
        caps = np.maximum(queries, 0) @ self.highest.T + np.minimum(queries, 0) @ self.lowest.T
        best_ids = np.full((len(ids), k), np.iinfo(np.int64).max)
        best = np.full((len(ids), k), -np.inf)
        order = np.argsort(-caps, axis=1, kind="stable")
        open_ = np.arange(len(ids))
        for turn in range(caps.shape[1]):
            # A block whose cap equals the k-th score may still hold a tie with a smaller id.
            open_ = open_[caps[open_, order[open_, turn]] >= best[open_, -1]]
            if not len(open_):
                break
            blocks = order[open_, turn]
            for block in np.unique(blocks):
                rows, span = open_[blocks == block], slice(block * BLOCK_ROWS, (block + 1) * BLOCK_ROWS)
                scores = queries[rows] @ self.vectors[span].T
                scores[ids[rows][:, None] == self.ids[span]] = -np.inf
                all_scores = np.concatenate([best[rows], scores], axis=1)
                all_ids = np.concatenate([best_ids[rows], np.broadcast_to(self.ids[span], scores.shape)], axis=1)
                if scores.shape[1] > 4 * k:  # most scores are out of reach; ties of the k-th stay
                    kth = -np.partition(-all_scores, k - 1, axis=1)[:, k - 1]
                    width = int((all_scores >= kth[:, None]).sum(axis=1).max())
                    near = np.argpartition(-all_scores, min(width, all_scores.shape[1]) - 1, axis=1)[:, :width]
                    all_scores, all_ids = np.take_along_axis(all_scores, near, 1), np.take_along_axis(all_ids, near, 1)
                first = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                best[rows], best_ids[rows] = np.take_along_axis(all_scores, first, 1), np.take_along_axis(all_ids, first, 1)
        for i, query in enumerate(ids):
            found = best[i] > -np.inf
            yield int(query), best_ids[i][found], best[i][found].astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``vector`` (integers, exact in a double); vectors of another length than a
    query's are no candidates of it. A query's own id is left out, ties go to the smaller id. Repeated
    candidates count once each; a repeated query is answered once. Candidates are dealt into groups of
    bounded size, and every group answers every query; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    groups = max(1, -(-vectors.count() // GROUP_ROWS), min(spark.sparkContext.defaultParallelism, vectors.count() // 2048))
    dims = F.size("vector")
    candidates = vectors.select(F.pmod(F.xxhash64("vec_id", F.rand(7)), F.lit(groups)).cast("int").alias("part"), dims.alias("dims"),
                                F.lit(False).alias("asks"), "vec_id", "vector")
    asked = queries.dropDuplicates(["vec_id"]).select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"), dims.alias("dims"),
                                                      F.lit(True).alias("asks"), "vec_id", "vector")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come ordered: a group's candidates first, then its queries.
        held: list[pd.DataFrame] = []
        blocks, key = None, None
        for batch in batches:
            for (part, dims, asks), rows in batch.groupby(["part", "dims", "asks"], sort=True):
                if (part, dims) != key:
                    held, blocks, key = [], None, (part, dims)
                if not asks:
                    held.append(rows)
                    continue
                if blocks is None and held:
                    blocks = Blocks(np.concatenate([h.vec_id for h in held]), np.concatenate([np.stack(h.vector) for h in held]).astype(np.float64))
                    held = []
                for i in range(0, len(rows) if blocks else 0, QUERY_ROWS):
                    some = rows.iloc[i:i + QUERY_ROWS]
                    found = list(blocks.search(some.vec_id.to_numpy(), np.stack(some.vector).astype(np.float64), k))
                    yield pd.DataFrame({"query_id": np.repeat([q for q, _, _ in found], [len(v) for _, v, _ in found]),
                                        "vec_id": np.concatenate([v for _, v, _ in found]), "score": np.concatenate([s for _, _, s in found])})

    dealt = candidates.unionByName(asked).repartition(groups, "part").sortWithinPartitions("part", "dims", "asks")
    found = dealt.mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all ``embeddings`` of ``folder`` for every 50th vector id."""
    vectors = scaled_integers(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)

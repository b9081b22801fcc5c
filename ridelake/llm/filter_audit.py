"""How the filters of a corpus interact: what each one removes after which others, for every order at once.

The filters that have run so far are a state, a set of filters, and running one more is an edge to a larger
state. What an edge removes depends on its state only, not on the order in which it was reached, so a few
counts for each edge hold the answer for all orders. Counting the orders that reach a state forwards and those
that leave it backwards says how many take an edge; weighted with that, an edge's removals add up to the
filter's Shapley value, and a single order's steps are read off the edges on its path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.session import ship_package

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
#: Every character of UTF-8 has one byte besides these.
CONTINUATION = bytes(range(0x80, 0xC0))


def orders_through(filters: int) -> dict[tuple[int, int], int]:
    """How many orders of all filters take each edge ``(state, filter)``; a state has a bit for each filter."""
    states = range(1 << filters)
    reach, leave = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    edges = [(state, f) for state in states for f in range(filters) if not state >> f & 1]
    for state, f in edges:
        reach[state | 1 << f] += reach[state]
    for state, f in reversed(edges):
        leave[state] += leave[state | 1 << f]
    return {(state, f): reach[state] * leave[state | 1 << f] for state, f in edges}


def audit_filters(failures: DataFrame, filters: str) -> DataFrame:
    """What each filter does at each step of every order, for each ``part`` of a corpus.

    ``failures`` counts documents: ``part``, ``failed`` (a bit for each of ``filters``, the first lowest), ``n``,
    and ``good`` and ``toxic``, how many of the ``n`` are known to be so. Returns a row for each part, ``filter_order``
    and ``step`` with ``kept``, ``removed``, ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing
    this filter only), ``good_lost``, ``toxic_lost`` and ``shapley``: the filter's removals added over all orders.
    Without rows there are no parts. The result has n! orders of n filters.
    """
    spark = failures.sparkSession
    edges = F.array(*[F.struct(F.lit(s).alias("state"), F.lit(f).alias("filter"), F.lit(1 << f).alias("own"), F.lit(n).cast("long").alias("orders"))
                      for (s, f), n in orders_through(len(filters)).items()])
    failing, open_ = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("state")) == 0
    total = lambda what, when, name: F.sum(F.when(when, F.col(what)).otherwise(0)).alias(name)
    counts = failures.select("*", F.explode(edges).alias("edge")).select("*", "edge.*").groupBy("part", "state", "filter", "orders").agg(
        total("n", open_ & ~failing, "kept"), total("n", open_ & failing, "removed"), total("n", ~open_ & failing, "redundant"),
        total("n", F.col("failed") == F.col("own"), "unique_fails"), total("good", open_ & failing, "good_lost"), total("toxic", open_ & failing, "toxic_lost"))
    counts = counts.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter")))
    steps = [("".join(filters[f] for f in order), i + 1, sum(1 << f for f in order[:i]), order[i])
             for order in permutations(range(len(filters))) for i in range(len(filters))]
    steps = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return counts.join(F.broadcast(steps), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _test_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``failed`` for the filters A to D of :func:`text_failures`, and a key that only equal texts share."""
    for batch in batches:
        failed, keys = [], []
        for text in batch.column("text"):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            words = data.split()
            without = lambda some: len(data.translate(None, some))
            failed.append((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1
                          | (100 * (len(data) - without(CAPITALS)) > 10 * without(CONTINUATION)) << 2 | (without(SYMBOLS) < len(data)) << 3)
            keys.append(hashlib.blake2b(data, digest_size=16).digest())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()), pa.array(keys, pa.binary())],
                                         ["doc_id", "part", "failed", "text_key"])


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` (their ``lang``) and the filters they fail, as :func:`audit_filters` takes them.

    A: under 100 words. B: under 80 % of the words are distinct. C: over 10 % of the characters are capitals A-Z.
    D: holds one of ``#$%&*|``. E: a document with a smaller ``doc_id`` has the same text. Words are parted by ASCII
    white space; null counts as empty text or language. A row without ``doc_id`` comes after all others and has no
    label; rows that repeat a ``doc_id`` count each. Of repeated labels one suffices to make a document good or toxic.
    """
    ship_package(docs.sparkSession)
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    tested = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), "text").mapInArrow(
        _test_texts, "doc_id long, part string, failed int, text_key binary")
    sums = [F.sum(c).alias(c) for c in ("n", "good", "toxic")]
    each = tested.join(marks, "doc_id", "left").groupBy("text_key", "part", "failed", "doc_id").agg(
        F.count("*").alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    # Copies add up before they meet: only a text's first document passes E, whichever part it is in.
    copies = each.groupBy("text_key", "part", "failed").agg(
        *sums, F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "n", "good", "toxic")).alias("first"))
    place = F.struct("first.nameless", "first.doc_id")
    copies = copies.withColumn("leads", F.min(place).over(Window.partitionBy("text_key")) == place)
    leading = lambda c: F.when(F.col("leads"), F.col(f"first.{c}")).otherwise(0)
    split = F.array(F.struct("failed", *[leading(c).alias(c) for c in ("n", "good", "toxic")]),
                    F.struct(F.col("failed").bitwiseOR(F.lit(16)).alias("failed"), *[(F.col(c) - leading(c)).alias(c) for c in ("n", "good", "toxic")]))
    return copies.select("part", F.explode(split).alias("some")).select("part", "some.*").groupBy("part", "failed").agg(*sums)


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The effect of five text filters on ``folder``'s ``documents`` in all 120 orders, for each language."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return audit_filters(text_failures(docs, labels), "ABCDE")

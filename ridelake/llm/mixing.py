"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should take it. Of all rates that meet the
sources' word targets, those closest to the documents' prior rates (in relative entropy, weighted by
words) are the priors tilted by one exponential factor a source. The factors solve a convex dual problem:
each Newton step is one aggregation over the corpus' totals. Rates are then rounded into whole copies.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.staging import stored
from ridelake.session import ship_package
from ridelake.workspace import cut_lineage

MOST_COPIES = 3
#: Documents of one source that are rounded together; larger sources are dealt into several such groups.
ROUNDED_TOGETHER = 1000
TOLERANCE = 1e-9
NEWTON_STEPS = 60


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def cycled_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, source_size, n_docs, target``: shares of all words by weights that repeat over the sources in
    code point order, null last.

    A target stops at ``MOST_COPIES`` times its source's words; what it can't take goes to the others by
    weight. ``sizes`` has one row a document with ``source`` and ``size``. One row a source is left here.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    sources = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).withColumn("most", F.col("source_size") * MOST_COPIES)
    # Filled like connected vessels: if those with the least room for their weight are full, the level of the rest.
    room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everyone = room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everyone))
    return sources.withColumn("level", level).select("source", "source_size", "n_docs", target.alias("target"))


def balanced_tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``tilt``, the log of the factor that brings each source's words to its target.

    ``sizes`` has ``source``, ``size`` and ``prior`` (a document's rate before tilting, above 0). Rates stop at
    ``MOST_COPIES``. Documents with equal priors are summed first, so a step's cost doesn't grow with them.
    """
    moments = stored(sizes.groupBy("source", "prior").agg(F.sum("size").alias("size")), "mix-moments")
    state = cut_lineage(targets.withColumn("tilt", F.lit(0.0)))
    kept = ["source", "source_size", "n_docs", "target", "tilt"]
    for _ in range(NEWTON_STEPS):
        joined = state.alias("s").join(moments.alias("m"), F.expr("s.source <=> m.source"), "left").select("s.*", "m.prior", "m.size")
        rate = F.col("prior") * F.exp("tilt")
        reached = joined.groupBy(*kept).agg(F.sum(F.col("size") * F.least(rate, F.lit(float(MOST_COPIES)))).alias("words"),
                                            F.sum(F.when(rate <= MOST_COPIES, F.col("size") * rate).otherwise(0.0)).alias("slope"))
        # Where all documents are at the limit the slope is 0, and the tilt was too high.
        step = F.when(F.col("slope") > 0, (F.col("target") - F.col("words")) / F.col("slope")).when(F.col("words") > F.col("target"), -1.0).otherwise(0.0)
        state = cut_lineage(reached.withColumn("off", F.abs(F.col("words") - F.col("target")) / (F.col("target") + 1))
                            .withColumn("tilt", F.col("tilt") + F.greatest(F.lit(-2.0), F.least(F.lit(2.0), step))))
        if (state.agg(F.max("off")).first()[0] or 0) < TOLERANCE:
            break
        state = state.select(*kept)
    return state.select(*kept)


def _round_group(group: pd.DataFrame) -> pd.DataFrame:
    """Round each rate down or up, largest documents first, so that words taken keep up with words wanted."""
    order = group.sort_values(["size", "tiebreak"], ascending=[False, True], kind="stable").index
    copies, owed = {}, 0.0
    for i, size, rate in zip(order, group["size"][order], group["rate"][order]):
        whole = int(rate + 1e-7)
        part = max(0.0, rate - whole)
        up = part > 1e-7 and owed + part * size >= size / 2
        copies[i] = whole + up
        owed += (part - up) * size
    return group.assign(copies=pd.Series(copies, dtype="int64"))[["doc", "size", "source_size", "target", "rate", "copies"]]


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", prior: Column | None = None) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns one row a document: ``doc`` (a struct of all its columns but the text, if ``text`` is no longer
    needed drop it first), ``size`` (words), ``source_size``, ``target``, ``rate`` and ``copies``.
    Null texts have no words; null is a source of its own; an empty table gives no rows. Equal input gives equal copies.
    """
    return _mix(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("doc"), word_count(F.col(text)).alias("size"),
                            F.col(source).alias("source"), (prior if prior is not None else F.lit(1.0)).alias("prior"),
                            F.xxhash64(*[c for c in ("doc_id", text) if c in docs.columns]).alias("tiebreak")))


def _mix(rows: DataFrame) -> DataFrame:
    ship_package(rows.sparkSession)
    sizes = rows.select("source", "size", "prior")
    # One row a source, written so that its size is known; a small one is then broadcast.
    tilts = stored(balanced_tilts(sizes, cycled_targets(sizes)), "mix-tilts")
    rated = rows.alias("r").join(tilts.alias("t"), F.expr("r.source <=> t.source")).select(
        "r.doc", "r.size", "r.tiebreak", "t.source", "t.source_size", "t.target",
        F.least(F.col("r.prior") * F.exp("t.tilt"), F.lit(float(MOST_COPIES))).alias("rate"),
        F.pmod(F.col("r.tiebreak"), F.ceil(F.col("t.n_docs") / ROUNDED_TOGETHER)).alias("part"))
    schema = T.StructType([rows.schema["doc"], *T._parse_datatype_string("size long, source_size long, target double, rate double, copies long").fields])
    return rated.groupBy("source", "part").applyInPandas(_round_group, schema)


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, with the columns of ``docs``."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), word_count(F.col("text")).alias("size"),
                        F.col("source"), F.lit(1.0).alias("prior"), F.xxhash64("doc_id", "text").alias("tiebreak"))
    return _mix(whole).where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def mixed_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of ``folder``'s ``documents`` go into a mix weighted by source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "doc.source", "copies")

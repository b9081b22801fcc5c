"""Quality rules learned as a decision list over statistics of a text.

Sequential covering grows one rule at a time: a conjunction of thresholds that best separates the
labelled low-quality texts not yet covered, pruned on texts held back from growing it. The list becomes
one ordered conditional expression, so applying it costs no more than hand-written rules.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.staging import stored

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: At most about so many labelled texts teach the rules, chosen by hash; all texts are judged.
TRAINING_TEXTS = 20_000
FEATURES = ("n_words", "word_length", "symbol_ratio", "capital_ratio", "duplicate_line_ratio", "repeated_word_ratio", "distinct_word_ratio")
THRESHOLDS = 24
MOST_RULES, MOST_CONDITIONS = 8, 3
#: A rule must be right about so many of the texts it covers, and cover so many held-back ones.
LEAST_PRECISION, LEAST_COVERED = 0.9, 3


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts over whole texts: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and the
    columns of ``FEATURES``. Null counts as an empty text; all counts of an empty text are 0."""
    words_of = F.regexp_extract_all(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    # Each step reads columns of the one before, so nothing is computed twice.
    step = docs.withColumn("text", F.coalesce(F.col(text), F.lit(""))).withColumns({
        "words": words_of, "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))})
    step = step.withColumns({
        "n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long"),
        "capitals": F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "")),
        "n_lines": F.size("lines"), "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "hashes": F.transform("words", lambda w: F.xxhash64(w))})
    windows = F.transform(F.slice("hashes", F.lit(1), F.greatest(F.lit(0), F.size("hashes") - (WINDOW - 1))),
                          lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW)]))
    step = step.withColumns({"windows": windows, "n_distinct": F.size(F.array_distinct("hashes"))})
    # Only texts with a repeated window need to know where: sort by hash, keep those next to an equal one.
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                    F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    step = step.withColumn("placed", placed)
    repeated = F.filter("placed", lambda p, k: (F.when(k > 0, F.get("placed", k - 1)["h"]) == p["h"]).eqNullSafe(True)
                        | (F.get("placed", k + 1)["h"] == p["h"]).eqNullSafe(True))
    step = step.withColumn("starts", F.array_sort(F.transform(repeated, lambda p: p["i"])))
    # A window adds the words up to the next repeated window, five at most.
    added = F.transform("starts", lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1) - s, F.lit(WINDOW))))
    step = step.withColumn("n_repeat_words", F.coalesce(F.aggregate(added, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"))
    ratio = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    step = step.withColumns({
        "word_length": ratio("word_chars", "n_words"), "symbol_ratio": ratio("n_symbols", "word_chars"),
        "capital_ratio": ratio("capitals", "word_chars"), "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
        "repeated_word_ratio": ratio("n_repeat_words", "n_words"), "distinct_word_ratio": ratio("n_distinct", "n_words")})
    return step.drop("words", "lines", "capitals", "n_lines", "hashes", "windows", "n_distinct", "placed", "starts")


def base_failed() -> Column:
    """The fixed minimum: too few words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def covers(rule: list[Condition]) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in rule], F.lit(True))


def _grown(growing: DataFrame, thresholds: dict[str, list[float]]) -> list[Condition]:
    """Add the condition with the largest information gain until the rule covers no good text."""
    rule: list[Condition] = []
    while len(rule) < MOST_CONDITIONS:
        tries = [Condition(f, above, t) for f, ts in thresholds.items() for t in ts for above in (True, False)]
        here = growing.where(covers(rule))
        counts = here.agg(F.sum("bad"), F.count("*"), *[F.sum(F.when(c.column(), F.col("bad"))).alias(f"b{i}") for i, c in enumerate(tries)],
                          *[F.count_if(c.column()).alias(f"n{i}") for i, c in enumerate(tries)]).first()
        bad, n = counts[0] or 0, counts[1]
        if not bad or bad == n:
            break
        gains = [((b := counts[2 + i] or 0) * (math.log2((b + 0.01) / (counts[2 + len(tries) + i] + 0.02)) - math.log2(bad / n)), c)
                 for i, c in enumerate(tries)]
        gain, best = max(gains, key=lambda g: (g[0], g[1]))
        if gain <= 0:
            break
        # Put the threshold half-way between the texts on either side of it.
        below, beyond = here.agg(F.max(F.when(F.col(best.feature) <= best.threshold, F.col(best.feature))),
                                 F.min(F.when(F.col(best.feature) > best.threshold, F.col(best.feature)))).first()
        rule.append(best if None in (below, beyond) else best._replace(threshold=(below + beyond) / 2))
    return rule


def _pruned(held_back: DataFrame, rule: list[Condition]) -> list[Condition]:
    """The shortest beginning of a rule that separates held-back texts best, or none if it isn't precise enough."""
    counts = held_back.agg(*[f(covers(rule[:n + 1])) for n in range(len(rule)) for f in (
        F.count_if, lambda c: F.count_if(c & (F.col("bad") == 1)))]).first()
    worth = [((2 * bad - n) / n, -length, length + 1) for length, (n, bad) in enumerate(zip(counts[::2], counts[1::2]))
             if n >= LEAST_COVERED and bad >= LEAST_PRECISION * n]
    return rule[:max(worth)[2]] if worth else []


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """An ordered list of rules for low quality, from ``FEATURES``, ``bad`` (1 or 0) and ``held_back`` (boolean).

    ``labelled`` has a bounded number of rows. Without low-quality texts among them there are no rules.
    """
    cuts = labelled.agg(*[F.percentile_approx(f, [i / THRESHOLDS for i in range(1, THRESHOLDS)], 1000) for f in FEATURES]).first()
    thresholds = {f: sorted(set(c)) for f, c in zip(FEATURES, cuts) if c}
    rules: list[list[Condition]] = []
    while len(rules) < MOST_RULES and thresholds:
        left = labelled.where(~reduce(lambda a, b: a | b, map(covers, rules), F.lit(False)))
        grown = _grown(left.where(~F.col("held_back")), thresholds)
        rule = _pruned(left.where("held_back"), grown) if grown else []
        if not rule:
            break
        rules.append(rule)
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one expression: false where a rule fits, true for the rest."""
    return F.coalesce(*[F.when(covers(rule), F.lit(False)) for rule in rules], F.lit(True))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the counts of ``text_statistics``, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (0: low, 1: fine, null: unknown).
    Documents without an id are judged, but teach nothing. Columns of the same names are replaced.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), F.col("doc_id").alias("id"), "text")
    stats = stored(text_statistics(whole).drop("text"), "quality-statistics")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    keep = min(1.0, TRAINING_TEXTS / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(keep * 1_000_000))
    training = stored(stats.where(~base_failed()).dropDuplicates(["id"]).join(chosen, stats["id"] == chosen["doc_id"]).select(
        *FEATURES, F.when(F.col("quality") == 0, 1).otherwise(0).alias("bad"), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)) == 0).alias("held_back")), "quality-training")
    rules = learn_rules(training)
    kept = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c not in (*new, "text", "base_failed", "kept")]
    return stats.select(*kept, *new, base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quality of all ``documents`` of ``folder`` by rules learned from its ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality"))

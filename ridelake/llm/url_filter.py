"""Filtering pages by URL: rules for hosts and paths, and a learned verdict where no rule applies.

The verdict comes from gradient-boosted trees over lexical features of the URL. They are trained on URLs
that carry a label, here those that the rules decide.
"""

from __future__ import annotations

import string


from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.staging import stored

#: (verdict, host, path): a rule fits its host and all subdomains where the URL's path starts with its path.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: At most about so many labelled URLs train the trees, chosen by hash; all URLs are judged.
TRAINING_URLS = 20_000
TREES, DEPTH = 12, 4
LEXICAL = ("length", "host_length", "labels", "depth", "digit_ratio", "entropy", "parameters", "hyphens")


def split_url(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without ``://`` and for null."""
    rest = F.when(F.col(url).contains("://"), F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise("")
    return urls.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: tuple[tuple[str, str, str], ...], field: int | None = None) -> Column:
    """The longest rule that fits ``host`` and ``path``, as host and path joined, or its verdict (``field`` 0); else null.

    ``rules`` is a list short enough for one expression."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [((F.col("host") == h) | F.col("host").endswith("." + h)) & F.col("path").startswith(p) for _, h, p in longest_first]
    values = [r[0] if field == 0 else r[1] + r[2] for r in longest_first]
    return F.coalesce(*[F.when(fit, F.lit(value)) for fit, value in zip(fits, values)])


def lexical_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add the columns of ``LEXICAL`` and ``suffix``, the host's last label. Null counts as an empty URL."""
    whole, host, path = F.coalesce(F.col(url), F.lit("")), F.col("host"), F.col("path")
    length = F.length(whole)
    count = lambda column, sign: F.length(column) - F.length(F.translate(column, sign, ""))
    # Entropy of the characters: log n minus the mean of log count.
    counted = F.transform(F.array_distinct(F.split(whole, "")), lambda c: (length - F.length(F.replace(whole, c, F.lit("")))).cast("double"))
    spread = F.aggregate(counted, F.lit(0.0), lambda total, n: total + F.when(n > 0, n * F.log2(n)).otherwise(0.0))
    return urls.withColumns({
        "length": length.cast("double"), "host_length": F.length(host).cast("double"), "labels": count(host, ".").cast("double"),
        "depth": count(path, "/").cast("double"), "hyphens": count(host, "-").cast("double"),
        "digit_ratio": F.when(length > 0, count(whole, string.digits) / length).otherwise(0.0),
        "entropy": F.when(length > 0, F.log2(length.cast("double")) - spread / length).otherwise(0.0),
        "parameters": F.when(whole.contains("?"), 1.0 + count(F.substring_index(whole, "?", -1), "&")).otherwise(0.0),
        "suffix": F.substring_index(host, ".", -1)})


class UrlModel:
    """Boosted trees over lexical features and the share of blocked URLs under the same host suffix."""

    def __init__(self, labelled: DataFrame, seed: int = 7):
        """``labelled`` has ``LEXICAL``, ``suffix`` and ``blocked`` (0.0 or 1.0) for a bounded number of URLs."""
        n, share = labelled.agg(F.count("*"), F.avg("blocked")).first()
        self.share = share or 0.0
        # No more suffixes than training rows, so this side has a bounded size.
        self.suffixes = stored(labelled.groupBy("suffix").agg(((F.sum("blocked") + self.share * 5) / (F.count("*") + 5)).alias("suffix_share")), "url-suffixes")
        self.inputs = VectorAssembler(inputCols=[*LEXICAL, "suffix_share"], outputCol="features")
        self.trees = None
        if n and 0 < self.share < 1:
            training = self.inputs.transform(self._with_share(labelled)).select("features", "blocked")
            self.trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, maxBins=32, seed=seed, predictionCol="judged").fit(training)

    def _with_share(self, urls: DataFrame) -> DataFrame:
        return urls.join(F.broadcast(self.suffixes), "suffix", "left").fillna({"suffix_share": self.share})

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``judged`` (1.0: block). With labels of one kind only, that kind is the verdict; without labels, allow."""
        if self.trees is None:
            return urls.withColumn("judged", F.lit(float(round(self.share))))
        return self.trees.transform(self.inputs.transform(self._with_share(urls)))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    A rule's verdict stands; the trees decide the rest. Null and odd URLs are judged like any other.
    """
    own = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), F.col(url).alias("url"))
    known = lexical_features(split_url(own).withColumns({"rule": matching_rule(rules), "ruled": matching_rule(rules, 0)}))
    labelled = known.where("ruled is not null")
    keep = min(1.0, TRAINING_URLS / max(1, split_url(own.select("url")).where(matching_rule(rules).isNotNull()).count()))
    sample = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(keep * 1_000_000))
    training = stored(sample.select(*LEXICAL, "suffix", F.when(F.col("ruled") == "block", 1.0).otherwise(0.0).alias("blocked")), "url-training")
    judged = UrlModel(training).judge(known)
    verdict = F.coalesce("ruled", F.when(F.col("judged") == 1.0, "block").otherwise("allow"))
    new = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"), "verdict": verdict}
    return judged.select(*[F.col(f"page.`{c}`").alias(c) for c in pages.columns if c not in new], *[v.alias(k) for k, v in new.items()])


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every one of ``folder``'s ``pages`` by its URL."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")

"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on windows of toxic and one on windows of ordinary text. A
window that the toxic dictionary compresses better than the ordinary one speaks for toxicity. A text's
score comes from how many of its windows gain how many bytes, through thresholds calibrated on labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter


import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import ship_package

#: At most about so many labelled texts of each kind train the model, chosen by hash; all texts are scored.
TRAINING_TEXTS = 2500
#: Characters of a training text that are read. Scoring reads whole texts.
TRAINING_CHARS = 10_000
DICTIONARY_BYTES = 3 << 15
#: A window of the toxic dictionary is in so many of the toxic training texts at least.
LEAST_SHARE = 0.004
#: How many times more often than in texts of the other kind a telling window occurs.
TELLING = 3
#: Gains in percent that are told apart.
GAINS = np.arange(25, 75, 5)
REMEMBERED_WINDOWS = 500_000
_WORD = re.compile(r"[^\W\d_]+")


def windows(text: str | None) -> list[str]:
    """A text's windows: its words in lower case. Null gives none."""
    return _WORD.findall(text.lower()) if text else []


def _spelled(text: str) -> bytes:
    """Three mixed bytes a character, so that spelling a short word out costs far more than a reference to it."""
    return b"".join((ord(c) * 2654435761 >> 5 & 0xFFFFFF).to_bytes(3) for c in text)


class CompressionModel:
    """Both dictionaries and the calibrated weights of the gains."""

    def __init__(self, toxic: bytes, ordinary: bytes, weights: np.ndarray):
        self.toxic, self.ordinary, self.weights = toxic, ordinary, weights
        self._start()

    def _start(self) -> None:
        settings = zstandard.ZstdCompressionParameters.from_level(7, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False,
                                                                  write_checksum=False, write_dict_id=False)
        self.pair = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                                              compression_params=settings) for d in (self.ordinary, self.toxic)]
        self.gains: dict[str, int] = {}

    def __getstate__(self):
        return self.toxic, self.ordinary, self.weights

    def __setstate__(self, state):
        self.toxic, self.ordinary, self.weights = state
        self._start()

    def gain(self, window: str) -> int:
        """Percent by which a window gets shorter with the toxic than with the ordinary dictionary."""
        data = _spelled(f" {window} ")
        plain, toxic = (len(c.compress(data)) for c in self.pair)
        return 100 * (plain - toxic) // plain

    def features(self, text: str | None) -> np.ndarray:
        """How many windows gain each number of bytes, also as a share of the text, both on a log scale."""
        found = windows(text)
        if len(self.gains) > REMEMBERED_WINDOWS:
            self.gains.clear()
        gains = self.gains
        for w in found:
            if w not in gains:
                gains[w] = min(self.gain(w), int(GAINS[-1]))
        own = np.fromiter(map(gains.__getitem__, found), np.int64, len(found))
        over = len(own) - np.searchsorted(np.sort(own), GAINS)
        return np.concatenate([[1.0], np.log1p(over), np.log1p(1000 * over / max(1, len(found)))])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def train(texts: list[str], toxic: list[int]) -> CompressionModel:
    """Fit dictionaries on half of the labelled texts and the thresholds on the other half, then all dictionaries anew."""
    labels = np.array(toxic)
    if not len(labels) or labels.min() == labels.max():
        weights = np.zeros(1 + 2 * len(GAINS))
        weights[0] = 4.0 if len(labels) and labels[0] else -4.0
        return CompressionModel(b"", b"", weights)
    half = np.arange(len(texts)) % 2 == 0
    first = CompressionModel(*_dictionaries([t for t, h in zip(texts, half) if h], labels[half]), np.zeros(1))
    rows = np.stack([first.features(t) for t, h in zip(texts, half) if not h])
    return CompressionModel(*_dictionaries(texts, labels), _calibrated(rows, labels[~half]))


def _dictionaries(texts: list[str], labels: np.ndarray) -> tuple[bytes, bytes]:
    """The dictionary of each kind of text: widespread windows of all texts, then those that tell its kind.

    Both parts are as long in either dictionary, so that a reference to shared windows costs the same in both."""
    held = [Counter(), Counter()]
    for text, label in zip(texts, labels):
        held[int(label)].update(set(windows(text)))
    sizes = [max(1, int((labels == k).sum())) for k in (0, 1)]
    telling = []
    for kind in (0, 1):
        own, other = held[kind], held[1 - kind]
        # Rarer ones may stem from a few copied texts.
        excess = {w: n / sizes[kind] - TELLING * other[w] / sizes[1 - kind] for w, n in own.items() if n >= max(3, LEAST_SHARE * sizes[kind])}
        telling.append(sorted((w for w, e in excess.items() if e > 0), key=lambda w: (excess[w], w)))
    shared = held[0] + held[1]
    for w in telling[1]:
        del shared[w]
    base = _spelled(" " + " ".join(sorted((w for w, n in shared.items() if n > 2), key=lambda w: (shared[w], w))))[-DICTIONARY_BYTES:]
    ends = [_spelled(" " + " ".join(t) + " ")[-DICTIONARY_BYTES // 4:] for t in telling]
    length = max(map(len, ends))
    return tuple(base + (_spelled(" ") * length + end)[-length:] for end in ends[::-1])


def _calibrated(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        pull = ridge * weights
        pull[0] = 0
        step = np.linalg.solve((rows.T * (p * (1 - p))) @ rows + ridge * np.eye(len(weights)), rows.T @ (labels - p) - pull)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """Train on texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks 1 or 0.

    A bounded number of them, whatever the corpus' size, is brought together; repeated ids and null labels are left out."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = dict(known.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, TRAINING_TEXTS / max(1, counts.get(1, 1))).otherwise(TRAINING_TEXTS / max(1, counts.get(0, 1)))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", F.substring(F.coalesce("text", F.lit("")), 1, TRAINING_CHARS).alias("text")).join(F.broadcast(chosen), "doc_id").collect()
    unique = {r.text: int(r.toxic) for r in sorted(rows, key=lambda r: (r.doc_id, r.text))}
    return train(list(unique), list(unique.values()))


def score_toxicity(docs: DataFrame, model: CompressionModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, for every whole text; null counts as empty. A column of that name is replaced."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("score", score(F.col(text)))


def held_out() -> Column:
    """A fifth of the documents, by their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents`` of ``folder`` with a model of its ``labels``, of which a fifth is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""A trigram language model whose counts lie in a log-frequency Bloom filter.

Counts are quantised to half powers of two, and an n-gram enters the filter once for every step that its count
reaches. A worker asks for the first step, the second and so on; the last one found says how often the n-gram was
seen. The filter holds no n-gram itself, only some ten bits for each entry, and may take an unseen one for seen about
once in 50 times. It is built in parts of bounded size, one a task, and broadcast in volumes of bounded size, of which
a worker holds one at a time: the filter grows with the corpus, the memory it needs doesn't.

Probabilities of longer n-grams lean on those of shorter ones, the more so the rarer the words before were seen.
Words are told apart by 64-bit hashes, and each one's exact count is kept beside the filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.staging import stored
from ridelake.session import ship_package

#: Closes every text and counts as a token. No word is empty.
END = b""
#: How many imagined occurrences, spread like those of the next shorter n-grams, join the real ones after one and two words.
STRENGTHS = (1000, 10)
#: Added to the count of every token, and of one that was never seen.
UNSEEN = 0.1
#: The counts at which an n-gram gets one more entry: powers of two, and halfway between them.
STEPS = np.unique([m << k for k in range(50) for m in (1, 3)]).astype(np.float64)
#: What a number of entries says of the count.
COUNTS = np.concatenate([[0], (STEPS[:-1] + STEPS[1:] - 1) / 2])
BITS_PER_ENTRY = 10
#: Bytes of text for each part of the filter; a task builds one part at a time.
PART_TEXT = 1 << 22
#: Bytes of the filter that a worker holds at a time.
VOLUME_BYTES = 1 << 25
#: Tokens that a worker counts or looks up together, and keys that it looks up in one go.
TOKENS_AT_ONCE = 1 << 20
KEYS_AT_ONCE = 1 << 16
#: Workers know the exact count of one word for each value of so many leading bits of its hash: the most frequent one.
COMMON_BITS = 19
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


class Tokens:
    """The tokens of several texts in a row, as 64-bit keys."""

    def __init__(self, texts: list[np.ndarray]):
        self.sizes = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = _mixed(np.concatenate(texts).view(np.uint64) + _MIX[0])
        #: How many tokens of its text precede each one.
        self.before = np.arange(len(self.words)) - np.repeat(self.starts, self.sizes)

    def ngrams(self) -> np.ndarray:
        """A row of keys each for the words, word pairs and word triples that end at every token; 0 where there is none."""
        keys = np.zeros((3, len(self.words)), np.uint64)
        keys[0] = self.words
        for n in (1, 2):
            keys[n, 1:] = _mixed(keys[n - 1, :-1] * _MIX[0] + self.words[1:])
            keys[n, self.before < n] = 0
        return keys


def _texts_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], Tokens]]:
    """Slices of the batches without their ``text``, and its tokens, about ``TOKENS_AT_ONCE`` at a time."""
    held, texts, size = [], [], 0
    for batch in batches:
        start, column, rest = 0, batch.column("text"), batch.drop_columns(["text"])
        for i, text in enumerate(column):
            words = [*(text.as_buffer().to_pybytes().lower().split() if text.is_valid else ()), END]
            # Python's workers share one hash seed, which Spark sets.
            texts.append(np.fromiter(map(hash, words), np.int64, len(words)))
            size += len(words)
            if size >= TOKENS_AT_ONCE:
                yield [*held, rest.slice(start, i + 1 - start)], Tokens(texts)
                held, texts, size, start = [], [], 0, i + 1
        held.append(rest.slice(start))
    if texts:
        yield held, Tokens(texts)


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part for each key; it rises with the key. Within a part of the filter, a key's lower half tells it apart."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the counts of equal ones added."""
    if keys.dtype == np.uint32:  # both fit one number, and numbers sort many times faster than their places
        both = np.sort(keys.astype(np.uint64) << np.uint64(32) | counts.astype(np.uint64))
        keys, counts = both >> np.uint64(32), (both & np.uint64(0xFFFFFFFF)).astype(np.int64)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


def _spots(keys: np.ndarray, step: int, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Where the filter keeps an n-gram's entry for a step: which of ``sizes`` 64-bit words, and four bits in it."""
    x = _mixed((keys & np.uint64(0xFFFFFFFF)) + np.uint64((step + 1) * int(_MIX[0]) % (1 << 64)))
    bits = np.uint64(1) << (x & np.uint64(63))
    for shift in (6, 12, 18):
        bits |= np.uint64(1) << (x >> np.uint64(shift) & np.uint64(63))
    return ((x >> np.uint64(32)) * np.asarray(sizes, np.uint64) >> np.uint64(32)).astype(np.int64), bits


def build_part(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A part of the filter for distinct n-grams with their counts."""
    entries = np.searchsorted(STEPS, counts, side="right")
    part = np.zeros(int(entries.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for step in range(int(entries.max(initial=0))):
        some = keys[entries > step]
        for i in range(0, len(some), KEYS_AT_ONCE):
            np.bitwise_or.at(part, *_spots(some[i:i + KEYS_AT_ONCE], step, len(part)))
    return part


class Volume:
    """Consecutive parts of the filter, from number ``first`` on."""

    def __init__(self, first: int, parts: list[np.ndarray]):
        self.first, self.sizes = first, np.array([len(p) for p in parts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bits = np.concatenate(parts)

    def entries(self, keys: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """How many entries each key has here, given the part it belongs to."""
        found = np.zeros(len(keys), np.uint8)
        for i in range(0, len(keys), KEYS_AT_ONCE):
            some, part = keys[i:i + KEYS_AT_ONCE], parts[i:i + KEYS_AT_ONCE] - self.first
            starts, sizes, rest, step = self.starts[part], self.sizes[part], np.arange(len(some)), 0
            while len(rest):
                spots, bits = _spots(some[rest], step, sizes[rest])
                rest = rest[self.bits[starts[rest] + spots] & bits == bits]
                step += 1
                found[i + rest] = step
        return found


@dataclass
class LanguageModel:
    """What :func:`learn_language_model` has gathered from a corpus."""

    vocabulary: DataFrame  #: Every word's ``word`` (a hash) and exact count ``n``.
    tokens: int
    types: int
    #: Hashes and counts of common words, each at the place that its leading bits give.
    common: Broadcast[tuple[np.ndarray, np.ndarray]]
    parts: int
    #: The filter: where each volume's parts end, and the volume.
    volumes: list[tuple[int, Broadcast[Volume]]]


def _ngram_counts(keys: np.ndarray, volumes: list[tuple[int, Broadcast[Volume]]], parts: int) -> np.ndarray:
    """What the filter says of how often each n-gram was seen."""
    part, found = _part_of(keys, parts), np.zeros(len(keys), np.uint8)
    turn = np.searchsorted([end for end, _ in volumes], part, side="right").astype(np.uint16)
    order = np.argsort(turn, kind="stable")
    for (_, volume), own in zip(volumes, np.split(order, np.cumsum(np.bincount(turn, minlength=len(volumes)))[:-1])):
        if len(own):
            found[own] = volume.value.entries(keys[own], part[own])
        if len(volumes) > 1:
            volume.__dict__.pop("_value", None)  # read again from the worker's disk when its turn comes
    return COUNTS[np.where(keys == 0, 0, found)]


def learn_language_model(docs: DataFrame, least_count: int = 1) -> LanguageModel:
    """Count the words, word pairs and word triples of every whole ``text`` in ``docs``; other columns are ignored.

    Words are parted by ASCII white space, with A-Z in lower case. Null and blank texts have only their end. N-grams
    seen less than ``least_count`` times stay out of the filter: with 2 it is about a fifth as large and less exact.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("text")
    parts = texts.agg(F.ceil(F.sum(F.octet_length("text").cast("long")) / PART_TEXT)).first()[0] or 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, some in _texts_at_once(batches):
            for exact, keys, dtype in ((True, some.words, np.uint64), (False, some.ngrams().ravel(), np.uint32)):
                keys, counts = np.unique(keys, return_counts=True)
                part = _part_of(keys, parts)
                cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
                each = lambda x, kind: pa.array([x[a:b].astype(kind).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([exact] * (len(cuts) - 1)), pa.array(part[cuts[:-1]], pa.int32()), each(keys & np.uint64(np.iinfo(dtype).max), dtype),
                                                  each(counts, np.uint32)], ["exact", "part", "keys", "counts"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        exact, part = (batches[0].column(c)[0].as_py() for c in ("exact", "part"))
        joined = lambda name, dtype: np.frombuffer(b"".join(x.as_buffer() for b in batches for x in b.column(name)), dtype)
        keys, counts = _summed(joined("keys", np.uint64 if exact else np.uint32), joined("counts", np.uint32).astype(np.int64))
        if exact:
            # Of words with the same leading bits, the last is the most frequent.
            place = keys >> np.uint64(64 - COMMON_BITS)
            order = np.lexsort((counts, place))
            common = order[np.append(place[order][1:] != place[order][:-1], True)]
            row = {"words": keys.tobytes(), "counts": counts.tobytes(), "n": int(counts.sum()), "types": len(keys),
                   "common": keys[common].tobytes(), "common_counts": counts[common].tobytes(), "bits": None}
        else:
            kept = counts >= least_count
            row = {"bits": build_part(keys[kept], counts[kept]).tobytes()}
        yield pa.RecordBatch.from_pylist([{"part": part, **row}], schema=gathered)

    gathered = pa.schema([("part", pa.int32()), ("bits", pa.binary()), ("n", pa.int64()), ("types", pa.int64()),
                          *((c, pa.binary()) for c in ("words", "counts", "common", "common_counts"))])
    schema = "part int, bits binary, n long, types long, words binary, counts binary, common binary, common_counts binary"
    counted = texts.mapInArrow(count, "exact boolean, part int, keys binary, counts binary")
    built = stored(counted.groupBy("exact", "part").applyInArrow(gather, schema), "ngram-counts")

    sizes = dict(built.where("bits is not null").select("part", F.octet_length("bits")).collect())
    volumes, first, size = [], 0, 0
    for part in range(parts):
        size += sizes.get(part, 8)
        if part + 1 == parts or size + sizes.get(part + 1, 8) > VOLUME_BYTES:
            held = built.where(F.col("part").between(first, part)).where("bits is not null").select("part", "bits").toArrow()
            held = {p.as_py(): np.frombuffer(b.as_buffer(), np.uint64) for p, b in zip(held["part"], held["bits"])}
            volume = Volume(first, [held.get(p, np.zeros(1, np.uint64)) for p in range(first, part + 1)])
            volumes.append((part + 1, spark.sparkContext.broadcast(volume)))
            first, size = part + 1, 0
    words = built.where("words is not null")
    # At most one word for each place comes from a part, and parts share only the places at their ends.
    common, places = words.select("n", "types", "common", "common_counts").collect(), (np.zeros(1 << COMMON_BITS, np.uint64), np.zeros(1 << COMMON_BITS, np.int64))
    for row in common:
        keys = np.frombuffer(row.common, np.uint64)
        where = (keys >> np.uint64(64 - COMMON_BITS)).astype(np.int64)
        places[0][where], places[1][where] = keys, np.frombuffer(row.common_counts, np.int64)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("words"), batch.column("counts")):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x.as_buffer(), np.int64)) for x in (keys, counts)], ["word", "n"])

    vocabulary = words.select("words", "counts").mapInArrow(listed, "word long, n long")
    return LanguageModel(vocabulary, sum(r.n for r in common), sum(r.types for r in common), spark.sparkContext.broadcast(places), parts, volumes)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """How likely the model finds each whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns for every row ``doc_id``, ``n_tokens`` (its words and its end), ``n_known`` (those in the model's corpus),
    ``base_score`` (log10 probability by exact word counts alone) and ``score`` (log10 probability by the n-grams).
    Null and blank texts have one token. Repeated rows and rows without an id are scored like any other.
    """
    ship_package(docs.sparkSession)
    common, volumes, parts, all_ = model.common, model.volumes, model.parts, model.tokens + UNSEEN * (model.types + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some in _texts_at_once(batches):
            words, counts = common.value
            place = (some.words >> np.uint64(64 - COMMON_BITS)).astype(np.int64)
            exact = np.where(words[place] == some.words, counts[place], 0)
            rare = np.flatnonzero(exact == 0)
            total = lambda of_tokens: np.add.reduceat(of_tokens, some.starts)
            base = np.log10((exact + UNSEEN) / all_)
            shorter = exact.astype(np.float64)
            keys = some.ngrams()
            shorter[rare] = _ngram_counts(keys[0, rare], volumes, parts)
            likely = np.minimum((shorter + UNSEEN) / all_, 1)
            for n, (seen, strength) in enumerate(zip(_ngram_counts(keys[1:].ravel(), volumes, parts).reshape(2, -1), STRENGTHS), 1):
                context = np.append(0, shorter[:-1])
                likely = np.where(some.before >= n, (np.minimum(seen, context) + strength * likely) / (context + strength), likely)
                shorter = seen
            # Words that workers don't know wait for their exact counts.
            text = np.searchsorted(some.starts, rare, side="right") - 1
            order = np.lexsort((some.words[rare], text))
            text, waiting = text[order], some.words[rare][order]
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (waiting[1:] != waiting[:-1]))[:len(text)])
            pairs = pa.StructArray.from_arrays([pa.array(waiting[new].view(np.int64)), pa.array(np.diff(np.append(new, len(text))))], ["word", "times"])
            column = lambda name: pa.concat_arrays([b.column(name) for b in rows])
            yield pa.RecordBatch.from_arrays([
                column("row"), column("doc_id"), pa.array(some.sizes), pa.array(total((exact > 0).astype(np.int64))), pa.array(total(base)), pa.array(total(np.log10(likely))),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(text[new], np.arange(len(some.sizes) + 1)), pa.int32()), pairs)],
                ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    schema = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: long, times: long>>"
    scored = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, schema), "text-scores")
    more = scored.select("row", F.inline("rare")).join(model.vocabulary, "word").groupBy("row").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10((F.col("n") + UNSEEN) / UNSEEN)).alias("more"))
    return scored.drop("rare").join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents`` of ``folder`` with a model learned from nine tenths of them, parted by a checksum of their ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    model = learn_language_model(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")

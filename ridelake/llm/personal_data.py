"""Finding personal data: fixed patterns, and a skip-chain conditional random field that adds to them.

The patterns find addresses and numbers written in full. The field labels every word that holds a digit or
an @. Neighbouring words influence each other, and so do all mentions of the same digits or name, through
a node that they share: a number given once in full and later in short gets the same label by loopy message
passing. All other words can't be personal data here, which cuts the chain between them.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: About so many texts with such words train the field, chosen by hash; all texts are searched.
TRAINING_TEXTS = 3000
SHAPES = 1 << 12
STEPS = 150
#: Messages have settled when none changes by more.
SETTLED = 1e-3
#: Mentions of a number are matched by their last digits, and compared over as many as the longest number has.
KEY_DIGITS, MOST_DIGITS = 7, 19
#: What it adds to a word's energy that a pattern found the same number or name in full elsewhere in the text.
SAME = 12.0
LEAST_BELIEF = 0.95
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MAYBE = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _luhn(digits: str) -> bool:
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """All matches of the fixed patterns by start and kind, each found in time linear in the text."""
    out, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append(Span(start, 0, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for m in _DOTTED.finditer(text):
        parts = [(p.start() + m.start(), p.end() + m.start(), p[0]) for p in re.finditer("[0-9]+", m[0])]
        for i in range(0, len(parts) - 3, 4):
            if all(len(p.lstrip("0")) < 4 and int(p) < 256 for _, _, p in parts[i:i + 4]):
                out.append(Span(parts[i][0], 1, parts[i + 3][1]))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and _luhn(d):
            out.append(Span(m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            out.append(Span(m.start(), 3, m.end()))
    return sorted(out)


class Words(NamedTuple):
    """The words of a text that may be personal data: their places, shapes, links and pattern labels (0: none).

    ``skip`` links words with the nodes that mentions share, and ``known`` has each node's label if a pattern found a mention."""

    places: list[tuple[int, int]]
    shapes: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    labels: np.ndarray
    known: np.ndarray


def _shared_nodes(mentions: dict[str, list[tuple[str, list[tuple[int, int]]]]]) -> list[list[int]]:
    """The words of each number or name that is mentioned more than once.

    A mention is the text that is compared, backwards, and its words from the last to the first with the length
    up to each. As many of them belong to it as agree with another mention."""
    nodes = []
    for found in mentions.values():
        if len(found) > 1:
            found.sort()
            # The longest common start is with a neighbour in sorted order.
            common = [0, *(sum(1 for _ in takewhile(lambda p: p[0] == p[1], zip(a, b))) for (a, _), (b, _) in zip(found, found[1:])), 0]
            nodes.append(sorted({w for i, (_, words) in enumerate(found) for j, (w, length) in enumerate(words) if not j or length <= max(common[i:i + 2])}))
    return nodes


def candidate_words(text: str, spans: list[Span]) -> Words:
    places, shapes, chain, mentions = [], [], [], defaultdict(list)
    before, run = None, []
    for i, m in enumerate(_WORD.finditer(text)):
        word = m[0]
        if not _MAYBE.search(word):
            continue
        n = len(places)
        places.append(m.span())
        shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", word[:40]))
        shapes.append((zlib.crc32(shape.encode("utf-8", "replace")) % SHAPES, zlib.crc32(re.sub("9+", "9", shape).encode("utf-8", "replace")) % SHAPES))
        beside = before is not None and before == i - 1
        if beside:
            chain.append((n - 1, n))
        before = i
        digits = re.sub(r"\D", "", word)
        if "@" in word:
            run = []
            name = word.split("@")[0]
            if len(name) > 4:
                mentions[name + "@"].append((name, [(n, len(name))]))
            continue
        # A number may be spread over several words, and end with any of them.
        spread = not re.search(r"[^\W\d_]", word)
        run = [*(run if beside and spread else []), (n, digits)][-MOST_DIGITS:]
        joined = "".join(d for _, d in run)[-MOST_DIGITS:]
        if len(joined) > 4:
            words, length = [], 0
            for w, d in reversed(run):
                length += len(d)
                words.append((w, length))
            mentions[joined[-KEY_DIGITS:]].append((joined[::-1], words))
        if not spread:
            run = []
    labels, i = np.zeros(len(places), np.int64), 0
    for s in spans:
        while i < len(places) and places[i][1] <= s.start:
            i += 1
        for j in range(i, len(places)):
            if places[j][0] >= s.end:
                break
            labels[j] = s.kind + 1
    nodes = _shared_nodes(mentions)
    skip = [(w, k) for k, words in enumerate(nodes) for w in words]
    known = np.array([labels[words].max() for words in nodes], np.int64)
    pairs = lambda p: np.array(p, np.int64).reshape(-1, 2)
    return Words(places, np.array(shapes, np.int64).reshape(-1, 2), pairs(chain), pairs(skip), labels, known)


def _elsewhere(words: Words) -> np.ndarray:
    """For each word the label that a pattern gave another mention of it (0: none). Addresses of machines have no short form."""
    labels = np.zeros(len(words.places), np.int64)
    np.maximum.at(labels, words.skip[:, 0], np.where(words.known == KINDS.index("ip") + 1, 0, words.known)[words.skip[:, 1]])
    return labels


class SkipChainField:
    """Weights of word shapes, of neighbouring labels, and of a word's label beside that of a node it shares."""

    def __init__(self):
        n = len(KINDS) + 1
        self.shape, self.chain, self.skip = np.zeros((SHAPES, n)), np.zeros((n, n)), np.zeros((n, n))

    def fit(self, texts: list[Words], rate: float = 2.0) -> "SkipChainField":
        """Maximise the labels' likelihood given their neighbours' labels (pseudo-likelihood) by gradient steps."""
        offsets = np.cumsum([0, *(len(w.places) for w in texts)])
        if not offsets[-1]:
            return self
        shapes = np.concatenate([w.shapes for w in texts])
        # Nodes come after all words. What a pattern found in full is the same in its other mentions.
        nodes = offsets[-1] + np.cumsum([0, *(len(w.known) for w in texts)])
        links = [np.concatenate([w.chain + o for w, o in zip(texts, offsets)]), np.concatenate([w.skip + (o, k) for w, o, k in zip(texts, offsets, nodes)])]
        labels = np.concatenate([*(np.where(w.labels > 0, w.labels, _elsewhere(w)) for w in texts), *(w.known for w in texts)])
        gold = np.eye(len(KINDS) + 1)[labels]
        for _ in range(STEPS):
            energy = np.zeros(gold.shape)
            energy[:len(shapes)] = self.shape[shapes].sum(axis=1)
            for weights, pairs in zip((self.chain, self.skip), links):
                np.add.at(energy, pairs[:, 0], weights[:, labels[pairs[:, 1]]].T)
                np.add.at(energy, pairs[:, 1], weights[labels[pairs[:, 0]]])
            p = np.exp(energy - energy.max(axis=1, keepdims=True))
            miss = gold - p / p.sum(axis=1, keepdims=True)
            seen = np.bincount(shapes.ravel(), minlength=SHAPES)[:, None] + 5.0
            pull = np.zeros_like(self.shape)
            for column in shapes.T:
                np.add.at(pull, column, miss[:len(shapes)])
            self.shape += rate * (pull - 0.05 * self.shape) / seen
            for weights, pairs in zip((self.chain, self.skip), links):
                if len(pairs):
                    step = miss[pairs[:, 0]].T @ gold[pairs[:, 1]] + gold[pairs[:, 0]].T @ miss[pairs[:, 1]]
                    weights += rate * (step - 0.05 * weights) / (4 * len(pairs))
        return self

    def beliefs(self, words: Words) -> np.ndarray:
        """Label probabilities of each word after loopy message passing; pattern labels are given."""
        n = len(words.places)
        own = np.zeros((n + len(words.known), len(KINDS) + 1))
        own[:n] = self.shape[words.shapes].sum(axis=1)
        elsewhere = _elsewhere(words)
        own[np.flatnonzero(elsewhere), elsewhere[elsewhere > 0]] += SAME
        given = np.concatenate([words.labels, words.known])
        fixed = given > 0
        own[fixed] = -50.0
        own[fixed, given[fixed]] = 0.0
        pairs = np.concatenate([words.chain, words.skip + (0, n)])
        tables = np.concatenate([np.broadcast_to(self.chain, (len(words.chain), *self.chain.shape)), np.broadcast_to(self.skip, (len(words.skip), *self.skip.shape))])
        source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        messages, back = np.zeros((len(source), own.shape[1])), np.roll(np.arange(len(source)), len(pairs))
        belief, change, share, rounds = own, np.inf if len(pairs) else 0.0, 0.5, 0
        while change > SETTLED:
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + tables, axis=1)
            moved = share * (sent - sent.max(axis=1, keepdims=True) - messages)
            messages, change, rounds = messages + moved, np.abs(moved).max(), rounds + 1
            if rounds > len(own) + 50:  # every message could have crossed the text: those that still swing are slowed down
                share *= 0.9
            belief = own.copy()
            np.add.at(belief, target, messages)
        p = np.exp(belief[:n] - belief[:n].max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The pattern spans of a text, and all spans with those that the field adds, which never overlap others."""
        if not _MAYBE.search(text):
            return [], []
        base = pattern_spans(text)
        words = candidate_words(text, base)
        beliefs = self.beliefs(words)
        added: list[Span] = []
        for (start, end), label, p in zip(words.places, beliefs.argmax(axis=1), beliefs.max(axis=1)):
            word = text[start:end]
            whole = "(" in word and ")" in word  # brackets that belong to a number
            start += len(word) - len(word.lstrip("\"'[{<,;:" + "(" * (not whole)))
            end -= len(word) - len(word.rstrip("\"']}>,;:.!?" + ")" * (not whole)))
            if label and p >= LEAST_BELIEF and start < end:
                if added and added[-1].kind == label - 1 and start - added[-1].end <= 1:
                    added[-1] = added[-1]._replace(end=end)
                else:
                    added.append(Span(start, int(label) - 1, end))
        out, i = list(base), 0
        for s in added:
            while i < len(base) and base[i].end <= s.start:
                i += 1
            if not any(b.start < s.end and s.start < b.end for b in base[max(0, i - 3):i + 3]):
                out.append(s)
        return base, sorted(out)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def learn_field(docs: DataFrame) -> SkipChainField:
    """Train on a bounded number of texts, labelled by the patterns."""
    texts = docs.where(F.col("text").rlike("[0-9@]")).select("text")
    keep = min(1.0, TRAINING_TEXTS / max(1, texts.count()))
    rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(keep * 1_000_000)).select(F.substring("text", 1, 20_000).alias("text")).distinct().collect()
    return SkipChainField().fit([candidate_words(t, pattern_spans(t)) for t in sorted(r.text for r in rows)])


def find_personal_data(docs: DataFrame, field: SkipChainField | None = None) -> DataFrame:
    """Add ``base_spans`` (patterns only), ``spans`` (all) and ``masked``, the text with each span named by its kind.

    Spans are written kind:start:end in code points, joined by commas. Null texts count as empty and stay null
    in ``masked``. Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field or learn_field(docs))

    @F.arrow_udf("struct<base_spans: string, spans: string, masked: string>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py()
            base, spans = shared.value.spans(text or "")
            parts, at = [], 0
            for s in spans:
                if s.start >= at:
                    parts += [text[at:s.start], f"<{KINDS[s.kind]}>"]
                at = max(at, s.end)
            rows.append((written(base), written(spans), "".join(parts) + text[at:] if parts else text))
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in (zip(*rows) if rows else ([], [], []))], ["base_spans", "spans", "masked"])

    return docs.withColumn("__found", find("text")).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("base_spans", "spans", "masked")], "__found.*")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in all ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    count = lambda kind: F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    found = find_personal_data(docs).drop("masked", "text")
    return found.select("doc_id", *map(count, KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans")

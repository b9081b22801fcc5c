"""Byte-pair encoding and decoding of whole texts, exact and in linear time.

Encoding a piece of text starts from the longest vocabulary token at each byte (one pass of an
Aho-Corasick automaton) and walks forward. A token may follow another only if merging their joined
bytes gives the same two tokens back; those answers are kept in a pair-compatibility table. Where no
token fits, the walk steps back, and since a byte position that failed once is never tried again,
the work stays linear. Decoding looks tokens up in one byte string through an offset table.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import ship_package

# White space as the byte-level split pattern understands it.
SPACES = r"\t-\r \x85\xa0  -     　"
# Pieces of texts that a worker remembers before it starts afresh.
REMEMBERED_PIECES = 500_000
DECODED_AT_ONCE = 1 << 18


def _piece_pattern(numerals: str = "") -> re.Pattern:
    """The byte-level split pattern: letters, contractions, numbers, other signs, white space.

    ``numerals`` are numbers that aren't decimal digits, such as fractions; Python counts them as word
    characters. Looking for them costs time, so texts without any use the pattern without them.
    """
    letter, number, other = rf"[^\W\d_{numerals}]", rf"[\d{numerals}]", rf"(?:[^\w{SPACES}]|_)"
    return re.compile(rf" ?{letter}+|'s|'t|'re|'ve|'m|'ll|'d| ?{number}+| ?{other}+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-ins that vocabulary files write for bytes: visible Latin-1 characters stand for
    themselves, the others for the characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class BytePairVocabulary:
    """Tokens, merges and special tokens of a byte-level ``tokenizer.json``."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, alphabet = spec["model"], _byte_alphabet()
        if model["type"] != "BPE" or spec["normalizer"] or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*model["vocab"].values(), *self.special.values()])
        self.tokens = [b""] * size
        for token, i in model["vocab"].items():
            self.tokens[i] = bytes(alphabet[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        vocab = model["vocab"]
        #: The rank of each pair of tokens that merges, and the two halves that each merged token is made of.
        self.ranks: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left], vocab[right]] = rank
            self.halves.setdefault(vocab[left + right], (vocab[left], vocab[right]))
        self.ordinary = set(model["vocab"].values())


class BacktrackingEncoder:
    """Encodes texts with a vocabulary; the result equals applying all merges in rank order."""

    def __init__(self, vocabulary: BytePairVocabulary):
        self.vocabulary = vocabulary
        self.matcher = ahocorasick.Automaton()
        for i in vocabulary.ordinary:
            self.matcher.add_word(vocabulary.tokens[i].decode("latin-1"), i)
        self.matcher.make_automaton()
        by_bytes = {vocabulary.tokens[i]: i for i in vocabulary.ordinary}
        self.lengths = [len(t) for t in vocabulary.tokens]
        # The longest token that is a proper prefix of each token, or -1.
        self.shorter = [next((by_bytes[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in by_bytes), -1)
                        for t in vocabulary.tokens]
        self.compatible: dict[tuple[int, int], bool] = {}
        numerals = "".join(c for c in map(chr, range(0x80, 0x110000)) if unicodedata.category(c) in ("Nl", "No"))
        self.pieces, self.pieces_with_numerals = _piece_pattern(), _piece_pattern(numerals)
        #: Finds all texts with such numerals, and some without: a full list above U+FFFF would be slow to search.
        self.numeral = re.compile("[" + "".join(c for c in numerals if c <= "\uffff") + "\U00010000-\U0010ffff]")
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.known: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at the left (0) or right (1) edge while ``token`` is being merged, first to
        last, each with the rank of the merge that takes it up."""
        edge: list[tuple[int, float]] = [(token, float("inf"))]
        while halves := self.vocabulary.halves.get(edge[-1][0]):
            edge.append((halves[side], self.vocabulary.ranks[halves]))
        return edge[::-1]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of both tokens ends in just these two tokens: no pair across the
        seam may merge before one of its two sides is taken up. Of equal pairs the leftmost merges first."""
        answer = self.compatible.get((left, right))
        if answer is None:
            ranks, before, after = self.vocabulary.ranks, self._edge(left, 1), self._edge(right, 0)
            i = j = 0
            answer = True
            while answer and i < len(before) and j < len(after):
                (x, x_gone), (y, y_gone) = before[i], after[j]
                across = ranks.get((x, y), float("inf"))
                answer = across == float("inf") or across >= x_gone or across > y_gone
                i, j = i + (x_gone <= y_gone), j + (y_gone <= x_gone)
            self.compatible[left, right] = answer
        return answer

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece between split points."""
        lengths, shorter, compatible = self.lengths, self.shorter, self.compatible
        longest = [-1] * (len(piece) + 1)
        for end, token in self.matcher.iter(piece.decode("latin-1")):
            start = end + 1 - lengths[token]
            if longest[start] < 0 or lengths[token] > lengths[longest[start]]:
                longest[start] = token
        failed = bytearray(len(piece) + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while at < len(piece):
            while token >= 0 and (failed[at + lengths[token]] or ids and not (
                    compatible.get((ids[-1], token)) or self._fits(ids[-1], token))):
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                at += lengths[token]
                token = longest[at]
            else:
                failed[at] = 1
                token = ids.pop()
                at -= lengths[token]
        return ids

    def _encode_plain(self, text: str) -> bytes:
        pattern = self.pieces_with_numerals if not text.isascii() and self.numeral.search(text) else self.pieces
        known, pieces = self.known, pattern.findall(text)
        new = [p for p in pieces if p not in known]
        if len(known) > REMEMBERED_PIECES:
            known.clear()
            new = pieces
        for piece in new:
            if piece not in known:
                known[piece] = np.array(self.encode_piece(piece.encode()), np.int32).tobytes()
        return b"".join(map(known.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text. Strings of special tokens in it become their ids."""
        if self.special and self.special.search(text):
            special = self.vocabulary.special
            parts = (np.int32(special[p]).tobytes() if p in special else self._encode_plain(p)
                     for p in self.special.split(text))
            return np.frombuffer(b"".join(parts), np.int32)
        return np.frombuffer(self._encode_plain(text), np.int32)


class OffsetDecoder:
    """Decodes ids by copying byte ranges out of one string that holds every token."""

    def __init__(self, vocabulary: BytePairVocabulary):
        self.bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in vocabulary.tokens])])

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all ids, and the position in them at which each id ends."""
        ends = np.zeros(len(ids), np.int64)
        out, done = [], 0
        for i in range(0, len(ids), DECODED_AT_ONCE):
            some = ids[i:i + DECODED_AT_ONCE]
            starts = self.offsets[some]
            sizes = self.offsets[some + 1] - starts
            upto = np.cumsum(sizes)
            where = np.arange(upto[-1]) + np.repeat(starts - upto + sizes, sizes)
            out.append(self.bytes[where].tobytes())
            ends[i:i + DECODED_AT_ONCE] = upto + done
            done += int(upto[-1])
        return b"".join(out), ends


class SharedVocabulary:
    """A vocabulary file's text, with what a worker builds from it.

    Workers hold it through a broadcast, so its tables and remembered pieces go when they take up another job."""

    def __init__(self, spec: str):
        self.spec = spec

    @cached_property
    def encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(BytePairVocabulary(self.spec))

    @cached_property
    def decoder(self) -> OffsetDecoder:
        return OffsetDecoder(BytePairVocabulary(self.spec))


def _shared_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast[SharedVocabulary]:
    """The vocabulary (a few MB at any corpus size), sent once to each executor."""
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(SharedVocabulary(f.read()))


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str | Column = "text", ids: str = "ids") -> DataFrame:
    """Add the array column ``ids`` with the token ids of every whole text.

    Null and empty texts get an empty array. A column named ``ids`` is replaced; all others stay.
    """
    vocabulary = _shared_vocabulary(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = vocabulary.value.encoder
        found = [encoder.encode(t) if t else np.empty(0, np.int32) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else [], pa.int32()))

    return docs.withColumn(ids, encode(F.col(text) if isinstance(text, str) else text))


def decode_ids(docs: DataFrame, tokenizer_file: str, ids: str | Column = "ids", text: str = "decoded") -> DataFrame:
    """Add the string column ``text`` decoded from an array of token ids; null and empty arrays give ''.

    Byte sequences that aren't UTF-8 become replacement characters.
    """
    vocabulary = _shared_vocabulary(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        sizes = np.asarray(arrays.value_lengths().fill_null(0))
        data, ends = vocabulary.value.decoder.decode(np.asarray(arrays.flatten()))
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
        try:
            data.decode()
            whole = pa.StringArray.from_buffers(len(arrays), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
            whole.validate(full=True)
            return whole
        except (UnicodeDecodeError, pa.ArrowInvalid):
            return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])], pa.string())

    return docs.withColumn(text, decode(F.col(ids) if isinstance(ids, str) else ids))


def byte_pair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all ``documents`` of ``folder``; return each one's token count and both digests."""
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

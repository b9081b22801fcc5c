"""Binary files of token ids in patched frame-of-reference blocks, and their reader.

A corpus is tokenized, ordered by document id and written as files of about ``FILE_IDS`` ids. Each file
holds blocks of ``BLOCK`` ids: the block's smallest id is subtracted, the differences are packed at the
bit width that most of them need, and the few that need more keep their high bits in an exception list.
The start of every block and document is indexed, so a reader can take any span of ids.

Layout, little-endian: ``header`` | blocks | block starts (uint64) | document ends in ids (uint64) |
document ids (int64) | one byte for each document, 1 where its id is null. A block is ``block header`` |
packed low bits | exception positions (uint16) | exception high bits (uint32).
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.staging import run_folder, stored
from ridelake.session import ship_package

MAGIC = b"PFORIDS1"
HEADER = struct.Struct("<8sQQQ")  # magic, ids, documents, where the indexes start
BLOCK_HEADER = struct.Struct("<IHH")  # smallest id, bit width, exceptions
BLOCK = 1024
FILE_IDS = 1 << 20
#: Share of a block's ids that fit the packed width; the others are exceptions.
FITTING = 0.95
#: Pieces of words that a worker remembers take about so many bytes before it starts afresh, Python's own among them.
REMEMBERED_BYTES = 1 << 26
PIECE_BYTES = 200
#: Texts are split into words so many characters at a time, or one text at a time if it is longer.
SPLIT_CHARS = 1 << 20
#: Blocks that are packed or unpacked at a time.
BLOCKS_AT_ONCE = 128


def _by_width(widths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of one bit width, a bounded number at a time: their bits take a byte each while they are packed."""
    for width in np.unique(widths):
        where = np.flatnonzero(widths == width)
        for i in range(0, len(where), BLOCKS_AT_ONCE):
            yield width, where[i:i + BLOCKS_AT_ONCE]


def pack_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The blocks of an id array (uint32), and each block's start in the returned bytes."""
    count = -(-len(ids) // BLOCK)
    if not count:
        return b"", np.empty(0, np.uint64)
    rows = np.concatenate([ids, np.repeat(ids[-1:], count * BLOCK - len(ids))]).reshape(count, BLOCK)
    lowest = rows.min(axis=1)
    rows = rows - lowest[:, None]
    fitting = np.partition(rows, int(FITTING * (BLOCK - 1)), axis=1)[:, int(FITTING * (BLOCK - 1))]
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint8)
    blocks: list[bytes] = [b""] * count
    for width, where in _by_width(widths):
        some = rows[where]
        high = some >> width if width < 32 else np.zeros_like(some)
        bits = np.unpackbits(some.astype("<u4").view(np.uint8).reshape(-1, BLOCK, 4), axis=2, bitorder="little")
        packed = np.packbits(bits[:, :, :width].reshape(len(where), -1), axis=1, bitorder="little")
        for i, at in enumerate(where):
            over = np.flatnonzero(high[i])
            blocks[at] = b"".join((BLOCK_HEADER.pack(lowest[at], width, len(over)), packed[i].tobytes(),
                                   over.astype("<u2").tobytes(), high[i][over].astype("<u4").tobytes()))
    return b"".join(blocks), np.cumsum([0, *map(len, blocks[:-1])]).astype(np.uint64)


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids (uint32) of the blocks that start at ``starts``; the last block comes padded to full length."""
    heads = [BLOCK_HEADER.unpack_from(data, int(s)) for s in starts]
    widths = np.array([h[1] for h in heads], np.int64)
    out = np.empty((len(heads), BLOCK), np.uint32)
    raw = np.frombuffer(data, np.uint8)
    for width, where in _by_width(widths):
        size = int(width) * BLOCK // 8
        bits = np.zeros((len(where), BLOCK, 32), np.uint8)
        if size:
            packed = np.stack([raw[(b := int(starts[at]) + BLOCK_HEADER.size):b + size] for at in where])
            bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(where), BLOCK, width)
        low = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
        for i, at in enumerate(where):
            smallest, _, over = heads[at]
            if over:
                b = int(starts[at]) + BLOCK_HEADER.size + size
                low[i, np.frombuffer(data, "<u2", over, b)] |= np.frombuffer(data, "<u4", over, b + 2 * over) << np.uint32(width)
            out[at] = low[i] + np.uint32(smallest)
    return out.reshape(-1)


def file_bytes(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """A whole file for the given documents, in their order."""
    ids = np.concatenate([*documents, np.empty(0, np.uint32)]).astype(np.uint32)
    blocks, starts = pack_blocks(ids)
    ends = np.cumsum([len(d) for d in documents], dtype=np.uint64)
    return b"".join((
        HEADER.pack(MAGIC, len(ids), len(documents), HEADER.size + len(blocks)), blocks, starts.astype("<u8").tobytes(),
        ends.astype("<u8").tobytes(), np.array([d or 0 for d in doc_ids], "<i8").tobytes(), bytes(d is None for d in doc_ids)))


class TokenFile:
    """Reads a file's documents, or any span of its ids, from its bytes."""

    def __init__(self, data: bytes):
        magic, self.n_ids, n_docs, index = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token id file")
        self.data = data
        blocks = -(-self.n_ids // BLOCK)
        self.starts = np.frombuffer(data, "<u8", blocks, index) + np.uint64(HEADER.size)
        self.ends = np.frombuffer(data, "<u8", n_docs, index + 8 * blocks)
        keys = np.frombuffer(data, "<i8", n_docs, index + 8 * (blocks + n_docs))
        nulls = data[index + 8 * (blocks + 2 * n_docs):]
        self.doc_ids = [None if null else int(k) for k, null in zip(keys, nulls)]

    def span(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only the blocks that hold them are unpacked."""
        first, stop = start // BLOCK, min(stop, self.n_ids)
        if start >= stop:
            return np.empty(0, np.uint32)
        return unpack_blocks(self.data, self.starts[first:-(-stop // BLOCK)])[start - first * BLOCK:stop - first * BLOCK]


def file_documents(tokens: TokenFile, first_id: int) -> pa.RecordBatch:
    """A file's documents, given how many ids stand in the files before it.

    Their ids are cuts of one buffer. Arrow would copy memory views too, but it never lets go of them, so that
    workers would keep every file they have read."""
    starts = np.concatenate([[0], tokens.ends]).astype(np.int64)
    cuts = pa.array(4 * starts, pa.int32())
    data = pa.py_buffer(tokens.span(0, tokens.n_ids).astype("<u4"))
    return pa.RecordBatch.from_arrays([
        pa.array(tokens.doc_ids, pa.int64()), pa.array(starts[:-1] + first_id), pa.array(np.diff(starts)),
        pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, cuts.buffers()[1], data])], ["doc_id", "start", "n_tokens", "ids"])


class WordEncoder:
    """Encodes texts with the tokenizers library, asking it once for each distinct piece of a word.

    It fits vocabularies that drop white space and case and split words as ``PIECES`` does: there, the ids of
    a text are those of its pieces in turn. Words with other signs than ASCII and Latin-1 letters are given
    to the library whole.
    """

    SIMPLE = re.compile(r"[\x00-\x7fÀ-ÖØ-öø-ÿ]*")
    PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\t-\r a-zß-öø-ÿ0-9]+")

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        # The same model without the steps that a piece has behind it.
        self.merges = Tokenizer(self.library.model)
        self.merges.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    def _split(self, text: str) -> list[str]:
        if self.SIMPLE.fullmatch(text) and "<|" not in text:
            return self.PIECES.findall(text.lower())
        words = text.replace("\n", " ").split(" ")
        return words if len(words) == 1 else [piece for word in words for piece in self._split(word)]

    def _learn(self, pieces: list[str]) -> None:
        simple = [p for p in pieces if "<|" not in p and self.SIMPLE.fullmatch(p)]
        for library, asked in ((self.merges, simple), (self.library, list(set(pieces).difference(simple)))):
            for i in range(0, len(asked), 10_000):
                some = asked[i:i + 10_000]
                found = library.encode_batch_fast(some, add_special_tokens=False)
                self.known.update(new := {p: np.array(f.ids, np.uint32).tobytes() for p, f in zip(some, found)})
                self.remembered += PIECE_BYTES * len(new) + sum(map(len, new)) + sum(map(len, new.values()))

    def encode(self, texts: Iterable[str | None], end_id: int) -> Iterator[np.ndarray]:
        """Each text's ids, with ``end_id`` after them."""
        end = np.array([end_id], np.uint32).tobytes()
        some: list[list[str]] = []
        chars = 0
        for text in texts:
            some.append(self._split(text or ""))
            chars += len(text or "")
            if chars >= SPLIT_CHARS:
                yield from self._encode_pieces(some, end)
                some, chars = [], 0
        yield from self._encode_pieces(some, end)

    def _encode_pieces(self, texts: list[list[str]], end: bytes) -> Iterator[np.ndarray]:
        if self.remembered > REMEMBERED_BYTES:
            self.known, self.remembered = {}, 0
        self._learn(list(set().union(*texts).difference(self.known)))
        for pieces in texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)) + end, np.uint32)


class SharedTokenizer:
    """A tokenizer file's text and the encoder that a worker builds from it.

    Workers hold it through a broadcast, so the encoder and what it remembers go before they read the files back."""

    def __init__(self, spec: str):
        self.spec = spec

    @cached_property
    def encoder(self) -> WordEncoder:
        return WordEncoder(self.spec)


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder: local or mounted, HDFS, S3 or another that Arrow knows."""
    if re.match(r"file:/+|/", uri):
        return fs.LocalFileSystem(), "/" + re.sub(r"^(file:)?/+", "", uri)
    return fs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write every document's ids to files in ``folder`` and return the list of files.

    ``docs`` has ``doc_id`` (documents without one come first) and ``text`` (null counts as empty); other
    columns are ignored. Documents stand in ascending order of ``doc_id``, repeated ones by their text.
    The list has ``file``, ``first_id`` (ids in all files before it), ``n_docs`` and ``n_ids``. A task that
    runs twice leaves a file more, which the list doesn't name.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(SharedTokenizer(f.read()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _storage(folder)
        storage.create_dir(root, recursive=True)
        part, keys, waiting, size, number = TaskContext.get().partitionId(), [], [], 0, 0

        def flush() -> pa.RecordBatch:
            name = f"ids-{part:05d}-{number:05d}-{uuid.uuid4().hex[:12]}.pfor"
            with storage.open_output_stream(f"{root}/{name}") as out:
                out.write(file_bytes(keys, waiting))
            return pa.RecordBatch.from_pylist([{"file": name, "part": part, "number": number, "first_doc": keys[0],
                                                "n_docs": len(keys), "n_ids": size}], schema=listed)

        for batch in batches:
            texts = (t.as_py() for t in batch.column("text"))  # one at a time: a batch may hold many long ones
            for key, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.value.encoder.encode(texts, end_id)):
                keys.append(key)
                waiting.append(ids)
                size += len(ids)
                if size >= FILE_IDS:
                    yield flush()
                    keys, waiting, size, number = [], [], 0, number + 1
        if keys:
            yield flush()

    listed = pa.schema([("file", pa.string()), ("part", pa.int32()), ("number", pa.int32()), ("first_doc", pa.int64()),
                        ("n_docs", pa.int64()), ("n_ids", pa.int64())])
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    files = stored(ordered.mapInArrow(write, "file string, part int, number int, first_doc long, n_docs long, n_ids long"), "token-files")
    # One row for each file of millions of ids.
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"), "n_docs", "n_ids")


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Every document in the listed files: ``doc_id``, ``start`` (ids before it in the corpus), ``n_tokens`` and
    ``ids``, its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _storage(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with storage.open_input_file(f"{root}/{row['file']}") as f:
                    tokens = TokenFile(f.read())
                yield file_documents(tokens, row["first_id"])

    spread = files.select("file", "first_id").repartition(spark.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all ``documents`` of ``folder`` into id files and return a checksum of each document as read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = run_folder(spark, "corpus-ids")
    files = write_token_files(docs, target, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)
    return read_token_files(spark, target, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

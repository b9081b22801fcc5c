"""Exact near-duplicate groups: documents whose word shingles overlap by at least 0.8 (Jaccard).

1. Texts with the same shingle set become one node, so exact copies cost nothing further.
2. Each node lists a fifth of its shingles, those rarest in the corpus first; two sets that overlap enough
   share one of those, whereas a passage that many documents quote seldom gets listed. Rarity is read off a
   table of fixed size, counted over all texts: it sets an order only, so collisions cost time, not links.
   Only shingles that several nodes of similar size list go on, and of those with the same nodes just one.
3. Shingles are hashed into groups, the more the larger the set, and the counts a group make a node a point. Nodes
   with a common shingle are searched through an R-tree over these points: the coordinate minima of two points, summed,
   bound the overlap of their sets, and those of a point and a tree node's largest corner bound it for all below.
4. What survives is joined into clusters, and inside each the links are verified on the whole sets. A large
   cluster is dealt into blocks of bounded size: twice at random, which joins most near copies. Of those left over, texts that share less than 0.8 of their
   shingles with the cluster link with nothing, and each block of the others meets every other block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.staging import stored
from ridelake.session import ship_package
from ridelake.workspace import cut_lineage

WORDS = 5
#: Count groups for sets of up to ``LEAST_SIZE`` shingles. Both are four times as many in each further size class.
GROUPS = 64
LEAST_SIZE = 1024
#: Shingle counts of the corpus are kept for this many ranges of hashes.
RANGE_BITS = 20
FANOUT = 16
#: Points that are compared at a time; larger groups are searched in pairs of such blocks.
BLOCK_POINTS = 512
#: Shingles that are sorted at a time while a cluster is verified.
SHINGLES_AT_ONCE = 1 << 20
#: About so many shingles make a block of a cluster; a task verifies two blocks at most.
BLOCK_SHINGLES = 1 << 21
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _shingles(text: str | None) -> np.ndarray:
    """The hashes of a text's shingles: runs of ``WORDS`` words with A-Z in lower case, or all words if there
    are fewer. Null and blank texts have none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    # Python's workers share one hash seed, which Spark sets.
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = min(WORDS, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i:len(words) - size + 1 + i]) * _MIX[0]
        runs ^= runs >> np.uint64(29)
    runs = (runs ^ (runs >> np.uint64(30))) * _MIX[1]
    runs = (runs ^ (runs >> np.uint64(27))) * _MIX[2]
    return runs ^ (runs >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """The hashes of a text's distinct shingles in ascending order."""
    return np.unique(_shingles(text))


def _ranges(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - RANGE_BITS)).astype(np.int64)


def _node_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _size_classes(n: int) -> list[int]:
    """The size classes in which a set of ``n`` shingles is compared. Two sets that link are small and large by a
    factor of 1.25 at most, so those just below the next class belong to it as well."""
    own = 0
    while n > LEAST_SIZE << 2 * own:
        own += 1
    return [own, own + 1] if 5 * n >= 4 * (LEAST_SIZE << 2 * own) else [own]


def _links(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether 100 * overlap >= 80 * union, given both sizes added."""
    return 9 * overlap >= 4 * sizes


class CountTree:
    """An R-tree, packed level by level, over points of group counts."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((*points.T[:4], sizes))
        self.sizes = sizes[self.order]
        self.levels = [(points[self.order], self.sizes, self.sizes)]
        while len(self.levels[-1][0]) > FANOUT:
            corners, least, _ = self.levels[-1]
            starts = np.arange(0, len(corners), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts),
                                np.maximum.reduceat(self.levels[-1][2], starts)))

    def search(self, points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a query and a point that may link."""
        asks = np.repeat(np.arange(len(points)), len(self.levels[-1][0]))
        nodes = np.tile(np.arange(len(self.levels[-1][0])), len(points))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least, _ = self.levels[depth]
            near = np.concatenate([_links(np.minimum(points[asks[i:i + 65536]], corners[nodes[i:i + 65536]]).sum(axis=1, dtype=np.int32),
                                          sizes[asks[i:i + 65536]] + least[nodes[i:i + 65536]]) for i in range(0, len(asks), 65536)] or [np.empty(0, bool)])
            asks, nodes = asks[near], nodes[near]
            if depth:
                below = len(self.levels[depth - 1][0])
                asks, nodes = np.repeat(asks, FANOUT), (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                asks, nodes = asks[nodes < below], nodes[nodes < below]
        return asks, self.order[nodes]


def _joined(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each point the first point of those it is connected with by possible links."""
    tree, label, pairs = CountTree(points, sizes), np.arange(len(points)), []
    for i in range(0, len(points), 128):
        asks, found = tree.search(points[i:i + 128], sizes[i:i + 128])
        pairs.append(np.stack([asks + i, found])[:, asks + i < found].astype(np.int32))
    a, b = np.concatenate(pairs, axis=1)
    while len(a):
        lowest = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, lowest)
        np.minimum.at(new, b, lowest)
        new = new[new]
        if (new == label).all():
            break
        label = new
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def _candidate_edges(nodes: np.ndarray, points: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect, among nodes with a common shingle, all those that may link."""
    blocks = [np.arange(i, min(i + BLOCK_POINTS, len(nodes))) for i in range(0, len(nodes), BLOCK_POINTS)]
    for i, first in enumerate(blocks):
        for second in blocks[i + 1:] or ([np.empty(0, np.int64)] if i == 0 else []):
            rows = np.concatenate([first, second]).astype(np.int64)
            label = _joined(points[rows], sizes[rows])
            moved = label != np.arange(len(rows))
            yield nodes[rows[moved]], nodes[rows[label[moved]]]


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for all nodes of an undirected graph with edges ``a, b``; the root is a component's lowest node.

    Stars are rewired to their lowest neighbour, by turns from above and below, until nothing changes."""
    edges = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(lowest.select("a", F.col("m").alias("b"))).where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.select("a", F.col("m").alias("b")))
        edges = cut_lineage(small.where("a != b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _row_key() -> Column:
    """Equal for rows with the same id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key")


def _frequency_ranks(docs: DataFrame) -> np.ndarray:
    """For each range of hashes how often its shingles occur in all texts, as a rank of four steps per doubling."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << RANGE_BITS, np.int64)
        held, size = [], 0
        for batch in batches:
            for text in batch.column("text"):
                held.append(_ranges(_shingles(text.as_py())))
                size += len(held[-1])
                if size >= SHINGLES_AT_ONCE:
                    counts += np.bincount(np.concatenate(held), minlength=len(counts))
                    held, size = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=len(counts))
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(counts[filled])], ["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    ranks = np.zeros(1 << RANGE_BITS, np.uint8)
    ranks[np.asarray(counted["bucket"])] = np.log2(np.asarray(counted["n"])) * 4
    return ranks


def _sketches(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                s = shingle_set(text.as_py())
                classes = _size_classes(len(s))
                groups = GROUPS << 2 * classes[-1]
                counts = np.bincount((s & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
                step = max(1, -(-int(counts.max()) // 255))  # counts are rounded up to steps that fit a byte
                rows.append((len(s), _node_id(s) if len(s) else None, classes, step, (-(-counts // step)).astype(np.uint8).tobytes(),
                             s[np.argsort(ranks[_ranges(s)], kind="stable")[:len(s) - -(-4 * len(s) // 5) + 1]].view(np.int64)))
            n, node, classes, step, point, rare = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(classes, pa.list_(pa.int32())), pa.array(step, pa.int32()),
                                              pa.array(point, pa.binary()), pa.array(rare, pa.list_(pa.int64()))], ["doc_id", "row_key", "n", "node", "classes", "step", "point", "rare"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _row_key(), "text").mapInArrow(sketch, "doc_id long, row_key long, n long, node long, classes array<int>, step int, point binary, rare array<long>")


def _search_groups(rows: DataFrame) -> DataFrame:
    """Candidate edges ``a, b`` from rows of ``class, shingle, node, n, step, point`` that stand together by class and shingle."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        above: dict[int, int] = {}  # what this task has joined already

        def top(node: int) -> int:
            while (up := above.get(node, node)) != node:
                above[node] = node = above.get(up, up)
            return node

        held: list[tuple[np.ndarray, ...]] = []

        def done(columns: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
            shingle, nodes, sizes, points = columns
            cuts = [0, *(np.flatnonzero(shingle[1:] != shingle[:-1]) + 1), len(shingle)]
            out = []
            for a, b in zip(cuts, cuts[1:]):
                group = np.argsort(nodes[a:b]) + a
                key = hashlib.blake2b(nodes[group].tobytes(), digest_size=8).digest()
                if b - a > 1 and key not in seen:  # copies share many shingles, and so the same group
                    seen.add(key)
                    if b - a == 2:
                        if _links(np.minimum(points[a], points[a + 1]).sum(dtype=np.int64), sizes[a] + sizes[a + 1]):
                            out.append((nodes[group[1:]], nodes[group[:1]]))
                    elif len({top(n) for n in nodes[group].tolist()}) > 1:
                        for ends in _candidate_edges(nodes[group], points[group], sizes[group]):
                            out.append(ends)
                            above.update((top(x), top(y)) for x, y in zip(*(e.tolist() for e in ends)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["a", "b"])

        def of_one_class(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
            for batch in batches:
                classes = np.asarray(batch.column("class"))
                cuts = [0, *(np.flatnonzero(classes[1:] != classes[:-1]) + 1), len(classes)]
                yield from ((int(classes[a]), batch.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if b > a)

        last_class = None
        for size_class, batch in of_one_class(batches):
            if held and size_class != last_class:
                yield from done(tuple(map(np.concatenate, zip(*held))))
                held = []
            last_class, groups = size_class, GROUPS << 2 * size_class
            columns = [np.asarray(batch.column(c)) for c in ("shingle", "node", "n", "step")]
            # A point of the next class has four times the groups; those with the same lower bits add up.
            points = np.stack([np.frombuffer(p, np.uint8).reshape(-1, groups).sum(axis=0, dtype=np.int32) for p in batch.column("point").to_pylist()])
            points *= columns[3][:, None].astype(np.int32)
            points = points.astype(np.int16) if points.max() < 1 << 15 else points
            new = (*columns[:3], points)
            if held and held[-1][0][-1] != new[0][-1]:
                new = tuple(map(np.concatenate, zip(*held, new)))
                held = []
            last = int(np.flatnonzero(np.append(True, new[0][1:] != new[0][:-1]))[-1])
            if last:
                yield from done(tuple(c[:last] for c in new))
            held.append(tuple(c[last:] for c in new))
        if held:
            yield from done(tuple(map(np.concatenate, zip(*held))))

    return rows.mapInArrow(search, "a long, b long")


class SharedShingles:
    """Which sets of a cluster hold which shingles, without those that could not count towards a link.

    A shingle of one set only is left out, and so is a set when less than 0.8 of its shingles are shared:
    it links with no other. Texts that have just a passage in common go this way.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        parts = -(-int(self.sizes.sum()) // SHINGLES_AT_ONCE)
        # The sets are sorted, so a range of hashes is a slice of each.
        bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
        cuts = np.array([[0, *np.searchsorted(s, bounds), len(s)] for s in sets])
        found = []
        for i in range(parts):
            shingles = np.concatenate([s[a:b] for s, a, b in zip(sets, cuts[:, i], cuts[:, i + 1])])
            order = np.argsort(shingles, kind="stable")
            shingles = shingles[order]
            new = np.append(True, shingles[1:] != shingles[:-1])[:len(shingles)]
            holders = np.repeat(np.arange(len(sets), dtype=np.int32), cuts[:, i + 1] - cuts[:, i])[order]
            lone = new & np.append(new[1:], True)
            found.append((new[~lone], holders[~lone]))
        new, self.holders = (np.concatenate(x) for x in zip(*found))
        self.starts = np.append(np.flatnonzero(new), len(new))
        rest = np.ones(len(sets), bool)
        while (fits := rest & (5 * np.bincount(self.holders, minlength=len(sets)) >= 4 * self.sizes)).sum() < rest.sum():
            rest = fits
            self.keep(rest, at_least=2)
        self.rest = np.flatnonzero(rest)
        listed = np.repeat(np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts))
        self.shingles = listed[np.argsort(self.holders, kind="stable")]
        self.ends = np.cumsum(np.bincount(self.holders, minlength=len(sets)))

    def keep(self, sets: np.ndarray, at_least: int = 0) -> None:
        """Forget the holders that ``sets`` leaves out, and shingles with fewer than ``at_least`` others."""
        kept = sets[self.holders]
        counts = np.diff(np.append(0, np.cumsum(kept))[self.starts])
        if at_least:
            kept &= np.repeat(counts >= at_least, np.diff(self.starts))
            counts = counts[counts >= at_least]
        self.holders, self.starts = self.holders[kept], np.append(0, np.cumsum(counts))

    def linked(self, x: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that link with set ``x``."""
        mine = self.shingles[self.ends[x - 1] if x else 0:self.ends[x]]
        starts, counts = self.starts[mine], self.starts[mine + 1] - self.starts[mine]
        held = self.holders[np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)]
        return others[_links(np.bincount(held, minlength=len(self.sizes))[others], self.sizes[others] + self.sizes[x])]


def _verified(cluster: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a cluster into the components of its true links, compared on whole shingle sets."""
    sets: dict[int, np.ndarray] = {}
    for batch in cluster:
        for node, text in zip(batch.column("node").to_pylist(), batch.column("text")):
            # Where an id repeats, its other texts come along.
            if node not in sets and _node_id(shingles := shingle_set(text.as_py())) == node:
                sets[node] = shingles
    nodes = np.array(list(sets), np.int64)
    index = SharedShingles(list(sets.values()))
    del sets
    root, left, listed = nodes.copy(), index.rest, len(index.rest)
    while len(left):
        first, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            if 2 * len(left) < listed:  # most are placed: look among the others only
                index.keep(np.isin(np.arange(len(nodes)), left))
                listed = len(left)
            near = index.linked(queue.pop(), left)
            if len(near):
                root[near] = nodes[first]
                queue += near.tolist()
                left = np.setdiff1d(left, near, assume_unique=True)
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(root)], ["node", "root"])


def _held_shingles(texts: DataFrame) -> DataFrame:
    """``root, node, shingle`` for every distinct shingle of texts with ``root, node``."""

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for root, node, text in zip(batch.column("root").to_pylist(), batch.column("node").to_pylist(), batch.column("text")):
                shingles = shingle_set(text.as_py())
                if _node_id(shingles) == node:  # where an id repeats, its other texts come along
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), x)) for x in (root, node)] + [pa.array(shingles.view(np.int64))], ["root", "node", "shingle"])

    return texts.select("root", "node", "text").mapInArrow(hold, "root long, node long, shingle long")


def _blocks(shingles: Column) -> Column:
    return F.ceil(shingles / BLOCK_SHINGLES).cast("int")


def _true_groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``node, root`` for the nodes of all clusters, split into the components of their true links.

    ``members`` has ``root, node, n, doc_id``, the last that of a row with the node's text."""

    def with_texts(placed: DataFrame) -> DataFrame:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").alias("d").join(placed.alias("c"), F.expr("d.doc_id <=> c.doc_id")).select("c.*", "d.text")

    def verified(placed: DataFrame, spots: Column) -> DataFrame:
        """Links between texts that share one of their ``spots`` in a cluster."""
        texts = with_texts(placed.withColumn("spots", spots)).select("root", F.explode("spots").alias("spot"), "node", "text")
        return texts.groupBy("root", "spot").applyInArrow(_verified, "node long, root long")

    # There are fewer large clusters than blocks in the corpus.
    large = stored(members.groupBy("root").agg(_blocks(F.sum("n")).alias("blocks")).where("blocks > 1"), "large-clusters")
    placed = members.join(F.broadcast(large), "root", "left")
    deal = lambda turn: F.struct(F.lit(turn).alias("a"), F.pmod(F.xxhash64("node", F.lit(turn)), F.col("blocks")).cast("int").alias("b"))
    whole = F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))
    links = stored(verified(placed, F.when(F.col("blocks").isNull(), whole).otherwise(F.array(deal(0), deal(1)))), "duplicate-links")
    if large.isEmpty():
        return links

    joined = connected(links.toDF("a", "b"))
    parts = stored(members.join(F.broadcast(large.select("root")), "root").join(joined.toDF("node", "part"), "node", "left").withColumn("part", F.coalesce("part", "node")), "cluster-parts")
    sizes = parts.groupBy("root", "part").agg(F.sum("n").alias("n"))
    split = sizes.groupBy("root").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n")).where("n > most")
    split = stored(split.select("root", "main", "most"), "split-clusters")
    parts = parts.join(F.broadcast(split), "root")
    held = _held_shingles(with_texts(parts.select("root", "node", "doc_id")))
    shared = held.groupBy("root", "shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("root", "shingle")
    linkable = held.join(shared, ["root", "shingle"]).groupBy("node").agg(F.count("*").alias("shared"))
    parts = stored(parts.join(linkable, "node").where("part = main or 5 * shared >= 4 * n"), "linkable-parts")
    rest = parts.where("part != main").groupBy("root").agg(_blocks(F.sum("n")).alias("others"))
    parts = parts.join(F.broadcast(rest), "root").withColumn("mains", _blocks(F.col("most")))
    # Blocks of the largest part follow those of the others. They don't meet each other, as they are joined already.
    main, own = F.col("part") == F.col("main"), F.xxhash64("node", F.lit(2))
    block = F.when(main, F.col("others") + F.pmod(own, F.col("mains"))).otherwise(F.pmod(own, F.col("others"))).cast("int")
    met = F.sequence(F.lit(0), F.when(main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1)
    pairs = F.transform(F.filter(met, lambda b: b != F.col("block")), lambda b: F.struct(F.least(b, "block").alias("a"), F.greatest(b, "block").alias("b")))
    more = stored(verified(parts.withColumn("block", block), pairs), "duplicate-links")
    return connected(links.union(more).toDF("a", "b"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``; other columns are ignored),
    with ``row_key`` (of its id and text) and ``represents``, true for the row that stands for its group.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Null and blank texts link with nothing;
    repeated rows and equal texts link with each other. Distinct sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sketches = stored(_sketches(docs, _frequency_ranks(docs)), "shingle-sketches")
    nodes = sketches.where("node is not null")
    distinct = nodes.dropDuplicates(["node"])
    listed = distinct.select("node", "classes", F.explode("rare").alias("shingle")).select("node", F.explode("classes").alias("class"), "shingle")
    group = Window.partitionBy("class", "shingle")
    shared = listed.select("*", F.count("*").over(group).alias("holders"), *[F.bit_xor(F.xxhash64(F.lit(i), "node")).over(group).alias(c) for i, c in enumerate("xy")])
    shared = stored(shared.where("holders > 1"), "shared-shingles")
    # Near copies share many shingles: one for each set of holders is enough.
    telling = shared.groupBy("class", "holders", "x", "y").agg(F.min("shingle").alias("shingle")).select("class", "shingle")
    points = shared.select("class", "shingle", "node").join(telling, ["class", "shingle"], "left_semi").join(distinct.select("node", "n", "step", "point"), "node")
    placed = points.select("class", "shingle", "node", "n", "step", "point").repartition("shingle").sortWithinPartitions("class", "shingle")
    clusters = stored(connected(_search_groups(placed)), "shingle-clusters")
    # One text for each node is enough. Its row is found by doc_id, and by its node where ids repeat.
    members = stored(clusters.join(nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n").alias("n")), "node"), "cluster-members")
    roots = stored(_true_groups(docs, members), "duplicate-roots")
    placed = stored(sketches.select("doc_id", "row_key", "n", "node").join(roots, "node", "left").select("doc_id", "row_key", "n", F.coalesce("root", "node").alias("root")), "duplicate-places")
    row = F.struct("doc_id", "row_key")
    # Rows without an id stand for a group only if it has no other.
    first = placed.where("root is not null").groupBy("root").agg(
        F.coalesce(F.min(F.when(F.col("doc_id").isNotNull(), row)), F.min(row)).alias("first"), F.count("*").alias("members")).where("members > 1")
    return placed.join(first, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id"), "row_key",
        F.coalesce(F.col("first.row_key") == F.col("row_key"), F.lit(True)).alias("represents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``; repeated rows count as copies."""
    others = near_duplicate_groups(docs).where("not represents").select(F.col("row_key").alias("__row_key")).distinct()
    return docs.withColumn("__row_key", _row_key()).join(others, "__row_key", "left_anti").dropDuplicates(["__row_key"]).select(*docs.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every one of ``folder``'s ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "n_shingles", "component_id")

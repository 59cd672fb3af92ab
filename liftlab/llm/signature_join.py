"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact. Every pair at or above the threshold shares k of the first
tokens of both sets, when each set is ordered by one fixed order and "first"
means the n - ceil(t*n) + k tokens before which a pair can't have failed yet.
Rare shingles come first in that order, so common passages seldom bring
documents together.

1. Documents with equal shingle sets are one set from here on.
2. A shuffle by token finds the sets that share a first token. Where only a few
   sets hold a token, its pairs are counted, and those that share fewer than k
   tokens are dropped: most of them have only a phrase or a passage in common.
3. Each set is compared with the smallest one that it shares a token with.
   Links join sets to components; most copies of a text are then in one.
4. Where a token's sets still lie in several components, they must be compared
   in full. Such groups overlap, so those of sets of similar size are merged to
   families first, and a family is compared once, except pairs that are
   already connected.

In steps 3 and 4 small signatures of the sets are compared first, and texts are
looked up and sent only for sets that signatures can't tell apart.

Sets are compared within a group by signature trees: a leaf holds a bitmap of
one set's tokens, a node the union of its children's bitmaps and their range
of sizes. A descent into two nodes at once stops where the bitmaps or sizes
allow no sufficient overlap, or where everything below is already connected.
Large groups are cut into blocks, and every two blocks meet in some task.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.llm import exchange
from liftlab.operators.components import components
from liftlab.llm.words import BY_SPACE, Words, blocks, mixed
from liftlab.session import materialize, new_run_dir

SHINGLE_WORDS = 5
# Similarity threshold in percent.
THRESHOLD = 75
# Pairs are counted for tokens of at most this many sets; the sets of more common tokens stay one group.
PAIRED_SETS = 32
# Pairs that share this many first tokens are compared in any case, so counts need one byte.
MOST_COUNTED = 255
# Counters of the shingle frequencies that order the tokens (a bound on what is broadcast).
COUNTERS = 1 << 17
# A key that is looked up marks one of these slots (a bound on what is broadcast).
SLOTS = 1 << 20
# Sets compared in one task's tree.
BLOCK_SETS = 256
# Bytes of text whose shingles are made at once; they take some fifty times as much memory.
BLOCK_BYTES = 1 << 20


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words has none."""
    words = Words(column, BY_SPACE)
    word = words.hashes()
    shingle = np.zeros(max(0, len(word) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingle = shingle * np.uint64(0x9E3779B97F4A7C15) + word[k:k + len(shingle)]
    shingle = mixed(shingle)
    for first, last in zip(words.first, words.first[1:]):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(shingle[first:last - SHINGLE_WORDS + 1])
        elif last > first:
            short = np.uint64(last - first)
            for h in word[first:last]:
                short = mixed(short * np.uint64(0x9E3779B97F4A7C15) + h)
            yield np.array([short])
        else:
            yield word[:0]


def set_id(tokens: np.ndarray) -> int:
    """Number of a shingle set: equal sets have equal numbers."""
    with np.errstate(over="ignore"):
        return int(mixed(mixed(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True)).astype(np.int64)[0])


def needed(a: int, b: int) -> int:
    """Smallest intersection that makes sets of these sizes similar."""
    return -(-THRESHOLD * (a + b) // (100 + THRESHOLD))


def shared_first(size: int) -> int:
    """First tokens that a set of this size shares with every similar set that is not smaller."""
    return min(max(8, size // 16), -(-THRESHOLD * size // 100))


def document_sets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, `text_key` (a hash of the text), `n_shingles` and `set_id` (null without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_at=2, size=BLOCK_BYTES):
            sizes, numbers = zip(*((len(s), set_id(s) if len(s) else None) for s in shingle_sets(block.column(2))))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), block.column(1), pa.array(sizes, pa.int64()), pa.array(numbers, pa.int64())],
                names=["id", "text_key", "n_shingles", "set_id"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, text_key long, n_shingles long, set_id long")


def _likely(df: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Rows of df whose `column`, a hash, may occur in `wanted`: most others need not be shuffled to find those that do."""
    slot = F.pmod(F.col(column), F.lit(SLOTS)).cast("int")
    slots = wanted.select(slot.alias("slot")).distinct()
    return df.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi").drop("slot")


def _signatures(documents: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """One row per set of `members`: set_id, n_shingles, the `row_key` of a text with this set, and its compressed `signature`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_at=1, size=BLOCK_BYTES):
            signatures = [zlib.compress(signature(s), 1) if len(s) else None for s in shingle_sets(block.column(1))]
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(signatures, pa.binary())], names=["row_key", "signature"])

    rows = documents.join(members, "set_id", "left_semi").groupBy("set_id", "n_shingles").agg(
        F.min(F.xxhash64("id", "text_key")).alias("row_key"))
    made = _likely(texts, rows, "row_key").select("row_key", "text").mapInArrow(run, "row_key long, signature binary")
    # Rows with equal id and text all come.
    return rows.join(made, "row_key").groupBy("set_id", "n_shingles", "row_key").agg(F.first("signature").alias("signature"))


def _frequencies(df: DataFrame, text_col: str) -> np.ndarray:
    """How many shingles of all texts fall on each counter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for block in blocks(batches, text_at=0, size=BLOCK_BYTES):
            tokens = np.concatenate([*shingle_sets(block.column(0)), np.zeros(0, np.uint64)])
            counts += np.bincount((tokens % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen])], names=["at", "n"])

    rows = df.select(text_col).mapInArrow(run, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows.column("at").to_numpy()] = rows.column("n").to_numpy()
    return counts


def _shared_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Rows (token, set_id) of the groups in which all similar sets meet.

    A group is a pair of sets that share enough first tokens, or all sets of a
    token that more than PAIRED_SETS hold. `token` is a number of the group, and
    equal groups are listed once. Four bytes of a token are sent: two tokens
    taken for one can only bring more sets together.
    """
    buckets = exchange.bucket_count(df)
    counts = _frequencies(df, text_col)
    # Place of a counter in the order, from rare to common.
    place = np.zeros(COUNTERS, np.uint64)
    place[np.argsort(counts, kind="stable")] = np.arange(COUNTERS, dtype=np.uint64)
    shared = df.sparkSession.sparkContext.broadcast(place)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_at=0, size=BLOCK_BYTES):
            tokens, owners, least = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint8)]
            for s in shingle_sets(block.column(0)):
                if len(s):
                    both = -(-THRESHOLD * len(s) // 100)
                    first = len(s) - both + shared_first(len(s))
                    rank = shared.value[s % np.uint64(COUNTERS)] << np.uint64(47) | s >> np.uint64(17)
                    tokens.append(s[np.argpartition(rank, first - 1)[:first]])
                    owners.append(np.full(first, set_id(s)))
                    # A similar set has at least `both` tokens.
                    least.append(np.full(first, min(shared_first(both), MOST_COUNTED), np.uint8))
            yield exchange.packed(np.concatenate(tokens), [np.concatenate(owners), np.concatenate(least)], buckets, np.uint32)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, owners, least in exchange.by_bucket(batches, [np.int64, np.uint8], np.uint32):
            # Only tokens that occur again are sorted with their sets.
            ordered = np.sort(tokens)
            again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
            at = np.searchsorted(again, tokens).clip(0, max(0, len(again) - 1))
            keep = again[at] == tokens if len(again) else np.zeros(len(tokens), bool)
            tokens, owners, least = tokens[keep], owners[keep], least[keep]
            order = np.lexsort((owners, tokens))
            tokens, owners, least = tokens[order], owners[order], least[order]
            new = np.ones(len(tokens), bool)
            new[1:] = (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])
            tokens, owners, least = tokens[new], owners[new], least[new]
            if not len(tokens):
                continue
            starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
            sizes = np.diff(np.append(starts, len(tokens)))
            # All pairs of the smaller groups, with the number of tokens that they share here.
            pairs = [starts[sizes == k][:, None, None] + np.array(np.triu_indices(k, 1)) for k in range(2, PAIRED_SETS + 1)]
            a, b = (np.concatenate([p[:, side].ravel() for p in pairs]) for side in (0, 1))
            number = mixed(mixed(owners[a].astype(np.uint64)) + owners[b].astype(np.uint64))
            number, at, times = np.unique(number, return_index=True, return_counts=True)
            a, b = a[at], b[at]
            same = mixed(np.add.reduceat(mixed(owners.astype(np.uint64)), starts) + sizes.astype(np.uint64))
            chosen = np.zeros(len(starts), bool)
            chosen[np.unique(same, return_index=True)[1]] = True
            rows = np.repeat(chosen & (sizes > PAIRED_SETS), sizes)
            groups, members = np.repeat(same, sizes)[rows], owners[rows]
            # Pairs need a number of shared tokens, members of a group none.
            yield exchange.packed(
                np.concatenate([owners[a].astype(np.uint64), groups]),
                [np.concatenate([owners[b], members]),
                 np.concatenate([np.minimum(times, MOST_COUNTED), np.zeros(len(groups), np.int64)]).astype(np.uint8),
                 np.concatenate([np.maximum(least[a], least[b]), np.zeros(len(groups), np.uint8)])], buckets)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, times, least in exchange.by_bucket(batches, [np.int64, np.uint8, np.uint8]):
            order = np.lexsort((right, left))
            left, right, times, least = left[order], right[order], times[order], least[order]
            starts = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
            times, least = np.add.reduceat(times.astype(np.int64), starts), np.maximum.reduceat(least, starts)
            starts, paired = starts[times >= least], least[times >= least] > 0
            left, right = left[starts], right[starts]
            pair = mixed(mixed(left[paired]) + right[paired].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([pair, pair, left[~paired]]).astype(np.int64)),
                 pa.array(np.concatenate([left[paired].astype(np.int64), right[paired], right[~paired]]))], names=["token", "set_id"])

    found = exchange.exchanged(df.select(text_col), send, receive, exchange.PACKED)
    return exchange.shuffled(found).mapInArrow(add, "token long, set_id long")


def signature(tokens: np.ndarray) -> bytes:
    """Bitmap of a set's tokens, with at least sixteen bits for each of them."""
    bits = 64
    while bits < 16 * len(tokens):
        bits *= 2
    mask = np.zeros(bits, bool)
    mask[(tokens % np.uint64(bits)).astype(np.int64)] = True
    return np.packbits(mask, bitorder="little").tobytes()


class _Tree:
    """Signature tree over some sets, sorted by size, with the components found so far.

    `similar` decides on two sets (by their index) that sizes and bitmaps allow to be similar.
    """

    def __init__(self, sizes: list[int], signatures: list[bytes], known: list[int],
                 similar: Callable[[int, int], bool]):
        order = sorted(range(len(sizes)), key=lambda i: sizes[i])
        self.sizes, self.origin, self.similar = [sizes[i] for i in order], order, similar
        self.root = list(range(len(sizes)))
        first: dict[int, int] = {}
        for leaf, i in enumerate(order):
            self.root[leaf] = first.setdefault(known[i], leaf)
        self.links: list[tuple[int, int]] = []
        # Longer bitmaps are folded to the length of the shortest: a bit's place is a token modulo the length.
        shortest = min(map(len, signatures))
        self.bitmaps = []
        for i in order:
            folded = np.bitwise_or.reduce(np.frombuffer(signatures[i], np.uint8).reshape(-1, shortest), axis=0)
            self.bitmaps.append(int.from_bytes(folded.tobytes(), "little"))
        whole = self.node(0, len(sizes))
        self.join(whole, whole)

    def find(self, leaf: int) -> int:
        while self.root[leaf] != leaf:
            self.root[leaf] = self.root[self.root[leaf]]
            leaf = self.root[leaf]
        return leaf

    def node(self, low: int, high: int) -> tuple:
        """(low, high, bitmap, tokens that share a bit in a set, children) for leaves low to high - 1."""
        if high - low == 1:
            return low, high, self.bitmaps[low], self.sizes[low] - self.bitmaps[low].bit_count(), ()
        middle = (low + high) // 2
        left, right = self.node(low, middle), self.node(middle, high)
        return low, high, left[2] | right[2], max(left[3], right[3]), (left, right)

    def connected(self, a: tuple, b: tuple) -> bool:
        root = self.find(a[0])
        return all(self.find(leaf) == root for node in (a, b) for leaf in range(node[0], node[1]))

    def join(self, a: tuple, b: tuple) -> None:
        """Links between leaves of two nodes (or within one), as far as they connect anything new."""
        if a[0] == b[0] and a[1] == b[1]:
            if a[4] and not self.connected(a, a):
                left, right = a[4]
                self.join(left, left)
                self.join(right, right)
                self.join(left, right)
            return
        small, large = self.sizes[a[0]], self.sizes[b[0]]
        if 100 * self.sizes[a[1] - 1] < THRESHOLD * large or 100 * self.sizes[b[1] - 1] < THRESHOLD * small:
            return
        if (a[2] & b[2]).bit_count() + min(a[3], b[3]) < needed(small, large) or self.connected(a, b):
            return
        if not a[4] and not b[4]:
            if self.similar(self.origin[a[0]], self.origin[b[0]]):
                self.links.append((self.origin[a[0]], self.origin[b[0]]))
                self.root[self.find(a[0])] = self.find(b[0])
        elif a[1] - a[0] >= b[1] - b[0]:
            for child in a[4]:
                self.join(child, b)
        else:
            for child in b[4]:
                self.join(a, child)


def tree_links(sets: list[np.ndarray], known: list[int]) -> list[tuple[int, int]]:
    """Index pairs of similar sets that connect all that similarity connects; equal `known` numbers are connected."""

    def similar(i: int, j: int) -> bool:
        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return 100 * both >= THRESHOLD * (len(sets[i]) + len(sets[j]) - both)

    return _Tree([len(s) for s in sets], [signature(s) for s in sets], known, similar).links


def possible_clusters(sizes: list[int], signatures: list[bytes], known: list[int]) -> list[list[int]]:
    """Indexes of sets that may be connected as far as sizes and signatures tell, where that would be new."""
    tree = _Tree(sizes, signatures, known, lambda i, j: True)
    clusters: dict[int, list[int]] = {}
    for leaf, i in enumerate(tree.origin):
        clusters.setdefault(tree.find(leaf), []).append(i)
    return [c for c in clusters.values() if len({known[i] for i in c}) > 1]


def _family_groups(members: DataFrame, folder: str) -> DataFrame:
    """Rows (key, set_id, known) in which the sets of each family meet, from rows (family, set_id, known).

    Only the sets outside a family's largest component ("strays") can bring new
    links. Every block of strays meets every block of strays and of the others;
    a family that fits one block meets as a whole.
    """
    members = materialize(members, folder)
    parts = members.groupBy("family", "known").agg(F.count("*").alias("n")).groupBy("family").agg(
        F.max_by("known", F.struct("n", "known")).alias("largest"), F.max("n").alias("others"), F.sum("n").alias("all"))
    parts = parts.select("family", "largest", F.ceil((F.col("all") - F.col("others")) / BLOCK_SETS).alias("stray_parts"),
                         F.ceil(F.col("others") / BLOCK_SETS).alias("other_parts"), (F.col("all") <= BLOCK_SETS).alias("whole"))
    stray = F.col("known") != F.col("largest")
    block = F.pmod(F.xxhash64("set_id"), F.when(stray, F.col("stray_parts")).otherwise(F.col("other_parts")))
    rows = members.join(parts.where("stray_parts > 0"), "family").select(
        "*", stray.alias("stray"), block.alias("block"))
    strays = F.sequence(F.lit(0).cast("long"), F.col("stray_parts") - 1)
    others = F.sequence(F.lit(0).cast("long"), F.col("other_parts") - 1)
    among_strays = F.transform(strays, lambda i: F.xxhash64(
        "family", F.lit("strays"), F.least("block", i), F.greatest("block", i)))
    with_others = F.transform(others, lambda i: F.xxhash64("family", F.lit("others"), "block", i))
    as_other = F.transform(strays, lambda i: F.xxhash64("family", F.lit("others"), i, "block"))
    keys = F.when(F.col("whole"), F.array(F.xxhash64("family"))).when(F.col("stray"), F.concat(among_strays, with_others)).otherwise(as_other)
    return rows.select(F.explode(keys).alias("key"), "set_id", "known")


def _candidates(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of each group whose texts must be compared: rows (key, set_id, known, first).

    `key` is a number of a cluster of sets and `first` one of them. A cluster found in many groups is listed once.
    """
    partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def clustered(rows: list[tuple]) -> pa.RecordBatch:
            numbers, known, sizes, signatures = zip(*rows)
            found = []
            for cluster in possible_clusters(list(sizes), [zlib.decompress(s) for s in signatures], list(known)):
                key = set_id(np.array([numbers[i] for i in cluster], np.int64).astype(np.uint64))
                found += [(key, numbers[i], known[i], min(numbers[j] for j in cluster)) for i in cluster]
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(4)],
                                              names=["key", "set_id", "known", "first"])

        key, rows = None, []
        for batch in batches:
            for k, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if k != key:
                    if len(rows) > 1:
                        yield clustered(rows)
                    key, rows = k, []
                rows.append(tuple(row))
        if len(rows) > 1:
            yield clustered(rows)

    return (groups.join(sets, "set_id").select("key", "set_id", "known", "n_shingles", "signature")
            .repartition(partitions, "key").sortWithinPartitions("key")
            .mapInArrow(run, "key long, set_id long, known long, first long").distinct())


def _size_families(shared: DataFrame, sets: DataFrame, found: DataFrame, folder: str) -> DataFrame:
    """Rows (family, set_id, known) of all sets that share a token with one of another component.

    Similar sets are in the same size class or in neighbouring ones, so each set
    joins its own and the next class, and a family holds sets of one class.
    """
    size = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / THRESHOLD))
    labelled = shared.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").join(
        sets.select("set_id", size.alias("size")), "set_id").select(
        "token", F.explode(F.array("size", F.col("size") + 1)).alias("size"), "set_id",
        F.coalesce("component", "set_id").alias("known")).withColumn("node", F.xxhash64("set_id", "size"))
    labelled = materialize(labelled, os.path.join(folder, "labelled"))
    heads = labelled.groupBy("token", "size").agg(
        F.min("known").alias("low"), F.max("known").alias("high"), F.min("node").alias("head")).where("low != high")
    edges = labelled.join(heads, ["token", "size"]).select(F.col("node").alias("a"), F.col("head").alias("b"))
    families = components(edges).withColumnRenamed("component", "family")
    return labelled.select("node", "set_id", "known").distinct().join(families, "node").select("family", "set_id", "known")


def _links(groups: DataFrame, sets: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Edges (a, b) between similar sets of one group, from rows (key, set_id, known) and (row_key, text).

    The rows that stand for the sets are stored first, and only texts that they may need are shuffled.
    """
    groups = materialize(groups.join(sets.select("set_id", "row_key"), "set_id"), folder)
    partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(key_rows: list[tuple]) -> list[tuple[int, int]]:
            numbers, known, sets = zip(*key_rows)
            return [(numbers[i], numbers[j]) for i, j in tree_links(list(sets), list(known))]

        key, rows = None, []
        for block in blocks(batches, text_at=3, size=BLOCK_BYTES):
            found = []
            columns = (block.column(i).to_pylist() for i in range(3))
            for k, number, known, tokens in zip(*columns, shingle_sets(block.column(3))):
                if k != key and len(rows) > 1:
                    found += linked(rows)
                if k != key:
                    key, rows = k, []
                # Rows with equal id and text all come.
                if not rows or rows[-1][0] != number:
                    rows.append((number, known, tokens))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)],
                                             names=["a", "b"])
        if len(rows) > 1:
            found = linked(rows)
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)],
                                             names=["a", "b"])

    return (groups.join(_likely(texts, groups, "row_key"), "row_key").select("key", "set_id", "known", "text")
            .repartition(partitions, "key").sortWithinPartitions("key", "set_id").mapInArrow(run, "a long, b long"))


def set_components(df: DataFrame, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns `node` and `component` of all sets that are similar to another one; `documents` is document_sets of df."""
    spark = df.sparkSession
    folder = new_run_dir(spark, "signature-join")
    shared = materialize(_shared_tokens(df, text_col), os.path.join(folder, "shared"))
    texts = df.select(F.xxhash64(id_col, F.xxhash64(text_col)).alias("row_key"), F.col(text_col).alias("text"))
    sets = materialize(_signatures(documents, texts, shared.select("set_id").distinct()), os.path.join(folder, "sets"))

    # Each set with the smallest one that it shares a token with, in blocks.
    heads = shared.groupBy("token").agg(F.min("set_id").alias("head"))
    pairs = shared.join(heads, "token").groupBy("set_id").agg(F.min("head").alias("head")).where("set_id != head")
    blocks_of = pairs.groupBy("head").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("parts"))
    parts = pairs.join(blocks_of, "head").select(
        "head", "set_id", F.pmod(F.xxhash64("set_id"), F.col("parts")).alias("part"))
    key = F.xxhash64("head", "part").alias("key")
    stars = parts.select(key, "set_id").unionAll(parts.select(key, F.col("head").alias("set_id")).distinct())
    near = materialize(_candidates(stars.withColumn("known", F.col("set_id")), sets).drop("first"), os.path.join(folder, "stars"))
    near = materialize(_links(near, sets, texts, os.path.join(folder, "star-rows")),
                       os.path.join(folder, "near"))
    found = components(near)

    families = _size_families(shared, sets, found, folder)
    rest = materialize(_candidates(_family_groups(families, os.path.join(folder, "size-families")), sets),
                       os.path.join(folder, "candidates"))
    # Clusters of different blocks overlap, so they are merged: each text is then sent a few times at most.
    edges = rest.where("set_id != first").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    members = components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("family")).join(
        found.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "family", "set_id", F.coalesce("component", "set_id").alias("known"))
    families = _family_groups(members, os.path.join(folder, "families"))
    far = materialize(_links(families, sets, texts, os.path.join(folder, "family-rows")),
                      os.path.join(folder, "far"))
    return components(near.unionAll(far))


def _with_components(df: DataFrame, id_col: str, text_col: str, folder: str) -> DataFrame:
    """The rows of document_sets with their `component`; sets without any similar one are their own."""
    documents = materialize(document_sets(df, id_col, text_col), os.path.join(folder, "sets"))
    labels = set_components(df, documents, id_col, text_col).withColumnRenamed("node", "set_id")
    return documents.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, `n_shingles`, and `component_id`: the smallest id reachable over similar documents.

    A text without words, or null, has no shingles and stands alone. Rows may
    repeat; a row without an id belongs to its component but never names it.
    """
    grouped = _with_components(df, id_col, text_col, new_run_dir(df.sparkSession, "near-duplicates"))
    names = grouped.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return grouped.join(names, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def one_of_each(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each near-duplicate component, with all its columns, and every row whose text has no words.

    The row with the smallest id stays; rows without an id come last. Ids only
    choose among near duplicates, so they may be missing or repeat. Of rows
    with equal id and text any one stays.
    """
    folder = new_run_dir(df.sparkSession, "one-of-each")
    grouped = _with_components(df, id_col, text_col, folder).where("component is not null")
    # A row is known by its id and text. Equal structs may hold nulls.
    row = F.struct("id", "text_key")
    rows = grouped.groupBy("component", row.alias("row")).agg(F.count("*").alias("copies"))
    order = F.struct(F.col("row.id").isNull(), "row")
    first = rows.groupBy("component").agg(F.min_by(F.struct("row", "copies"), order).alias("first"), F.sum("copies").alias("n"))
    # Most rows stand alone. Only the rows that go, and those that stay once out of several equal ones, are looked up.
    first = first.where("n > 1")
    out = rows.join(first.select("component", F.col("first.row").alias("kept"), F.col("first.copies").alias("times")), "component").where(
        "row != kept or times > 1").select("row", (F.col("row") == F.col("kept")).alias("once"))
    out = materialize(out, os.path.join(folder, "out"))
    whole = df.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key")).alias("row"), F.struct(*df.columns).alias("whole"))
    once = whole.join(out.where("once"), "row", "left_semi").groupBy("row").agg(F.first("whole").alias("whole"))
    return whole.join(out, "row", "left_anti").select("whole.*").unionAll(once.select("whole.*"))

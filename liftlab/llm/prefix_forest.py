"""Approximate nearest neighbours by inner product, with a forest of hash strings.

Each tree gives every vector a string of bits (the sides of random planes) and
keeps the strings sorted, so all vectors that share a prefix with a query lie
together. A search starts at the longest prefixes and ascends in all trees at
once, one bit at a time, until the vectors under the prefixes make up the
wanted share of the index, and are as many as the neighbours asked for. Only
these candidates are ranked, by their exact inner product. Copies of a vector
are one entry of the trees, and the query's own entry doesn't count, so copies
never end a search early.

The index is cut into shards, the queries into blocks, and each pair of shard
and block is one task, so no task holds the whole index or all queries. Every
vector is indexed; prefixes are never cut off, however many vectors share one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 64
BITS = 14
# Share of the index that a search looks at. Vectors without clusters need this much for a recall of 0.9.
SHARE = 0.62
SHARD_ROWS = 16_384
BLOCK_QUERIES = 2_048


class Forest:
    """Hash strings of the vectors (rows of a matrix), sorted per tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], TREES * BITS))
        self.planes, self.size = planes, len(vectors)
        codes = self.codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as numbers, one row per tree."""
        bits = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return (bits * (1 << np.arange(BITS)[::-1])).sum(axis=2).astype(np.uint16).T.copy()

    def ranges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per number of bits left out, tree and query: the sorted range under the query's prefix."""
        low, high = np.empty((2, BITS + 1, *codes.shape), np.int32)
        for cut in range(BITS + 1):
            for tree, code in enumerate(codes):
                prefix = code >> cut << cut
                low[cut, tree] = np.searchsorted(self.sorted[tree], prefix)
                high[cut, tree] = np.searchsorted(self.sorted[tree], prefix | (1 << cut) - 1, side="right")
        return low, high

    def marked(self, low: np.ndarray, high: np.ndarray, wanted: float, own: int | None) -> np.ndarray:
        """Which vectors lie under the longest prefixes of a query that together hold the wanted number beside its own."""
        # The expected size of the union, as if trees were independent, tells where to start.
        expected = self.size * (1 - np.prod(1 - (high - low) / self.size, axis=1))
        for cut in range(int(np.argmax(expected >= min(wanted, self.size))), BITS + 1):
            chosen = np.zeros(self.size, dtype=bool)
            for order, a, b in zip(self.order, low[cut], high[cut]):
                chosen[order[a:b]] = True
            if chosen.sum() - (own is not None) >= wanted:
                break
        return chosen


def search(index: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
           share: float = SHARE) -> list[tuple[int, int, float]]:
    """(query, vector, inner product) of the k best candidates per query; ties go to the smaller id."""
    # Adding 0 turns -0 into 0.
    numbers: dict[bytes, int] = {}
    entry = np.array([numbers.setdefault(v.tobytes(), len(numbers)) for v in index + 0.0])
    forest, found = Forest(index[np.unique(entry, return_index=True)[1]]), []
    for start in range(0, len(queries), 256):
        block = queries[start:start + 256]
        low, high = forest.ranges(forest.codes(block))
        # One product for a block of queries costs less than to gather each query's candidates.
        for i, scores in enumerate(block @ index.T):
            own = numbers.get((block[i] + 0.0).tobytes())
            others = forest.size - (own is not None)
            chosen = forest.marked(low[:, :, i], high[:, :, i], min(others, max(k, share * others)), own)[entry]
            chosen &= ids != query_ids[start + i]
            candidates = np.flatnonzero(chosen)
            if len(candidates) > k:
                scores = scores[candidates]
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                candidates = candidates[scores >= least - 1e-9 * (1 + abs(least))]
            # Equal vectors get equal sums here, whatever their place in the matrix.
            exact = (index[candidates] * block[i]).sum(axis=1)
            best = np.lexsort((ids[candidates], -exact))[:k]
            found += [(int(query_ids[start + i]), int(ids[candidates[b]]), float(exact[b])) for b in best]
    return found


def nearest(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The k nearest rows of every row that meets the SQL condition `is_query`, its own row left out.

    Columns: query_id, rank (from 1), the id column, score. Null or zero
    vectors, those with a null or non-finite component, and rows without an id
    take no part. Only vectors of equal length are compared.
    """
    values = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), values.alias("v"), F.expr(is_query).alias("q")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull() & F.exists("v", lambda x: x != 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("q").alias("q")).first()
    shards, parts = -(-sizes["n"] // SHARD_ROWS) or 1, -(-sizes["q"] // BLOCK_QUERIES) or 1
    shard, part = F.pmod(F.xxhash64("id"), F.lit(shards)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    indexed = rows.select("id", "v", F.lit(False).alias("asks"), shard.alias("shard"), every(parts).alias("part"))
    asking = rows.where("q").select("id", "v", F.lit(True).alias("asks"), every(shards).alias("shard"),
                                    part.alias("part"))

    def run(table: pa.Table) -> pa.Table:
        asks, ids = table.column("asks").to_numpy(), table.column("id").to_numpy()
        matrix = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = search(matrix[~asks], ids[~asks], matrix[asks], ids[asks], k) if asks.any() and not asks.all() else []
        columns = zip(*found) if found else ((), (), ())
        return pa.table({name: pa.array(c, kind) for name, c, kind in zip(
            ("query_id", id_col, "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    found = indexed.unionAll(asking).withColumn("length", F.size("v")).groupBy("length", "shard", "part").applyInArrow(
        run, f"query_id long, `{id_col}` long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", id_col, "score")

"""Groups of near-duplicate vectors, by random-hyperplane hashing and exact cosines.

In each of several tables, the sides of a few random planes on which a vector
lies choose its bucket; vectors at a small angle mostly share one. The sides of
all planes, a few bytes per vector, tell which members of a bucket may be near
another one. Only these vectors are sent there, all their cosines are computed
exactly, and pairs at or above the threshold are linked. The links join vectors
to groups (connected components).

Buckets hold about a constant number of unrelated vectors, since the number of
planes grows with the table, and the number of tables follows from the share
of pairs right at the threshold that is to be found. Exact copies of a vector
are one entry with a count. A bucket never emits its pairs: it adds up the
links of each vector, and ties the members of a group to one of them. A bucket
larger than BLOCK is cut into blocks that meet pair by pair in tasks of their
own.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.operators.components import components
from liftlab.session import materialize, new_run_dir

# Share of the pairs right at the threshold that some table brings together; closer pairs are found more often.
RECALL = 0.999
# Unrelated vectors that share a bucket, on average.
BUCKET_ROWS = 16
BLOCK = 2048
_SLAB = 256


def table_sizes(vectors: int, least: float, recall: float = RECALL) -> tuple[int, int]:
    """Planes per table and number of tables for a number of vectors and a cosine threshold."""
    planes = max(4, math.ceil(math.log2(max(1, vectors) / BUCKET_ROWS)))
    same_side = 1 - math.acos(least) / math.pi
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - same_side ** planes))


def _signed(entries: DataFrame, planes: int, tables: int) -> DataFrame:
    """Per entry, the sides of all planes packed to bytes, and its bucket in every table."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            values, starts = batch.column(1).flatten().to_numpy(), np.cumsum(sizes) - sizes
            above = np.zeros((batch.num_rows, tables * planes), bool)
            for size in np.unique(sizes):
                if size not in normals:
                    normals[size] = np.random.default_rng([7, size]).normal(size=(size, tables * planes))
                those = np.flatnonzero(sizes == size)
                above[those] = values[starts[those, None] + np.arange(size)] @ normals[size] > 0
            codes = above.reshape(-1, planes) @ (1 << np.arange(planes, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array([row.tobytes() for row in np.packbits(above, axis=1)]),
                 pa.ListArray.from_arrays(np.arange(0, len(codes) + 1, tables, dtype=np.int32), pa.array(codes))],
                names=["entry", "length", "sides", "codes"])

    return entries.select("entry", "v").mapInArrow(sign, "entry long, length int, sides binary, codes array<long>")


def _whole_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """The consecutive rows with equal values in `by`, group after group."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*rest, batch]).combine_chunks()
        keys = [table.column(name).to_numpy() for name in by]
        cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        for first, end in zip(np.append(0, cuts[:-1]), cuts):
            yield table.slice(first, end - first)
        rest = table.slice(cuts[-1] if len(cuts) else 0).to_batches()
    if rest:
        yield pa.Table.from_batches(rest)


def _halves(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the two blocks that meet (twice the same rows where a block meets itself)."""
    block = table.column("block").to_numpy()
    return tuple(np.flatnonzero(block == table.column(name)[0].as_py()) for name in ("low", "high"))


def _sides(table: pa.Table, count: int) -> np.ndarray:
    packed = np.frombuffer(b"".join(table.column("sides").to_pylist()), np.uint8).reshape(len(table), -1)
    return np.unpackbits(packed, axis=1, count=count)


def at_least(matrix: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Symmetric matrix of the rows whose inner product reaches `least`, of pairs from `left` and `right` only."""
    hits = np.zeros((len(matrix), len(matrix)), bool)
    for start in range(0, len(left), _SLAB):
        rows = left[start:start + _SLAB]
        hits[np.ix_(rows, right)] = matrix[rows] @ matrix[right].T >= least
    np.fill_diagonal(hits, False)
    return hits | hits.T


def groups_of(hits: np.ndarray) -> np.ndarray:
    """First member of each row's group, from a symmetric matrix of links."""
    group = np.full(len(hits), -1)
    for start in range(len(hits)):
        reached = [start] if group[start] < 0 else []
        while len(reached):
            group[reached] = start
            reached = np.flatnonzero(hits[reached].any(axis=0) & (group < 0))
    return group


def _bucket_links(table: pa.Table, least: float, planes: int, tables: int) -> list[np.ndarray]:
    """Entries of one bucket (or pair of blocks) with a link: links first met in this table, and a member of the group."""
    entries, copies = table.column("entry").to_numpy(), table.column("copies").to_numpy()
    matrix = table.column("v").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(table), -1)
    hits = at_least(matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True)), *_halves(table), least)
    some = np.flatnonzero(hits.any(axis=0))
    hits = hits[np.ix_(some, some)]
    group = entries[some][groups_of(hits)]
    codes = _sides(table, planes * tables)[some].reshape(len(some), tables, planes) @ (1 << np.arange(planes))
    for earlier in range(table.column("number")[0].as_py()):
        hits &= codes[:, None, earlier] != codes[:, earlier]
    return [entries[some], hits @ copies[some], group]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, recall: float = RECALL, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Per row: its id, n_links (other rows at a cosine of at least `least`), component_id, and whether it is kept.

    component_id is the smallest id of the row's group; the row with that id
    is kept. Every link has been checked in double precision; a pair right at
    the threshold is found with probability `recall`. Vectors that are null,
    zero, or hold a null or non-finite component link with nothing, nor do
    vectors of different length; copies link with each other. Rows that repeat
    an id are counted one by one. Rows without an id take part, and have a null
    component if no row of their group has an id. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vector-duplicates")
    value = F.col("v")
    usable = (F.exists("v", lambda x: x != 0)
              & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    kind = vectors.schema[vector_col].dataType.simpleString()
    value_column = F.col(vector_col).cast(kind if kind == "array<float>" else "array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), value_column.alias("v")).select(
        "id", F.when(value.isNotNull() & usable, value).alias("v"))
    entries = materialize(
        rows.where("v is not null").groupBy("v").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("entry", F.monotonically_increasing_id()), os.path.join(folder, "entries"))
    planes, tables = table_sizes(entries.count(), least, recall)
    signed = materialize(_signed(entries, planes, tables), os.path.join(folder, "signed"))

    bucketed = signed.select("entry", "length", "sides", F.posexplode("codes").alias("number", "code"))
    bucket = ["length", "number", "code"]
    large = bucketed.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    meeting = [*bucket, "low", "high"]
    met = bucketed.join(large, bucket, "left").withColumn("block", F.pmod(F.xxhash64("entry"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).select(
        "entry", "sides", "block", *bucket, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    # A pair at the threshold differs in this share of its sides; six standard deviations more are allowed.
    share, sides = math.acos(least) / math.pi, planes * tables
    most_apart = sides * share + 6 * math.sqrt(sides * share * (1 - share))

    def compare_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches, meeting):
            if len(group) > 1:
                signs = _sides(group, sides).astype(np.float32) * 2 - 1
                close = at_least(signs, *_halves(group), sides - 2 * most_apart).any(axis=0)
                yield from group.filter(pa.array(close)).to_batches()

    def compare_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches, meeting):
            found = _bucket_links(group, least, planes, tables)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["entry", "links", "near"])

    def together(rows: DataFrame) -> DataFrame:
        return rows.repartition(*meeting).sortWithinPartitions(*meeting)

    close = materialize(together(met).mapInArrow(compare_sides, met.schema), os.path.join(folder, "close"))
    found = materialize(together(close.join(entries.select("entry", "copies", "v"), "entry")).mapInArrow(
        compare_vectors, "entry long, links long, near long"), os.path.join(folder, "links"))
    groups = components(found.select(F.col("entry").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("entry").agg(F.sum("links").alias("links"))
    grouped = entries.join(links, "entry", "left").join(groups, entries["entry"] == groups["node"], "left").select(
        "v", "first_id", F.coalesce("component", "entry").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = grouped.join(smallest, "component").select("v", "n_links", "component_id")
    alone = rows.where("v is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    result = rows.where("v is not null").join(grouped, "v").select("id", "n_links", "component_id").unionAll(alone)
    return result.select(F.col("id").alias(id_col), "n_links", "component_id",
                         F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))

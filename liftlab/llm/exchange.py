"""Shuffles of numpy columns between two mapInArrow steps.

Billions of short rows (a hash, a document, a number) cost most of their time
in row handling. Here a task deals its arrays out to numbered buckets and
sends one binary row per bucket, Spark shuffles these rows by bucket number,
and the receiving task gets the arrays of one bucket at a time. Buckets are
hash ranges, so each holds an even share of the distinct keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "bucket int, data binary"
# Buckets per shuffle partition. A task holds one bucket at a time; each sender makes a row for every bucket.
PER_PARTITION = 2


def bucket_count(df: DataFrame) -> int:
    return PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def packed(keys: np.ndarray, columns: list[np.ndarray], buckets: int, key_kind: type = np.uint64) -> pa.RecordBatch:
    """One row per bucket with the columns' values whose 64-bit key falls into it.

    The key is the first column. Of a shorter kind only its low bits are sent.
    """
    number = (keys >> np.uint64(40)).astype(np.int64) % buckets
    order = np.argsort(number.astype(np.uint16) if buckets < 1 << 16 else number, kind="stable")
    ends = np.cumsum(np.bincount(number, minlength=buckets))
    sorted_columns = [c[order] for c in (keys.astype(key_kind, copy=False), *columns)]
    filled = np.flatnonzero(np.diff(ends, prepend=0))
    data = [b"".join(c[ends[b - 1] if b else 0:ends[b]].tobytes() for c in sorted_columns) for b in filled]
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(data, pa.binary())],
                                      names=["bucket", "data"])


def shuffled(rows: DataFrame) -> DataFrame:
    """The packed rows, with PER_PARTITION whole buckets in each partition, one after the other."""
    partition = F.floor(F.col("bucket") / PER_PARTITION).cast("int")
    return rows.repartitionById(bucket_count(rows) // PER_PARTITION, partition).sortWithinPartitions("bucket")


def by_bucket(batches: Iterator[pa.RecordBatch], kinds: list[type], key_kind: type = np.uint64) -> Iterator[list[np.ndarray]]:
    """The arrays of one bucket after the other; `kinds` are the columns' types after the key."""
    kinds = [key_kind, *kinds]
    width = sum(np.dtype(k).itemsize for k in kinds)

    def joined(parts: list[bytes]) -> list[np.ndarray]:
        columns: list[list[np.ndarray]] = [[] for _ in kinds]
        for part in parts:
            count, at = len(part) // width, 0
            for column, kind in zip(columns, kinds):
                column.append(np.frombuffer(part, kind, count, at))
                at += count * np.dtype(kind).itemsize
        return [np.concatenate(c) for c in columns]

    bucket, parts = None, []
    for batch in batches:
        for number, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            if number != bucket and parts:
                yield joined(parts)
                parts = []
            bucket = number
            parts.append(data.as_py())
    if parts:
        yield joined(parts)


def exchanged(df: DataFrame, send: Callable, receive: Callable, schema: str) -> DataFrame:
    """mapInArrow(send), a shuffle of its packed rows by bucket, and mapInArrow(receive)."""
    return shuffled(df.mapInArrow(send, PACKED)).mapInArrow(receive, schema)


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together (stable), and where each group starts in it (with the end)."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, int)
    return order, np.append(starts, len(keys))

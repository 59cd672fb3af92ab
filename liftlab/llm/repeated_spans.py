"""Passages that an earlier document already holds, found by sorting suffixes bucket by bucket.

A byte is repeated when it lies in a 50-byte string that also starts in a
document with a smaller id. All suffixes of a corpus can't be sorted at once,
nor even be listed. As in difference-cover construction, only a cover of the
positions is ranked: in any two equal 50-byte strings, some position at the
same distance from their start belongs to the cover. The cover here is chosen
by content (the position whose next 20 bytes have the smallest hash), which
needs 6% of the positions where an arithmetic cover needs 19%.

1. Suffixes that start in the cover are dealt to buckets by their first 20
   bytes, and one bucket is sorted at a time.
2. Ties are resolved by a rank (hash) of all that a 50-byte string around the
   position can hold. Equal ranks: everything around the position is repeated
   in all documents but the first.
3. The suffixes of each rank's first document can still share a shorter part
   with another rank. Only for these the surroundings themselves are sent and
   compared.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.llm import exchange
from liftlab.llm.words import blocks, mixed, text_buffer
from liftlab.session import materialize, new_run_dir

LENGTH = 50
ANCHOR = 20
# Places of an anchor within a string of LENGTH bytes.
PLACES = LENGTH - ANCHOR + 1
AROUND = PLACES - 1 + LENGTH
BLOCK_BYTES = 1 << 20
# Places whose surroundings are cut out at once; a long run of one character has nearly as many as bytes.
BLOCK_PLACES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_TABLE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest value of every `width` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values, reach = pick(values[:-reach], values[reach:]), reach * 2
    return pick(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


class Anchors:
    """The covered positions of a block of texts, with their anchor hash and the hash of what lies around them."""

    def __init__(self, column: pa.Array):
        self.body, self.texts = text_buffer(column)
        n = len(self.body)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_TABLE[self.body] * _powers(_BASE, n), out=sums[1:])
        back = _powers(pow(_BASE, -1, 1 << 64), n + 1)
        self.at = np.zeros(0, np.int64)
        if n >= LENGTH:
            hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * back[:n - ANCHOR + 1]
            order = ((hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
            order |= np.uint32(1)
            least = _sliding(order, PLACES, np.minimum)
            # Strings that cross the end of a text are none.
            for end in self.texts[1:-1]:
                least[max(0, end - LENGTH + 1):end] = 0
            edge = np.zeros(PLACES - 1, np.uint32)
            best = _sliding(np.concatenate([edge, least, edge]), PLACES, np.maximum)
            self.at = np.flatnonzero(best[:len(order)] == order)
        self.text = np.searchsorted(self.texts, self.at, side="right") - 1
        start, end = self.texts[self.text], self.texts[self.text + 1]
        self.before = np.minimum(self.at - start, PLACES - 1)
        self.after = np.minimum(end - self.at, LENGTH)
        self.place = self.at - start
        self.key = mixed((sums[self.at + ANCHOR] - sums[self.at]) * back[self.at])
        low = self.at - self.before
        self.rank = mixed((sums[self.at + self.after] - sums[low]) * back[low]
                          + (self.before * 64 + self.after).astype(np.uint64))


def _send_anchors(df: DataFrame) -> DataFrame:
    buckets = exchange.bucket_count(df)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK_BYTES):
            found = Anchors(block.column(1))
            ids = block.column(0).to_numpy()
            yield exchange.packed(found.key, [found.rank, ids[found.text], found.place.astype(np.int32),
                                              found.before.astype(np.uint8), found.after.astype(np.uint8)], buckets)

    return exchange.shuffled(df.mapInArrow(send, exchange.PACKED))


def _sort_buckets(packed: DataFrame) -> DataFrame:
    """Per document, packed by document: (id, start, end, open) of repeated runs.

    Places in the first document of their rank have open = 1.
    """
    buckets = exchange.bucket_count(packed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [np.uint64, np.int64, np.int32, np.uint8, np.uint8]
        for key, rank, ids, place, before, after in exchange.by_bucket(batches, kinds):
            ordered = np.sort(key)
            again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
            if not len(again):
                continue
            keep = again[np.searchsorted(again, key).clip(0, len(again) - 1)] == key
            key, rank, ids, place, before, after = (c[keep] for c in (key, rank, ids, place, before, after))
            order = np.lexsort((ids, rank, key))
            key, rank, ids, place, before, after = (c[order] for c in (key, rank, ids, place, before, after))
            new_key = np.concatenate([[True], key[1:] != key[:-1]])
            new_rank = new_key | np.concatenate([[True], rank[1:] != rank[:-1]])
            starts = np.flatnonzero(new_rank)
            first = np.repeat(ids[starts], np.diff(np.append(starts, len(key))))
            repeated = ids > first
            # A rank is settled when it is the only one of its key.
            ranks = np.add.reduceat(new_rank, np.flatnonzero(new_key))
            several = np.repeat(ranks > 1, np.diff(np.append(np.flatnonzero(new_key), len(key))))
            rest = several & ~repeated
            begin, end = place - before, place + after.astype(np.int32)
            useful = (repeated & (end - begin >= LENGTH)) | rest
            ids, begin, end, rest, place = (c[useful] for c in (ids, begin, end, rest, place))
            yield exchange.packed(mixed(ids.astype(np.uint64)),
                                  [ids, np.where(rest, place, begin).astype(np.int32), end.astype(np.int32),
                                   rest.astype(np.uint8)], buckets)

    return exchange.shuffled(packed.mapInArrow(run, exchange.PACKED))


def merged(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by some intervals."""
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], begin[1:] > reach[:-1]])
    starts = np.flatnonzero(new)
    return begin[starts], reach[np.append(starts[1:], len(begin)) - 1]


def _by_document(packed: DataFrame) -> DataFrame:
    """Per id: `runs` (start and end of repeated bytes in turn) and `open`, the places whose surroundings must be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, begin, end, rest in exchange.by_bucket(batches, [np.int64, np.int32, np.int32, np.uint8]):
            order, starts = exchange.groups(ids)
            rows = []
            for a, b in zip(starts, starts[1:]):
                own = order[a:b]
                is_open = rest[own] == 1
                covered = own[~is_open]
                runs = np.stack(merged(begin[covered], end[covered]), axis=1).reshape(-1) if len(covered) else []
                rows.append((int(ids[own[0]]), runs, begin[own[is_open]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64())] + [pa.array([r[i] for r in rows], pa.list_(pa.int32()))
                                                                for i in (1, 2)], names=["id", "runs", "open"])

    return packed.mapInArrow(run, "id long, runs array<int>, open array<int>")


def _compare_surroundings(texts: DataFrame) -> DataFrame:
    """Per id: repeated runs around its open places, from rows (id, text, open)."""
    buckets = exchange.bucket_count(texts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK_BYTES):
            body, starts = text_buffer(block.column(1))
            ids, places = block.column(0).to_numpy(), block.column(2)
            row = np.repeat(np.arange(block.num_rows), places.value_lengths().to_numpy())
            place = places.flatten().to_numpy().astype(np.int64)
            for first in range(0, len(row), BLOCK_PLACES):
                part = slice(first, first + BLOCK_PLACES)
                yield cut_out(body, starts, ids, row[part], place[part])

    def cut_out(body: np.ndarray, starts: np.ndarray, ids: np.ndarray, row: np.ndarray,
                place: np.ndarray) -> pa.RecordBatch:
        at = (starts[row] + place)[:, None] + np.arange(1 - PLACES, LENGTH)
        inside = (at >= starts[row][:, None]) & (at < starts[row + 1][:, None])
        around = body[at.clip(0, len(body) - 1)]
        before = np.minimum(place, PLACES - 1).astype(np.uint8)
        after = np.minimum(starts[row + 1] - starts[row] - place, LENGTH).astype(np.uint8)
        around[~inside] = 0
        anchor = np.zeros(len(row), np.uint64)
        for k in range(ANCHOR):
            anchor = anchor * np.uint64(_BASE) + _TABLE[around[:, PLACES - 1 + k]]
        flat = np.ascontiguousarray(around).view(f"V{AROUND}").reshape(-1)
        return exchange.packed(mixed(anchor), [ids[row], place.astype(np.int32), before, after, flat], buckets)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [np.int64, np.int32, np.uint8, np.uint8, np.dtype(f"V{AROUND}")]
        for key, ids, place, before, after, around in exchange.by_bucket(batches, kinds):
            around = np.frombuffer(around.tobytes(), np.uint8).reshape(-1, AROUND)
            powers, back = _powers(_BASE, LENGTH), np.uint64(pow(_BASE, -1, 1 << 64))
            rolling = np.zeros(len(around), np.uint64)
            for k in range(LENGTH):
                rolling += _TABLE[around[:, k]] * powers[k]
            begin, owner = [], []
            for k in range(PLACES):
                if k:
                    rolling = (rolling - _TABLE[around[:, k - 1]]) * back + _TABLE[around[:, k + LENGTH - 1]] * powers[-1]
                # Strings that start k bytes into the surroundings and lie inside the text.
                own = np.flatnonzero((before >= PLACES - 1 - k) & (after >= LENGTH - (PLACES - 1 - k)))
                string = mixed(rolling[own] ^ key[own])
                order = np.lexsort((ids[own], string))
                own, string = own[order], string[order]
                if not len(own):
                    continue
                starts = np.flatnonzero(np.concatenate([[True], string[1:] != string[:-1]]))
                first = np.repeat(ids[own[starts]], np.diff(np.append(starts, len(own))))
                hit = own[ids[own] > first]
                begin.append(place[hit] - (PLACES - 1 - k))
                owner.append(ids[hit])
            if begin and sum(map(len, begin)):
                begin, owner = np.concatenate(begin), np.concatenate(owner)
                order, starts = exchange.groups(owner)
                rows = [(int(owner[order[a]]), np.stack(merged(begin[order[a:b]], begin[order[a:b]] + LENGTH),
                                                        axis=1).reshape(-1)) for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                                  pa.array([r[1] for r in rows], pa.list_(pa.int32()))],
                                                 names=["id", "runs"])

    return exchange.exchanged(texts, send, receive, "id long, runs array<int>")


def remove_repeated(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: `n_bytes`, the repeated `runs` (start and end byte in turn), and `kept`, the remaining bytes.

    Ids are whole numbers. Rows without an id, and null or short texts, are
    neither cut nor a reason to cut. Rows that repeat an id must be copies.
    """
    texts = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    folder = new_run_dir(df.sparkSession, "repeated-spans")
    known = texts.where("id is not null and text is not null")
    marks = materialize(_by_document(_sort_buckets(_send_anchors(known))), os.path.join(folder, "marks"))
    # Both joins read the same shuffle of the texts.
    opened = known.join(marks.where("size(open) > 0").select("id", "open"), "id").select("id", "text", "open")
    runs = marks.where("size(runs) > 0").select("id", "runs").unionAll(_compare_surroundings(opened))
    runs = runs.groupBy("id").agg(F.flatten(F.collect_list("runs")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                body = (text.as_py() or "").encode()
                ends = np.array(found.as_py() or [], np.int32).reshape(-1, 2)
                if len(ends):
                    ends = np.stack(merged(ends[:, 0], ends[:, 1]), axis=1)
                cuts = [0, *ends.reshape(-1).tolist(), len(body)]
                sizes.append(len(body))
                spans.append(ends.reshape(-1))
                kept.append(b"".join(body[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.int32())),
                 pa.array(kept, pa.binary())], names=[id_col, "n_bytes", "runs", "kept"])

    return texts.join(runs, "id", "left").select("id", "text", "runs").mapInArrow(
        cut, f"`{id_col}` long, n_bytes long, runs array<int>, kept binary")


def removal_digests(cut: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of remove_repeated: bytes before and removed, the number of removed runs, and a SHA-256 of the rest."""
    return cut.select(
        id_col, "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        (F.size("runs") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

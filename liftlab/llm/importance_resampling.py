"""Choosing the documents of a corpus that look most like target texts, by importance resampling.

Every run of up to `longest` words is a feature, hashed to one of `buckets`
buckets by the CRC-32 of its bytes. How much more often a bucket occurs in the
target than in the corpus is its gain, and a document's weight is the sum of
the gains of its features. Gumbel noise, fixed per document, turns "the
highest scores" into a draw without replacement in proportion to the weights.

Each text is scanned once, storing the running CRC at every word. The CRC of a
word run follows from those of the two prefixes that end before and with it:
appending bytes multiplies a CRC by a fixed matrix over GF(2), so the first
prefix is shifted by the run's length and cancelled by an exclusive or.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlab.llm.words import BY_SIGN, blocks
from liftlab.session import materialize, new_run_dir

BUCKETS = 10_000
# Documents with fewer words are scored but not drawn.
FEWEST_WORDS = 20

# A-Z as a-z, and a space for every byte that is not part of a word.
_WORD_BYTES = bytes(32 if b in BY_SIGN else b + 32 if 65 <= b <= 90 else b for b in range(256))
_CRC_POLYNOMIAL = 0xEDB88320


def _tables(columns: np.ndarray) -> np.ndarray:
    """Products of a 32 x 32 matrix over GF(2) with all values of each of the four bytes of a CRC."""
    products = np.zeros((4, 256), np.uint32)
    for bit, column in enumerate(columns):
        byte, size = bit // 8, 1 << bit % 8
        products[byte, size:2 * size] = products[byte, :size] ^ column
    return products


def _times(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24])


def _shift_tables() -> list[np.ndarray]:
    """Tables that shift a CRC by 1, 2, 4, ... bytes."""
    columns = np.array([_CRC_POLYNOMIAL, *(1 << bit for bit in range(31))], np.uint32)
    tables = []
    for doubling in range(35):
        if doubling >= 3:
            tables.append(_tables(columns))
        columns = _times(_tables(columns), columns)
    return tables


_SHIFTS = _shift_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC contributes once `lengths` more bytes have been read."""
    crcs = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        those = np.flatnonzero(lengths >> power & 1)
        crcs[those] = _times(_SHIFTS[power], crcs[those])
    return crcs


class Features:
    """Bucket of every feature of some texts, the text it belongs to, and the number of words per text."""

    def __init__(self, texts: pa.Array, longest: int, buckets: int):
        words, counts = [], []
        for text in texts.cast(pa.large_binary()).to_pylist():
            own = (text or b"").translate(_WORD_BYTES).split()
            words += own
            counts.append(len(own))
        self.n_words = np.array(counts, np.int64)
        of_word = np.repeat(np.arange(len(counts)), counts)
        # CRC after each word of all the words one after the other, each with a space before it.
        running = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0),
                              np.uint32, len(words) + 1)
        before = _times(_SHIFTS[0], running[:-1]) ^ np.uint32(crc32(b" "))
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(sizes)
        starts = ends - sizes + 1
        self.bucket, self.text = [], []
        for n in range(1, longest + 1):
            first = np.flatnonzero(of_word[:len(words) - n + 1] == of_word[n - 1:]) if len(words) >= n else np.zeros(0, int)
            last = first + n - 1
            crcs = running[last + 1] ^ shifted(before[first], ends[last] - starts[first])
            self.bucket.append(crcs.astype(np.int64) % buckets)
            self.text.append(of_word[first])
        self.bucket, self.text = np.concatenate(self.bucket), np.concatenate(self.text)


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in a table of texts; `buckets` numbers reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for block in blocks(batches, text_at=0):
            total += np.bincount(Features(block.column(0), longest, buckets).bucket, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    counts = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    found = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        found[row.bucket] = row.n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the log-ratio of its smoothed shares in target and corpus, in thousandths, rounded down."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(
        float(t + 1) * (all_corpus + size) / (float(s + 1) * (all_target + size))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weights(docs: DataFrame, id_col: str, text_col: str, gains: np.ndarray, longest: int) -> DataFrame:
    kind = docs.schema[id_col].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = Features(block.column(1), longest, len(gains))
            texts = block.num_rows
            # Sums stay far below 2^53, so doubles hold them exactly.
            weight = np.bincount(found.text, weights=gains[found.bucket], minlength=texts).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(found.n_words), pa.array(np.bincount(found.text, minlength=texts)), pa.array(weight)],
                names=["id", "n_words", "n_features", "weight"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        weigh, f"id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, longest: int = 1,
             buckets: int = BUCKETS, fewest_words: int = FEWEST_WORDS,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id, n_words, n_features, weight, score, and its rank if it is drawn.

    `percent` % of the documents with at least `fewest_words` words are drawn
    (rounded down), highest scores first, ties to the smaller id. The others
    have a null rank. Null and empty texts have no features and weight 0. Rows
    without an id share the noise of an empty id and come last among equal
    scores; rows that repeat an id are drawn one by one. Without target texts
    (or with an empty corpus) the same formulas hold with counts of 0. Other
    columns of `docs` are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))
    folder = new_run_dir(docs.sparkSession, "importance-resampling")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = materialize(_weights(docs, id_col, text_col, gains, longest).withColumn("score", F.col("weight") + noise),
                         os.path.join(folder, "scores"))
    # A stored global sort gives each row a place: its partition, and its number therein.
    may_be_drawn = F.col("n_words") >= fewest_words
    places = materialize(
        scored.orderBy(may_be_drawn.desc(), F.desc("score"), F.asc_nulls_last("id"))
        .withColumn("place", F.monotonically_increasing_id()), os.path.join(folder, "places"))
    part = F.shiftright("place", 33)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = places.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(before, F.lit(0)).alias("before"))
    drawn = places.agg(F.floor(F.count_if(may_be_drawn) * percent / 100).alias("drawn")).first().drawn
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return places.withColumn("part", part).join(F.broadcast(parts), "part").select(
        F.col("id").alias(id_col), "n_words", "n_features", "weight", "score",
        F.when(may_be_drawn & (rank <= drawn), rank).alias("rank"))

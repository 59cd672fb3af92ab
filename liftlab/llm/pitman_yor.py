"""Text scores under a hierarchical Pitman-Yor language model, and under a word-count baseline.

Every word is a restaurant for the words that follow it. All of these share one
parent, the restaurant without context, and that one's dishes are equally
likely: the words of the training texts, and one more for all unknown words.
The probabilities of all next words so sum to one after any word.

1. `_pairs` deals each text's pairs of neighbouring words out to buckets by the
   first word, so a restaurant is whole in one bucket. Those of frequent words
   are split by the second word.
2. `_seatings` draws, by Gibbs sampling, how many tables serve each dish. A
   bucket samples against a parent of its own; the tables of all buckets are
   the customers of the common parent.
3. `_parent` adds these up per dish, seats them, and answers each bucket.
4. `_scored` turns the pairs into probabilities, the mean over several seatings
   that were sampled apart, and sums their logarithms per text.

The pairs are shuffled once and read twice. Nothing but the list of frequent
words passes through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.llm.words import BY_SPACE, Words, blocks, mixed

STRENGTH, DISCOUNT = 1.0, 0.8
CHAINS, SWEEPS = 3, 3

# The end sign of a text, which is also the word before its first one.
END = np.uint64(0x5DEECE66D1234567)
# Dishes are told apart by the lowest 40 bits of their hash, to halve what is shuffled.
DISH_BYTES = 5
DISH = np.uint64((1 << 8 * DISH_BYTES) - 1)
# Marks the key of a split restaurant among the keys of dishes.
RESTAURANT = np.uint64(1 << 63)

# A word is frequent from this share of the words on, in the first characters of some texts. This decides where
# pairs are counted, not what is counted.
FREQUENT_SHARE, FREQUENT_TEXTS, FREQUENT_CHARS = 1 / 2000, 2000, 2000
# Texts in a block: the number of one, and whether it is for training, take 16 bits.
TEXTS = 1 << 15

PAIRS = "bucket int, block long, texts boolean, data binary"
MESSAGES = "parent int, bucket int, data binary"
SUMS = "block long, texts boolean, data binary"


def _joined(*arrays: np.ndarray) -> bytes:
    """The arrays one after the other, each with its length in bytes."""
    return b"".join(part for a in arrays for part in (np.int64(a.nbytes).tobytes(), a.tobytes()))


def _split(data: bytes, *kinds: type) -> list[np.ndarray]:
    arrays, at = [], 0
    for kind in kinds:
        size = int(np.frombuffer(data, np.int64, 1, at)[0])
        arrays.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at + 8))
        at += 8 + size
    return arrays


def _columns(rows: pa.Table, *names: str) -> Iterator[tuple]:
    return zip(*(rows.column(name).to_pylist() for name in names))


def _frequent_words(texts: DataFrame) -> np.ndarray:
    some = texts.select(F.substring("text", 1, FREQUENT_CHARS)).limit(FREQUENT_TEXTS).toArrow().column(0)
    found, counts = np.unique(Words(some.combine_chunks(), BY_SPACE).hashes(), return_counts=True)
    return np.append(found[counts >= max(2, FREQUENT_SHARE * counts.sum())], END)


def _neighbours(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word and end sign: the one before, itself, and the number of its text."""
    hashes, texts = words.hashes(), len(words.texts) - 1
    before = np.full(len(hashes) + texts, END, np.uint64)
    after = before.copy()
    place = np.arange(len(hashes)) + words.text_of_word()
    before[place + 1], after[place] = hashes, hashes
    return before, after, np.repeat(np.arange(texts), np.diff(words.first) + 1)


def _pairs(documents: DataFrame, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Rows PAIRS: the pairs of a block of texts that fall into a bucket, and once per block its texts' ids and lengths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        parts = (batch.slice(k, TEXTS) for batch in batches for k in range(0, batch.num_rows, TEXTS))
        for part in blocks(parts, text_at=2):
            words = Words(part.column(2), BY_SPACE)
            before, after, text = _neighbours(words)
            training = part.column(1).to_numpy(zero_copy_only=False)
            split = np.isin(before, frequent)
            dealt = mixed(np.where(split, before + (after & DISH) * np.uint64(3), before))
            number = (dealt % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(before, kind="stable")
            order = order[np.argsort(number[order], kind="stable")]
            before, after, number = before[order], after[order], number[order]
            text = (2 * text + training[text]).astype(np.uint16)[order]
            dishes = after.view(np.uint8).reshape(-1, 8)[:, :DISH_BYTES]
            ends = np.flatnonzero(np.append(number[1:] != number[:-1], True)) + 1
            rows = []
            for a, b in zip(np.append(0, ends[:-1]), ends):
                firsts = np.flatnonzero(np.append(True, before[a + 1:b] != before[a:b - 1]))
                rows.append((int(number[a]), False, _joined(
                    before[a:b][firsts], np.diff(firsts, append=b - a).astype(np.uint32), dishes[a:b], text[a:b])))
            ids = part.column(0)
            rows.append(((block + (block >> 32)) % buckets, True, _joined(
                ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), np.diff(words.first) + 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([block] * len(rows), pa.int64()),
                 pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows], pa.binary())],
                names=["bucket", "block", "texts", "data"])
            block += 1

    return documents.mapInArrow(run, PAIRS).repartition(buckets, "bucket")


def seat(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables that serve a dish, drawn for each number of customers; `pull` is the weight of a new table."""
    tables, seated = np.minimum(customers, 1).astype(float), np.ones(len(customers))
    open_ = np.flatnonzero(customers > 1)
    while len(open_):
        # One by one at first, then in groups, as further tables become rare.
        group = np.minimum(np.where(seated[open_] < 16, 1, seated[open_] // 4), customers[open_] - seated[open_])
        new = pull[open_] / (pull[open_] + seated[open_] - DISCOUNT * tables[open_])
        tables[open_] += rng.binomial(group.astype(np.int64), new)
        seated[open_] += group
        open_ = open_[seated[open_] < customers[open_]]
    return tables


class Bucket:
    """The distinct pairs of a bucket with their training counts, and tables per seating.

    `restaurant` and `dish` number a pair's words within `restaurants` and
    `dishes`; `pair` leads from each pair of a text to its distinct one. The
    same pairs in any order give the same seatings.
    """

    def __init__(self, packets: list[bytes], seed: int):
        parts = [_split(p, np.uint64, np.uint32, np.uint8, np.uint16) for p in packets]
        before = np.concatenate([np.zeros(0, np.uint64), *(np.repeat(p[0], p[1]) for p in parts)])
        after = np.zeros((len(before), 8), np.uint8)
        after[:, :DISH_BYTES] = np.concatenate([np.zeros(0, np.uint8), *(p[2] for p in parts)]).reshape(-1, DISH_BYTES)
        self.sizes = [len(p[3]) for p in parts]
        self.text = np.concatenate([np.zeros(0, np.uint16), *(p[3] for p in parts)])
        self.restaurants, restaurant = np.unique(before, return_inverse=True)
        self.dishes, dish = np.unique(after.view(np.uint64).ravel(), return_inverse=True)
        width = max(1, len(self.dishes))
        pairs, self.pair = np.unique(restaurant * width + dish, return_inverse=True)
        self.restaurant, self.dish = pairs // width, pairs % width
        self.customers = np.bincount(self.pair, self.text & 1, len(pairs))
        self.visits = self.per_restaurant(self.customers)
        self.tables = [self._seated(np.random.default_rng([seed, chain])) for chain in range(CHAINS)]

    def per_restaurant(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.restaurant, values, len(self.restaurants))

    def per_dish(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.dish, values, len(self.dishes))

    def _seated(self, rng: np.random.Generator) -> np.ndarray:
        tables = np.minimum(self.customers, 1)
        for _ in range(SWEEPS):
            share = self.per_dish(tables) / max(1.0, tables.sum())
            pull = (STRENGTH + DISCOUNT * self.per_restaurant(tables)[self.restaurant]) * share[self.dish]
            tables = seat(self.customers, pull, rng)
        return tables

    def asked(self, frequent: np.ndarray, parents: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per bucket of the parent: the places of the dishes and of the split restaurants that it adds up."""
        split = np.flatnonzero(np.isin(self.restaurants, frequent))
        by_dish = mixed(self.dishes) % np.uint64(parents)
        by_restaurant = mixed(self.restaurants[split]) % np.uint64(parents)
        for parent in range(parents):
            yield parent, np.flatnonzero(by_dish == parent), split[by_restaurant == parent]


def _grouped(rows: pa.Table) -> tuple[int, list[tuple[int, bytes]]]:
    """The bucket of rows PAIRS, and (block, data) of its pairs."""
    found = [(block, data) for block, texts, data in _columns(rows, "block", "texts", "data") if not texts]
    return rows.column("bucket")[0].as_py(), found


def _seatings(pairs: DataFrame, frequent: np.ndarray, parents: int) -> DataFrame:
    """Rows MESSAGES from every bucket to every bucket of the parent: keys, tables per seating, and customers."""

    def run(rows: pa.Table) -> pa.Table:
        number, found = _grouped(rows)
        bucket = Bucket([data for _, data in found], number)
        by_dish = [bucket.per_dish(t) for t in bucket.tables]
        by_restaurant = [bucket.per_restaurant(t) for t in bucket.tables]
        total, sent = np.array([bucket.customers.sum()]), []
        for _, dishes, split in bucket.asked(frequent, parents):
            keys = np.concatenate([bucket.dishes[dishes], bucket.restaurants[split] | RESTAURANT])
            tables = [np.concatenate([d[dishes], r[split]]).astype(np.uint32) for d, r in zip(by_dish, by_restaurant)]
            visits = np.concatenate([np.zeros(len(dishes)), bucket.visits[split]]).astype(np.uint32)
            sent.append(_joined(total, keys, visits, *tables))
        return pa.table({"parent": pa.array(range(parents), pa.int32()), "bucket": pa.array([number] * parents, pa.int32()),
                         "data": pa.array(sent, pa.binary())})

    return pairs.groupBy("bucket").applyInArrow(run, MESSAGES)


def _parent(messages: DataFrame) -> DataFrame:
    """Rows MESSAGES back: the answer to each key in the order asked, and this bucket's part of the parent's totals.

    The answer is the customers of a dish less the discount of its tables, and
    for a split restaurant all its tables and customers.
    """

    def run(rows: pa.Table) -> pa.Table:
        number = rows.column("parent")[0].as_py()
        asked = sorted(_columns(rows, "bucket", "data"))
        parts = [_split(data, np.float64, np.uint64, np.uint32, *[np.uint32] * CHAINS) for _, data in asked]
        keys, place = np.unique(np.concatenate([p[1] for p in parts]), return_inverse=True)
        visits, *tables = (np.bincount(place, np.concatenate([p[k] for p in parts]), len(keys)) for k in range(2, 3 + CHAINS))
        dish = keys < RESTAURANT
        known = int((tables[0][dish] > 0).sum())
        totals, answers = [sum(p[0][0] for p in parts), known], []
        for chain, customers in enumerate(tables):
            rng, own = np.random.default_rng([number, chain]), np.where(dish, customers, 0)
            served = np.minimum(own, 1)
            for _ in range(SWEEPS):
                # Dishes are dealt by hash, so this bucket's tables per dish are like those of all.
                served = seat(own, np.full(len(own), STRENGTH / max(1, known) + DISCOUNT * served.sum() / max(1, known)), rng)
            totals += [own.sum(), served.sum()]
            answers.append(customers - DISCOUNT * served)
        ends = np.cumsum([0, *(len(p[1]) for p in parts)])
        sent = [_joined(np.array(totals, float), *(a[place[i:j]].astype(np.float32) for a in answers),
                        visits[place[i:j]]) for i, j in zip(ends, ends[1:])]
        return pa.table({"parent": rows.column("parent"), "bucket": pa.array([b for b, _ in asked], pa.int32()),
                         "data": pa.array(sent, pa.binary())})

    return messages.groupBy("parent").applyInArrow(run, MESSAGES)


def probabilities(bucket: Bucket, answers: dict[int, bytes], frequent: np.ndarray,
                  parents: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Per distinct pair its probability, per restaurant its customers, and the training tokens and vocabulary."""
    parts = {p: _split(data, np.float64, *[np.float32] * CHAINS, np.float64) for p, data in answers.items()}
    tokens = int(next(iter(parts.values()))[0][0])
    totals = sum(p[0] for p in parts.values())
    vocabulary, visits = int(totals[1]), bucket.visits.copy()
    places = list(bucket.asked(frequent, parents))
    for parent, dishes, split in places:
        visits[split] = parts[parent][-1][len(dishes):]
    result = np.zeros(len(bucket.dish))
    for chain, tables in enumerate(bucket.tables):
        customers, served = totals[2 + 2 * chain:4 + 2 * chain]
        share, taken = np.zeros(len(bucket.dishes)), bucket.per_restaurant(tables)
        for parent, dishes, split in places:
            answer = parts[parent][1 + chain]
            share[dishes], taken[split] = answer[:len(dishes)], answer[len(dishes):]
        share = (share + (STRENGTH + DISCOUNT * served) / (vocabulary + 1)) / (STRENGTH + customers)
        at = bucket.restaurant
        result += (bucket.customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * taken[at]) * share[bucket.dish]) / (
            STRENGTH + visits[at]) / CHAINS
    return result, visits, tokens, vocabulary


def _scored(pairs: DataFrame, answers: DataFrame, frequent: np.ndarray, parents: int) -> DataFrame:
    """Rows SUMS: per block and bucket the sums over each text's pairs, and the blocks' texts with the training tokens."""

    def run(rows: pa.Table, answered: pa.Table) -> pa.Table:
        number, found = _grouped(rows)
        bucket = Bucket([data for _, data in found], number)
        probability, visits, tokens, vocabulary = probabilities(
            bucket, dict(_columns(answered, "parent", "data")), frequent, parents)
        score = np.log10(probability)[bucket.pair]
        # Each word, and the start of a text in place of its end, comes first in exactly one pair.
        visits = visits[bucket.restaurant[bucket.pair]]
        base = np.log10((visits + 1) / (tokens + vocabulary + 1))
        blocks_, texts, sent, at = [], [], [], 0
        for (block, _), size in zip(found, bucket.sizes):
            part = slice(at, at + size)
            text, place = np.unique(bucket.text[part] >> 1, return_inverse=True)
            blocks_.append(block)
            texts.append(False)
            sent.append(_joined(text, np.bincount(place, visits[part] > 0).astype(np.uint32),
                                *(np.bincount(place, v[part]).astype(np.float32) for v in (base, score))))
            at += size
        for block, is_texts, data in _columns(rows, "block", "texts", "data"):
            if is_texts:
                blocks_.append(block)
                texts.append(True)
                sent.append(data + _joined(np.array([tokens])))
        return pa.table({"block": pa.array(blocks_, pa.int64()), "texts": pa.array(texts, pa.bool_()),
                         "data": pa.array(sent, pa.binary())})

    return pairs.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(run, SUMS)


def _text_rows(rows: pa.Table) -> pa.Table:
    """One row per text of a block from its rows SUMS."""
    parts = sorted(_columns(rows, "texts", "data"), reverse=True)
    ids, valid, n_tokens, tokens = _split(parts[0][1], np.int64, np.bool_, np.int64, np.int64)
    known, base, score = (np.zeros(len(ids)) for _ in range(3))
    for _, data in parts[1:]:
        text, *sums = _split(data, np.uint16, np.uint32, np.float32, np.float32)
        for total, part in zip((known, base, score), sums):
            total[text] += part
    return pa.table({"id": pa.array(ids, mask=~valid), "n_tokens": n_tokens, "n_known": known.astype(np.int64),
                     "train_tokens": np.full(len(ids), tokens[0]), "base_score": base, "score": score})


def score_documents(df: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities of the text).

    `training` is the SQL condition of the rows to learn from (null: not one of
    them). Tokens are the words and one end sign; null texts have only that.
    Ids are whole numbers and may be missing or repeat: each row is scored by
    itself. An empty table gives an empty result, and without training rows all
    tokens are unknown.
    """
    documents = df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.expr(training), F.lit(False)).alias("training"),
                          F.coalesce(text_col, F.lit("")).alias("text"))
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = _frequent_words(documents)
    pairs = _pairs(documents, frequent, buckets)
    answers = _parent(_seatings(pairs, frequent, buckets))
    sums = _scored(pairs, answers, frequent, buckets)
    return sums.groupBy("block").applyInArrow(
        _text_rows, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("id", id_col)

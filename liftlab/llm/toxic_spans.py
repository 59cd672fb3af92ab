"""Toxic documents and the place of their toxic words, by a linear-chain CRF.

The labels say which documents are toxic, not which words. Word labels are
derived first: in toxic documents, a word is toxic if it, or one of its
beginnings, occurs in several toxic documents and practically never in clean
ones. The CRF learns from these words and their neighbours. Its features are
the word and its beginnings, so inflected or compounded forms that no labelled
text holds are recognised too.

Scoring runs over whole texts: forward-backward marginals give each word's
probability of being toxic, and a document's score is that of its most certain
word. A score never depends on the length of the text or on other documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.llm.words import BY_SIGN, Words, blocks, mixed

# Labelled texts read for training, per class (a bound on the sample that is fitted, not on what is scored).
TRAINING_TEXTS = 1500
# Bytes of the word that make a feature; None is the whole word.
PREFIXES = (None, 4, 5, 6, 8)
FEATURE_BITS = 21
# A toxic feature occurs at so many places of toxic texts, in relation to the number of these texts too, and so
# many times more often than in clean ones.
MIN_SEEN, MIN_SHARE, MIN_RATIO = 2, 0.01, 20.0
WINDOW = 16
ROUNDS = 40
# Training windows per class, and how often the clean ones are chosen anew among the most doubtful.
WINDOWS, RETAKES = 8_000, 2
# Columns of the scoring matrix: so many words, after so many that only bring the chain into its state.
RUN, WARM_UP = 512, 48


@dataclass
class Model:
    """Log-odds of the toxic tag per hashed feature, and of the tag after a clean or a toxic word."""

    weights: np.ndarray
    bias: float
    after_clean: float
    after_toxic: float


def _features(words: Words) -> np.ndarray:
    """Feature numbers, one row per kind of feature; short words repeat the whole word."""
    shift = np.uint64(64 - FEATURE_BITS)
    return np.stack([(words.hashes(p) >> shift).astype(np.int32) for p in PREFIXES])


def labelled_texts(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> DataFrame:
    """At most `limit` texts per class with their label, chosen by a hash of doc_id.

    A document labelled twice counts as toxic if one of its labels says so;
    null ids, labels and texts are left out.
    """
    by_document = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    chosen = [by_document.where(F.col("toxic") == tag).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
              for tag in (0, 1)]
    # The sample has 2 * limit rows at most, so it can go to every executor.
    return documents.where("text is not null").select("doc_id", "text").join(
        F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").select("text", "toxic")


def _word_labels(features: np.ndarray, text_of_word: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Whether each word is toxic, derived from the texts' labels.

    A feature counts once for each pair of neighbours that it occurs between.
    Copies of a text share these pairs, so a text with many copies counts once.
    """
    word = features[0].astype(np.uint64) + np.uint64(1)
    between = mixed(np.roll(word, 1) * np.uint64(3) + np.roll(word, -1)) >> np.uint64(FEATURE_BITS)
    tags, in_toxic = np.zeros(features.shape[1], dtype=bool), toxic[text_of_word]
    least = max(MIN_SEEN, MIN_SHARE * toxic.sum())
    for row in features:
        places = between << np.uint64(FEATURE_BITS) | row.astype(np.uint64)
        seen, clean = (np.bincount((np.unique(places[chosen]) & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64),
                                   minlength=1 << FEATURE_BITS) for chosen in (in_toxic, ~in_toxic))
        odds = (seen / in_toxic.sum()) / ((clean + 0.5) / max(1, (~in_toxic).sum()))
        tags |= ((seen >= least) & (odds >= MIN_RATIO))[row]
    return tags & in_toxic


def _marginals(odds: np.ndarray, starts: np.ndarray, model: Model) -> np.ndarray:
    """Probability of the toxic tag per word (rows are steps in time, columns are independent chains).

    `odds` are exp(log-odds) of a word by itself; `starts` marks first words
    of texts, where the chain begins anew after a clean state.
    """
    # Weights of the tag pairs relative to clean after clean.
    into, stay = np.exp(model.after_clean), np.exp(model.after_toxic)
    forward = np.empty_like(odds)
    ratio = np.zeros(odds.shape[1])
    for t in range(len(odds)):
        ratio = np.where(starts[t], 0.0, ratio)
        ratio = odds[t] * (into + stay * ratio) / (1 + ratio)
        forward[t] = ratio
    ratio = np.ones(odds.shape[1])
    result = np.empty_like(odds)
    for t in range(len(odds) - 1, -1, -1):
        both = forward[t] * ratio
        result[t] = both / (1 + both)
        ahead = odds[t] * ratio
        ratio = np.where(starts[t], 1.0, (1 + stay * ahead) / (1 + into * ahead))
    return result


def train(sample: DataFrame) -> Model | None:
    """A model from rows (text, toxic); None if a class is missing or no word tells the classes apart."""
    rows = sample.orderBy(F.xxhash64("text"), "toxic").toArrow()
    toxic = rows.column("toxic").to_numpy().astype(bool)
    if toxic.all() or not toxic.any():
        return None
    features, text_of_word, at = [], [], 0
    for block in blocks(iter(rows.combine_chunks().to_batches()), text_at=0):
        words = Words(block.column(0), BY_SIGN)
        features.append(_features(words))
        text_of_word.append(words.text_of_word() + at)
        at += block.num_rows
    features, text_of_word = np.concatenate(features, axis=1), np.concatenate(text_of_word)
    tags = _word_labels(features, text_of_word, toxic)
    last = features.shape[1] - WINDOW
    if not tags.any() or last < 1:
        return None
    starts = np.ones(len(tags), dtype=bool)
    starts[1:] = text_of_word[1:] != text_of_word[:-1]
    rng = np.random.default_rng(7)
    hits, clean = np.flatnonzero(tags), np.flatnonzero(~toxic[text_of_word])
    chosen = [rng.choice(hits, min(len(hits), WINDOWS), replace=False),
              rng.choice(clean, min(len(clean), WINDOWS), replace=False)]
    model = Model(np.zeros(1 << FEATURE_BITS, np.float32), -2.0, -1.0, 0.0)
    for retake in range(RETAKES + 1):
        begin = (np.concatenate(chosen) - rng.integers(0, WINDOW)).clip(0, last)
        at = begin + np.arange(WINDOW)[:, None]
        _fit(model, features[:, at], tags[at], starts[at])
        if retake < RETAKES and len(clean):
            doubt = chain_probabilities(features, starts, model)[clean]
            worst = np.argpartition(-doubt, min(WINDOWS // 2, len(doubt) - 1))[:WINDOWS // 2]
            chosen.append(clean[worst])
    return model


def _fit(model: Model, x: np.ndarray, y: np.ndarray, starts: np.ndarray) -> None:
    """Gradient ascent (Adagrad) on the tag likelihood.

    The gradient of a feature is its count under the true tags minus that
    under the model's marginals; the two transition weights use the marginal
    given the true tag before, which is their pseudo-likelihood gradient.
    """
    previous = np.zeros_like(y)
    previous[1:] = y[:-1] & ~starts[1:]
    used, flat = np.unique(x, return_inverse=True)
    weights, squares, local = model.weights[used].astype(float), np.full(len(used), 1e-3), flat.reshape(x.shape)
    # Half of the words show only some of their features, as words do that no labelled text holds in this form.
    rng = np.random.default_rng(1)
    shown = (rng.random(x.shape) < 0.5) | (rng.random(x.shape[1:]) < 0.5)
    for _ in range(ROUNDS):
        own = (weights[local] * shown).sum(axis=0) + model.bias
        error = y - _marginals(np.exp(own.clip(-30, 30)), starts, model)
        gradient = np.bincount(flat.reshape(-1), (error * shown).reshape(-1), len(used)) / len(error[0])
        gradient -= 1e-5 * weights
        squares += gradient ** 2
        weights += 0.3 * gradient / np.sqrt(squares)
        given = y - 1 / (1 + np.exp(-(own + np.where(previous, model.after_toxic, model.after_clean)).clip(-30, 30)))
        model.after_clean += 0.5 * float(given[~previous].mean())
        model.after_toxic += 0.5 * float(given[previous].mean()) if previous.any() else 0.0
        model.after_toxic = min(model.after_toxic, model.after_clean + 2.0)
        model.bias += 0.5 * float(error.mean())
    model.weights[used] = weights


def chain_probabilities(features: np.ndarray, starts: np.ndarray, model: Model) -> np.ndarray:
    """Probability of the toxic tag for every word; `starts` marks the first word of each text.

    The words of all texts form one chain that is cut into columns. Each
    column begins and ends WARM_UP words early and late, after which its state
    no longer depends on where it began.
    """
    n = len(starts)
    own = np.full(n, model.bias)
    for row in features:
        own += model.weights[row]
    columns = -(-n // RUN)
    at = np.arange(columns) * RUN + np.arange(-WARM_UP, RUN + WARM_UP)[:, None]
    outside = (at < 0) | (at >= n)
    at = at.clip(0, n - 1)
    odds = np.where(outside, 1e-9, np.exp(own.clip(-30, 30))[at])
    return _marginals(odds, starts[at] | outside, model)[WARM_UP:-WARM_UP].T.reshape(-1)[:n]


def _code_points(utf8: np.ndarray) -> int:
    return int(((utf8 & 0xC0) != 0x80).sum())


def text_scores(column: pa.Array, model: Model | None) -> tuple[np.ndarray, Words, np.ndarray]:
    """Score of each text of a block, its words, and their probabilities."""
    words, scores = Words(column, BY_SIGN), np.zeros(len(column))
    filled = np.flatnonzero(np.diff(words.first))
    if model is None or not len(filled):
        return scores, words, np.zeros(len(words.start))
    starts = np.zeros(len(words.start), dtype=bool)
    starts[words.first[filled]] = True
    probability = chain_probabilities(_features(words), starts, model)
    scores[filled] = np.maximum.reduceat(probability, words.first[filled])
    return scores, words, probability


def score_texts(df: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text",
                threshold: float = 0.7) -> DataFrame:
    """The id column, `score` (0 to 1) and `toxic_words`, the offsets of words at or above the threshold.

    Offsets are code points, the end exclusive. A text without words, or any
    text without a model, has score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            scores, words, probability = text_scores(block.column(1), shared.value)
            text_of_word, found = words.text_of_word(), [[] for _ in range(block.num_rows)]
            for i in np.flatnonzero(probability >= threshold):
                text = text_of_word[i]
                before = _code_points(words.body[words.texts[text]:words.end[i]])
                length = _code_points(words.body[words.start[i]:words.end[i]])
                found[text].append({"start": before - length, "end": before})
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(scores), pa.array(found, spans)],
                                             names=[id_col, "score", "toxic_words"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, score double, toxic_words array<struct<start:int,end:int>>")


def keep_clean(df: DataFrame, model: Model | None, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows, with all their columns, whose text scores below the threshold."""
    at, shared = df.columns.index(text_col), df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_at=at):
            scores, _, _ = text_scores(block.column(at), shared.value)
            yield block.filter(pa.array(scores < threshold))

    return df.mapInArrow(run, df.schema)

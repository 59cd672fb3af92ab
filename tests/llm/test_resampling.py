"""Importance resampling against a plain computation of features, gains and draws. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from liftlab.llm import importance_resampling as resampling

SCHEMA = "doc_id long, text string, score string, id int, part int"


def features(text: str | None, longest: int, buckets: int) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [crc32(" ".join(words[k:k + n]).encode()) % buckets
            for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def expected_rows(docs, target, percent, longest, buckets, fewest):
    own = [features(text, longest, buckets) for _, text in docs]
    s = Counter(b for f in own for b in f)
    t = Counter(b for text in target for b in features(text, longest, buckets))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    rows = []
    for (i, text), f in zip(docs, own):
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append([i, len(features(text, 1, buckets)), len(f), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r in rows if r[1] >= fewest), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[5] = rank
    return Counter(map(tuple, rows))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    words = ["Apple", "pear", "PLUM", "fig", "öl", "漢字", "x1", "a_b", "quince" * 40]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(120)]
    # Odd rows: no text, no words, a very long text, repeated rows, missing ids.
    return [*docs, (200, None), (201, ""), (202, " .,\n"), (203, "pear fig, " * 20_000), docs[7], docs[7],
            (None, docs[8][1]), (None, docs[8][1]), (None, None)]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_plain_computation(spark, texts, longest):
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts], SCHEMA).repartition(5)
    target = ["fig pear fig", "Fig x1!", None, ""]
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30,
                                longest=longest, buckets=50, fewest_words=20)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == expected_rows(texts, target, 30, longest, 50, 20)


def test_empty_tables(spark, texts):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    some = spark.createDataFrame(texts[:40], "doc_id long, text string")
    assert resampling.resample(some, none, percent=100, fewest_words=1).where("rank is not null").count() == sum(
        bool(text) for _, text in texts[:40])


def test_crc_of_word_runs_follows_from_prefixes():
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(["a", "bb", "é", "word" * 300], rng.integers(0, 9))) for _ in range(50)]
    found = resampling.Features(pa.array(texts), 4, 2 ** 32)
    plain = [(i, b) for i, text in enumerate(texts) for b in features(text, 4, 2 ** 32)]
    assert sorted(zip(found.text.tolist(), found.bucket.tolist())) == sorted(plain)


def test_documents_like_the_target_are_preferred(spark):
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choices(["law", "court", "judge"] if i % 10 == 0 else ["ball", "goal", "team"], k=40)))
            for i in range(400)]
    drawn = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame([("the judge of the court",)], "text string"), percent=10)
    assert {r.doc_id % 10 for r in drawn.where("rank is not null").collect()} == {0}

"""Periodic stretches against a plain search over all periods. All texts are made up."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from liftlab.llm import periodic_runs


def plain_runs(words, shortest=24, periods=3):
    """(start, length, period) of every run, by comparing words at every distance."""
    found = []
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            if length >= max(shortest, periods * period) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_words(rng: random.Random) -> list[str]:
    """Random words of which some stretches repeat, with a few faults."""
    words = rng.choices("abc"[:rng.randint(1, 3)] + "defgh" * rng.randint(0, 1), k=rng.randint(0, 90))
    for _ in range(rng.randint(0, 3)):
        if words:
            period, start = rng.randint(1, 12), rng.randrange(len(words))
            for i in range(start + period, min(len(words), start + rng.randint(0, 60))):
                if rng.random() < 0.99:
                    words[i] = words[i - period]
    return words


def test_runs_match_plain_search():
    rng = random.Random(5)
    total = 0
    for _ in range(2000):
        words = made_words(rng)
        assert periodic_runs.runs_of(words) == plain_runs(words)
        total += len(plain_runs(words))
    assert total > 500


def test_all_squares_are_found():
    rng = random.Random(6)
    for _ in range(1500):
        words = [ord(w) for w in made_words(rng)]
        found = periodic_runs._runs_of_stretch(words, 2, 2)
        assert sorted((s, e - s + 1, p) for (s, p), e in found.items()) == sorted(plain_runs(words, 2, 2))


def test_documents(spark):
    rng = random.Random(7)
    texts = {i: " ".join(made_words(rng)) for i in range(200)}
    # Odd rows: no text, no words, other white space, case, a very long run, two equally repetitive runs.
    texts |= {500: None, 501: "", 502: " \n\t ", 503: "A a " * 20, 504: "la\n\tla  " * 30_000, 505: "é " * 24,
              506: "x " * 30 + "y " + "z " * 30, 507: "a b " * 30}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, runs string, start int")
    docs = docs.unionAll(docs.where("doc_id in (3, 503)")).repartition(4)
    rows = periodic_runs.run_digests(periodic_runs.collapse_runs(docs)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        runs = plain_runs(words) if row.doc_id != 504 else [(0, 60_000, 1)]
        assert row.n_runs == len(runs)
        if runs:
            best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]))
            assert (row.start, row.length, row.period, row.exponent_milli) == (*best, 1000 * best[1] // best[2])
        else:
            assert row.start is row.length is row.period is row.exponent_milli is None
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert row.collapsed_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()


def test_empty_table_and_limits(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_digests(periodic_runs.collapse_runs(none)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.runs_of(["a"] * 50, shortest=10)

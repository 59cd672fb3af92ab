"""Stretches of text that repeat the same words over and over, and their removal.

A run is a longest possible stretch in which words `period` apart are equal,
at least three periods and 24 words long. Generated pages, stuck templates and
degenerate model output consist of them.

The words of a text are appended one by one to a suffix automaton. Its suffix
links form a tree in which the path from the newest state to the root holds
all suffixes of the text so far. A link-cut tree keeps the states of a path
that last occurred at the same place together, so one access recolours the
whole path and passes few such segments. If a segment with strings of up to n
words last ended d <= n words ago, the text has period d over the last n + d
words. The same run is met again at each of its later words, which extends it.

An automaton costs some hundred bytes and ten microseconds per word. In a run
every nine consecutive words occur at least twice, so stretches without such a
repetition can't hold a run and don't enter it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.llm.words import blocks

SHORTEST = 24
PERIODS = 3
# Length of the word sequences that occur twice in every run: a run has at least two periods of places for them.
REPEATED = 9

Run = tuple[int, int, int]


class _Paths:
    """Link-cut tree over the states of a suffix automaton.

    Each splay tree holds a path of states whose strings last ended at the same
    word; `ended` is that word, kept at the root of the splay tree.
    """

    def __init__(self) -> None:
        self.left, self.right, self.up, self.ended = [0], [0], [0], [-1]

    def add(self, parent: int) -> int:
        """A new leaf below `parent`, on a path of its own."""
        self.left.append(0)
        self.right.append(0)
        self.up.append(parent)
        self.ended.append(-1)
        return len(self.up) - 1

    def insert_above(self, state: int) -> int:
        """A new state between `state` and its parent, on the path of `state`."""
        self.splay(state)
        new = self.add(state)
        above = self.left[state]
        self.left[new] = above
        if above:
            self.up[above] = new
        self.left[state] = new
        return new

    def splay(self, x: int) -> None:
        """Makes x the root of its splay tree."""
        left, right, up = self.left, self.right, self.up
        root_ended = None
        while True:
            p = up[x]
            if not p or (left[p] != x and right[p] != x):
                break
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            if not inner:
                root_ended = self.ended[p]
                turns = (x,)
            else:
                turns = (p, x) if (left[g] == p) == (left[p] == x) else (x, x)
                if not up[g] or (left[up[g]] != g and right[up[g]] != g):
                    root_ended = self.ended[g]
            for node in turns:
                above = up[node]
                top = up[above]
                if left[above] == node:
                    child = right[node]
                    left[above] = child
                    right[node] = above
                else:
                    child = left[node]
                    right[above] = child
                    left[node] = above
                if child:
                    up[child] = above
                up[above] = node
                up[node] = top
                if top:
                    if left[top] == above:
                        left[top] = node
                    elif right[top] == above:
                        right[top] = node
        if root_ended is not None:
            self.ended[x] = root_ended

    def access(self, state: int, now: int) -> Iterator[tuple[int, int]]:
        """Joins the path from `state` to the root, which now ends at word `now`.

        Yields the lowest state of each segment on the way and the word where it ended before.
        """
        below, x = 0, state
        while x:
            self.splay(x)
            cut = self.right[x]
            if cut:
                self.ended[cut] = self.ended[x]
            self.right[x] = below
            yield x, self.ended[x]
            self.ended[x] = now
            below, x = x, self.up[x]


def _runs_of_stretch(words: list[int], shortest: int, periods: int) -> dict[tuple[int, int], int]:
    """Last word per (first word, period) of all runs in a sequence of word numbers."""
    runs: dict[tuple[int, int], int] = {}
    paths = _Paths()
    root = paths.add(0)
    # State 0 stands for "none".
    follow: list[dict[int, int]] = [{}, {}]
    link, length = [0, 0], [0, 0]
    last = root
    for now, word in enumerate(words):
        p = last
        state = len(link)
        while p and word not in follow[p]:
            follow[p][word] = state
            p = link[p]
        parent = root
        clone_of = 0
        if p:
            parent = follow[p][word]
            if length[p] + 1 != length[parent]:
                clone_of = parent
        paths.add(parent)
        link.append(parent)
        length.append(length[last] + 1)
        follow.append({})
        if clone_of:
            clone = paths.insert_above(clone_of)
            link.append(link[clone_of])
            length.append(length[p] + 1)
            follow.append(follow[clone_of].copy())
            while p and follow[p].get(word) == clone_of:
                follow[p][word] = clone
                p = link[p]
            link[clone_of] = link[state] = clone
            paths.up[state] = clone
        last = state
        for segment, before in paths.access(state, now):
            period = now - before
            if before >= 0 and period <= length[segment]:
                start = before - length[segment] + 1
                if now - start + 1 >= max(shortest, periods * period):
                    runs[start, period] = now
    return runs


def _repeating_stretches(words: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """First and last-but-one bounds of the stretches in which all sequences of REPEATED words occur twice."""
    sequences = np.zeros(len(words) - REPEATED + 1, np.uint64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    for k in range(REPEATED):
        sequences = sequences * np.uint64(0xD6E8FEB86659FD93) + mixed[k:k + len(sequences)]
    # A stretch is known by its first place; places in different stretches don't count as a repetition.
    places = np.arange(len(sequences))
    stretch = np.zeros(len(sequences), np.int64)
    while len(places):
        key = sequences[places] ^ (stretch.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9))
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(places), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        kept, of = places[twice], stretch[twice]
        new = np.concatenate([[True], (np.diff(kept) > 1) | (np.diff(of) != 0)])[:len(kept)]
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(kept)))
        long = sizes >= shortest - REPEATED + 1
        kept, of = kept[np.repeat(long, sizes)], np.repeat(kept[first], sizes)[np.repeat(long, sizes)]
        if len(kept) == len(places):
            return [(int(a), int(a + n + REPEATED - 1)) for a, n in zip(kept[first], sizes)]
        places, stretch = kept, of
    return []


def runs_of(words: list, shortest: int = SHORTEST, periods: int = PERIODS) -> list[Run]:
    """(start, length, period) of every run in a sequence of words, by start and period.

    `shortest` is at least 24 and `periods` at least 3.
    """
    if shortest < SHORTEST or periods < PERIODS:
        raise ValueError(f"runs have at least {SHORTEST} words and {PERIODS} periods")
    if len(words) < shortest:
        return []
    numbers: dict = {}
    coded = [numbers.setdefault(word, len(numbers)) for word in words]
    found = []
    for first, end in _repeating_stretches(np.array(coded), shortest):
        found += [(first + start, last - start + 1, period)
                  for (start, period), last in _runs_of_stretch(coded[first:end], shortest, periods).items()]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that only repeat the first period of a run."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id, n_words, its runs and its text with each run cut to one period.

    Words are separated by ASCII white space and compared exactly; the kept
    words are joined by one space. A null or empty text has no words, no runs
    and an empty result. Ids may be null or repeat; other columns are ignored.
    A text is handled whole in one task.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    run_list = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            counts, found, texts = [], [], []
            for text in block.column(1).cast(pa.large_binary()).to_pylist():
                words = (text or b"").split()
                runs = runs_of(words)
                counts.append(len(words))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(collapsed(words, runs)).decode())
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(counts, pa.int64()), pa.array(found, run_list), pa.array(texts, pa.string())],
                names=["id", "n_words", "runs", "collapsed"])

    schema = f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, schema).withColumnRenamed("id", id_col)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document of `collapse_runs`: its number of runs, the most repetitive one, and digests of runs and text."""
    # Exact order of length / period: whole periods, then the rest as a fraction compared by cross-multiplication.
    most = F.expr("""aggregate(runs, cast(null as struct<start: long, length: long, period: long>), (best, run) ->
        if(best is null or run.length * best.period > best.length * run.period, run, best))""")
    lines = F.expr("""array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')""")
    return found.withColumn("most", most).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

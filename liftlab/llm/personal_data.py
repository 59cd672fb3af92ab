"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Well-formed ones are matched by pattern and checked (number ranges, digit
counts, Luhn). A character-level bidirectional LSTM with CRF transitions then
finds those written in other ways, such as card numbers in dotted groups or
phone numbers without a country code; a finding counts only if it passes the
same checks.

The network is trained in numpy from labelled spans: well-formed and free
spellings composed at random and set into snippets of the corpus, among other
numbers (dates, prices, versions) that are no personal data. Each of the four
kinds has a digit or an at sign (also spelled `(at)` or `[at]`), so the network
reads every part of a text around one. It reads overlapping windows; their scores are blended into one
sequence, and the transitions are decoded over the whole of it, so a span may
cross windows.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.llm.secrets import SPAN_TYPE, SPANS

KINDS = ("email", "ip", "card", "phone")
# Texts that snippets for training are cut from (a bound on the sample that is fitted).
SAMPLE_TEXTS = 1000
WINDOW, STRIDE, HIDDEN = 64, 32, 20
TAGS = 1 + 2 * len(KINDS)

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_REST = re.compile(r"[A-Za-z0-9-]*(?:\.[A-Za-z0-9-]+)*")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A digit, or an at sign in any spelling that an address may have.
_SIGN = re.compile(r"[0-9@(\[](?:(?<=[0-9@])|\s*at\s*[)\]])")


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """Whether a string can be what its kind says."""
    numbers = re.findall("[0-9]+", text)
    digits = "".join(numbers)
    if kind == "ip":
        return len(numbers) == 4 and all(len(n.lstrip("0")) < 4 and int(n) < 256 for n in numbers)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return bool(re.fullmatch(r"[A-Za-z0-9._%+-]+\s*(?:@|[(\[]\s*at\s*[)\]])\s*[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text))


def well_formed(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all matches of the four patterns that pass their check, by kind and start."""
    spans, end, last = [], 0, -1
    at = text.find("@")
    while at >= 0:
        low = max(end, last + 1)
        start = low + len(text[low:at].rstrip(_LOCAL))
        last = at
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if plausible(kind, m[0])]
    return spans


# Characters as numbers: digits are one, letters have no case.
_CODES = np.full(128, 1, np.int64)
for _i, _c in enumerate(string.ascii_lowercase + string.punctuation + " ", 3):
    _CODES[ord(_c)] = _CODES[ord(_c.upper())] = _i
_CODES[48:58] = 2
SYMBOLS = int(_CODES.max()) + 2


def codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _CODES[np.minimum(points, 127)], SYMBOLS - 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))


class Network:
    """Weights: a table of gate inputs per symbol, recurrent weights (both per direction), output and transitions."""

    def __init__(self, seed: int = 2):
        rng = np.random.default_rng(seed)
        make = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.weights = {"in0": make(SYMBOLS, 4 * HIDDEN), "in1": make(SYMBOLS, 4 * HIDDEN),
                        "re0": make(HIDDEN, 4 * HIDDEN), "re1": make(HIDDEN, 4 * HIDDEN),
                        "out": make(2 * HIDDEN, TAGS), "bias": np.zeros(TAGS, np.float32),
                        "step": np.zeros((TAGS, TAGS), np.float32)}
        for i in (0, 1):
            self.weights[f"in{i}"][:, HIDDEN:2 * HIDDEN] += 1

    def _pass(self, x: np.ndarray, way: int) -> list[tuple]:
        """Gate and cell states per step, in the order of reading."""
        inputs, recurrent = self.weights[f"in{way}"][x], self.weights[f"re{way}"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        steps = []
        for z in inputs:
            before = h, c
            z = z + h @ recurrent
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            c = f * c + i * new
            h = o * np.tanh(c)
            steps.append((*before, i, f, o, new, c, h))
        return steps

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, list, np.ndarray]:
        """Tag scores per step and window (x has one column per window), with the states behind them."""
        passes = [self._pass(x, 0), self._pass(x[::-1], 1)]
        states = np.concatenate([np.stack([s[-1] for s in passes[0]]), np.stack([s[-1] for s in passes[1]])[::-1]], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], passes, states

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of the tags y."""
        score, passes, states = self.scores(x)
        count, step = x.shape[1], self.weights["step"]
        error, pair = tag_marginals(score, step)
        every = np.arange(count)
        for t in range(len(y)):
            error[t, every, y[t]] -= 1
        np.add.at(pair, (y[:-1].reshape(-1), y[1:].reshape(-1)), -1)
        error /= count
        grads = {"step": pair / count, "bias": error.sum(axis=(0, 1)),
                 "out": states.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, TAGS)}
        into = error @ self.weights["out"].T
        for way in (0, 1):
            read, outer = (x, into[..., :HIDDEN]) if way == 0 else (x[::-1], into[::-1, :, HIDDEN:])
            recurrent, dh, dc = self.weights[f"re{way}"], 0.0, 0.0
            grads[f"re{way}"], inputs = np.zeros_like(recurrent), np.empty((*x.shape, 4 * HIDDEN), np.float32)
            for t in range(len(x) - 1, -1, -1):
                h0, c0, i, f, o, new, c, _ = passes[way][t]
                dh, wide = dh + outer[t], np.tanh(c)
                dc = dc + dh * o * (1 - wide ** 2)
                dz = np.concatenate([dc * new * i * (1 - i), dc * c0 * f * (1 - f), dh * wide * o * (1 - o),
                                     dc * i * (1 - new ** 2)], axis=1)
                grads[f"re{way}"] += h0.T @ dz
                inputs[t], dh, dc = dz, dz @ recurrent.T, dc * f
            symbols = np.eye(SYMBOLS, dtype=np.float32)[read.reshape(-1)]
            grads[f"in{way}"] = symbols.T @ inputs.reshape(-1, 4 * HIDDEN)
        return grads


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def tag_marginals(score: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag per step and sequence, and the expected number of each pair of tags."""
    forward, backward = [score[0]], [np.zeros_like(score[0])]
    for t in range(1, len(score)):
        forward.append(_log_sum(forward[-1][:, :, None] + step, 1) + score[t])
        backward.append(_log_sum((backward[-1] + score[-t])[:, None, :] + step, 2))
    backward.reverse()
    total = _log_sum(forward[-1], 1)[:, None]
    pair = sum((np.exp(forward[t][:, :, None] + step + (score[t + 1] + backward[t + 1] - total)[:, None, :]).sum(axis=0)
                for t in range(len(score) - 1)), np.zeros_like(step))
    return np.exp(np.stack(forward) + np.stack(backward) - total), pair


def composed(rng: random.Random) -> tuple[str | None, str]:
    """A made-up piece of personal data with its kind, or another number with None."""
    digits = lambda n: "".join(rng.choices(string.digits, k=n))
    word = lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
    kind = rng.choice([*KINDS, None, None])
    if kind == "email":
        at = rng.choice(["@", "@", "@", " (at) ", " [at] ", " @ "])
        return kind, word() + rng.choice(["", ".", "_", "-"]) + rng.choice([word(), digits(2)]) + at + word() + rng.choice(
            ["", digits(1)]) + "." + rng.choice(["com", "org", "net", "de", "example.com", "co.uk"])
    if kind == "ip":
        return kind, rng.choice([".", ".", ".", " . ", "[.]"]).join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "card":
        number = rng.choice("3456") + digits(14)
        number += next(d for d in string.digits if luhn(number + d))
        return kind, rng.choice(["", "", " ", "-", ".", "/"]).join(number[i:i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        a, b, c = digits(3), digits(3), digits(4)
        return kind, rng.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{digits(2)} {a} {b}{c}", f"00{digits(2)} {a} {b} {c}"])
    return None, rng.choice([
        f"20{digits(2)}-0{digits(1)}-1{digits(1)}", f"{digits(2)}:{digits(2)}", f"{digits(1)},{digits(3)}.{digits(2)}",
        digits(rng.randint(1, 12)), f"v{digits(1)}.{digits(1)}.{digits(2)}", f"{word()}={''.join(rng.choices('0123456789abcdef', k=20))}",
        f"{word().upper()}-{digits(3)}-{digits(8)}", f"20{digits(2)}-20{digits(2)}", f"{digits(2)}.{digits(2)}.20{digits(2)}", f"@{word()}"])


def train(snippets: list[str], windows: int = 4000, rounds: int = 120, seed: int = 4) -> Network:
    """A network fitted on composed data set into the snippets (Adam)."""
    rng, network = random.Random(seed), Network()
    x, y = np.zeros((WINDOW, windows), np.int64), np.zeros((WINDOW, windows), np.int64)
    for w in range(windows):
        text, tags = "", []
        while len(text) < 2 * WINDOW:
            around = rng.choice(snippets) if snippets else ""
            start = rng.randrange(max(1, len(around) - 30))
            plain = re.sub(r"[0-9@]+", "", around[start:start + rng.randint(3, 50)]) + rng.choice([" ", " ", ", ", ": ", "\n"])
            kind, piece = composed(rng)
            text, tags = text + plain + piece + rng.choice([" ", " ", ". ", ", "]), tags + [0] * len(plain)
            own = 0 if kind is None else 1 + 2 * KINDS.index(kind)
            tags += [own] + [own + (own > 0)] * (len(piece) - 1)
            tags += [0] * (len(text) - len(tags))
        start = rng.randrange(len(text) - WINDOW)
        x[:, w], y[:, w] = codes(text)[start:start + WINDOW], tags[start:start + WINDOW]
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for turn in range(1, rounds + 1):
        batch = np.arange(turn * 250, turn * 250 + 250) % windows
        rate = 0.02 * min(1, 2 * (1 - turn / (rounds + 1)))
        for name, g in network.gradients(x[:, batch], y[:, batch]).items():
            g = g.clip(-5, 5)
            first[name] = 0.9 * first[name] + 0.1 * g
            second[name] = 0.99 * second[name] + 0.01 * g ** 2
            network.weights[name] -= rate * (first[name] / (1 - 0.9 ** turn)) / (
                np.sqrt(second[name] / (1 - 0.99 ** turn)) + 1e-8)
    return network


def _best_tags(score: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The best sequence of tags (Viterbi)."""
    best, back = score[0], []
    for row in score[1:]:
        both = best[:, None] + step
        back.append(both.argmax(axis=0))
        best = both.max(axis=0) + row
    tags = [int(best.argmax())]
    for came in reversed(back):
        tags.append(int(came[tags[-1]]))
    return np.array(tags[::-1])


def read_texts(texts: list[str], network: Network) -> list[list[tuple[str, int, int]]]:
    """What the network finds in each text: (kind, start, end), unchecked."""
    regions, columns = [], []
    for number, text in enumerate(texts):
        marks = sorted({at for m in _SIGN.finditer(text) for at in (m.start() // STRIDE - 1, m.start() // STRIDE)})
        marks = [m for m in marks if m >= 0] or ([0] if marks else [])
        symbols = codes(text) if marks else None
        for i, mark in enumerate(marks):
            if i == 0 or mark != marks[i - 1] + 1:
                regions.append((number, mark * STRIDE, len(columns)))
            window = symbols[mark * STRIDE:mark * STRIDE + WINDOW]
            columns.append(np.pad(window, (0, WINDOW - len(window))))
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    if not columns:
        return found
    x = np.stack(columns, axis=1)
    scores = np.concatenate([network.scores(x[:, a:a + 2000])[0] for a in range(0, x.shape[1], 2000)], axis=1)
    # Within a window the middle is read best.
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(float)
    for (number, start, column), following in zip(regions, [*(r[2] for r in regions[1:]), len(columns)]):
        length = (following - column - 1) * STRIDE + WINDOW
        total, sure = np.zeros((length, TAGS)), np.zeros((length, 1))
        for i, c in enumerate(range(column, following)):
            total[i * STRIDE:i * STRIDE + WINDOW] += scores[:, c] * weight
            sure[i * STRIDE:i * STRIDE + WINDOW] += weight
        length = min(length, len(texts[number]) - start)
        tags = _best_tags((total / sure)[:length], network.weights["step"])
        begin = np.flatnonzero((tags > 0) & ((tags % 2 == 1) | (np.concatenate([[0], tags[:-1]]) == 0)))
        for b in begin:
            kind, end = (tags[b] - 1) // 2, b + 1
            while end < length and tags[end] == 2 + 2 * kind:
                end += 1
            found[number].append((KINDS[kind], start + int(b), start + int(end)))
    return found


def personal_spans(texts: list[str | None], network: Network) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) per text, in code points, by kind and start; none in a null text.

    All well-formed spans are returned, also where kinds overlap. What the
    network finds is added where it touches none of them and passes the check.
    """
    plain = [text or "" for text in texts]
    result = []
    for text, read in zip(plain, read_texts(plain, network)):
        spans = well_formed(text) if read or _SIGN.search(text) else []
        taken = sorted((start, end) for _, start, end in spans)
        new, k, reach = [], 0, 0
        for kind, start, end in sorted(read, key=lambda s: s[1]):
            while k < len(taken) and taken[k][0] < end:
                reach, k = max(reach, taken[k][1]), k + 1
            if kind == "email" and reach <= start:
                # An address ends where its name and its domain end.
                following = taken[k][0] if k < len(taken) else len(text)
                start, end = reach + len(text[reach:start].rstrip(_LOCAL)), _REST.match(text, end, following).end()
            if reach <= start and plausible(kind, text[start:end]):
                new.append((kind, start, end))
                reach = end
        result.append(sorted(spans + new, key=lambda s: (KINDS.index(s[0]), s[1])))
    return result


def snippets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = SAMPLE_TEXTS) -> list[str]:
    """A short piece of at most `limit` texts, chosen by a hash of the id, as surroundings for training."""
    piece = F.substring(F.col(text_col), 1, 400).alias("piece")
    rows = df.where(F.length(text_col) > 0).select(F.xxhash64(id_col).alias("h"), piece).orderBy("h", "piece").limit(limit)
    return [r["piece"] for r in rows.collect()]


def find_personal_data(df: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and `personal`, the spans of personal_spans."""
    shared = df.sparkSession.sparkContext.broadcast(network.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network()
        own.weights = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [[{"kind": k, "start": a, "end": b} for k, a, b in spans]
                         for spans in personal_spans(part.column(1).to_pylist(), own)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, SPAN_TYPE), pa.array(
                    [[{"kind": k, "start": a, "end": b} for k, a, b in well_formed(t or "")]
                     for t in part.column(1).to_pylist()], SPAN_TYPE)], names=[id_col, "personal", "well_formed"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, personal {SPANS}, well_formed {SPANS}")


def personal_digests(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of find_personal_data: well-formed spans per kind, their SHA-256, and all spans as text."""
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kind = lambda kind: F.filter("well_formed", lambda s: s.kind == kind)
    return df.select(
        id_col, *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(as_text(F.col("well_formed")).cast("binary"), 256).alias("base_sha256"),
        as_text(F.col("personal")).alias("spans"))

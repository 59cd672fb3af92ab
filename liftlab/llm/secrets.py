"""Secrets in texts: known formats, and strings that look random.

Three formats are matched as they stand: assignments such as `password=...`,
access keys (`AKIA...`) and long hexadecimal runs. Other strings of 20 or more
key characters without a blank go through a battery of tests:

- the encoding is inferred: the smallest alphabet with all characters of the
  string. It gives each character a value, and each group of characters the
  share that chance would give it;
- the values must look uniform: a chi-squared test of their spread, a runs
  test and a serial-correlation test, none of which may reject chance;
- the string must not look written. Written strings prefer some characters, so
  their chi-squared statistic grows with their length, and they seldom switch
  between lower case, upper case, digits and signs, so they have few runs. How
  far a string is from both gives one p-value, which only long strings can
  make small.

The p-values of a document's strings are controlled together (weighted
Benjamini-Hochberg, longer strings weighing more), so a text with thousands of
odd strings doesn't yield chance findings. No decision depends on other rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

MIN_RANDOM = 20
# Share of positions where written strings change between upper case, lower case, digits and signs: in strings of
# one case and digits, and in those of an alphabet with all of them, such as paths and names in mixed case.
WRITTEN_SWITCHES, MIXED_SWITCHES = 0.08, 0.3
# Letters by how common they are in writing, and the shares of these groups, and of digits and signs, in written strings.
LETTERS = ("etaoinsr", "hldcumfp", "gwybvkxjqz")
WRITTEN_LETTERS = (0.6, 0.25, 0.1, 0.05)
FALSE_DISCOVERY_RATE = 2e-3
# A uniformity test rejects chance below this p-value.
CHANCE_LEVEL = 1e-3


def _either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_KEYWORDS = "|".join(map(_either_case, ("password", "passwd", "secret", "token", "api_?key")))
_ASSIGN = re.compile(rf"""(?:{_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % MIN_RANDOM)

_HEX_CHARS = "0123456789abcdef"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_UPPER36 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
_LOWER36 = _UPPER36.lower()
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _values(text: str) -> tuple[np.ndarray, str]:
    """Character values under the inferred encoding, and its alphabet."""
    body = text.replace("=", "")
    if set(body.lower()) <= set(_HEX_CHARS + "-"):
        alphabet, body = _HEX_CHARS, body.lower().replace("-", "")
    else:
        body = body.replace("-", "+").replace("_", "/")
        alphabet = next(a for a in (_BASE32, _UPPER36, _LOWER36, _BASE64) if set(body) <= set(a))
    return np.array([alphabet.index(c) for c in body], dtype=float), alphabet


def looks_uniform(text: str) -> bool:
    """Whether chance explains the spread, the runs and the serial correlation of the characters."""
    values, alphabet = _values(text)
    n, size = len(values), len(alphabet)
    if n < MIN_RANDOM - 4:
        return False
    groups = 4 if size == 16 else 8
    seen = np.bincount((values * groups // size).astype(int), minlength=groups)
    chi, df = float(((seen - n / groups) ** 2).sum() * groups / n), groups - 1
    spread_z = ((chi / df) ** (1 / 3) - (1 - 2 / (9 * df))) / math.sqrt(2 / (9 * df))
    high = values >= size / 2
    up, down = int(high.sum()), int(n - high.sum())
    if not up or not down:
        return False
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 1 + 2 * up * down / n
    variance = (mean - 1) * (mean - 2) / (n - 1)
    centred = values - values.mean()
    correlation = float((centred[1:] * centred[:-1]).sum() / max((centred ** 2).sum(), 1e-9))
    return (0.5 * math.erfc(spread_z / math.sqrt(2)) >= CHANCE_LEVEL
            and _two_sided((runs - mean) / math.sqrt(max(variance, 1e-9))) >= CHANCE_LEVEL
            and _two_sided(correlation * math.sqrt(n)) >= CHANCE_LEVEL)


def _groups(characters: str) -> np.ndarray:
    """How many characters are common, less common and rare letters, and digits or signs."""
    letters = [sum(c in some for c in characters.lower()) for some in LETTERS]
    return np.array([*letters, len(characters) - sum(letters)], dtype=float)


def written_p_value(text: str) -> float:
    """Chance that a written string is as evenly spread, and has as many runs, as this one."""
    values, alphabet = _values(text)
    n = len(values)
    if n < 2:
        return 1.0
    body = "".join(alphabet[int(v)] for v in values)
    chance, seen, written = _groups(alphabet) / len(alphabet), _groups(body) / n, np.array(WRITTEN_LETTERS)
    if alphabet == _HEX_CHARS:
        # Only numbers are written with these characters.
        chance, seen, written = (np.array([g[:3].sum(), g[3]]) for g in (chance, seen, np.eye(4)[3]))
    distance = lambda shares: math.sqrt(n * float(((shares - chance) ** 2 / chance).sum()))
    spread_z = distance(written) - distance(seen)
    kinds = [0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in body]
    usual = MIXED_SWITCHES if alphabet == _BASE64 else WRITTEN_SWITCHES
    switches = sum(a != b for a, b in zip(kinds, kinds[1:]))
    runs_z = (switches - (n - 1) * usual) / math.sqrt((n - 1) * usual * (1 - usual))
    return 0.5 * math.erfc((spread_z + runs_z) / 2)


def _discoveries(p_values: list[float], weights: list[int]) -> set[int]:
    """Indices kept by the weighted Benjamini-Hochberg procedure."""
    mean = sum(weights) / len(weights)
    weighted = sorted((p * mean / w, i) for i, (p, w) in enumerate(zip(p_values, weights)))
    last = max((k for k, (p, _) in enumerate(weighted, 1)
                if p <= FALSE_DISCOVERY_RATE * k / len(weighted)), default=0)
    return {i for _, i in weighted[:last]}


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, end exclusive, by start and then kind; none in a null text.

    Of the formats all matches are returned, also where kinds overlap. A
    random string is added only where it touches none of them.
    """
    if not text:
        return []
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    covered = sorted((start, end) for _, start, end in spans)
    strings, k, reach = [], 0, 0
    for m in _CANDIDATE.finditer(text):
        while k < len(covered) and covered[k][0] < m.end():
            reach, k = max(reach, covered[k][1]), k + 1
        if reach <= m.start():
            strings.append(m)
    if strings:
        p_values = [written_p_value(m[0]) for m in strings]
        found = _discoveries(p_values, [len(m[0]) for m in strings])
        spans += [("random", strings[i].start(), strings[i].end()) for i in found if looks_uniform(strings[i][0])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _span_array(rows: list[list[tuple[str, int, int]]]) -> pa.Array:
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in rows], SPAN_TYPE)


def find_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and `secrets`, the spans of secret_spans (an empty array where there are none)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [secret_spans(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _span_array(spans)], names=[id_col, "secrets"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, secrets {SPANS}")


def masked(text: str, mask: str) -> str:
    """The text with every secret, or run of overlapping secrets, replaced by the mask."""
    parts, end = [], 0
    for _, start, stop in secret_spans(text):
        if start >= end:
            parts += [text[end:start], mask]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mask_secrets(df: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with the secrets in the text column masked; a null text stays null."""
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else masked(t, mask) for t in batch.column(at).to_pylist()]
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return df.mapInArrow(run, df.schema)


def secret_digests(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of find_secrets: matches per format, their SHA-256, and all spans as text (`kind:start:end`, comma-joined)."""
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kind = lambda kind: F.filter("secrets", lambda s: s.kind == kind)
    by_format = F.filter("secrets", lambda s: s.kind != "random")
    return df.select(
        id_col,
        *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(as_text(by_format).cast("binary"), 256).alias("base_sha256"),
        as_text(F.col("secrets")).alias("spans"))

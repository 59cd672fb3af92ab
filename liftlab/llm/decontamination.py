"""Benchmark passages in training documents, with SQL functions only.

Every run of ten consecutive words of a benchmark item is a window; an item
with fewer words is one window. The windows form a hash set that Spark
broadcasts. Documents are cut into windows of the same lengths, and the join
keeps those whose words are equal (the join compares the words themselves, not
only their hash). A document word is hit when it lies in any such window.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# The window set is broadcast up to this many windows (about 200 MB); a larger one is joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased (A-Z) runs of letters, digits and non-ASCII characters; null has none."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _SEPARATORS), "")


def _windows(of: str, length: Column | int) -> Column:
    """All runs of `length` words of an array column, each joined by a blank."""
    last = F.size(of) - length + 1
    runs = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                       lambda i: F.array_join(F.slice(of, i, length), " "))
    return F.when(last >= 1, runs).otherwise(F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per distinct window: `window`, its `length` in words, and the `items` that hold it."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    return items.select("item", "length", F.explode(_windows("words", F.col("length"))).alias("window")).groupBy(
        "window", "length").agg(F.collect_set("item").alias("items"))


def contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row: the id, `n_words`, `n_hit`, the `hits` (start and end word) and the `items` that occur, sorted as text.

    Document ids may be missing or repeat. Benchmark rows without an id hit
    words but are not listed.
    """
    windows = benchmark_windows(benchmark)
    sizes = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}
    lengths = sorted(sizes, reverse=True)
    if sum(sizes.values()) <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)

    # Element 0 is no window: it carries documents without any hit through the join.
    texts = documents.select(F.col(id_col), F.monotonically_increasing_id().alias("row"),
                             words(F.col(text_col)).alias("words"))
    every = F.concat(F.array(F.lit(None).cast("string")), *[_windows("words", n) for n in lengths])
    rows = texts.select(id_col, "row", F.size("words").alias("n_words"), F.posexplode(every).alias("at", "window"))
    found = rows.join(windows, "window", "left").where("length is not null or at = 0")

    # Windows of one length follow those of the longer ones.
    start, before = F.lit(None).cast("int"), F.lit(1)
    for n in lengths:
        start = F.when(F.col("length") == n, F.col("at") - before).otherwise(start)
        before = before + F.greatest(F.col("n_words") - (n - 1), F.lit(0))
    hit = F.when(F.col("length").isNotNull(), F.struct(start.alias("start"), (start + F.col("length")).alias("end")))
    by_document = found.groupBy(id_col, "row").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set(hit)).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda seen, h: F.struct(
            F.greatest(seen.end, h.end).alias("end"),
            (seen.words + F.greatest(h.end - F.greatest(seen.end, h.start), F.lit(0))).alias("words")),
        lambda seen: seen.words.cast("long"))
    return by_document.select(id_col, "n_words", covered.alias("n_hit"), "hits", "items")


def contamination_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of contamination: the counts, a SHA-256 of the comma-joined items, and whether any word is hit."""
    return found.select(
        id_col, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))

"""Corpus reports: one function of (spark, data_dir) per operator, over the whole table.

A data folder holds `documents.parquet`, `pages.parquet`, `benchmark.parquet`,
`labels.parquet` and `embeddings.parquet`, each a file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlab.llm import (byte_bpe, decontamination, html_extraction, importance_resampling, personal_data, pitman_yor,
                         prefix_forest, repeated_spans, secrets, signature_join, toxic_spans, vector_duplicates)
from liftlab.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length in code points."""
    texts = html_extraction.main_texts(read(spark, data_dir, "pages"), html_extraction.train())
    return texts.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return prefix_forest.nearest(read(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages per document: words hit and items that occur."""
    found = decontamination.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return decontamination.contamination_digests(found)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group per document (shingles of five words, similarity 0.75)."""
    return signature_join.near_duplicates(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one holds."""
    return repeated_spans.removal_digests(repeated_spans.remove_repeated(read(spark, data_dir, "documents")))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxic_spans.Model | None:
    """Toxicity model from the labelled documents outside fold 1 of 3."""
    labels = read(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    return toxic_spans.train(toxic_spans.labelled_texts(read(spark, data_dir, "documents"), labels))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score per document; fold 1 of 3 is held out from training."""
    scores = toxic_spans.score_texts(read(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scores.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_words")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count per document, with digests of its token ids and of the bytes decoded from them."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode_texts(read(spark, data_dir, "documents"), ranks)
    return byte_bpe.token_digests(byte_bpe.decode_tokens(encoded, ranks))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts per format and the place of each."""
    return secrets.secret_digests(secrets.find_secrets(read(spark, data_dir, "documents")))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts per kind and the place of each."""
    documents = read(spark, data_dir, "documents")
    network = personal_data.train(personal_data.snippets(documents))
    return personal_data.personal_digests(personal_data.find_personal_data(documents, network))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a language model that learns from all folds of 7 but fold 2."""
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2"
    scores = pitman_yor.score_documents(read(spark, data_dir, "documents"), training=f"not ({held_out})")
    return scores.withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark texts."""
    return importance_resampling.resample(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), percent=10, seed=2024).select(
        "doc_id", "n_features", "weight", "score", "rank")


def vector_duplicates_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group per vector (cosine of 0.95 or more)."""
    return vector_duplicates.near_duplicate_vectors(read(spark, data_dir, "embeddings"), least=0.95)

"""Each operator over its whole table; every query takes (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm import (bpe, decontamination, infilling, language, line_rules, main_text, minhash,
                           quality_votes, sharding, simhash, whitening)

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(parts: int) -> Column:
    """Fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the bytes they decode to."""
    docs = _table(spark, folder, "documents")
    digests = docs.select("doc_id", bpe.round_trip_digests(spark, bpe.load_ranks(), F.col("text")).alias("digests"))
    return digests.select("doc_id", "digests.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = _remainder(4) == 2
    model = language.learn_languages(docs.where(~held_out))
    return language.detect_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage."""
    return decontamination.find_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = _remainder(5) == 0
    model = quality_votes.learn_quality(docs, labels.where(~held_out))
    return quality_votes.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_pages(_table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document among 24, its slot there, and its shard among 25."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    judged = line_rules.judge_documents(_table(spark, folder, "documents"))
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one of each to keep."""
    return minhash.near_duplicate_sets(_table(spark, folder, "documents"), shingle_words=3, least_percent=85)


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document, and digests of its output and of the text restored from it."""
    cut = infilling.fill_in_middle(_table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      digest(F.col("output")).alias("output_sha256"),
                      digest(infilling.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on up to 32 whitened components, one row each."""
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    explained = F.lit(found.explained).cast("array<double>")
    rows = found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(found.identity_error).cast("double").alias("identity_error"))

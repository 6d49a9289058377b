"""Quality of documents by a vote of their nearest labelled neighbours.

A text is a TF-IDF vector of the n-grams of its layout (letters count by kind,
other signs as they are) and of words said again at once. A truncated singular
value decomposition of labelled texts turns it into a short latent vector. All
labelled vectors are compared with every text, block by block, and the most
similar ones vote with their label, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm.batches import in_parts
from chequered.llm.ngrams import inverse_frequency, ngram_counts, packed_counts, unit, unpacked_counts, weighted
from chequered.llm.sampling import lowest_hashes
from chequered.llm.words import word_hashes

DIMENSIONS = 1024
SIZES = (1, 3, 4)
LATENT = 48
NEIGHBOURS = 25
# Documents learned from: at most so many for each label, those whose ids have the lowest hashes.
SAMPLE_PER_LABEL = 1000
# Repeated words are compared at these distances.
REPEAT_DISTANCES = (1, 2, 3)
# Score from which a document counts as good.
THRESHOLD = 0.3

# Lower-case and non-ASCII letters, capitals, and digits are one symbol each; other ASCII signs stand for themselves.
LAYOUT = np.array([0 if b in b"\0 \t\r" else ord("a") if b >= 128 or chr(b).islower() else ord("A") if chr(b).isupper()
                   else ord("0") if chr(b).isdigit() else b for b in range(256)], np.uint8)


class QualityModel(NamedTuple):
    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray  # of the labelled texts
    labels: np.ndarray
    prior: float


def _counts(texts: list[bytes]) -> np.ndarray:
    """Layout n-grams, and in the last columns how many words equal the one 1, 2 or 3 words before."""
    counts = ngram_counts(texts, LAYOUT, SIZES, DIMENSIONS)
    words, bounds = word_hashes(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    repeats = [np.bincount(text_of[d:][(words[d:] == words[:-d]) & (text_of[d:] == text_of[:-d])],
                           minlength=len(texts)) for d in REPEAT_DISTANCES]
    return np.column_stack([counts, *repeats])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn from documents with a label (columns doc_id, quality); ``sample`` rows a label at most.

    Rows without text, id or label teach nothing. Learned from no rows, the model gives every text the score 0.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    chosen = lowest_hashes(known, "quality", sample)
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "quality", packed_counts(F.col("text"), _counts).alias("counts")).toPandas()
    if not len(rows):
        return QualityModel(np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0), 0.0)
    totals = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    counts, good = unpacked_counts(rows["counts"]), rows["quality"].to_numpy(float)
    idf = inverse_frequency(counts)
    vectors = weighted(counts, idf)
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    axes = axes[:, ::-1][:, :LATENT].astype(np.float32)
    prior = totals.get(1, 0) / sum(totals.values())
    return QualityModel(idf, axes, unit(vectors @ axes), good, prior)


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Share of the vote for good quality, 0 to 1; a null or blank text gets the share of good ones learned from."""
    if not len(model.labels):
        return F.lit(model.prior)
    shared = spark.sparkContext.broadcast(model)  # SAMPLE_PER_LABEL vectors a label, whatever the corpus

    def vote(texts: list[bytes]) -> pd.DataFrame:
        idf, axes, vectors, labels, prior = shared.value
        own = unit(weighted(_counts(texts), idf) @ axes)
        cosines = own @ vectors.T
        k = min(NEIGHBOURS, len(labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.clip(np.take_along_axis(cosines, nearest, 1), 0, None).astype(float) ** 8
        total = weights.sum(1)
        score = np.where(total > 0, (weights * labels[nearest]).sum(1) / np.where(total > 0, total, 1), prior)
        return pd.DataFrame({"score": np.clip(score, 0, 1)})

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield in_parts(texts, vote, ["score"])["score"].astype(float)

    return F.pandas_udf(run, "double")(text)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score and predicted (1: good) of every document; each row is judged by its text alone."""
    scored = docs.select("doc_id", quality_score(docs.sparkSession, model, F.col("text")).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

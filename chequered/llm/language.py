"""Language of documents by the nearest centroid of letter n-grams.

A text is a TF-IDF vector of letter n-grams. Each language has several
centroids, found by clustering, since its texts are not all of one kind. A text
gets the language of the centroid with the highest cosine, and is rejected as
foreign to all of them if even that one is further away than the texts learned
from ever were, at about the same length.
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

DIMENSIONS = 2048
SIZES = (1, 2, 3)
CENTROIDS = 4
# A cluster needs this share of an average cluster's texts.
LEAST_SHARE = 0.3
# Documents learned from: at most so many for each language, those whose ids have the lowest hashes.
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"
# Cosine by which a text may fall below the least similar one learned from.
MARGIN = 0.1

# Letters in either case are one symbol; other ASCII bytes separate.
LETTERS = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 128 else 0 for b in range(256)],
                   np.uint8)


class LanguageModel(NamedTuple):
    languages: list[str]  # of each centroid
    idf: np.ndarray
    centroids: np.ndarray
    least: np.ndarray  # lowest cosine accepted, by length band


def _counts(texts: list[bytes]) -> np.ndarray:
    return ngram_counts(texts, LETTERS, SIZES, DIMENSIONS)


def _band(counts: np.ndarray) -> np.ndarray:
    # Bands of doubling length, up to 2**15 n-grams.
    return np.minimum(np.log2(1 + counts.sum(1)).astype(int), 15)


def _cluster(rows: np.ndarray, k: int = CENTROIDS, passes: int = 10) -> np.ndarray:
    """Spherical k-means; the first centres are rows from very typical to very unusual.

    Small clusters are left out: texts with parts in another language form them,
    and they would attract that language.
    """
    typical = np.argsort(rows @ rows.mean(0), kind="stable")
    centres = rows[typical[((np.arange(k) + 0.5) / k * len(rows)).astype(int)]]
    for _ in range(passes):
        nearest = (rows @ centres.T).argmax(1)
        held = np.bincount(nearest, minlength=len(centres))
        centres = np.stack([unit(rows[nearest == c].mean(0, keepdims=True))[0]
                            for c in np.flatnonzero(held >= LEAST_SHARE * len(rows) / len(centres))])
    return centres


def learn_languages(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with text and lang; ``sample`` rows a language at most.

    Without any that has a letter, the model knows no language.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    chosen = lowest_hashes(labelled.select("doc_id", "lang"), "lang", sample)
    rows = labelled.join(F.broadcast(chosen.distinct()), ["doc_id", "lang"]).select(
        "lang", packed_counts(F.col("text"), _counts).alias("counts")).toPandas()
    if not len(rows):
        return LanguageModel([], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    counts = unpacked_counts(rows["counts"])
    idf = inverse_frequency(counts)
    vectors = weighted(counts, idf)
    names, centroids = [], []
    for language in sorted(rows["lang"].unique()):
        own = _cluster(vectors[(rows["lang"] == language).to_numpy()])
        names += [language] * len(own)
        centroids.append(own)
    centroids = np.vstack(centroids)
    best, band = (vectors @ centroids.T).max(1), _band(counts)
    filled = np.unique(band)
    # A band without a text learned from takes the nearest other one's lowest cosine.
    least = np.array([best[band == filled[np.abs(filled - b).argmin()]].min() for b in range(16)])
    return LanguageModel(names, idf, centroids, np.minimum.accumulate(least[::-1])[::-1] - MARGIN)


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of lang, score (cosine to the nearest centroid, 0 to 1) and rejected, for every text.

    A null text and one without a letter are ``und`` with score 0, and rejected; so
    is every text if the model knows no language. Of equally near centroids the first
    language in alphabetical order counts.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    shared = spark.sparkContext.broadcast(model)  # as large as the languages need, whatever the corpus
    columns = ["lang", "score", "rejected"]

    def predict(texts: list[bytes]) -> pd.DataFrame:
        names, idf, centroids, least = shared.value
        counts = _counts(texts)
        cosines = weighted(counts, idf) @ centroids.T
        nearest = cosines.argmax(1)
        score = np.clip(cosines[np.arange(len(texts)), nearest], 0, 1).astype(float)
        blank = np.array([not any(c.isalpha() for c in t.decode("utf-8", "surrogatepass")) for t in texts], bool)
        return pd.DataFrame({"lang": np.where(blank, UNKNOWN, np.array(names, object)[nearest]),
                             "score": np.where(blank, 0.0, score), "rejected": blank | (score < least[_band(counts)])})

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield in_parts(texts, predict, columns)

    return F.pandas_udf(run, "lang string, score double, rejected boolean")(text)


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and rejected of every document; each row is judged by its text alone."""
    found = docs.select("doc_id", language_of(docs.sparkSession, model, F.col("text")).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")

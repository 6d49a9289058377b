"""From raw documents to tokens: clean, keep known languages, remove near copies and benchmark passages, encode.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps, with their columns; the last returns token ids. ``run`` writes every
stage's result and reads it again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm import bpe, decontamination, language, line_rules, simhash
from chequered.llm.stored import stored

# A benchmark item of fewer words, such as a one-word answer, stands in many texts that have nothing to do with it.
TELLING_WORDS = 8


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail; n_chars counts what is left."""
    kept = line_rules.judge_documents(docs).where("kept")
    changed = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the documents' own labels teach."""
    model = language.learn_languages(docs)
    if not model.languages:  # no labelled text: nothing to tell languages apart by
        return docs
    return docs.where(~language.language_of(spark, model, F.col("text"))["rejected"])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no telling passage of the benchmark; rows without an id cannot be named, and stay."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = stored(decontamination.find_overlaps(docs, benchmark, TELLING_WORDS).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and tokens of every document."""
    return bpe.encode_documents(spark, docs, bpe.load_ranks())


STAGES = [
    ("quality rules", clean_lines),
    ("language ID", known_languages),
    ("near duplicates", one_of_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

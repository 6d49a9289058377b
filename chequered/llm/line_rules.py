"""Quality rules for documents, applied line by line first.

Each line is tested for navigation, boilerplate, stray symbols, shouting and
missing punctuation. Lines that fail are taken out, and a document that loses
most of its text is rejected. Some counts over the whole text reject documents
that are too short or repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
# A document needs so many words, and at most this share of them in repeated windows of 5 words.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
# A line fails if more than this share of its characters are symbols.
MOST_SYMBOLS = 0.05
# A line of fewer words passes without a mark at its end only if it ends the text.
SHORT_LINE_WORDS = 4
# A document is rejected if the lines that pass hold less than this share of its characters.
LEAST_KEPT = 0.5
# Phrases of page furniture; a line fails if they make up at least BOILERPLATE_SHARE of it.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "log in", "lorem ipsum",
    "powered by", "privacy policy", "read more", "share this", "sign in", "sign up", "skip to content",
    "subscribe to our newsletter", "terms of service", "terms of use", "use cookies",
)
BOILERPLATE_SHARE = 0.4


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE)) != ""


def line_passes(line: Column, is_last: Column) -> Column:
    """Whether a line is running text; a blank line passes, and so does a short last one."""
    n_words = F.size(F.split(F.btrim(line, F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+"))
    symbols = F.length(line) - F.length(F.regexp_replace(line, SYMBOLS, ""))
    shouting = (F.length(line) >= 20) & ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}")
    phrases = r"(?i)\b(?:" + "|".join(BOILERPLATE) + r")\b"
    furniture = line.rlike(phrases) & (F.length(F.regexp_replace(line, phrases, "")) <= (1 - BOILERPLATE_SHARE) * F.length(line))
    cut_off = ~is_last & (n_words < SHORT_LINE_WORDS) & ~line.rlike(r"[\p{P}]\s*$")
    return ~_has_word(line) | ~((symbols > MOST_SYMBOLS * F.length(line)) | shouting | furniture | cut_off)


def cleaned(text: Column) -> Column:
    """The text without the lines that fail."""
    lines = F.split(text, "\n")
    return F.array_join(F.filter(lines, lambda line, at: line_passes(line, at == F.size(lines) - 1)), "\n")


def judge_documents(docs: DataFrame) -> DataFrame:
    """The documents with their counts, verdict and cleaned text; all their own columns come first, in ``doc``.

    doc: struct of the row as it was. n_words, word_chars (characters in words),
    n_symbols, n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words in windows of 5 that occur twice or more), base_failed
    (too few words or too many repeated), kept, clean_text. A null text counts as
    empty and is rejected. Each row is judged alone, so repeated rows and null ids
    make no difference.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    rows = rows.select("doc", text.alias("text"), _words(text).alias("words"),
                       F.filter(F.split(text, "\n"), _has_word).alias("lines"), cleaned(text).alias("clean_text"))
    rows = rows.select(
        "doc", "clean_text", F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.length("text").alias("n_chars"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    own = [c for c in rows.columns if c != "hashes"]
    starts = F.sequence(F.lit(0), F.col("n_words") - WINDOW_WORDS)
    rows = rows.select(*own, F.when(F.col("n_words") > WINDOW_WORDS, F.transform(starts, lambda at: F.xxhash64(
        *(F.get("hashes", at + place) for place in range(WINDOW_WORDS))))).alias("windows"))
    # Few documents repeat a window; only theirs are sorted, so that equal ones meet.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.select(*own, F.when(repeats, F.sort_array(F.transform(
        "windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))).alias("sorted"))
    window_at = lambda at: F.get("sorted", at)["window"]
    again = F.filter("sorted", lambda item, at: F.coalesce(item["window"] == window_at(at - 1), F.lit(False))
                     | F.coalesce(item["window"] == window_at(at + 1), F.lit(False)))
    rows = rows.select(*own, F.sort_array(F.transform(again, lambda item: item["at"])).alias("starts"))
    # Each window adds the words that the one before does not cover.
    covered = F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
                          lambda sofar, at: F.struct((sofar["n"] + F.least(at - sofar["last"], F.lit(WINDOW_WORDS)))
                                                     .alias("n"), at.alias("last")), lambda sofar: sofar["n"])
    rows = rows.select(*own, F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdict = F.struct(*(F.col(c).cast("long").alias(c) for c in counts), failed.alias("base_failed"),
                       (~failed & (F.length("clean_text") >= LEAST_KEPT * F.col("n_chars"))).alias("kept"), "clean_text")
    # Exploding the one verdict keeps a later filter on it above all these steps. Pushed below them, the filter would
    # work out each array anew for every element of the next.
    return rows.select("doc", F.explode(F.array(verdict)).alias("verdict")).select("doc", "verdict.*")

"""Documents that hold passages of a benchmark, found by spaced seeds.

A seed is the hash of a window's words without those at a mask's ignored
positions, so a changed word there does not hide the passage. The two masks are
chosen so that any 13 words with up to 2 of them changed hold a seed of unchanged
words. A text shorter than a mask has one seed, all its words. Seeds of documents
and benchmark are joined, and around each hit the words of both sides are compared
place by place. In scripts written without spaces every character is a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequered.llm.batches import by_bytes
from chequered.llm.words import mixed, word_hashes

# Word positions that each mask reads.
MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 5, 7, 8))
# A passage is shared if so many words in a row agree in at least this share of places.
OVERLAP_WORDS = 13
SIMILARITY = 0.8
# Items of fewer words than any mask spans are looked for as a whole.
SHORT_ITEM_WORDS = min(mask[-1] for mask in MASKS)
# Words around the start of a seed that a shared passage may reach.
WORDS_BEFORE = OVERLAP_WORDS - 1 - min(mask[-1] for mask in MASKS)
# The filter that most seeds of documents fail has two bits of 2**24 for each benchmark seed.
FILTER_BITS = 24
# Characters of scripts without spaces between words, each with its marks; and what separates words besides ASCII.
UNSPACED = regex.compile(r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]\p{M}*)")
SEPARATORS = regex.compile(r"(?V1)[[\p{P}\p{S}\p{Z}]--[\x00-\x7F]]+")
SEED_SCHEMA = "id long, seed long, first_word int, n_words int, around array<long>"


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return seeds & mask, seeds >> np.uint64(64 - FILTER_BITS)


def _spaced(text: str | None) -> bytes:
    """The text with ASCII separators between all words."""
    if text and not text.isascii():
        text = UNSPACED.sub(r" \1 ", SEPARATORS.sub(" ", text))
    return (text or "").encode("utf-8", "surrogatepass")


def _seeds(ids: list, texts: list[bytes], bits: np.ndarray | None, padding: int, short: list[int]) -> pa.RecordBatch:
    """Seeds of the texts (only those in the filter, if there is one) with the words around them.

    Of ``short`` many words in a row there is a seed too: without a filter only if they are the whole text, with
    one only at the first place in each text.
    """
    words, bounds = word_hashes(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found = []
    for number, mask in [*enumerate(MASKS), *((len(MASKS) + n, tuple(range(n))) for n in short)]:
        n = len(words) - mask[-1]
        if n <= 0:
            continue
        seeds = np.full(n, number + 1, np.uint64)
        for place in mask:
            seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + words[place:place + n]
        seeds = mixed(seeds)
        keep = text_of[:n] == text_of[mask[-1]:]
        if bits is not None:
            low, high = _slots(seeds)
            keep &= (bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            keep[keep] = bits[high[keep] >> np.uint64(3)] >> (high[keep] & np.uint64(7)).astype(np.uint8) & 1
        if number >= len(MASKS) and bits is None:
            keep &= np.diff(bounds)[text_of[:n]] == len(mask)
        at = np.flatnonzero(keep)
        if number >= len(MASKS) and len(at):
            at = at[np.sort(np.unique(np.stack([text_of[at].astype(np.uint64), seeds[at]]), axis=1, return_index=True)[1])]
        found.append((seeds[at], at))
    seeds = np.concatenate([s for s, _ in found] or [np.zeros(0, np.uint64)])
    at = np.concatenate([a for _, a in found] or [np.zeros(0, np.int64)])
    text = text_of[at]
    reach = at[:, None] + np.arange(-WORDS_BEFORE, OVERLAP_WORDS)
    own = (reach >= bounds[text][:, None]) & (reach < bounds[text + 1][:, None])
    around = np.where(own, words[np.clip(reach, 0, max(len(words) - 1, 0))].view(np.int64), padding) \
        if len(at) else np.zeros((0, WORDS_BEFORE + OVERLAP_WORDS), np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array([ids[i] for i in text.tolist()], pa.int64()), pa.array(seeds.view(np.int64)),
        pa.array((at - bounds[text]).astype(np.int32)), pa.array(np.diff(bounds)[text].astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(np.arange(0, around.size + 1, around.shape[1], dtype=np.int32)),
                                 pa.array(around.ravel()))], names=["id", "seed", "first_word", "n_words", "around"])


def seeds_of(texts: DataFrame, filter_bits: np.ndarray | None = None, padding: int = 0,
             short: Sequence[int] = range(1, SHORT_ITEM_WORDS + 1)) -> DataFrame:
    """Seeds of all texts (columns id, text), or those that pass a filter made by ``seed_filter``.

    ``short``: numbers of words of the items to look for as a whole.
    """
    shared = texts.sparkSession.sparkContext.broadcast(filter_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            done = 0
            for part in by_bytes([_spaced(t) for t in batch.column(1).to_pylist()]):
                yield _seeds(ids[done:done + len(part)], part, shared.value, padding, list(short))
                done += len(part)

    return texts.select(F.col("id").cast("long"), "text").mapInArrow(run, SEED_SCHEMA)


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """Bit set of the benchmark's seeds: 2 MB, however many there are."""
    top = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    slots = seeds.select(F.explode(F.array(F.col("seed").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)), top)).alias("slot"))
    filled = slots.groupBy(F.shiftright("slot", 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(slot & 7 as int))")).alias("bits")).toPandas()
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    bits[filled["byte"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.uint8)
    return bits


def _best_overlap(doc: Column, item: Column, item_words: Column) -> Column:
    """Share of equal words in the best window around a hit; a shorter item counts as a whole."""
    equal = F.zip_with(doc, item, lambda a, b: (a == b).cast("int"))
    total = lambda values: F.aggregate(values, F.lit(0), lambda total, x: total + x)
    windows = F.transform(F.sequence(F.lit(1), F.lit(WORDS_BEFORE + 1)),
                          lambda start: total(F.slice(equal, start, F.lit(OVERLAP_WORDS))))
    return F.when(item_words < OVERLAP_WORDS, F.floor(total(equal) / item_words).cast("double")).otherwise(
        F.array_max(windows) / F.lit(float(OVERLAP_WORDS)))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """(doc_id, item_id, first_word, similarity): the benchmark items that each document holds a passage of.

    A passage is shared if 13 words in a row agree in at least 80 % of their
    places. An item of fewer words has to stand in the document unchanged. Case,
    punctuation and line breaks do not count; a character of Chinese, Japanese,
    Thai and other scripts without spaces is a word.
    first_word is the place in the document (from 0) where the first hit lies,
    similarity the best one. Null texts hold nothing. Rows with the same id count
    as one document, those without an id as another. Items of fewer than
    ``least_words`` words are not looked for.
    """
    items = seeds_of(benchmark.select(F.col("item_id").alias("id"), "text"), padding=-1).where(
        F.col("n_words") >= least_words)
    bits = seed_filter(items)
    short = [row[0] for row in items.where(F.col("n_words") <= SHORT_ITEM_WORDS).select("n_words").distinct().collect()]
    found = seeds_of(docs.select(F.col("doc_id").alias("id"), "text"), bits, padding=-2, short=short)
    d, b = found.alias("d"), items.alias("b")
    hits = d.join(b, "seed").select(
        F.col("d.id").alias("doc_id"), F.col("b.id").alias("item_id"), F.col("d.first_word").alias("first_word"),
        _best_overlap(F.col("d.around"), F.col("b.around"), F.col("b.n_words")).alias("similarity"))
    return (hits.where(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "item_id")
            .agg(F.min("first_word").alias("first_word"), F.max("similarity").alias("similarity")))

"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one for each bit position in which most of a
document's shingle hashes have a one. Documents whose fingerprints differ in at
most 4 bits are linked, and linked documents form a group.

The search cuts fingerprints into 3 segments. If two of them differ in at most
4 bits, at least one segment differs in at most one bit. So every fingerprint is
indexed under each of its segments with each one of its bits blanked out (64
keys), and a pair to be found shares a key. Pairs that share one are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chequered.llm.batches import utf8
from chequered.llm.components import connected_components
from chequered.llm.stored import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# First bit and number of bits of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()  # on bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        count = min(HASHES_AT_ONCE, n - start)
        hashes = np.fromiter((xxh64_intdigest(next(shingles), HASH_SEED) for _ in range(count)), "<u8", count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of every text as a long; null counts as a text without words."""
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in utf8(texts)], dtype="int64")

    return F.pandas_udf(of, "long")(text)


def _segment(bits: Column, start: int, length: int, blank: int | None = None) -> Column:
    mask = (1 << length) - 1
    if blank is not None:
        mask &= ~(1 << blank - start)
    return F.shiftrightunsigned(bits, start).bitwiseAND(F.lit(mask))


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b) pairs that connect all fingerprints (column fingerprint, distinct) within ``max_distance`` bits.

    A dense cluster would give a link for each of its pairs. Hence fingerprints
    first join a hub, the smallest one that shares a whole segment, if it is close
    enough, and that hub's own hub. The search then links hubs: it leaves out pairs with the same hub
    and reports those between two hubs once. What can be reached stays the same.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("one segment in three differs in at most one bit only up to a distance of 5")
    bits = F.col("fingerprint")
    whole = prints.select("fingerprint", F.explode(F.array(
        *(F.shiftleft(_segment(bits, start, length), 2).bitwiseOR(F.lit(k))
          for k, (start, length) in enumerate(SEGMENTS)))).alias("key"))
    hubs = whole.groupBy("key").agg(F.min("fingerprint").alias("hub"))
    close = F.bit_count(bits.bitwiseXOR(F.col("hub"))) <= max_distance
    near_hub = stored(whole.join(hubs, "key").groupBy("fingerprint").agg(
        F.min(F.when(close, F.col("hub")).otherwise(bits)).alias("hub")), "hubs")

    hub_of_hub = near_hub.select(F.col("fingerprint").alias("hub"), F.col("hub").alias("next"))
    reached = near_hub.join(hub_of_hub, "hub").select("fingerprint", F.col("next").alias("hub"))
    variants = reached.select("fingerprint", "hub", F.explode(F.array(
        *(F.shiftleft(_segment(bits, start, length, blank), 6).bitwiseOR(F.lit(blank)).cast("int")
          for start, length in SEGMENTS for blank in range(start, start + length)))).alias("key"))
    a, b = variants.alias("a"), variants.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    # Equal segments agree under every blank; only the first one counts then.
    blank = F.col("a.key").bitwiseAND(F.lit(63))
    counts = (F.getbit(differ, blank) == 1) | blank.isin([start for start, _ in SEGMENTS])
    between = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.hub") < F.col("b.hub"))
                     & (F.bit_count(differ) <= max_distance) & counts)
    pairs = between.select(F.col("a.hub").alias("a"), F.col("b.hub").alias("b")).distinct()
    return pairs.union(near_hub.where("hub < fingerprint").select("hub", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document.

    component_id is the smallest doc_id that can be reached over links, a
    document's own included; equal texts are always linked. Repeated rows stay
    repeated. Documents without an id take part and get their group's id, null if
    no member has one. Null and blank texts all have fingerprint 0.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "prints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(link_fingerprints(classes.select("fingerprint"), max_distance))
    labelled = classes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = labelled.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents, with all columns, that have the smallest id of their group.

    Of rows with the same id one stays. Rows without an id cannot be named, and stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    removed = stored(groups.where("doc_id > component_id").select("doc_id").distinct(), "removed")
    kept = docs.join(removed, "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"),
                      "repeated")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))

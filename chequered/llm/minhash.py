"""Near-duplicate documents by circulant MinHash, confirmed by their exact Jaccard similarity.

A document is the set of its word shingles. One permutation of the 64-bit numbers
shuffles the shingles' hashes. A second one, shifted by one more place for each
coordinate, gives the whole signature: coordinate k is the smallest value of
``second(first(hash) + k)`` over the set. Two documents agree in a coordinate with
the probability of their similarity.

Signatures are cut into bands, and documents with an equal band share a bucket. In
a large group of copies, comparing all pairs of a bucket would not end. So every
document is first compared with one central member of each of its buckets. Where a bucket
still holds unconnected documents, an exact filter tells which of them can be
similar at all: two sets as similar as asked share one of their rarest shingles.
Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chequered.llm.batches import by_bytes
from chequered.llm.components import connected_components
from chequered.llm.hot_keys import join_single
from chequered.llm.stored import stored
from chequered.llm.words import mixed, word_hashes

SHINGLE_WORDS = 5
# Documents are linked from this similarity on, in hundredths.
LEAST_PERCENT = 80
# Of two sets that share 80 % of their shingles, 1 pair in 100,000 has no equal band; at 85 %, 1 in 40 million.
BANDS, BAND_ROWS = 30, 5
# White space separates words; A-Z count as a-z.
TEXT_BYTES = np.array([0 if b in b" \t\n\x0b\x0c\r" else ord(chr(b).lower()) + 1 if b < 128 else b + 1
                       for b in range(256)], np.uint64)
# Odd numbers that tell the words of a shingle apart by their place.
PLACES = np.cumprod(np.full(64, 0xD1342543DE82EF95, np.uint64))
# Shingles whose coordinates are worked out at once, so that they stay in the processor's cache.
SHINGLES_AT_ONCE = 1 << 15


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of every text; a text with fewer words has one, all of them."""
    words, bounds = word_hashes(texts, TEXT_BYTES, b" ")

    def hashed(rows: np.ndarray, width: int) -> np.ndarray:
        n = max(0, len(rows) - width + 1)
        sums = np.full(n, width, np.uint64)
        for place in range(width):
            sums += rows[place:place + n] * PLACES[place]
        return mixed(sums)

    full = hashed(words, shingle_words)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        n = end - start
        sets.append(np.unique(full[start:end - shingle_words + 1]) if n >= shingle_words
                    else hashed(words[start:end], n) if n else np.zeros(0, np.uint64))
    return sets


def shuffled(values: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers in which each bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Circulant MinHash signature of every set, one row each; sets must not be empty."""
    out = np.full((len(sets), length), np.iinfo(np.uint64).max, np.uint64)
    at = 0
    while at < len(sets):
        end, size = at + 1, len(sets[at])
        while end < len(sets) and size + len(sets[end]) <= SHINGLES_AT_ONCE:
            size += len(sets[end])
            end += 1
        first = shuffled(np.concatenate(sets[at:end]) + np.uint64(1))
        starts = np.cumsum([0, *map(len, sets[at:end - 1])])
        for piece in range(0, len(first), SHINGLES_AT_ONCE):  # more than one only for a single long text
            part = first[piece:piece + SHINGLES_AT_ONCE]
            for k in range(length):
                lowest = np.minimum.reduceat(shuffled(part + np.uint64(k)), starts)
                out[at:end, k] = np.minimum(out[at:end, k], lowest)
        at = end
    return out


def _bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key a band; the same values in another band give another key."""
    rows = signature.reshape(len(signature), BANDS, BAND_ROWS)
    return shuffled((rows * PLACES[:BAND_ROWS]).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _lists(flat: np.ndarray, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(flat))


def _described(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (128-bit hash of the set) and bands of every document; bands are null for an empty set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = batch.column("text").to_pylist(), 0
            for part in by_bytes([text or b"" for text in texts]):
                sets = shingle_sets(part, shingle_words)
                full = [s for s in sets if len(s)]
                bands = iter(_bands(signatures(full, BANDS * BAND_ROWS)).tolist() if full else ())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(part)), pa.array(map(len, sets), pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "bands"])
                at += len(part)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        describe, f"doc_id {id_type}, n_shingles long, set_key binary, bands array<long>")


def _sets_of(docs: DataFrame, shingle_words: int) -> DataFrame:
    """set_key and the shingle hashes of every document's set."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes([text or b"" for text in batch.column("text").to_pylist()]):
                sets = shingle_sets(part, shingle_words)
                yield pa.RecordBatch.from_arrays([
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    _lists(np.concatenate(sets).view(np.int64), [len(s) for s in sets])], ["set_key", "shingles"])

    return docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(
        read, "set_key binary, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Those (a, b) whose full sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("own"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    shared = F.size(F.array_intersect("own", "other"))
    similar = 100 * shared >= least_percent * (F.size("own") + F.size("other") - shared)
    return pairs.join(a, "a").join(b, "b").where(similar).select("a", "b")


def _groups_that_meet(members: DataFrame, key: str) -> DataFrame:
    """Members of those keys under which different groups meet."""
    mixed_keys = members.groupBy(key).agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high")
    return members.join(mixed_keys.select(key), key)


def _still_possible(open_sets: DataFrame, least_percent: int) -> DataFrame:
    """(a, b) pairs of different groups among open_sets (node, grp, shingles) that an exact prefix filter leaves.

    A set's shingles are ordered by the number of open sets that hold them, rarest
    first. Two sets of the asked similarity share one among the first of both, and
    enough shingles are left behind it. Shingles of one set alone only take places.
    """
    held = open_sets.select("node", "grp", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    of_node = Window.partitionBy("node")
    places = held.join(shared, "shingle").select("node", "grp", "n", "shingle", (
        F.col("n") - F.count(F.lit(1)).over(of_node)
        + F.row_number().over(of_node.orderBy("sets", "shingle"))).alias("place"))
    first = places.where(100 * (F.col("place") - 1) <= (100 - least_percent) * F.col("n"))
    first = _groups_that_meet(first, "shingle")
    a, b = first.alias("a"), first.alias("b")
    left = 1 + F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    enough = (100 + least_percent) * left >= least_percent * (F.col("a.n") + F.col("b.n"))
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.grp") < F.col("b.grp")) & enough).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicate_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                        least_percent: int = LEAST_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    n_shingles is the size of the document's set. component_id is the smallest
    doc_id that can be reached over links, a document's own included; kept tells
    whether it is the document's own. Null and blank texts have an empty set and
    are linked with nothing. Rows without an id take part; their group's id is null
    if no member has one, and then they are kept. Repeated rows stay repeated, and
    rows with one id but different texts are compared one by one.
    """
    described = stored(_described(docs, shingle_words), "signatures")
    total = described.count()
    # Equal sets are one node. Its number is written with it, so it stays the same when a task runs again.
    equal = described.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
    nodes = stored(equal.withColumn("node", F.monotonically_increasing_id()), "sets")

    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(banded.join(sizes, "bucket"), "shared-buckets")
    # The hub of a bucket is its member that meets the most others, as that one lies in the middle of a group.
    meets = shared.groupBy("node").agg(F.sum("size").alias("meets"))
    hubs = shared.join(meets, "node").groupBy("bucket").agg(F.max_by("node", "meets").alias("hub"))
    near = stored(shared.select("node", "bucket").join(hubs, "bucket"), "hubs")

    # Full sets of the documents that share a bucket, read again from their texts.
    wanted = near.select("node").distinct().join(nodes.select("node", "set_key", "first_id"), "node")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(
        wanted.select("first_id").distinct(), F.col("id").eqNullSafe(F.col("first_id")), "left_semi")
    sets = stored(_sets_of(texts, shingle_words).join(wanted.select("set_key", "node"), "set_key")
                  .select("node", "shingles").dropDuplicates(["node"]), "shingle-sets")

    pairs = near.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    groups = connected_components(_confirmed(pairs, sets, least_percent))
    grp = F.coalesce("component", "node").alias("grp")
    members = near.join(groups, "node", "left").select("node", "bucket", grp)
    unsettled = _groups_that_meet(members, "bucket").select("node", "grp").distinct()
    possible = stored(_still_possible(unsettled.join(sets, "node"), least_percent), "pairs")
    more = _confirmed(possible, sets, least_percent)
    of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
    between = more.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b"))
    joined = connected_components(between).select(F.col("node").alias("grp"), "component")

    placed = nodes.join(groups.withColumnRenamed("component", "_grp"), "node", "left").withColumn(
        "grp", F.coalesce("_grp", "node")).join(joined, "grp", "left").select(
        "set_key", "copies", "first_id", F.coalesce("component", "grp").alias("component"))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = stored(placed.join(lowest, "component").select("set_key", "copies", "component_id"), "components")
    linked = join_single(described.where("n_shingles > 0").select("doc_id", "n_shingles", "set_key"), ids,
                         "set_key", "copies", total).select("doc_id", "n_shingles", "component_id")
    alone = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

"""Placing records in shards by rendezvous hashing.

Every shard draws a number for a record from a hash of the record's key and the
shard's own number; the largest draw wins. Draws do not depend on the other
shards, so one more shard only takes records into itself, and a record's place
depends on nothing but its key and the shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups that number the rows of one shard side by side; rows of a key stay together.
SLICES = 256


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard (from 0) of a key. A shard gets records in proportion to its weight; null is a key like others."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight over 0")
    mixed = F.xxhash64(key)

    def draw(shard: int, weight: float) -> Column:
        # A uniform number u in (0, 1) from the upper 52 bits; with -weight / ln(u), weights act as shares.
        u = (F.shiftrightunsigned(F.xxhash64(mixed, F.lit(shard)), 12).cast("double") + 0.5) / float(1 << 52)
        return -F.lit(float(weight)) / F.ln(u)

    draws = [draw(shard, weight) for shard, weight in enumerate(weights)]
    return (F.array_position(F.array(*draws), F.greatest(*draws)) - 1).cast("int") if len(draws) > 1 else F.lit(0)


def with_slots(rows: DataFrame, slot: str = "slot", slices: int = SLICES) -> DataFrame:
    """Number the rows of each shard (column shard) from 0 without gaps, in an order set by doc_id.

    A shard may hold a large part of all rows. So its rows are numbered in slices,
    and each slice starts where those before it end.
    """
    part = F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(slices)).cast("int")
    rows = rows.withColumn("_slice", part)
    sizes = rows.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("shard", "_slice", (F.sum("_n").over(
        Window.partitionBy("shard").orderBy("_slice")) - F.col("_n")).alias("_before"))
    own = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy("doc_id", "size", "text_crc32"))
    return (rows.withColumn("_own", own).join(F.broadcast(before), ["shard", "_slice"])  # shards x slices rows
            .withColumn(slot, F.col("_before") + F.col("_own") - 1).drop("_slice", "_own", "_before"))


def assign_shards(docs: DataFrame, weights: Sequence[float], next_weight: float = 1.0) -> DataFrame:
    """doc_id, size, text_crc32, shard, slot and grown_shard of every document.

    size: UTF-8 bytes of the text plus 8 (null: 8); text_crc32: of the text's
    UTF-8 bytes (null: of none). grown_shard: the shard with one more shard of
    ``next_weight`` at the end. Rows with equal ids, null ones included, share a
    shard and have slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.col("doc_id")
    rows = docs.select("doc_id", (F.octet_length(text).cast("long") + 8).alias("size"),
                       F.crc32(text).alias("text_crc32"), rendezvous_shard(key, weights).alias("shard"),
                       rendezvous_shard(key, [*weights, next_weight]).alias("grown_shard"))
    return with_slots(rows)


def write_shards(docs: DataFrame, weights: Sequence[float], path: str) -> None:
    """Write the documents to one folder ``shard=<n>`` for each shard; ``path`` must not exist yet."""
    docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights)).write.partitionBy("shard").parquet(path)

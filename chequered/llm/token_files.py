"""Token counts of documents in flat token files.

A token file is nothing but token ids of a fixed width, documents one after
another, each ended by a separator id; no index says where they start. The files
are cut into blocks that tasks search side by side. A document may begin in one
block and end in a later one, so a prefix scan over the blocks of a file carries
on how many separators came before and where the last one was.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.llm.stored import stored

BLOCK_TOKENS = 4 << 20
BLOCKS_PER_TASK = 4


def _separators(blocks: DataFrame, separator: int, dtype: str) -> DataFrame:
    """Each block with the places of its separators, counted from the block's start."""
    width = np.dtype(dtype).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, path = FileSystem.from_uri(row["path"])
                with files.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(row["n"] * width, row["first"] * width), dtype)
                ends = np.flatnonzero(ids == separator).astype(np.int32)
                yield pa.RecordBatch.from_pylist([row | {"ends": ends}], schema=pa.schema(
                    {"path": pa.string(), "first": pa.int64(), "n": pa.int64(), "ends": pa.list_(pa.int32())}))

    return blocks.mapInArrow(search, "path string, first long, n long, ends array<int>")


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(path, document, first_token, n_tokens, ended) of every document in the folder's files.

    document counts from 0 in each file, n_tokens leaves out the separator, and
    two separators in a row enclose a document of 0 tokens. Tokens after the last
    separator are a document with ended false. Empty files have no documents; a
    broken last token is left out. ``dtype`` is the ids' type for NumPy.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", F.expr(f"length div {width}").alias("total"))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(block_tokens).cast("long")))
    blocks = files.where("total > 0").select("path", "total", starts.alias("first")).select(
        "path", "first", F.least(F.lit(block_tokens), F.col("total") - F.col("first")).cast("long").alias("n"))
    tasks = max(spark.sparkContext.defaultParallelism, blocks.count() // BLOCKS_PER_TASK)
    found = stored(_separators(blocks.repartition(tasks, "path", "first"), separator, dtype), "separators")

    # The scan sees one short row for each block, not the places of its separators.
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.col("first") + F.element_at("ends", -1)
    scan = found.select("path", "first", F.size("ends").alias("count"), F.when(F.size("ends") > 0, last_end).alias("last"))
    carried = scan.select("path", "first", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
                          (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("open_since"))
    each = found.join(carried, ["path", "first"]).select(
        "path", "first", "before", "open_since", "ends", F.posexplode("ends").alias("at", "end"))
    begin = F.when(F.col("at") == 0, F.col("open_since")).otherwise(
        F.col("first") + F.get("ends", F.col("at") - 1) + 1)
    ended = each.select("path", (F.col("before") + F.col("at")).alias("document"), begin.alias("first_token"),
                        (F.col("first") + F.col("end") - begin).alias("n_tokens"), F.lit(True).alias("ended"))
    tails = found.groupBy("path").agg(
        F.sum(F.size("ends")).alias("document"), F.max(F.col("first") + F.col("n")).alias("total"),
        (F.coalesce(F.max(F.when(F.size("ends") > 0, last_end)), F.lit(-1)) + 1).alias("first_token"))
    return ended.union(tails.where("total > first_token").select(
        "path", "document", "first_token", (F.col("total") - F.col("first_token")), F.lit(False)))

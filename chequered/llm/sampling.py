"""A bounded, repeatable sample of each group's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hashes are counted by their first bits before any are ranked.
COUNTED_BITS = 12


def lowest_hashes(rows: DataFrame, group: str, limit: int) -> DataFrame:
    """Of each group, the ``limit`` rows whose doc_id has the lowest hashes; ties go to the lower id.

    A group may hold most rows. So counts by the hashes' first bits tell first how
    far the sample reaches, and only rows up to there are ranked: little more than
    ``limit``, unless one id is repeated very often.
    """
    hashed = F.xxhash64("doc_id")
    part = F.shiftright(hashed, 64 - COUNTED_BITS)  # in the order of the hashes
    counts = rows.groupBy(group, part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(
        Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reach = counts.withColumn("before", before).where(F.col("before") < limit).groupBy(group).agg(F.max("part").alias("reach"))
    near = rows.join(F.broadcast(reach), group).where(part <= F.col("reach")).drop("reach")  # one row a group
    lowest = Window.partitionBy(group).orderBy(hashed, "doc_id")
    return near.withColumn("_n", F.row_number().over(lowest)).where(F.col("_n") <= limit).select(*rows.columns)

"""Competition ranks ("1224"): equal sort keys share a rank and the next rank skips.

``rank_within`` ranks inside groups with a window; its input is meant to be
aggregated already (one row per driver and season, say), so each group is
small. ``rank_globally`` ranks a whole table without funnelling it through one
task: it collapses equal keys, range-partitions the distinct keys in rank
order, and adds to each partition's local ranks the number of rows in the
partitions before it. ``top_k_with_ties`` keeps rank <= k; Spark plans it with
a per-partition group limit before the single final window, so only about k
rows per partition travel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# (column, descending) pairs; NULLs always sort last.
OrderSpec = Sequence[tuple[str, bool]]


def _sort_exprs(order: OrderSpec) -> list[Column]:
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order]


def rank_within(df: DataFrame, partition_by: Sequence[str], order: OrderSpec, name: str = "rank") -> DataFrame:
    """Competition rank of each row inside its ``partition_by`` group."""
    w = Window.partitionBy(*partition_by).orderBy(*_sort_exprs(order))
    return df.withColumn(name, F.rank().over(w))


def rank_scores_within(df: DataFrame, partition_by: Sequence[str], order: OrderSpec, name: str = "rank") -> DataFrame:
    """``rank_within`` for groups of any size whose order columns take few distinct values (points, wins).

    Rows with equal values are counted first, so that the window holds each
    distinct value of a group once, not its rows.
    """
    keys = [*partition_by, *(c for c, _ in order)]
    ahead = (Window.partitionBy(*partition_by).orderBy(*_sort_exprs(order))
             .rowsBetween(Window.unboundedPreceding, -1))
    ranked = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        (F.lit(1) + F.coalesce(F.sum("_rows").over(ahead), F.lit(0))).cast("int").alias(name))
    same = reduce(Column.__and__, [df[k].eqNullSafe(ranked[f"_key{i}"]) for i, k in enumerate(keys)])
    return df.join(ranked, same).drop(*[f"_key{i}" for i in range(len(keys))])


def top_k_with_ties(df: DataFrame, order: OrderSpec, k: int, name: str = "rank") -> DataFrame:
    """Rows whose global competition rank is at most ``k``; a tie at rank k keeps every tied row."""
    w = Window.orderBy(*_sort_exprs(order))
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= F.lit(int(k)))


def rank_globally(df: DataFrame, order: OrderSpec, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Competition rank over the whole table, computed across many tasks.

    The range-partitioned distinct keys are checkpointed (reliably, to the
    session's checkpoint folder) because range bounds come from a sample: the
    partition sizes and the local ranks must be taken from one and the same
    partitioning.
    """
    spark = df.sparkSession
    keys = [c for c, _ in order]
    sort_exprs = _sort_exprs(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("rank_globally needs spark.checkpoint.dir (SparkContext.setCheckpointDir) to be set")
    distinct_keys = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    ranged = (distinct_keys.repartitionByRange(n, *sort_exprs)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    # One row per range partition: bounded by n, not by the data.
    part_rows = ranged.groupBy("_part").agg(F.sum("_rows").alias("_part_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_rows.select("_part", F.coalesce(F.sum("_part_rows").over(earlier), F.lit(0)).alias("_offset"))
    ahead = Window.partitionBy("_part").orderBy(*sort_exprs).rowsBetween(Window.unboundedPreceding, -1)
    renamed = [f"_key{i}" for i in range(len(keys))]
    ranked_keys = (ranged.join(F.broadcast(offsets), "_part")
                   .select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)],
                           (F.lit(1) + F.col("_offset")
                            + F.coalesce(F.sum("_rows").over(ahead), F.lit(0))).cast("int").alias(name)))
    cond = None
    for k, r in zip(keys, renamed):
        c = df[k].eqNullSafe(ranked_keys[r])
        cond = c if cond is None else cond & c
    return df.join(ranked_keys, cond, "inner").drop(*renamed)


def running_total(df: DataFrame, partition_by: Sequence[str], order: OrderSpec, value: Column,
                  name: str, partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` within each ``partition_by`` group, rows taken in ``order`` (which must be
    unique within a group), without holding any group in one task.

    Rows are range-partitioned on the group and order columns, so a large group is
    spread over several partitions; each partition adds the group's total from the
    partitions before it. The range-partitioned rows are checkpointed reliably so
    both passes see the same partitioning.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("running_total needs spark.checkpoint.dir (SparkContext.setCheckpointDir) to be set")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(partition_by)
    sort_exprs = [F.col(g).asc_nulls_last() for g in groups] + _sort_exprs(order)
    ranged = (df.withColumn("_value", value).repartitionByRange(n, *sort_exprs)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    chunk = ranged.groupBy("_part", *groups).agg(F.sum("_value").alias("_chunk"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk.select("_part", *groups, F.coalesce(F.sum("_chunk").over(earlier), F.lit(0)).alias("_offset"))
    upto = (Window.partitionBy("_part", *groups).orderBy(*_sort_exprs(order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = ranged.join(offsets.withColumnsRenamed({g: f"_o_{g}" for g in groups + ["_part"]}),
                         [ranged["_part"] == F.col("_o__part")]
                         + [ranged[g].eqNullSafe(F.col(f"_o_{g}")) for g in groups], "inner")
    out = joined.withColumn(name, F.col("_offset") + F.sum("_value").over(upto))
    return out.drop("_value", "_part", "_offset", *[f"_o_{g}" for g in groups + ["_part"]])


def number_runs(df: DataFrame, partition_by: Sequence[str], order: OrderSpec, value: str, name: str,
                partitions: int | None = None) -> DataFrame:
    """Number, from 1 in each group, the runs of rows in a row with the same ``value``; a NULL is a run of its own.

    Like ``running_total``, it holds no group in one task: runs are numbered inside
    range partitions, and each partition starts where the ones before it end, on
    the same number if a run goes on across the border.
    """
    spark = df.sparkSession
    groups = list(partition_by)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(g).asc_nulls_last() for g in groups], *_sort_exprs(order))
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    chunk = Window.partitionBy("_part", *groups).orderBy(*_sort_exprs(order))
    begins = ~F.coalesce(F.col(value) == F.lag(value).over(chunk), F.lit(False))
    local = ranged.withColumn("_begins", begins.cast("int")).withColumn(
        "_run", F.sum("_begins").over(chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
        "_at", F.row_number().over(chunk))

    # One row for each partition that a group reaches into.
    by_part = Window.partitionBy(*groups).orderBy("_part")
    chunks = local.groupBy("_part", *groups).agg(
        F.max("_run").alias("_runs"), F.min_by(value, "_at").alias("_first"), F.max_by(value, "_at").alias("_last"))
    chunks = chunks.withColumn("_goes_on", F.coalesce(
        F.col("_first") == F.lag("_last").over(by_part), F.lit(False)).cast("int"))
    before = F.coalesce(F.sum(F.col("_runs") - F.col("_goes_on")).over(
        by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = chunks.select(*[F.col(c).alias(f"_o_{c}") for c in ["_part", *groups]],
                           (before - F.col("_goes_on")).alias("_offset"))
    same = reduce(Column.__and__, [local[c].eqNullSafe(starts[f"_o_{c}"]) for c in ["_part", *groups]])
    return local.join(starts, same).withColumn(name, F.col("_offset") + F.col("_run")).select(*df.columns, name)

"""Wide race results kept current drop by drop, with a feed of what each drop changed.

For every drop, only the race-and-driver pairs that it touches are compared with what
was there before it: the pair's row after an earlier drop, or the stored one. Drops
that have piled up are compared in one pass, and the table is then upserted once. Their
differences are stored in the feed before the table changes, and that is noted, so
drops that are stopped half-way keep their changes when they are taken in again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.operators.dedupe import pick_one_per_key
from chequered.operators.tables import (cast_to, create_layer, finish_swaps, overwrite_partitions, read_table,
                                        register_table, table_exists)
from chequered.plans import presentation, refresh
from chequered.plans.model import RacingData
from chequered.plans.warehouse import RACE_BUCKET, Warehouse, finished_drops, record_finished, register_tables
from chequered.sources.schemas import PRESENTATION_DDL, ddl_schema

FEED = "race_results_changes"
# Drops whose changes are in the feed, whether or not the table has them yet.
LISTED = f"{FEED}_listed"


def _changes(stored: DataFrame | None, rows: DataFrame, changed: DataFrame, columns: list[str]) -> DataFrame:
    """How each drop changes the wide rows of the pairs that it touches: inserted, updated or removed.

    ``rows``: the wide rows of these pairs after each drop that ``changed`` names in ``changed_on``.
    """
    state = lambda df, since: df.select(*refresh.PAIR, since.alias("since"), F.struct(*columns).alias("state"))
    states = state(rows, F.col("changed_on"))
    if stored is not None:
        states = states.unionByName(state(stored, F.lit("")))
    since = F.lag("changed_on", 1, "").over(Window.partitionBy(*refresh.PAIR).orderBy("changed_on"))
    before = states.withColumnRenamed("state", "before")
    after = states.withColumnsRenamed({"since": "changed_on", "state": "after"})
    both = changed.select(*refresh.PAIR, "changed_on", since.alias("since")).join(
        before, [*refresh.PAIR, "since"], "left").join(after, [*refresh.PAIR, "changed_on"], "left")
    change = F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "removed").otherwise("updated")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *refresh.PAIR, change.alias("change"), *[F.col("after")[c].alias(c) for c in columns],
        F.col("changed_on").alias("file_date"))


def check_against_rebuild(stored: DataFrame, rebuilt: DataFrame) -> None:
    """Raise RuntimeError if the two tables differ in any row."""
    rebuilt = rebuilt.select(*stored.columns)
    count = lambda df, sign: df.select(F.struct(*df.columns).alias("row"), F.lit(sign).alias("sign"))
    differ = count(stored, 1).union(count(rebuilt, -1)).groupBy("row").agg(F.sum("sign").alias("n")).where("n != 0")
    example = differ.first()
    if example is not None:
        raise RuntimeError(f"the stored race results differ from a full rebuild, for example in {example['row']}")


def incremental_race_results(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Take in the drops that are new to the warehouse, oldest first; returns the feed of all changes so far.

    A row tells that the wide result of a race and driver was inserted, updated or
    removed by a drop, with its values afterwards. At the end the stored table is
    compared with a full rebuild.
    """
    wh = Warehouse.for_session(spark, warehouse)
    create_layer(spark, wh.presentation_db, wh.presentation_root)
    m, path, feed = RacingData(spark, landing_dir), wh.presentation("race_results"), wh.presentation(FEED)
    dims, schema = refresh.dimensions(m), ddl_schema(PRESENTATION_DDL["race_results"])
    dated = ddl_schema(f"{PRESENTATION_DDL['race_results']}, changed_on STRING")
    columns = [f.name for f in schema.fields if f.name not in (*refresh.PAIR, "created_date")]
    dates, changes = refresh.new_changes(spark, m.raw.results(), wh, FEED)
    listed = finished_drops(spark, wh, LISTED)
    # Those that a stopped run has listed come first, as the table may have them already.
    for drops in ([d for d in dates if d in listed], [d for d in dates if d not in listed]):
        if not drops:
            continue
        changed = changes.where(F.col("changed_on").isin(drops)).persist()
        try:
            if drops[0] not in listed:
                finish_swaps(spark, path)
                rows = presentation.race_results_rows(changed, *dims, kept=["changed_on"])
                stored = None
                if table_exists(spark, path):
                    buckets = [r[0] for r in changed.select(wh.bucket_of()).distinct().collect()]
                    stored = read_table(spark, path).where(F.col(RACE_BUCKET).isin(buckets))
                overwrite_partitions(_changes(stored, cast_to(rows, dated), changed, columns), feed, "file_date")
                record_finished(spark, wh, drops, LISTED)
            refresh.upsert_race_results(spark, pick_one_per_key(changed, refresh.PAIR, by="changed_on", highest=True), dims, wh)
        finally:
            changed.unpersist()
        record_finished(spark, wh, drops, FEED)
    own = [f.name for f in schema.fields if f.name != "created_date"]
    check_against_rebuild(read_table(spark, path).select(*own), cast_to(m.race_results, schema).select(*own))
    register_tables(spark, wh)
    register_table(spark, wh.presentation_db, FEED, feed, partitioned=True)
    return read_table(spark, feed).select(F.col("file_date").cast("string").alias("file_date"), *refresh.PAIR, "change", *columns)

"""Where the processed and presentation tables live.

A warehouse is a root folder with one subfolder per layer (raw drops,
processed, presentation) and one per table. Tables are partitioned so that an
upsert rewrites few folders: race-keyed tables by ``race_bucket`` (a run of
consecutive race ids, so a weekly batch touches the newest bucket and the few
older ones it corrects), races and standings by season.

When no root is given, a fresh folder under the session's checkpoint folder is
used: on a cluster that is the shared location named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chequered.functions.columns import race_bucket
from chequered.operators.tables import create_layer, read_table, register_table, table_exists

# Consecutive race ids stored in one partition folder of a race-keyed table.
RACE_BUCKET_WIDTH = 1000
RACE_BUCKET = "race_bucket"

PROCESSED_DB = "f1_processed"
PRESENTATION_DB = "f1_presentation"

# Tables of each layer in load order, with the column whose values name their folders.
PROCESSED_TABLES = {"circuits": None, "races": "race_year", "constructor": None, "driver": None, "results": RACE_BUCKET,
                    "pit_stops": RACE_BUCKET, "lap_times": RACE_BUCKET, "qualifying": RACE_BUCKET}
PRESENTATION_TABLES = {"race_results": RACE_BUCKET, "calculated_race_results": RACE_BUCKET,
                       "driver_standings": "race_year", "constructor_standings": "race_year"}


def session_scratch_root(spark: SparkSession) -> str:
    """A new folder under the session's checkpoint folder; raises when none is configured."""
    base = spark.sparkContext.getCheckpointDir()
    if base is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) or pass a warehouse root")
    return f"{base.rstrip('/')}/chequered-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Warehouse:
    root: str
    bucket_width: int = RACE_BUCKET_WIDTH
    processed_db: str = PROCESSED_DB
    presentation_db: str = PRESENTATION_DB

    @classmethod
    def for_session(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        return cls(root or session_scratch_root(spark))

    @property
    def raw_root(self) -> str:
        return f"{self.root}/raw"

    @property
    def processed_root(self) -> str:
        return f"{self.root}/processed"

    @property
    def presentation_root(self) -> str:
        return f"{self.root}/presentation"

    def processed(self, table: str) -> str:
        return f"{self.processed_root}/{table}"

    def presentation(self, table: str) -> str:
        return f"{self.presentation_root}/{table}"

    def progress_log(self, job: str) -> str:
        return f"{self.root}/_progress/{job}"

    def bucket_of(self, race_id: str = "race_id") -> Column:
        return race_bucket(race_id, self.bucket_width)


def register_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Make every stored table readable by its name, with all its partitions."""
    for database, root, tables in ((wh.processed_db, wh.processed_root, PROCESSED_TABLES),
                                   (wh.presentation_db, wh.presentation_root, PRESENTATION_TABLES)):
        stored = [table for table in tables if table_exists(spark, f"{root}/{table}")]
        if stored:
            create_layer(spark, database, root)
        for table in stored:
            register_table(spark, database, table, f"{root}/{table}", partitioned=tables[table] is not None)


def finished_drops(spark: SparkSession, wh: Warehouse, job: str = "replay") -> set[str]:
    """Drops that a job has recorded as finished (one row per drop: bounded by the number of drops)."""
    log = wh.progress_log(job)
    if not table_exists(spark, log):
        return set()
    return {r[0] for r in read_table(spark, log).select("file_date").distinct().collect()}


def record_finished(spark: SparkSession, wh: Warehouse, file_dates: str | list[str], job: str = "replay") -> None:
    """Durably note that a job is done with a drop, or with several (an appended Parquet file, committed atomically)."""
    dates = [file_dates] if isinstance(file_dates, str) else file_dates
    spark.createDataFrame([(date,) for date in dates], "file_date STRING").withColumn(
        "finished_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(wh.progress_log(job))

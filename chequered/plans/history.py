"""Every published version of the driver standings, with the time for which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.operators.tables import cast_to, read_table, replace_groups, table_exists
from chequered.plans import presentation, processed
from chequered.plans.model import RacingData
from chequered.plans.warehouse import Warehouse, finished_drops, record_finished
from chequered.sources.schemas import ddl_schema

KEY = ["race_year", "driver_name", "team", "driver_nationality"]
VALUES = ["total_points", "wins", "rank"]
HISTORY_DDL = ("race_year INT, driver_name STRING, team STRING, driver_nationality STRING, total_points DOUBLE, "
               "wins BIGINT, rank INT, valid_from STRING, valid_to STRING")
JOB = "standings_history"


def _stored(spark: SparkSession, path: str) -> DataFrame:
    schema = ddl_schema(HISTORY_DDL)
    return (read_table(spark, path, schema) if table_exists(spark, path)
            else spark.createDataFrame([], schema)).select(*schema.names)


def _standings_after(m: RacingData, seasons: list[int], since: str) -> tuple[DataFrame, DataFrame]:
    """Standings of these seasons after each drop from ``since`` on that touches them, and those drops (year, drop, next_drop)."""
    years = m.raw.races().where(F.col("year").isin(seasons)).select("raceId", F.col("year").alias("of_year"))
    changes = processed.result_changes(m.raw.results().join(years.select("raceId"), "raceId", "left_semi"))
    until = F.lead("changed_on").over(Window.partitionBy("race_id", "driver_id").orderBy("changed_on"))
    versions = changes.withColumn("until", until).join(years.withColumnRenamed("raceId", "race_id"), "race_id")
    drops = versions.where(F.col("changed_on") >= since).select("of_year", F.col("changed_on").alias("drop")).distinct()
    counted = versions.join(drops, "of_year").where(
        (F.col("changed_on") <= F.col("drop")) & (F.col("until").isNull() | (F.col("drop") < F.col("until"))))
    wide = presentation.race_results_rows(counted.withColumn("file_date", F.col("drop")), m.races, m.circuits, m.drivers,
                                          m.constructors).withColumnRenamed("result_file_date", "drop")
    following = F.lead("drop").over(Window.partitionBy("of_year").orderBy("drop"))
    return (presentation.driver_standings_rows(wide, "drop"),
            drops.select(F.col("of_year").alias("race_year"), "drop", following.alias("next_drop")))


def take_in_drops(spark: SparkSession, landing_dir: str, since: str, wh: Warehouse) -> None:
    """Bring the stored history up to date with all drops from ``since`` on; earlier drops are not worked out again.

    What the table says about that time is replaced, so a drop can be taken in
    again, or late. Only seasons that these drops touch are rewritten.
    """
    m, path = RacingData(spark, landing_dir), wh.presentation("driver_standings_history")
    late = m.raw.results().where(F.col("file_date") >= since).select("raceId").distinct()
    seasons = [r[0] for r in m.raw.races().join(late, "raceId", "left_semi").select("year").distinct().collect()]
    standings, drops = _standings_after(m, seasons, since)

    known = _stored(spark, path).where(F.col("race_year").isin(seasons) & (F.col("valid_from") < since))
    over = F.coalesce(F.col("valid_to") < since, F.lit(False))
    # What held before these drops goes in front of them, and may go on.
    first = drops.groupBy("race_year").agg(F.min("drop").alias("next_drop"))
    states = known.where(~over).join(first, "race_year").select(
        *KEY, *VALUES, F.col("valid_from").alias("drop"), F.lit("").alias("at"), "next_drop").unionByName(
        standings.join(drops, ["race_year", "drop"]).select(*KEY, *VALUES, "drop", F.col("drop").alias("at"), "next_drop"))
    in_order = Window.partitionBy(*KEY).orderBy("at")
    values = F.struct(*VALUES)
    goes_on = F.lag("next_drop").over(in_order).eqNullSafe(F.col("at")) & F.lag(values).over(in_order).eqNullSafe(values)
    runs = states.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("begins").over(in_order))
    periods = runs.groupBy(*KEY, *VALUES, "run").agg(
        F.min_by("drop", "at").alias("valid_from"), F.max_by("next_drop", "at").alias("valid_to")).drop("run")
    replace_groups(spark, cast_to(known.where(over).unionByName(periods), ddl_schema(HISTORY_DDL)), path, "race_year", seasons)


def driver_standings_history(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Driver standings as published after each drop, one row for as long as a driver's values stayed the same.

    The standings of any date are the rows with valid_from up to it and valid_to
    null or later. Drops that the warehouse's history has already are left out.
    """
    wh = Warehouse.for_session(spark, warehouse)
    drops = {r[0] for r in RacingData(spark, landing_dir).raw.results().select("file_date").distinct().collect()}
    new = sorted(drops - finished_drops(spark, wh, JOB))
    if new:
        take_in_drops(spark, landing_dir, new[0], wh)
        for file_date in new:
            record_finished(spark, wh, file_date, JOB)
    return _stored(spark, wh.presentation("driver_standings_history"))

"""Overtakes, found lap by lap in the recorded positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.plans import processed
from chequered.plans.model import RacingData


def overtakes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Who passed whom on which lap, and whether the passed driver lost the place through a pit stop.

    A pass needs both drivers' rows of this lap and the one before. ``in_pits`` is
    null for a race without any recorded stop. The cars on one lap of one race are
    compared inside one array, so only passes become rows.
    """
    m = RacingData(spark, landing_dir)
    by_driver = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    before = F.when(F.lag("lap").over(by_driver) == F.col("lap") - 1, F.lag("position").over(by_driver))
    laps = (m.lap_times.where("lap IS NOT NULL").select("race_id", "driver_id", "lap", "position", before.alias("before"))
            .where("position IS NOT NULL AND before IS NOT NULL"))
    field = laps.groupBy("race_id", "lap").agg(F.collect_list(F.struct("driver_id", "before", "position")).alias("field"))
    passed_by = lambda one: F.transform(
        F.filter("field", lambda other: (one["before"] > other["before"]) & (one["position"] < other["position"])),
        lambda other: F.struct(one["driver_id"].alias("driver_id"), other["driver_id"].alias("passed_driver_id")))
    passes = field.select("race_id", "lap", F.explode(F.flatten(F.transform("field", passed_by))).alias("p")).select(
        "race_id", "lap", "p.*")

    # A stop explains places lost on its own lap and on the next.
    stops = m.pit_stops.select("race_id", F.col("driver_id").alias("passed_driver_id"),
                               F.explode(F.array("lap", F.col("lap") + 1)).alias("lap")).distinct()
    recorded = m.pit_stops.select("race_id").distinct().withColumn("recorded", F.lit(True))
    return (passes.join(stops.withColumn("stopped", F.lit(True)), ["race_id", "passed_driver_id", "lap"], "left")
            .join(recorded, "race_id", "left")
            .select("race_id", "lap", "driver_id", "passed_driver_id",
                    F.when(F.col("recorded"), F.coalesce("stopped", F.lit(False))).alias("in_pits")))


# DuckDB check SQL: every two drivers of a race and lap are compared.
OVERTAKES_SQL = "WITH " + processed.LAPS_STORED_SQL + "," + processed.PITS_STORED_SQL + """,
moves AS (
  SELECT b.race_id, b.driver_id, b.lap, a.position AS before, b.position AS after
  FROM laps_stored a JOIN laps_stored b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap = a.lap + 1)
SELECT a.race_id, a.lap, a.driver_id, b.driver_id AS passed_driver_id,
  CASE WHEN a.race_id IN (SELECT race_id FROM pits_stored) THEN EXISTS (
    SELECT 1 FROM pits_stored p WHERE p.race_id = a.race_id AND p.driver_id = b.driver_id
      AND (p.lap = a.lap OR p.lap = a.lap - 1)) END AS in_pits
FROM moves a JOIN moves b ON a.race_id = b.race_id AND a.lap = b.lap AND a.before > b.before AND a.after < b.after
"""

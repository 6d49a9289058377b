"""Pit-stop and qualifying reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.functions.columns import lap_time_ms
from chequered.operators.dedupe import pick_one_per_key
from chequered.operators.ranking import rank_within
from chequered.plans import processed
from chequered.plans.model import RacingData


def pit_stop_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per race and driver: stops, total and fastest stop time, last lap stopped."""
    m = RacingData(spark, landing_dir)
    return m.pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"), F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"), F.max("lap").alias("last_lap"))


def pit_stints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each driver's race split into stints between pit stops.

    Stint j ends on the j-th distinct stop lap; the stint after the last stop
    runs to the driver's last stored lap and is left out when empty. Its end is
    NULL when the driver has no stored laps.
    """
    m = RacingData(spark, landing_dir)
    stop_laps = m.pit_stops.where(F.col("lap").isNotNull()).select("race_id", "driver_id", "lap").distinct()
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    closed = stop_laps.select(
        "race_id", "driver_id", F.row_number().over(w).cast("int").alias("stint"),
        F.coalesce(F.lag("lap").over(w) + 1, F.lit(1)).cast("int").alias("start_lap"),
        F.col("lap").cast("int").alias("end_lap"))
    stops = stop_laps.groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("_k"),
                                                          F.max("lap").alias("_last_stop"))
    drivers_in_pits = m.pit_stops.select("race_id", "driver_id").distinct()
    laps = m.lap_times.groupBy("race_id", "driver_id").agg(F.max("lap").alias("_max_lap"), F.lit(True).alias("_has_laps"))
    entries = drivers_in_pits.unionByName(m.lap_times.select("race_id", "driver_id")).distinct()
    last = (entries.join(stops, ["race_id", "driver_id"], "left").join(laps, ["race_id", "driver_id"], "left")
            .select("race_id", "driver_id",
                    (F.coalesce(F.col("_k"), F.lit(0)) + 1).cast("int").alias("stint"),
                    (F.coalesce(F.col("_last_stop"), F.lit(0)) + 1).cast("int").alias("start_lap"),
                    F.col("_max_lap").cast("int").alias("end_lap"), "_has_laps"))
    last = last.where(F.col("_has_laps").isNull() | (F.col("end_lap") >= F.col("start_lap"))).drop("_has_laps")
    stints = closed.unionByName(last)
    return stints.withColumn("laps", (F.col("end_lap") - F.col("start_lap") + 1).cast("int"))


def stint_pace_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How much a driver's lap times rise or fall per lap within each stint between pit stops.

    Slow for other reasons are lap 1, laps with a stop and the laps after those; they
    are left out. A stint needs five other laps. The trend is the slope of the
    least-squares line over lap numbers.
    """
    m = RacingData(spark, landing_dir)
    key = ["race_id", "driver_id", "lap"]
    stops = m.pit_stops.where("lap IS NOT NULL").select(*key, F.lit(True).alias("stopped")).distinct()
    laps = m.lap_times.select(*key, "milliseconds").join(stops, key, "full_outer")
    before = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    placed = laps.select(
        *key, "milliseconds", "stopped", (F.count("stopped").over(before) + 1).cast("int").alias("stint"),
        F.max(F.when(F.col("stopped"), F.col("lap"))).over(before).alias("last_stop"))
    steady = placed.where("lap > 1 AND stopped IS NULL AND milliseconds IS NOT NULL").where(
        F.coalesce(F.col("lap") > F.col("last_stop") + 1, F.lit(True)))
    return steady.groupBy("race_id", "driver_id", "stint").agg(
        F.count(F.lit(1)).alias("laps_used"), F.avg("milliseconds").alias("mean_ms"),
        F.regr_slope("milliseconds", "lap").alias("trend_ms")).where("laps_used >= 5")


def team_pit_stop_ranking(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Teams ranked within each season by their median pit-stop time, fastest first."""
    m = RacingData(spark, landing_dir)
    owners = m.results_with_races.select("race_id", "driver_id", "constructor_id", "race_year")
    stops = m.pit_stops.select("race_id", "driver_id", "milliseconds").join(owners, ["race_id", "driver_id"])
    agg = stops.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("stops"), F.percentile("milliseconds", 0.5).alias("median_ms"))
    return rank_within(agg, ["race_year"], [("median_ms", False)], "rank")


def qualifying_best_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each qualifying entry's session times in milliseconds, its best and the session it came from."""
    m = RacingData(spark, landing_dir)
    q = m.qualifying.select("qualify_id", "race_id", "driver_id",
                            *[lap_time_ms(s).cast("int").alias(f"{s}_ms") for s in ("q1", "q2", "q3")])
    best = F.least("q1_ms", "q2_ms", "q3_ms")
    session = (F.when(F.col("q3_ms") == best, "q3").when(F.col("q2_ms") == best, "q2")
               .when(F.col("q1_ms") == best, "q1"))
    return q.select("*", best.alias("best_ms"), session.alias("best_session"))


def qualifying_vs_result(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Where each driver qualified and started against where they finished."""
    m = RacingData(spark, landing_dir)
    quali = pick_one_per_key(m.qualifying.select("race_id", "driver_id", "qualify_id", "position"),
                             ["race_id", "driver_id"], by="qualify_id")
    res = m.current_results.select("race_id", "driver_id", "grid", F.col("position").alias("finish_position"))
    joined = res.join(quali.select("race_id", "driver_id", F.col("position").alias("quali_position")),
                      ["race_id", "driver_id"])
    gained = F.when(F.col("grid") != 0, F.col("grid") - F.col("finish_position"))
    return joined.select("race_id", "driver_id", "quali_position", "grid", "finish_position",
                         gained.cast("int").alias("places_gained"))


# ---------------------------------------------------------------- DuckDB check SQL
def _with_pits(body: str) -> str:
    return "WITH " + processed.PITS_STORED_SQL.strip() + "\n" + body


PIT_STOP_SUMMARY_SQL = _with_pits("""
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
  min(milliseconds) AS fastest_ms, max(lap) AS last_lap
FROM pits_stored GROUP BY race_id, driver_id
""")

PIT_STINTS_SQL = _with_pits(""",
laps AS (SELECT raceId AS race_id, driverId AS driver_id, max(lap) AS last_lap FROM lap_times GROUP BY ALL),
ends AS (
  SELECT DISTINCT race_id, driver_id, lap AS end_lap, false AS after_stops FROM pits_stored WHERE lap IS NOT NULL
  UNION ALL
  SELECT race_id, driver_id, last_lap, true FROM laps FULL JOIN (SELECT DISTINCT race_id, driver_id FROM pits_stored)
    USING (race_id, driver_id)),
stints AS (
  SELECT race_id, driver_id, row_number() OVER w AS stint, coalesce(lag(end_lap) OVER w + 1, 1) AS start_lap, end_lap
  FROM ends WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY after_stops, end_lap))
SELECT *, end_lap - start_lap + 1 AS laps FROM stints WHERE end_lap IS NULL OR end_lap >= start_lap
""")

TEAM_PIT_STOP_RANKING_SQL = "WITH " + processed.PITS_STORED_SQL.strip() + ",\n" + processed.RESULTS_LAYERS_SQL + """
SELECT *, rank() OVER (PARTITION BY race_year ORDER BY median_ms NULLS LAST) AS rank FROM (
  SELECT r.year AS race_year, cur.constructor_id, count(*) AS stops, quantile_cont(p.milliseconds, 0.5) AS median_ms
  FROM pits_stored p JOIN results_current cur USING (race_id, driver_id) JOIN races r ON r.raceId = p.race_id
  GROUP BY ALL)
"""

_SESSION_MS = r"""CASE WHEN regexp_full_match(trim({0}), '[0-9]+:[0-9]{{2}}[.][0-9]{{3}}') THEN
  CAST(split_part(trim({0}), ':', 1) AS INTEGER) * 60000
  + CAST(replace(split_part(trim({0}), ':', 2), '.', '') AS INTEGER) END AS {0}_ms"""

QUALIFYING_BEST_TIMES_SQL = "WITH " + processed.QUALIFYING_STORED_SQL.strip() + f"""
SELECT *, least(q1_ms, q2_ms, q3_ms) AS best_ms, CASE least(q1_ms, q2_ms, q3_ms) WHEN q3_ms THEN 'q3'
  WHEN q2_ms THEN 'q2' WHEN q1_ms THEN 'q1' END AS best_session
FROM (SELECT qualify_id, race_id, driver_id, {", ".join(_SESSION_MS.format(q) for q in ("q1", "q2", "q3"))}
      FROM qualifying_stored)
"""

QUALIFYING_VS_RESULT_SQL = "WITH " + processed.QUALIFYING_STORED_SQL.strip() + ",\n" + processed.RESULTS_LAYERS_SQL + """
SELECT race_id, driver_id, q.position AS quali_position, cur.grid, cur.position AS finish_position,
  CASE WHEN cur.grid <> 0 THEN cur.grid - cur.position END AS places_gained
FROM results_current cur JOIN (
  SELECT race_id, driver_id, position FROM qualifying_stored
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY qualify_id) = 1) q USING (race_id, driver_id)
"""

STINT_PACE_TREND_SQL = "WITH " + processed.LAPS_STORED_SQL + "," + processed.PITS_STORED_SQL + r"""
SELECT race_id, driver_id, stint, count(*) AS laps_used, avg(milliseconds) AS mean_ms,
  regr_slope(milliseconds, lap) AS trend_ms
FROM (SELECT l.*, CAST(1 + (SELECT count(DISTINCT p.lap) FROM pits_stored p WHERE p.race_id = l.race_id
                        AND p.driver_id = l.driver_id AND p.lap < l.lap) AS INTEGER) AS stint
      FROM laps_stored l WHERE l.lap > 1 AND NOT EXISTS (
        SELECT 1 FROM pits_stored p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap IN (l.lap, l.lap - 1)))
GROUP BY ALL HAVING count(*) >= 5
"""

"""Presentation tables: wide race results, scored finishes and season standings.

The joins put the results fact first and leave the strategy to Spark: small
dimension tables are broadcast by adaptive execution at run time, and a
dimension that has grown large is joined by shuffle instead, so no broadcast
is forced on a side whose size is not bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chequered.functions.columns import load_time, position_score, race_date
from chequered.operators.ranking import rank_scores_within, rank_within
from chequered.plans import processed

SCORED_COLUMNS = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
                  "calculated_points", "created_date", "updated_date", "scored_on"]


def race_results_rows(current: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                      constructors: DataFrame, at=None, kept: Sequence[str] = ()) -> DataFrame:
    """One wide row per current result with race, circuit country, driver and team.

    Inner joins: a result whose race, circuit, driver or team is unknown drops out.
    ``kept`` names further columns of the results that stay, at the end.
    """
    r = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                     race_date("race_timestamp").alias("race_date"), "circuit_id")
    c = circuits.select("circuit_id", F.col("country").alias("circuit_location"))
    d = drivers.select("driver_id", F.col("name").alias("driver_name"),
                       F.col("nationality").alias("driver_nationality"), F.col("number").alias("driver_number"))
    t = constructors.select("constructor_id", F.col("name").alias("team"))
    res = current.select("race_id", "driver_id", "constructor_id", "fastest_lap", "grid", "points",
                         F.col("time").alias("race_time"), "position",
                         F.col("file_date").alias("result_file_date"), *kept)
    joined = (res.join(r, "race_id").join(c, "circuit_id").join(d, "driver_id").join(t, "constructor_id"))
    return joined.select("race_id", "driver_id", "driver_name", "driver_nationality", "driver_number",
                         "fastest_lap", "grid", "points", "race_time", "race_year", "race_date", "race_name",
                         "circuit_location", "team", "position", "result_file_date",
                         load_time(at).alias("created_date"), *kept)


def scored_finishes(rows: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Top-ten finishes scored 11 minus position; official points truncated to an integer.

    No circuit join: a race at an unknown circuit still counts here.
    """
    top = rows.where(F.col("position").between(1, 10)).select(
        "race_id", "driver_id", "constructor_id", "position", "points", "file_date")
    joined = (top.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
                 .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
                 .join(races.select("race_id", "race_year"), "race_id"))
    return joined.select("race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                         F.col("points").cast("int").alias("points"),
                         position_score("position").cast("int").alias("calculated_points"),
                         "file_date")


def qualifying_versions(batch_rows: DataFrame, races: DataFrame, drivers: DataFrame,
                        constructors: DataFrame) -> DataFrame:
    """Each batch's version of a (driver, race) key and whether it qualified for scoring."""
    v = batch_rows.select("race_id", "driver_id", "constructor_id", "position", "file_date")
    v = (v.join(drivers.select("driver_id", F.lit(True).alias("_d")), "driver_id", "left")
          .join(constructors.select("constructor_id", F.lit(True).alias("_c")), "constructor_id", "left")
          .join(races.select("race_id", F.lit(True).alias("_r")), "race_id", "left"))
    ok = (F.col("position").between(1, 10) & F.col("_d").isNotNull() & F.col("_c").isNotNull()
          & F.col("_r").isNotNull())
    return v.select("race_id", "driver_id", "file_date", F.coalesce(ok, F.lit(False)).alias("qualified"))


def scored_finishes_rebuilt(raw_results: DataFrame, current: DataFrame, races: DataFrame, drivers: DataFrame,
                            constructors: DataFrame, at=None) -> DataFrame:
    """calculated_race_results as batch-by-batch partial upserts leave it, computed in one pass.

    A key carries an ``updated_date`` when its latest version and the version
    before it both qualified (a match updated it); otherwise it was last inserted.
    ``scored_on`` is the batch that the latest version came with.
    """
    now = load_time(at)
    final = scored_finishes(current, races, drivers, constructors).drop("file_date")
    changes = processed.result_changes(raw_results).withColumn("file_date", F.col("changed_on"))
    versions = qualifying_versions(changes, races, drivers, constructors)
    by_key = Window.partitionBy("driver_id", "race_id").orderBy("file_date")
    history = (versions.withColumn("_prev", F.lag("qualified").over(by_key))
                       .withColumn("_last", F.lead("file_date").over(by_key).isNull())
                       .where("_last")
                       .select("driver_id", "race_id", F.col("file_date").alias("scored_on"),
                               (F.col("qualified") & F.coalesce(F.col("_prev"), F.lit(False))).alias("_updated")))
    out = final.join(history, ["driver_id", "race_id"], "left")
    return out.select(*[c for c in final.columns],
                      now.alias("created_date"),
                      F.when(F.col("_updated"), now).cast("timestamp").alias("updated_date"), "scored_on").select(*SCORED_COLUMNS)


# ---------------------------------------------------------------- standings


def _points_and_wins(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("points").alias("total_points"),
        F.count(F.when(F.col("position") == 1, F.lit(1))).alias("wins"))


def driver_standings_rows(race_results: DataFrame, *versions: str) -> DataFrame:
    """Points, wins and season rank per season, driver name, team and nationality; for each of the ``versions`` apart."""
    totals = _points_and_wins(race_results, ["race_year", "driver_name", "team", "driver_nationality", *versions])
    return rank_scores_within(totals, ["race_year", *versions], [("total_points", True), ("wins", True)], "rank")


def constructor_standings_rows(race_results: DataFrame) -> DataFrame:
    """Points, wins and season rank per season and team name."""
    totals = _points_and_wins(race_results, ["race_year", "team"])
    return rank_within(totals, ["race_year"], [("total_points", True), ("wins", True)], "rank")


def race_classification_rows(race_results: DataFrame, race_year: int, race_name: str) -> DataFrame:
    """One season's race (by exact name) as classified: most points first, NULL points last."""
    return (race_results.where((F.col("race_year") == F.lit(race_year)) & (F.col("race_name") == F.lit(race_name)))
            .drop("created_date").orderBy(F.col("points").desc_nulls_last()))


def race_calendar_rows(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each race at a known circuit with its parsed start date and the circuit's place."""
    c = circuits.select("circuit_id", F.col("name").alias("circuit_name"),
                        F.col("country").alias("circuit_location"), "latitude", "longitude")
    return races.join(c, "circuit_id").select(
        "race_id", "race_year", "round", F.col("name").alias("race_name"),
        race_date("race_timestamp").alias("race_date"), "circuit_name", "circuit_location", "latitude",
        "longitude")


# ---------------------------------------------------------------- DuckDB check SQL
# DuckDB SQL (common table expressions, after processed.RESULTS_LAYERS_SQL):
# the wide race results and the scored top-ten finishes.
RACE_RESULTS_SQL = r"""
race_results AS (
  SELECT cur.race_id, cur.driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
    d.nationality AS driver_nationality, d.number AS driver_number, cur.fastest_lap, cur.grid, cur.points,
    cur.time AS race_time, r.year AS race_year,
    CASE WHEN regexp_matches(r.time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$') AND regexp_matches(r.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN CAST(TRY_STRPTIME(r.date || ' ' || r.time, '%Y-%m-%d %H:%M:%S') AS DATE) END AS race_date,
    r.name AS race_name, c.country AS circuit_location, t.name AS team, cur.position,
    cur.file_date AS result_file_date
  FROM results_current cur
  JOIN races r ON r.raceId = cur.race_id
  JOIN circuits c ON c.circuitId = r.circuitId
  JOIN drivers d ON d.driverId = cur.driver_id
  JOIN constructors t ON t.constructorId = cur.constructor_id
)
"""

SCORED_FINISHES_SQL = r"""
scored AS (
  SELECT r.year AS race_year, t.name AS team_name, cur.driver_id,
    d.name.forename || ' ' || d.name.surname AS driver_name, cur.race_id, cur.position,
    CAST(trunc(cur.points) AS INTEGER) AS points, 11 - cur.position AS calculated_points
  FROM results_current cur
  JOIN drivers d ON d.driverId = cur.driver_id
  JOIN constructors t ON t.constructorId = cur.constructor_id
  JOIN races r ON r.raceId = cur.race_id
  WHERE cur.position BETWEEN 1 AND 10
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


RACE_RESULTS_TABLE_SQL = _with(processed.RESULTS_LAYERS_SQL, RACE_RESULTS_SQL) + \
    "SELECT * FROM race_results"

CALCULATED_RACE_RESULTS_SQL = _with(processed.RESULTS_LAYERS_SQL, SCORED_FINISHES_SQL) + \
    "SELECT * FROM scored"

DRIVER_STANDINGS_SQL = _with(processed.RESULTS_LAYERS_SQL, RACE_RESULTS_SQL) + r"""
SELECT race_year, driver_name, team, driver_nationality, total_points, wins,
  CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM (SELECT race_year, driver_name, team, driver_nationality, sum(points) AS total_points,
        CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
      FROM race_results GROUP BY ALL)
"""

CONSTRUCTOR_STANDINGS_SQL = _with(processed.RESULTS_LAYERS_SQL, RACE_RESULTS_SQL) + r"""
SELECT race_year, team, total_points, wins,
  CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM (SELECT race_year, team, sum(points) AS total_points,
        CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
      FROM race_results GROUP BY ALL)
"""

RACE_CALENDAR_SQL = r"""
SELECT r.raceId AS race_id, r.year AS race_year, r.round, r.name AS race_name,
  CASE WHEN regexp_matches(r.time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$') AND regexp_matches(r.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    THEN CAST(TRY_STRPTIME(r.date || ' ' || r.time, '%Y-%m-%d %H:%M:%S') AS DATE) END AS race_date,
  c.name AS circuit_name, c.country AS circuit_location, c.lat AS latitude, c.lng AS longitude
FROM races r JOIN circuits c ON c.circuitId = r.circuitId
"""

NATIONALITY_POINTS_ROLLUP_SQL = _with(processed.RESULTS_LAYERS_SQL, RACE_RESULTS_SQL) + r"""
SELECT 0 AS level, race_year, driver_nationality, count(*) AS entries, sum(points) AS total_points
FROM race_results GROUP BY race_year, driver_nationality
UNION ALL SELECT 1, race_year, NULL, count(*), sum(points) FROM race_results GROUP BY race_year
UNION ALL SELECT 2, NULL, NULL, count(*), sum(points) FROM race_results
"""

RACE_CLASSIFICATION_SQL = _with(processed.RESULTS_LAYERS_SQL, RACE_RESULTS_SQL) + r"""
SELECT * FROM race_results WHERE race_year = (SELECT max(year) FROM races) AND race_name = (
  SELECT name FROM races WHERE year = (SELECT max(year) FROM races) ORDER BY raceId LIMIT 1)
"""

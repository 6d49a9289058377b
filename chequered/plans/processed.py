"""Processed tables built from raw feeds.

Each builder is a pure DataFrame function: snake_case names, typed columns,
the batch date and the load time. The batch feeds have two forms:

* ``*_batch`` cleans one batch (or many, keyed by ``file_date``) the way a load
  does before its upsert;
* ``stored_*`` gives the table an ordered sequence of upserts would leave
  behind, computed in one pass: per merge key the version from the latest
  batch. Replaying batches one by one and rebuilding give the same rows.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequered.functions.columns import (double_or_null, full_name, int_or_null, load_time,
                                         race_timestamp)
from chequered.operators.dedupe import pick_one_per_key

RESULTS_KEY = ("result_id", "race_id")
PIT_STOPS_KEY = ("race_id", "driver_id", "stop")
LAP_TIMES_KEY = ("race_id", "driver_id", "lap")
QUALIFYING_KEY = ("qualify_id", "race_id")

# Laps that a task deduplicates and orders at once; they take about 200 MB of memory.
LAPS_IN_A_TASK = 500_000


def _stamp(file_date: str | Column, at) -> list[Column]:
    fd = F.lit(file_date) if isinstance(file_date, str) else file_date
    return [fd.cast("string").alias("file_date"), load_time(at).alias("ingestion_date")]


# ---------------------------------------------------------------- snapshots


def circuits_table(raw: DataFrame, file_date: str, at=None) -> DataFrame:
    """Circuits with spelled-out coordinates; text copied byte for byte, URL dropped."""
    return raw.select(
        F.col("circuitId").alias("circuit_id"), F.col("circuitRef").alias("circuit_ref"),
        "name", "location", "country",
        F.col("lat").alias("latitude"), F.col("lng").alias("longitude"), F.col("alt").alias("altitude"),
        *_stamp(file_date, at))


def races_table(raw: DataFrame, file_date: str, at=None) -> DataFrame:
    """Races with date and start time folded into one timestamp (NULL when either is unusable)."""
    return raw.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
        F.col("circuitId").alias("circuit_id"), "name",
        race_timestamp("date", "time").alias("race_timestamp"),
        *_stamp(file_date, at))


def constructors_table(raw: DataFrame, file_date: str, at=None) -> DataFrame:
    """Teams without the URL."""
    return raw.select(
        F.col("constructorId").alias("constructor_id"), F.col("constructorRef").alias("constructor_ref"),
        "name", "nationality", *_stamp(file_date, at))


def drivers_table(raw: DataFrame, file_date: str, at=None) -> DataFrame:
    """Drivers with the nested name flattened to one full name, URL dropped."""
    return raw.select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"), "number", "code",
        full_name("name").alias("name"), "dob", "nationality", *_stamp(file_date, at))


# ---------------------------------------------------------------- results


def results_typed(raw: DataFrame, at=None) -> DataFrame:
    """Raw result rows renamed and typed; the status id is dropped.

    Integer text becomes an integer, numeric speed text a double; the missing
    marker, empty or other text becomes NULL. Lap and race time text stays text.
    """
    return raw.select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        "number", "grid",
        int_or_null("position").alias("position"),
        F.col("positionText").alias("position_text"),
        F.col("positionOrder").alias("position_order"),
        "points", "laps", "time",
        int_or_null("milliseconds", "bigint").alias("milliseconds"),
        int_or_null("fastestLap").alias("fastest_lap"),
        int_or_null("rank").alias("rank"),
        F.col("fastestLapTime").alias("fastest_lap_time"),
        double_or_null("fastestLapSpeed").alias("fastest_lap_speed"),
        F.col("file_date").cast("string").alias("file_date"),
        load_time(at).alias("ingestion_date"))


def results_batch(raw: DataFrame, at=None) -> DataFrame:
    """Typed result rows with each batch deduplicated: per race, driver and batch the lowest result id."""
    return pick_one_per_key(results_typed(raw, at), ["race_id", "driver_id", "file_date"], by="result_id")


def _results_by_race(raw: DataFrame, at=None) -> DataFrame:
    typed = results_typed(raw, at).repartition("race_id")
    return pick_one_per_key(typed, ["race_id", "driver_id", "file_date"], by="result_id")


def result_changes(raw: DataFrame, at=None) -> DataFrame:
    """What each batch changes in the current results: at most one row per race, driver and batch (``changed_on``).

    The row is the result that counts from that batch on, which is the batch's own
    unless a lower result id counts already. When a batch gives a result id to
    another driver, the driver who held it gets a row too: the result that now
    counts for them, or one with only race, driver and batch if none is left.
    """
    pair = ["race_id", "driver_id"]
    versions = Window.partitionBy("race_id", "result_id").orderBy("file_date")
    rows = _results_by_race(raw, at).withColumns({
        "_until": F.lead("file_date").over(versions), "_next_driver": F.lead("driver_id").over(versions)})
    moved = F.col("_until").isNotNull() & ~F.col("driver_id").eqNullSafe(F.col("_next_driver"))
    came = F.struct(F.col("file_date").alias("changed_on"), F.lit(False).alias("lost"))
    went = F.struct(F.col("_until").alias("changed_on"), F.lit(True).alias("lost"))
    events = (rows.select(*pair, F.explode(F.when(moved, F.array(came, went)).otherwise(F.array(came))).alias("e"))
              .groupBy(*pair, F.col("e.changed_on").alias("changed_on")).agg(F.max("e.lost").alias("_lost")))
    e, r = events.alias("e"), rows.drop("_next_driver").alias("r")
    stored = (F.col("r.file_date") <= F.col("e.changed_on")) & (
        F.col("r._until").isNull() | (F.col("e.changed_on") < F.col("r._until")))
    same = F.col("e.race_id").eqNullSafe(F.col("r.race_id")) & F.col("e.driver_id").eqNullSafe(F.col("r.driver_id"))
    columns = [c for c in rows.columns if not c.startswith("_")]
    held = e.join(r, same & stored, "left").select(
        *[F.col(f"{'e' if c in pair else 'r'}.{c}").alias(c) for c in columns], "e.changed_on", "e._lost")
    counts = pick_one_per_key(held, [*pair, "changed_on", "_lost"], by="result_id")
    return counts.where(F.col("_lost") | (F.col("file_date") == F.col("changed_on"))).select(*columns, "changed_on")


def stored_results(raw: DataFrame, at=None) -> DataFrame:
    """The processed results table after loading every batch in date order.

    Every key used on the way (race and driver per batch, result and race,
    race and driver) contains the race id, so the rows are clustered by race
    once and the deduplication steps that follow need no further shuffle.
    """
    return pick_one_per_key(_results_by_race(raw, at), list(RESULTS_KEY), by="file_date", highest=True)


def current_results(stored: DataFrame) -> DataFrame:
    """The result that counts for each race and driver: the lowest stored result id."""
    return pick_one_per_key(stored, ["race_id", "driver_id"], by="result_id")


# ---------------------------------------------------------------- other batch feeds


def _laps_by_race(rows: DataFrame) -> DataFrame:
    """Lap rows clustered by race, in so many parts that one holds about LAPS_IN_A_TASK, however many there are."""
    # With a number given, Spark does not merge parts into larger ones.
    parts = max(ceil(rows.count() / LAPS_IN_A_TASK), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(parts, "race_id")


def lap_times_batch(raw: DataFrame, at=None) -> DataFrame:
    """Lap rows renamed and clustered by race; exact repeats within a batch count once."""
    rows = raw.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "position", "time",
        "milliseconds", F.col("file_date").cast("string").alias("file_date"))
    return _laps_by_race(rows).distinct().withColumn("ingestion_date", load_time(at))


def stored_lap_times(raw: DataFrame, at=None) -> DataFrame:
    """The processed lap_times table after every batch: per race, driver and lap the latest batch's row.

    Rows are clustered by race once, which also serves the reports' grouping by race
    and driver or by race and lap. Batch dates are compared as dates, not as text,
    so that Spark can deduplicate by hashing instead of sorting.
    """
    rows = raw.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "position", "time",
        "milliseconds", F.col("file_date").try_cast("date").alias("file_date"))
    latest = pick_one_per_key(_laps_by_race(rows), list(LAP_TIMES_KEY), by="file_date", highest=True)
    return latest.withColumn("file_date", F.col("file_date").cast("string")).withColumn("ingestion_date", load_time(at))


def pit_stops_batch(raw: DataFrame, at=None) -> DataFrame:
    """Pit-stop rows renamed; exact repeats within a batch count once."""
    return raw.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "lap", "time",
        "duration", "milliseconds", F.col("file_date").cast("string").alias("file_date")).distinct().withColumn(
        "ingestion_date", load_time(at))


def stored_pit_stops(raw: DataFrame, at=None) -> DataFrame:
    """The processed pit_stops table after every batch: per race, driver and stop the latest row."""
    rows = raw.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "lap", "time",
        "duration", "milliseconds", F.col("file_date").cast("string").alias("file_date"))
    return pick_one_per_key(rows, list(PIT_STOPS_KEY), by="file_date", highest=True).withColumn(
        "ingestion_date", load_time(at))


def qualifying_batch(raw: DataFrame, at=None) -> DataFrame:
    """Qualifying rows renamed; session time text is kept as it is, missing marker included."""
    return raw.select(
        F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        "number", "position", "q1", "q2", "q3",
        F.col("file_date").cast("string").alias("file_date"), load_time(at).alias("ingestion_date"))


def stored_qualifying(raw: DataFrame, at=None) -> DataFrame:
    """The processed qualifying table after every batch: per entry and race the latest row."""
    rows = qualifying_batch(raw, at).drop("ingestion_date")
    return pick_one_per_key(rows, list(QUALIFYING_KEY), by="file_date", highest=True).withColumn(
        "ingestion_date", load_time(at))


# ---------------------------------------------------------------- DuckDB check SQL
# DuckDB SQL over the raw feeds registered as views under their own names. Each
# constant is a list of common table expressions that later queries build on:
# typed, batch-deduplicated, stored and current results.
RESULTS_LAYERS_SQL = r"""
results_typed AS (
  SELECT DISTINCT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
    constructorId AS constructor_id, number, grid,
    CASE WHEN regexp_matches(trim(position), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(position) AS INTEGER) END
      AS position,
    positionText AS position_text, positionOrder AS position_order, points, laps, time,
    CASE WHEN regexp_matches(trim(milliseconds), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(milliseconds) AS BIGINT) END
      AS milliseconds,
    CASE WHEN regexp_matches(trim(fastestLap), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(fastestLap) AS INTEGER) END
      AS fastest_lap,
    CASE WHEN regexp_matches(trim(rank), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(rank) AS INTEGER) END AS rank,
    fastestLapTime AS fastest_lap_time,
    TRY_CAST(trim(fastestLapSpeed) AS DOUBLE) AS fastest_lap_speed,
    file_date
  FROM results
),
results_batch AS (
  SELECT * FROM results_typed
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, file_date ORDER BY result_id) = 1
),
results_stored AS (
  SELECT * FROM results_batch
  QUALIFY row_number() OVER (PARTITION BY result_id, race_id ORDER BY file_date DESC) = 1
),
results_current AS (
  SELECT * FROM results_stored
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1
)
"""

LAPS_STORED_SQL = r"""
laps_stored AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
  FROM (SELECT DISTINCT * FROM lap_times)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
)
"""

PITS_STORED_SQL = r"""
pits_stored AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date
  FROM (SELECT DISTINCT * FROM pit_stops)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
)
"""

QUALIFYING_STORED_SQL = r"""
qualifying_stored AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
    number, position, q1, q2, q3, file_date
  FROM (SELECT DISTINCT * FROM qualifying)
  QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
)
"""

"""What was known before a race, and what it says about the rest of a season."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.plans import processed
from chequered.plans.model import RacingData

RECENT_RACES = 5
# Sizes that points of a season can all be multiples of, in thousandths, the largest first.
POINT_UNITS = (1000, 500, 250, 100, 50, 10, 5, 1)
# Season endings less likely than e to the power of -41 (10 to the power of -18) are not told apart from impossible ones.
UNLIKELY = 41.0
LEAST = 1e-300  # stands for a chance of 0 where its logarithm is needed


# ---------------------------------------------------------------- form before a race


def pre_race_form(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per entry with the record of its driver and team before race day, to learn predictions from.

    Only results of earlier dates count, so that races of one day do not know each
    other and later results change no row.
    """
    entries = RacingData(spark, landing_dir).results_with_races.select(
        "race_id", "driver_id", "constructor_id", "race_year", "circuit_id", "race_date_text", "position",
        F.coalesce("points", F.lit(0.0)).alias("points"))
    date = "race_date_text"

    def add_before(rows: DataFrame, keys: list[str], of_day: list[Column], before: dict[str, Column], days: int | None = None) -> DataFrame:
        """Join what ``before`` makes of the group's earlier race days; each day is first summed up to one row."""
        earlier = Window.partitionBy(*keys).orderBy(date).rowsBetween(Window.unboundedPreceding if days is None else -days, -1)
        known = entries.groupBy(*keys, date).agg(*of_day).select(
            *(F.col(key).alias(f"_{key}") for key in [*keys, date]), *(c.over(earlier).alias(name) for name, c in before.items()))
        same = F.lit(True)
        for key in [*keys, date]:
            same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
        return rows.join(known, same).drop(*(f"_{key}" for key in [*keys, date]))

    latest = lambda results: F.slice(F.sort_array(results, asc=False), 1, RECENT_RACES)
    starts, points = F.count(F.lit(1)).alias("n"), F.sum("points").alias("day_points")
    rows = add_before(entries, ["driver_id"], [starts, F.count(F.when(F.col("position") == 1, 1)).alias("won")],
                      {"starts": F.sum("n"), "wins": F.sum("won")})
    # So many earlier race days hold at least as many results.
    rows = add_before(rows, ["driver_id"], [latest(F.collect_list(F.struct(date, "race_id", "points"))).alias("results")],
                      {"recent": F.collect_list("results")}, RECENT_RACES)
    rows = add_before(rows, ["driver_id", "race_year"], [points], {"season_points": F.sum("day_points")})
    rows = add_before(rows, ["constructor_id", "race_year"], [points], {"team_season_points": F.sum("day_points")})
    rows = add_before(rows, ["driver_id", "circuit_id"], [starts, F.min("position").alias("best")],
                      {"circuit_starts": F.sum("n"), "circuit_best": F.min("best")})
    rows = rows.withColumn("recent", latest(F.flatten("recent"))["points"])
    mean = F.when(F.size("recent") > 0, F.aggregate("recent", F.lit(0.0), lambda a, p: a + p) / F.size("recent"))
    or_none = lambda name, none: F.coalesce(name, F.lit(none)).alias(name)
    return rows.select(
        "race_id", "driver_id", "race_year", or_none("starts", 0), or_none("wins", 0), mean.alias("recent_points"),
        or_none("season_points", 0.0), or_none("team_season_points", 0.0), or_none("circuit_starts", 0), "circuit_best")


# ---------------------------------------------------------------- chances of the title at half-time


def _endings(so_far: int, scores: np.ndarray, races: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Chances of ending a season on low, low + 1, ... high points, and on at most as many.

    Each open race adds one of ``scores``, all equally likely. The transform of a sum's
    distribution is the product of the transforms, here one to the power of ``races``.
    """
    worst = int(scores.min())
    one_race = np.bincount(scores - worst) / len(scores)
    length = races * (len(one_race) - 1) + 1
    size = 1 << length.bit_length()
    chances = np.maximum(np.fft.irfft(np.fft.rfft(one_race, size) ** races, size)[:length], 0.0)
    at = np.arange(low, high + 1) - (so_far + races * worst)
    inside = (at >= 0) & (at < len(chances))
    exactly = np.where(inside, chances[np.clip(at, 0, len(chances) - 1)], 0.0)
    at_most = np.where(at < 0, 0.0, np.cumsum(chances)[np.clip(at, 0, len(chances) - 1)])
    return exactly, np.minimum(at_most, 1.0)


def _ending_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            scores = np.append(np.asarray(row.scores, dtype=np.int64), np.zeros(row.missed, dtype=np.int64))
            exactly, at_most = _endings(row.so_far, scores, row.open_races, row.low, row.high)
            yield pd.DataFrame({"race_year": row.race_year, "driver_id": row.driver_id,
                                "cell": np.arange(len(exactly)), "exactly": exactly, "log_at_most": np.log(np.maximum(at_most, LEAST))})


def title_odds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each driver's chance of ending a season on most points, judged at half-time by their scores so far.

    In each open race a driver scores what they did in one race of the first half,
    missed ones included. The chances are not simulated: the distribution of a driver's
    final points is worked out by itself, and one ends on top with x points if all
    others end on x at most. Only drivers who can still reach the least that the
    leader will have take part; the others' chance is 0. Bernstein's inequality bounds
    what each can reach and will have, up to a chance too small for a double to show
    in the result, so that long seasons need few different endings.
    """
    results = RacingData(spark, landing_dir).results_with_races.select(
        "race_year", "race_id", "race_date_text", "driver_id", F.coalesce("points", F.lit(0.0)).alias("points"))
    in_order = Window.partitionBy("race_year").orderBy("race_date_text", "race_id")
    races = results.select("race_year", "race_id", "race_date_text").distinct().select(
        "race_year", "race_id", F.row_number().over(in_order).alias("number"),
        F.count(F.lit(1)).over(Window.partitionBy("race_year")).alias("races"))
    run = F.ceil(F.col("races") / 2).cast("int")
    half = results.join(races, ["race_year", "race_id"]).where(F.col("number") <= run)

    milli = F.round(F.col("points") * 1000).cast("long")
    drivers = half.groupBy("race_year", "driver_id").agg(
        F.sum("points").alias("points"), F.collect_list(milli).alias("scores"), F.max(run).alias("run"),
        F.max(F.col("races") - run).cast("int").alias("open_races"))
    season = Window.partitionBy("race_year")
    fits = lambda unit: F.min(F.forall("scores", lambda s: s % unit == 0)).over(season)
    unit = F.coalesce(*(F.when(fits(u), F.lit(u)) for u in POINT_UNITS))
    counted = drivers.withColumn("unit", unit).withColumns({
        "scores": F.transform("scores", lambda s: (s / F.col("unit")).cast("long")), "missed": F.col("run") - F.size("scores")})
    total = lambda of: F.aggregate("scores", F.lit(0).cast("long"), lambda a, s: a + of(s))
    or_missed = lambda pick, score: F.when(F.col("missed") > 0, pick(score, F.lit(0))).otherwise(score)
    counted = counted.withColumns({
        "so_far": total(lambda s: s), "squares": total(lambda s: s * s),
        "best": or_missed(F.greatest, F.array_max("scores")), "worst": or_missed(F.least, F.array_min("scores"))})
    mean = F.col("so_far") / F.col("run")
    variance = F.greatest(F.col("squares") / F.col("run") - mean * mean, F.lit(0.0))
    third = (F.col("best") - F.col("worst")) * UNLIKELY / 3
    spread = third + F.sqrt(third * third + 2 * UNLIKELY * F.col("open_races") * variance)
    expected = F.col("so_far") + F.col("open_races") * mean
    counted = counted.withColumns({
        "most": F.least(F.col("so_far") + F.col("open_races") * F.col("best"), F.ceil(expected + spread)),
        "least": F.greatest(F.col("so_far") + F.col("open_races") * F.col("worst"), F.floor(expected - spread))})
    counted = counted.withColumns({"low": F.max("least").over(season), "high": F.max("most").over(season)})
    cells = counted.where("most >= low").select(
        "race_year", "driver_id", "so_far", "scores", "missed", "open_races", "low", "high").mapInPandas(
        _ending_cells, "race_year int, driver_id long, cell long, exactly double, log_at_most double")
    everyone = F.sum("log_at_most").over(Window.partitionBy("race_year", "cell"))
    chances = cells.withColumn("others", everyone - F.col("log_at_most")).groupBy("race_year", "driver_id").agg(
        F.sum(F.col("exactly") * F.exp("others")).alias("chance"))
    return drivers.select("race_year", "driver_id", "points").join(chances, ["race_year", "driver_id"], "left").select(
        "race_year", "driver_id", "points", F.least(F.lit(1.0), F.coalesce("chance", F.lit(0.0))).alias("win_chance"))


# DuckDB check SQL: every entry looks its earlier results up by itself.
PRE_RACE_FORM_SQL = "WITH " + processed.RESULTS_LAYERS_SQL + """,
e AS (
  SELECT c.race_id, c.driver_id, c.constructor_id, c.position, coalesce(c.points, 0) AS points, r.year, r.date, r.circuitId
  FROM results_current c JOIN races r ON r.raceId = c.race_id)
SELECT e.race_id, e.driver_id, e.year AS race_year, count(p.race_id) AS starts,
  count(*) FILTER (WHERE p.position = 1) AS wins,
  list_avg(list(p.points ORDER BY p.date DESC, p.race_id DESC) FILTER (WHERE p.race_id IS NOT NULL)[1:5]) AS recent_points,
  coalesce(sum(p.points) FILTER (WHERE p.year = e.year), 0) AS season_points,
  coalesce((SELECT sum(t.points) FROM e t WHERE t.constructor_id = e.constructor_id AND t.year = e.year
            AND t.date < e.date), 0) AS team_season_points,
  count(*) FILTER (WHERE p.circuitId = e.circuitId) AS circuit_starts,
  min(p.position) FILTER (WHERE p.circuitId = e.circuitId) AS circuit_best
FROM e LEFT JOIN e p ON p.driver_id = e.driver_id AND p.date < e.date
GROUP BY e.race_id, e.driver_id, e.year, e.constructor_id, e.date
"""

"""Lap-time reports over the stored lap rows (one per race, driver and lap; latest batch wins).

Lap rows are by far the largest feed, and one driver can own a large share of
them, so nothing here groups by driver alone: windows are keyed by race and
driver (a few dozen laps each), and per-race or per-circuit minima are found
with an aggregation and joined back on (key, milliseconds), which spreads the
join over lap times instead of sending a whole circuit to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.functions.columns import lap_time_ms
from chequered.plans.model import RacingData

# Percentile estimates: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 2000
# A driver is listed when its share of raw lap rows reaches this value.
HEAVY_HITTER_SHARE = 0.045
OUTLIER_MIN_LAPS = 5
OUTLIER_MADS = 5


def _laps_with_circuit(m: RacingData) -> DataFrame:
    races = m.raw.races().select(F.col("raceId").alias("race_id"), F.col("circuitId").alias("circuit_id"),
                                 F.col("year").alias("race_year"))
    return m.lap_times.join(races, "race_id")


def lap_time_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per race and driver: laps, best, mean, median and total lap time."""
    m = RacingData(spark, landing_dir)
    return m.lap_times.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"), F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"), F.percentile("milliseconds", 0.5).alias("median_ms"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"))


def fastest_lap_per_race(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The fastest lap of every race (all tied laps kept)."""
    m = RacingData(spark, landing_dir)
    laps = m.lap_times.select("race_id", "driver_id", "lap", "milliseconds")
    best = laps.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    return laps.join(best, ["race_id", "milliseconds"]).select("race_id", "driver_id", "lap", "milliseconds")


def circuit_lap_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The fastest stored lap ever at each circuit, with driver, race and season (ties kept)."""
    m = RacingData(spark, landing_dir)
    laps = _laps_with_circuit(m).select("circuit_id", "race_id", "driver_id", "lap", "race_year", "milliseconds")
    best = laps.groupBy("circuit_id").agg(F.min("milliseconds").alias("milliseconds"))
    return laps.join(best, ["circuit_id", "milliseconds"]).select(
        "circuit_id", "race_id", "driver_id", "lap", "race_year", "milliseconds")


def laps_led(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per race and driver: stored laps recorded in first place."""
    m = RacingData(spark, landing_dir)
    return (m.lap_times.where(F.col("position") == 1).groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps_led")))


def position_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Places gained and lost lap over lap by each driver in each race."""
    m = RacingData(spark, landing_dir)
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    laps = m.lap_times.select("race_id", "driver_id", "lap", "position")
    prev_lap, prev_pos = F.lag("lap").over(w), F.lag("position").over(w)
    d = F.when(prev_lap == F.col("lap") - 1, prev_pos - F.col("position"))
    moves = laps.withColumn("_d", d)
    return moves.groupBy("race_id", "driver_id").agg(
        F.coalesce(F.sum(F.when(F.col("_d") > 0, F.col("_d"))), F.lit(0)).cast("bigint").alias("gained"),
        F.coalesce(F.sum(F.when(F.col("_d") < 0, -F.col("_d"))), F.lit(0)).cast("bigint").alias("lost"))


def gap_to_leader(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Running race time after every lap and the gap to the best running time on that lap.

    The running time is known only when every lap up to this one is stored with a time.
    """
    m = RacingData(spark, landing_dir)
    upto = (Window.partitionBy("race_id", "driver_id").orderBy("lap")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    laps = m.lap_times.select("race_id", "driver_id", "lap", "milliseconds")
    timed = F.count("milliseconds").over(upto)
    cum = laps.withColumn("cumulative_ms", F.when(
        (F.col("lap") >= 1) & (timed == F.col("lap")) & (F.min("lap").over(upto) == 1),
        F.sum("milliseconds").over(upto).cast("bigint")))
    on_lap = Window.partitionBy("race_id", "lap")
    return cum.select("race_id", "driver_id", "lap", "cumulative_ms",
                      (F.col("cumulative_ms") - F.min("cumulative_ms").over(on_lap)).alias("gap_ms"))


def lap_time_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Laps slower than the driver's median in that race by more than five median absolute deviations."""
    m = RacingData(spark, landing_dir)
    per_driver = Window.partitionBy("race_id", "driver_id")
    laps = m.lap_times.where(F.col("milliseconds").isNotNull()).select("race_id", "driver_id", "lap",
                                                                          "milliseconds")
    with_median = laps.withColumn("median_ms", F.percentile("milliseconds", 0.5).over(per_driver)).withColumn(
        "_n", F.count(F.lit(1)).over(per_driver))
    with_mad = with_median.withColumn(
        "mad_ms", F.percentile(F.abs(F.col("milliseconds") - F.col("median_ms")), 0.5).over(per_driver))
    return with_mad.where((F.col("_n") >= OUTLIER_MIN_LAPS) & (F.col("mad_ms") > 0)
                          & (F.col("milliseconds") > F.col("median_ms") + OUTLIER_MADS * F.col("mad_ms"))).select(
        "race_id", "driver_id", "lap", "milliseconds", "median_ms", "mad_ms")


def lap_time_text_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct raw lap rows whose 'm:ss.fff' text does not read as their milliseconds."""
    m = RacingData(spark, landing_dir)
    rows = m.raw.lap_times().select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "file_date", "time",
        "milliseconds").distinct()
    read = lap_time_ms("time")
    return rows.where(~read.eqNullSafe(F.col("milliseconds").cast("long")) | read.isNull())


def approx_lap_time_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile lap time at every circuit."""
    m = RacingData(spark, landing_dir)
    q = F.percentile_approx("milliseconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = _laps_with_circuit(m).groupBy("circuit_id").agg(F.count("milliseconds").alias("n"), q.alias("_q"))
    return agg.where(F.col("n") > 0).select(
        "circuit_id", "n", F.col("_q")[0].cast("double").alias("p50_ms"),
        F.col("_q")[1].cast("double").alias("p90_ms"), F.col("_q")[2].cast("double").alias("p99_ms"))


def heavy_hitter_lap_drivers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Drivers owning a large share of all raw lap rows, repeats included.

    Counts are combined map-side per task, so the busiest driver never lands
    whole in one task; the total is a single number.
    """
    m = RacingData(spark, landing_dir)
    raw = m.raw.lap_times().select("driverId")
    total = raw.count()
    if total == 0:
        return spark.createDataFrame([], "driver_id BIGINT, share_estimate DOUBLE")
    counts = raw.groupBy("driverId").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.select(F.col("driverId").alias("driver_id"),
                         (F.col("_rows") / F.lit(float(total))).alias("share_estimate")).where(
        F.col("share_estimate") >= F.lit(HEAVY_HITTER_SHARE))


# ---------------------------------------------------------------- DuckDB check SQL
def _with_laps(body: str) -> str:
    from chequered.plans import processed
    return "WITH " + processed.LAPS_STORED_SQL.strip() + "\n" + body


LAP_TIME_SUMMARY_SQL = _with_laps("""
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS laps, min(milliseconds) AS best_ms,
  avg(milliseconds) AS mean_ms, quantile_cont(milliseconds, 0.5) AS median_ms,
  CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM laps_stored GROUP BY race_id, driver_id
""")

FASTEST_LAP_PER_RACE_SQL = _with_laps("""
SELECT race_id, driver_id, lap, milliseconds FROM laps_stored
WHERE milliseconds = (SELECT min(milliseconds) FROM laps_stored l2 WHERE l2.race_id = laps_stored.race_id)
""")

LAPS_LED_SQL = _with_laps("""
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS laps_led FROM laps_stored WHERE position = 1
GROUP BY race_id, driver_id
""")

CIRCUIT_LAP_RECORDS_SQL = _with_laps("""
SELECT r.circuitId AS circuit_id, race_id, driver_id, lap, r.year AS race_year, milliseconds
FROM laps_stored JOIN races r ON r.raceId = race_id WHERE milliseconds IS NOT NULL
QUALIFY rank() OVER (PARTITION BY r.circuitId ORDER BY milliseconds) = 1
""")

POSITION_CHANGES_SQL = _with_laps("""
SELECT a.race_id, a.driver_id, coalesce(sum(greatest(b.position - a.position, 0)), 0) AS gained,
  coalesce(sum(greatest(a.position - b.position, 0)), 0) AS lost
FROM laps_stored a LEFT JOIN laps_stored b ON b.race_id = a.race_id AND b.driver_id = a.driver_id
  AND b.lap = a.lap - 1 AND b.position IS NOT NULL AND a.position IS NOT NULL
GROUP BY ALL
""")

GAP_TO_LEADER_SQL = _with_laps(""",
running AS (
  SELECT a.race_id, a.driver_id, a.lap, CASE WHEN count(b.milliseconds) = a.lap THEN sum(b.milliseconds) END
    AS cumulative_ms
  FROM laps_stored a JOIN laps_stored b ON b.race_id = a.race_id AND b.driver_id = a.driver_id
    AND b.lap BETWEEN 1 AND a.lap GROUP BY a.race_id, a.driver_id, a.lap)
SELECT *, cumulative_ms - min(cumulative_ms) OVER (PARTITION BY race_id, lap) AS gap_ms FROM running
""")

LAP_TIME_OUTLIERS_SQL = _with_laps(""",
medians AS (
  SELECT race_id, driver_id, quantile_cont(milliseconds, 0.5) AS median_ms FROM laps_stored
  GROUP BY ALL HAVING count(milliseconds) >= 5),
spread AS (
  SELECT race_id, driver_id, median_ms, quantile_cont(abs(milliseconds - median_ms), 0.5) AS mad_ms
  FROM laps_stored JOIN medians USING (race_id, driver_id) GROUP BY ALL)
SELECT race_id, driver_id, lap, milliseconds, median_ms, mad_ms FROM laps_stored JOIN spread USING (race_id, driver_id)
WHERE mad_ms > 0 AND milliseconds > median_ms + 5 * mad_ms
""")

LAP_TIME_TEXT_CHECK_SQL = r"""
SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, file_date, time, milliseconds FROM lap_times
WHERE CASE WHEN regexp_full_match(trim(time), '[0-9]+:[0-9]{2}[.][0-9]{3}') THEN
  CAST(split_part(trim(time), ':', 1) AS BIGINT) * 60000
  + CAST(replace(split_part(trim(time), ':', 2), '.', '') AS BIGINT) END IS DISTINCT FROM milliseconds
  OR milliseconds IS NULL
"""

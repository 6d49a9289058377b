"""Load audits and data-quality checks over the raw feeds and processed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.functions.columns import elapsed_ms, gap_ms, lap_time_ms
from chequered.plans import processed
from chequered.plans.model import RacingData
from chequered.sources.schemas import MISSING_MARKER

# (child feed, child column, parent feed, parent column): references checked for orphans.
REFERENCES = [
    ("results", "raceId", "races", "raceId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("races", "circuitId", "circuits", "circuitId"),
]


def touched_seasons(spark: SparkSession, landing_dir: str) -> DataFrame:
    """For each results batch, the seasons its rows touch (the standings that must be refreshed)."""
    m = RacingData(spark, landing_dir)
    races = m.raw.races().select("raceId", F.col("year").alias("race_year"))
    return m.raw.results().select("raceId", "file_date").join(races, "raceId").select(
        "file_date", "race_year").distinct()


def duplicate_result_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Race-and-driver pairs one results batch lists under several result ids, and the id kept."""
    m = RacingData(spark, landing_dir)
    per_id = m.raw.results().groupBy("raceId", "driverId", "file_date", "resultId").agg(
        F.count(F.lit(1)).alias("_rows"))
    per_pair = per_id.groupBy("raceId", "driverId", "file_date").agg(
        F.min("resultId").alias("kept_result_id"), F.count(F.lit(1)).alias("result_ids"),
        F.sum("_rows").cast("bigint").alias("rows"))
    return per_pair.where(F.col("result_ids") >= 2).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "file_date", "kept_result_id",
        "result_ids", "rows")


def late_results_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Result rows arriving after their race's first batch: late first arrivals and corrections."""
    m = RacingData(spark, landing_dir)
    rows = m.raw.results().select("resultId", "raceId", "driverId", "file_date").distinct()
    first_batch = rows.groupBy("raceId").agg(F.min("file_date").alias("first_batch"))
    first_seen = rows.groupBy("resultId").agg(F.min("file_date").alias("_first_seen"))
    late = rows.join(first_batch, "raceId").where(F.col("file_date") > F.col("first_batch"))
    late = late.join(first_seen, "resultId")
    return late.select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), "file_date", "first_batch",
        F.datediff(F.to_date("file_date"), F.to_date("first_batch")).cast("int").alias("days_late"),
        F.when(F.col("_first_seen") < F.col("file_date"), "correction").otherwise("late").alias("kind"))


def orphan_references(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every referenced id missing from its parent feed, with the number of raw rows using it."""
    m = RacingData(spark, landing_dir)
    parts = []
    for child, col, parent, parent_col in REFERENCES:
        used = (m.raw.feed(child).where(F.col(col).isNotNull()).groupBy(col)
                .agg(F.count(F.lit(1)).alias("row_count")))
        ids = m.raw.feed(parent).select(F.col(parent_col).alias(col))
        missing = used.join(ids, col, "left_anti")
        parts.append(missing.select(F.lit(f"{child}.{col}").alias("reference"),
                                    F.col(col).cast("bigint").alias("missing_id"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def batch_merge_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per results batch: keys it inserts, changes and leaves unchanged in the processed table."""
    m = RacingData(spark, landing_dir)
    rows = processed.results_batch(m.raw.results()).drop("ingestion_date")
    values = [c for c in rows.columns if c not in ("file_date",)]
    w = Window.partitionBy(*processed.RESULTS_KEY).orderBy("file_date")
    version = F.struct(*[F.col(c) for c in values])
    prev = F.lag(version).over(w)
    kind = (F.when(prev.isNull(), "inserted").when(~version.eqNullSafe(prev), "updated").otherwise("unchanged"))
    tagged = rows.select("file_date", kind.alias("_kind"))
    return tagged.groupBy("file_date").agg(
        F.count(F.when(F.col("_kind") == "inserted", 1)).alias("inserted"),
        F.count(F.when(F.col("_kind") == "updated", 1)).alias("updated"),
        F.count(F.when(F.col("_kind") == "unchanged", 1)).alias("unchanged"))


def result_time_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lead-lap result times as text against their milliseconds.

    The winner's text is elapsed time; others give a gap, added to the
    milliseconds of the race's single elapsed-time row.
    """
    m = RacingData(spark, landing_dir)
    cur = m.current_results.where(F.col("time").isNotNull() & (F.col("time") != F.lit(MISSING_MARKER))).select(
        "race_id", "driver_id", "time", "milliseconds")
    cur = cur.withColumn("_elapsed", elapsed_ms("time"))
    winners = cur.where(F.col("_elapsed").isNotNull()).groupBy("race_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("milliseconds").alias("_base"))
    joined = cur.join(winners, "race_id", "left")
    text_ms = F.coalesce(F.col("_elapsed"),
                         F.when(F.col("_n") == 1, F.col("_base") + gap_ms("time")))
    out = joined.select("race_id", "driver_id", text_ms.cast("bigint").alias("text_ms"), "milliseconds")
    return out.withColumn("agrees", F.col("text_ms") == F.col("milliseconds"))


def feed_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Whether results, lap times, pit stops and qualifying agree on who raced, how far and how fast.

    All four tables are laid end to end and grouped once by race and driver.
    """
    m = RacingData(spark, landing_dir)
    pair, nothing = ["race_id", "driver_id"], F.lit(None)

    def rows(df: DataFrame, feed: str, laps=nothing, best=nothing) -> DataFrame:
        return df.select(*pair, F.lit(feed).alias("feed"), laps.cast("int").alias("laps"), best.cast("long").alias("best"))

    everything = reduce(DataFrame.union, [
        rows(m.current_results, "results", F.col("laps"), lap_time_ms("fastest_lap_time")),
        rows(m.lap_times, "lap_times", best=F.col("milliseconds")), rows(m.pit_stops, "pit_stops"),
        rows(m.qualifying, "qualifying")])
    of = lambda feed, value=F.lit(1): F.when(F.col("feed") == feed, value)
    entries = everything.groupBy(*pair).agg(
        (F.count(of("results")) > 0).alias("in_results"), (F.count(of("qualifying")) > 0).alias("in_qualifying"),
        F.max(of("results", F.col("laps"))).alias("result_laps"), F.count(of("lap_times")).alias("timed_laps"),
        F.count(of("pit_stops")).alias("pit_stops"), F.max(of("results", F.col("best"))).alias("result_best_ms"),
        F.min(of("lap_times", F.col("best"))).alias("timed_best_ms"))
    untimed = F.max("timed_laps").over(Window.partitionBy("race_id")) == 0
    agrees = (F.col("in_results") & (untimed | F.coalesce(F.col("result_laps") == F.col("timed_laps"), F.lit(False)))
              & F.coalesce(F.col("result_best_ms") == F.col("timed_best_ms"), F.lit(True)))
    return entries.withColumn("agrees", agrees)


def rows_per_race_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stored rows per race in the processed results, lap_times and pit_stops tables."""
    m = RacingData(spark, landing_dir)
    parts = [t.groupBy("race_id").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "race_id", "row_count")
        for name, t in (("results", m.results), ("lap_times", m.lap_times), ("pit_stops", m.pit_stops))]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", F.col("race_id").desc())


# ---------------------------------------------------------------- DuckDB check SQL
TOUCHED_SEASONS_SQL = """
SELECT DISTINCT r.file_date, s.year AS race_year FROM results r JOIN races s ON s.raceId = r.raceId
"""

DUPLICATE_RESULT_KEYS_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, file_date, min(resultId) AS kept_result_id,
  CAST(count(DISTINCT resultId) AS BIGINT) AS result_ids, CAST(count(*) AS BIGINT) AS rows
FROM results GROUP BY raceId, driverId, file_date HAVING count(DISTINCT resultId) >= 2
"""

LATE_RESULTS_REPORT_SQL = """
SELECT DISTINCT resultId AS result_id, raceId AS race_id, driverId AS driver_id, file_date, first_batch,
  date_diff('day', CAST(first_batch AS DATE), CAST(file_date AS DATE)) AS days_late,
  CASE WHEN first_seen < file_date THEN 'correction' ELSE 'late' END AS kind
FROM (SELECT *, min(file_date) OVER (PARTITION BY raceId) AS first_batch,
        min(file_date) OVER (PARTITION BY resultId) AS first_seen FROM results)
WHERE file_date > first_batch AND raceId IS NOT NULL
"""

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{col}' AS reference, {col} AS missing_id, count(*) AS row_count FROM {child}
WHERE {col} IS NOT NULL AND NOT EXISTS (FROM {parent} p WHERE p.{key} = {child}.{col}) GROUP BY {col}"""
    for child, col, parent, key in REFERENCES)

BATCH_MERGE_SUMMARY_SQL = "WITH " + processed.RESULTS_LAYERS_SQL + """
SELECT file_date, count(*) FILTER (WHERE before IS NULL) AS inserted,
  count(*) FILTER (WHERE before IS NOT NULL AND before <> now) AS updated,
  count(*) FILTER (WHERE before = now) AS unchanged
FROM (SELECT file_date, now, lag(now) OVER (PARTITION BY result_id, race_id ORDER BY file_date) AS before
      FROM (SELECT file_date, result_id, race_id, CAST(to_json(struct_pack(driver_id, constructor_id, number, grid,
              position, position_text, position_order, points, laps, time, milliseconds, fastest_lap, rank,
              fastest_lap_time, fastest_lap_speed)) AS VARCHAR) AS now FROM results_batch))
GROUP BY file_date
"""

RESULT_TIME_CHECK_SQL = "WITH " + processed.RESULTS_LAYERS_SQL + r""",
timed AS (
  SELECT race_id, driver_id, time, milliseconds, CASE WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
    THEN epoch_ms(CAST(time AS INTERVAL)) END AS elapsed
  FROM results_current WHERE time <> '\N'),
winners AS (SELECT race_id, max(elapsed) AS base FROM timed GROUP BY race_id HAVING count(elapsed) = 1),
texts AS (
  SELECT race_id, driver_id, coalesce(elapsed, base + CASE WHEN regexp_full_match(time, '[+][0-9]+[.][0-9]{3}')
    THEN CAST(replace(time[2:], '.', '') AS BIGINT) END) AS text_ms, milliseconds
  FROM timed LEFT JOIN winners USING (race_id))
SELECT *, text_ms = milliseconds AS agrees FROM texts
"""

ROWS_PER_RACE_AUDIT_SQL = ("WITH " + processed.RESULTS_LAYERS_SQL + """
SELECT 'results' AS table_name, race_id, count(*) AS row_count FROM results_stored GROUP BY race_id
UNION ALL SELECT 'lap_times', raceId, count(DISTINCT (driverId, lap)) FROM lap_times GROUP BY raceId
UNION ALL SELECT 'pit_stops', raceId, count(DISTINCT (driverId, stop)) FROM pit_stops GROUP BY raceId
""")

QUARANTINE_BAD_RESULTS_SQL = r"""
SELECT result_id, file_date, reason FROM (
  SELECT DISTINCT r.*, r.resultId AS result_id, CASE
    WHEN NOT EXISTS (FROM races p WHERE p.raceId = r.raceId) THEN 'unknown_race'
    WHEN NOT EXISTS (FROM drivers p WHERE p.driverId = r.driverId) THEN 'unknown_driver'
    WHEN NOT EXISTS (FROM constructors p WHERE p.constructorId = r.constructorId) THEN 'unknown_constructor'
    WHEN points IS NULL THEN 'missing_points'
    WHEN position IS NULL OR NOT (trim(position) = '\N' OR regexp_full_match(trim(position), '0*[1-9][0-9]*'))
    THEN 'bad_position' END AS reason
  FROM results r)
WHERE reason IS NOT NULL
"""

FEED_RECONCILIATION_SQL = ("WITH " + processed.RESULTS_LAYERS_SQL + "," + processed.LAPS_STORED_SQL + ","
                           + processed.PITS_STORED_SQL + "," + processed.QUALIFYING_STORED_SQL + r""",
laps AS (SELECT race_id, driver_id, count(*) AS timed_laps, min(milliseconds) AS best FROM laps_stored GROUP BY ALL),
stops AS (SELECT race_id, driver_id, count(*) AS stops FROM pits_stored GROUP BY ALL),
pairs AS (
  SELECT race_id, driver_id FROM results_current UNION SELECT race_id, driver_id FROM laps
  UNION SELECT race_id, driver_id FROM stops UNION SELECT race_id, driver_id FROM qualifying_stored
),
joined AS (
  SELECT p.race_id, p.driver_id, r.race_id IS NOT NULL AS in_results,
    EXISTS (SELECT 1 FROM qualifying_stored q WHERE q.race_id = p.race_id AND q.driver_id = p.driver_id) AS in_qualifying,
    r.laps AS result_laps, coalesce(l.timed_laps, 0) AS timed_laps, coalesce(s.stops, 0) AS pit_stops,
    CASE WHEN regexp_matches(trim(r.fastest_lap_time), '^[0-9]+:[0-5][0-9]\.[0-9]{3}$') THEN
      CAST(split_part(trim(r.fastest_lap_time), ':', 1) AS BIGINT) * 60000
      + CAST(replace(split_part(trim(r.fastest_lap_time), ':', 2), '.', '') AS BIGINT) END AS result_best_ms,
    CAST(l.best AS BIGINT) AS timed_best_ms
  FROM pairs p LEFT JOIN results_current r USING (race_id, driver_id)
  LEFT JOIN laps l USING (race_id, driver_id) LEFT JOIN stops s USING (race_id, driver_id)
)
SELECT *, in_results AND (coalesce(result_laps = timed_laps, false) OR race_id NOT IN (SELECT race_id FROM laps))
  AND coalesce(result_best_ms = timed_best_ms, true) AS agrees
FROM joined
""")

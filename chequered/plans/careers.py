"""Career, season and team reports over the current results.

Current results are the processed results after every batch, one per race and
driver (the lowest result id). Aggregations are written in two levels where a
distinct count is needed (first per season, then per driver or team), so Spark
combines rows map-side and no group is ever held whole in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.operators.ranking import number_runs, rank_scores_within, rank_within, running_total
from chequered.plans import processed
from chequered.plans.model import RacingData

# Points of positions 1 to 10 on the modern scale used for the what-if standings.
MODERN_POINTS = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240101


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def driver_career_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Seasons, starts, wins, podiums and points per driver over all current results."""
    m = RacingData(spark, landing_dir)
    per_season = m.results_with_races.groupBy("driver_id", "race_year").agg(
        F.count(F.lit(1)).alias("starts"),
        _count_if(F.col("position") == 1).alias("wins"),
        _count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum("points").alias("points"))
    career = per_season.groupBy("driver_id").agg(
        F.min("race_year").alias("first_season"), F.max("race_year").alias("last_season"),
        F.count(F.lit(1)).alias("seasons"), F.sum("starts").alias("starts"), F.sum("wins").alias("wins"),
        F.sum("podiums").alias("podiums"), F.sum("points").alias("points"))
    names = m.drivers.select("driver_id", F.col("name").alias("driver_name"))
    return career.join(names, "driver_id").select(
        "driver_id", "driver_name", "first_season", "last_season", "seasons", "starts", "wins", "podiums",
        "points")


def constructor_career_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Seasons, entries, wins, podiums, points and distinct drivers per team."""
    m = RacingData(spark, landing_dir)
    per_driver_season = m.results_with_races.groupBy("constructor_id", "race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("entries"),
        _count_if(F.col("position") == 1).alias("wins"),
        _count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum("points").alias("points"))
    career = per_driver_season.groupBy("constructor_id").agg(
        F.min("race_year").alias("first_season"), F.max("race_year").alias("last_season"),
        F.countDistinct("race_year").alias("seasons"), F.sum("entries").alias("entries"),
        F.sum("wins").alias("wins"), F.sum("podiums").alias("podiums"), F.sum("points").alias("points"),
        F.countDistinct("driver_id").alias("drivers"))
    teams = m.constructors.select("constructor_id", F.col("name").alias("team"))
    return career.join(teams, "constructor_id").select(
        "constructor_id", "team", "first_season", "last_season", "seasons", "entries", "wins", "podiums",
        "points", "drivers")


def season_champions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each season's champions: most points over all their teams, then most wins; ties all kept."""
    m = RacingData(spark, landing_dir)
    rows = m.results_with_races.join(m.drivers.select("driver_id", F.col("name").alias("driver_name")),
                                     "driver_id")
    totals = rows.groupBy("race_year", "driver_id", "driver_name").agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("total_points"),
        _count_if(F.col("position") == 1).alias("wins"))
    ranked = rank_within(totals, ["race_year"], [("total_points", True), ("wins", True)], "_rank")
    return ranked.where(F.col("_rank") == 1).select("race_year", "driver_id", "driver_name", "total_points",
                                                      "wins")


def points_progression(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each driver's running season points, race by race in calendar order.

    A driver who races in every race of a season is a large group, so the running
    total is a distributed prefix sum rather than one window per driver.
    """
    m = RacingData(spark, landing_dir)
    rows = m.results_with_races.select("race_year", "driver_id", "race_id", "points", "race_date_text")
    out = running_total(rows, ["race_year", "driver_id"], [("race_date_text", False), ("race_id", False)],
                        F.coalesce(F.col("points"), F.lit(0.0)), "cumulative_points")
    return out.select("race_year", "driver_id", "race_id", "points", "cumulative_points")


def teammate_head_to_head(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per season, team and pair of teammates: races both finished in order, and who was ahead."""
    m = RacingData(spark, landing_dir)
    cars = m.results_with_races.where(F.col("position_order").isNotNull()).select(
        "race_id", "constructor_id", "race_year", "driver_id", "position_order")
    a = cars.alias("a")
    b = cars.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"),
                    F.col("position_order").alias("order_b")).alias("b")
    meetings = a.join(b, ["race_id", "constructor_id"]).where(F.col("a.driver_id") < F.col("driver_b"))
    return meetings.groupBy("race_year", "constructor_id", F.col("a.driver_id").alias("driver_a"), "driver_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        _count_if(F.col("a.position_order") < F.col("order_b")).alias("a_ahead"),
        _count_if(F.col("order_b") < F.col("a.position_order")).alias("b_ahead"))


def driver_team_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Spells: maximal runs of a driver's consecutive races with one constructor.

    A NULL constructor never continues a run, so each such result is a spell of its own.
    """
    m = RacingData(spark, landing_dir)
    rows = m.results_with_races.select("driver_id", "constructor_id", "race_id", "race_date_text")
    spells = number_runs(rows, ["driver_id"], [("race_date_text", False), ("race_id", False)], "constructor_id", "_spell")
    when = F.struct("race_date_text", "race_id")
    return spells.groupBy("driver_id", "_spell").agg(
        F.min("constructor_id").alias("constructor_id"),
        F.min_by("race_id", when).alias("first_race_id"), F.max_by("race_id", when).alias("last_race_id"),
        F.min("race_date_text").alias("first_date"), F.max("race_date_text").alias("last_date"),
        F.count(F.lit(1)).alias("races")).drop("_spell")


def circuit_winners(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Wins per driver at each circuit, ranked within the circuit."""
    m = RacingData(spark, landing_dir)
    wins = (m.results_with_races.where(F.col("position") == 1)
            .groupBy("circuit_id", "driver_id").agg(F.count(F.lit(1)).alias("wins")))
    return rank_scores_within(wins, ["circuit_id"], [("wins", True)], "rank")


def pole_conversion(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per season: starts from the front of the grid and how many became wins."""
    m = RacingData(spark, landing_dir)
    poles = m.results_with_races.where(F.col("grid") == 1).groupBy("race_year").agg(
        F.count(F.lit(1)).alias("poles"), _count_if(F.col("position") == 1).alias("converted"))
    return poles.withColumn("rate", F.col("converted").cast("double") / F.col("poles"))


def retirement_rates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per season and team: entries, classified finishes and the share not classified."""
    m = RacingData(spark, landing_dir)
    agg = m.results_with_races.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count("position").alias("classified"))
    return agg.withColumn("dnf_rate", F.lit(1.0) - F.col("classified") / F.col("entries"))


def nationality_points_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Points by season and driver nationality, with season subtotals and a grand total."""
    m = RacingData(spark, landing_dir)
    rolled = m.race_results.rollup("race_year", "driver_nationality").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("entries"), F.sum("points").alias("total_points"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "race_year", "driver_nationality", "entries",
                         "total_points")


def finish_position_pivot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per season and team: finishes in each of positions 1-10, beyond tenth and unclassified."""
    m = RacingData(spark, landing_dir)
    counts = [_count_if(F.col("position") == i).alias(f"p{i}") for i in range(1, 11)]
    return m.results_with_races.groupBy("race_year", "constructor_id").agg(
        *counts, _count_if(F.col("position") > 10).alias("beyond_10"),
        _count_if(F.col("position").isNull()).alias("unclassified"))


def rescored_standings_modern(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What-if driver standings with every season scored on one modern points scale."""
    m = RacingData(spark, landing_dir)
    scale = F.array(*[F.lit(p) for p in MODERN_POINTS])
    score = F.when(F.col("position").between(1, 10), F.element_at(scale, F.col("position"))).otherwise(0)
    rows = m.results_with_races.join(m.drivers.select("driver_id", F.col("name").alias("driver_name")),
                                     "driver_id")
    totals = rows.groupBy("race_year", "driver_id", "driver_name").agg(
        F.sum(score).cast("bigint").alias("total_points"), _count_if(F.col("position") == 1).alias("wins"))
    return rank_scores_within(totals, ["race_year"], [("total_points", True), ("wins", True)], "rank")


def winning_margins(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Time between winner and runner-up, for races with one of each and both times known."""
    m = RacingData(spark, landing_dir)
    first, second = F.col("position") == 1, F.col("position") == 2
    per_race = m.current_results.groupBy("race_id").agg(
        _count_if(first).alias("_n1"), _count_if(second).alias("_n2"),
        F.max(F.when(first, F.col("driver_id"))).alias("winner_id"),
        F.max(F.when(second, F.col("driver_id"))).alias("runner_up_id"),
        F.max(F.when(first, F.col("milliseconds"))).alias("_ms1"),
        F.max(F.when(second, F.col("milliseconds"))).alias("_ms2"))
    return per_race.where((F.col("_n1") == 1) & (F.col("_n2") == 1) & F.col("_ms1").isNotNull()
                          & F.col("_ms2").isNotNull()).select(
        "race_id", "winner_id", "runner_up_id", (F.col("_ms2") - F.col("_ms1")).alias("margin_ms"))


def sampled_results_by_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A reproducible one-in-ten sample of current results.

    Each row enters on a seeded hash of its result id, so a rerun returns the
    same rows however the data is partitioned.
    """
    m = RacingData(spark, landing_dir)
    draw = F.pmod(F.xxhash64(F.lit(SAMPLE_SEED), F.col("result_id")), F.lit(1_000_000))
    return m.results_with_races.where(draw < F.lit(int(SAMPLE_FRACTION * 1_000_000))).select(
        "result_id", "race_id", "race_year", "driver_id", "constructor_id", "position", "points")


def approx_distinct_drivers_per_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct drivers with a raw result in each season.

    The sketch keeps small sets as they are and errs by about 1 % on large ones.
    """
    m = RacingData(spark, landing_dir)
    races = m.raw.races().select(F.col("raceId"), F.col("year").alias("race_year"))
    rows = m.raw.results().select("raceId", "driverId").join(races, "raceId")
    return rows.groupBy("race_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driverId", 14)).cast("double").alias("drivers_estimate"))


def title_deciders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The race after which nobody could catch the leader of a season's drivers' championship any more.

    A lead that cannot be caught is the champion's, and points only grow. So it is
    enough to follow the champion's total and the best one of all others, race by
    race, against the most points that were still to be had. Seasons level on points
    to the end, or with one driver, have no such race.
    """
    entries = RacingData(spark, landing_dir).results_with_races.select(
        "race_year", "race_id", "race_date_text", "driver_id", F.coalesce("points", F.lit(0.0)).alias("points"))
    totals = entries.groupBy("race_year", "driver_id").agg(F.sum("points").alias("total"))
    best = totals.groupBy("race_year").agg(F.max("total").alias("total"), F.count(F.lit(1)).alias("drivers"))
    champions = (totals.join(best, ["race_year", "total"]).groupBy("race_year", "drivers")
                 .agg(F.min("driver_id").alias("champion"), F.count(F.lit(1)).alias("level"))
                 .where("level = 1 AND drivers > 1").select("race_year", "champion"))

    of_driver = Window.partitionBy("race_year", "driver_id").orderBy("race_date_text", "race_id")
    so_far = entries.withColumn("so_far", F.sum("points").over(of_driver)).join(champions, "race_year")
    own = F.col("driver_id") == F.col("champion")
    races = so_far.groupBy("race_year", "champion", "race_id", "race_date_text").agg(
        F.max("points").alias("most"), F.max(F.when(own, F.col("so_far"))).alias("own"),
        F.max(F.when(~own, F.col("so_far"))).alias("others"))
    order = Window.partitionBy("race_year").orderBy("race_date_text", "race_id")
    later = order.rowsBetween(1, Window.unboundedFollowing)
    none = F.lit(0.0)  # before a driver's first race
    states = races.select(
        "race_year", "race_id", "race_date_text", F.col("champion").alias("driver_id"),
        (F.coalesce(F.max("own").over(order), none) - F.coalesce(F.max("others").over(order), none)).alias("lead"),
        F.coalesce(F.sum("most").over(later), none).alias("open_points"), F.count(F.lit(1)).over(later).alias("races_left"))
    return (states.where("lead > open_points").withColumn("_at", F.row_number().over(order)).where("_at = 1")
            .select("race_year", "race_id", "driver_id", "lead", "open_points", "races_left"))


# ---------------------------------------------------------------- DuckDB check SQL
# DuckDB SQL over the raw feeds (the result layers come from processed.RESULTS_LAYERS_SQL).
def _with_current(body: str) -> str:
    return ("WITH " + processed.RESULTS_LAYERS_SQL.strip() + ",\n"
            "cur AS (SELECT c.*, r.year AS race_year, r.date AS race_date_text, r.circuitId AS circuit_id "
            "FROM results_current c JOIN races r ON r.raceId = c.race_id)\n" + body)


DRIVER_CAREER_SUMMARY_SQL = _with_current("""
SELECT cur.driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
  min(race_year) AS first_season, max(race_year) AS last_season,
  CAST(count(DISTINCT race_year) AS BIGINT) AS seasons, CAST(count(*) AS BIGINT) AS starts,
  CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS BIGINT) AS podiums, sum(points) AS points
FROM cur JOIN drivers d ON d.driverId = cur.driver_id
GROUP BY cur.driver_id, d.name.forename, d.name.surname
""")

CIRCUIT_WINNERS_SQL = _with_current("""
SELECT circuit_id, driver_id, wins,
  CAST(rank() OVER (PARTITION BY circuit_id ORDER BY wins DESC) AS INTEGER) AS rank
FROM (SELECT circuit_id, driver_id, CAST(count(*) AS BIGINT) AS wins FROM cur WHERE position = 1 GROUP BY ALL)
""")

POLE_CONVERSION_SQL = _with_current("""
SELECT race_year, CAST(count(*) AS BIGINT) AS poles,
  CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS converted,
  count(*) FILTER (WHERE position = 1) / count(*) AS rate
FROM cur WHERE grid = 1 GROUP BY race_year
""")

RETIREMENT_RATES_SQL = _with_current("""
SELECT race_year, constructor_id, CAST(count(*) AS BIGINT) AS entries,
  CAST(count(position) AS BIGINT) AS classified, 1 - count(position) / count(*) AS dnf_rate
FROM cur GROUP BY race_year, constructor_id
""")

WINNING_MARGINS_SQL = _with_current("""
SELECT race_id, max(driver_id) FILTER (WHERE position = 1) AS winner_id,
  max(driver_id) FILTER (WHERE position = 2) AS runner_up_id,
  max(milliseconds) FILTER (WHERE position = 2) - max(milliseconds) FILTER (WHERE position = 1) AS margin_ms
FROM results_current GROUP BY race_id
HAVING count(*) FILTER (WHERE position = 1) = 1 AND count(*) FILTER (WHERE position = 2) = 1
  AND max(milliseconds) FILTER (WHERE position = 1) IS NOT NULL
  AND max(milliseconds) FILTER (WHERE position = 2) IS NOT NULL
""")

POINTS_PROGRESSION_SQL = _with_current("""
SELECT race_year, driver_id, race_id, points,
  sum(coalesce(points, 0)) OVER (PARTITION BY race_year, driver_id ORDER BY race_date_text, race_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM cur
""")

CONSTRUCTOR_CAREER_SUMMARY_SQL = _with_current("""
SELECT constructor_id, t.name AS team, min(race_year) AS first_season, max(race_year) AS last_season,
  count(DISTINCT race_year) AS seasons, count(*) AS entries, count(*) FILTER (WHERE position = 1) AS wins,
  count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums, sum(points) AS points,
  count(DISTINCT driver_id) AS drivers
FROM cur JOIN constructors t ON t.constructorId = cur.constructor_id GROUP BY constructor_id, t.name
""")

SEASON_CHAMPIONS_SQL = _with_current("""
SELECT race_year, driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
  coalesce(sum(points), 0) AS total_points, count(*) FILTER (WHERE position = 1) AS wins
FROM cur JOIN drivers d ON d.driverId = cur.driver_id
GROUP BY race_year, driver_id, d.name.forename, d.name.surname
QUALIFY rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) = 1
""")

TEAMMATE_HEAD_TO_HEAD_SQL = _with_current("""
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS meetings,
  count(*) FILTER (WHERE a.position_order < b.position_order) AS a_ahead,
  count(*) FILTER (WHERE b.position_order < a.position_order) AS b_ahead
FROM cur a JOIN cur b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
WHERE a.position_order IS NOT NULL AND b.position_order IS NOT NULL GROUP BY ALL
""")

DRIVER_TEAM_HISTORY_SQL = _with_current(""",
marked AS (
  SELECT driver_id, constructor_id, race_id, race_date_text, CASE WHEN constructor_id = lag(constructor_id) OVER
    (PARTITION BY driver_id ORDER BY race_date_text, race_id) THEN 0 ELSE 1 END AS begins FROM cur),
spells AS (
  SELECT *, sum(begins) OVER (PARTITION BY driver_id ORDER BY race_date_text, race_id) AS spell FROM marked)
SELECT driver_id, any_value(constructor_id) AS constructor_id, first(race_id ORDER BY race_date_text, race_id)
  AS first_race_id, last(race_id ORDER BY race_date_text, race_id) AS last_race_id, min(race_date_text) AS first_date,
  max(race_date_text) AS last_date, count(*) AS races
FROM spells GROUP BY driver_id, spell
""")

FINISH_POSITION_PIVOT_SQL = _with_current(f"""
SELECT race_year, constructor_id,
  {", ".join(f"count(*) FILTER (WHERE position = {p}) AS p{p}" for p in range(1, 11))},
  count(*) FILTER (WHERE position > 10) AS beyond_10, count(*) FILTER (WHERE position IS NULL) AS unclassified
FROM cur GROUP BY ALL
""")

RESCORED_STANDINGS_MODERN_SQL = _with_current(f"""
SELECT *, rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS rank FROM (
  SELECT race_year, driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
    sum(CASE WHEN position BETWEEN 1 AND 10 THEN {MODERN_POINTS}[position] ELSE 0 END) AS total_points,
    count(*) FILTER (WHERE position = 1) AS wins
  FROM cur JOIN drivers d ON d.driverId = cur.driver_id GROUP BY ALL)
""")

# Every driver's total after every race of the season, spelled out.
TITLE_DECIDERS_SQL = "WITH " + processed.RESULTS_LAYERS_SQL + r""", entries AS (
  SELECT r.year, r.date, c.race_id, c.driver_id, coalesce(c.points, 0) AS points
  FROM results_current c JOIN races r ON r.raceId = c.race_id
),
season_races AS (
  SELECT year, race_id, max(points) AS most, row_number() OVER (PARTITION BY year ORDER BY date, race_id) AS no
  FROM entries GROUP BY year, date, race_id
),
totals AS (
  SELECT r.year, r.no, d.driver_id, coalesce(sum(e.points), 0) AS total
  FROM season_races r JOIN (SELECT DISTINCT year, driver_id FROM entries) d USING (year)
  JOIN season_races p ON p.year = r.year AND p.no <= r.no
  LEFT JOIN entries e ON e.race_id = p.race_id AND e.driver_id = d.driver_id GROUP BY ALL
),
leads AS (
  SELECT year, no, arg_max(driver_id, total) AS driver_id, max(total) - list_sort(list(total), 'DESC')[2] AS lead
  FROM totals GROUP BY year, no HAVING count(*) > 1
),
states AS (
  SELECT l.year, l.no, s.race_id, l.driver_id, l.lead,
    coalesce((SELECT sum(most) FROM season_races f WHERE f.year = l.year AND f.no > l.no), 0) AS open_points,
    (SELECT count(*) FROM season_races f WHERE f.year = l.year AND f.no > l.no) AS races_left
  FROM leads l JOIN season_races s USING (year, no)
)
SELECT year AS race_year, race_id, driver_id, lead, open_points, races_left FROM states WHERE lead > open_points
QUALIFY row_number() OVER (PARTITION BY year ORDER BY no) = 1
"""

"""Dominance reports over scored finishes (calculated_race_results).

Every top-ten finish scores 11 minus its position, whatever the era's official
points. A driver or team is summarised by the number of scored finishes, their
total and their mean; a minimum number of finishes keeps one-off results out.
Eras restrict the seasons before the minimum is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.operators.ranking import rank_globally, top_k_with_ties
from chequered.plans.model import RacingData

DRIVER_MIN_FINISHES = 50
TEAM_MIN_FINISHES = 100
# Eras as the dominance reports define them; the earlier team era ends in 2011.
DRIVER_ERAS = {"2011_2020": (2011, 2020), "2001_2010": (2001, 2010)}
TEAM_ERAS = {"2011_2020": (2011, 2020), "2001_2011": (2001, 2011)}
TOP_DRIVERS = 10
TOP_TEAMS = 5


def dominance_summary(scored: DataFrame, by: str, min_finishes: int,
                      seasons: tuple[int, int] | None = None) -> DataFrame:
    """Scored finishes, total and mean score per ``by`` value with at least ``min_finishes`` rows.

    ``seasons`` (first, last), both included, restricts the rows first. Best mean first.
    """
    rows = scored
    if seasons is not None:
        rows = rows.where(F.col("race_year").between(seasons[0], seasons[1]))
    summary = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"))
    return summary.where(F.col("total_races") >= F.lit(min_finishes)).orderBy(F.col("avg_points").desc())


def dominance_ranking(scored: DataFrame, by: str, min_finishes: int, rank_name: str) -> DataFrame:
    """The summary plus a global competition rank by mean score, taken after the minimum."""
    summary = dominance_summary(scored, by, min_finishes)
    return rank_globally(summary, [("avg_points", True)], rank_name).orderBy(F.col("avg_points").desc())


def dominance_trend(scored: DataFrame, by: str, min_finishes: int, k: int) -> DataFrame:
    """Per-season figures of the all-time top ``k`` (ties at rank k included); no per-season minimum."""
    leaders = top_k_with_ties(dominance_summary(scored, by, min_finishes), [("avg_points", True)], k, "_rank")
    leaders = leaders.select(F.col(by).alias("_leader"))
    rows = scored.join(leaders, scored[by].eqNullSafe(leaders["_leader"]), "left_semi")
    trend = rows.groupBy("race_year", by).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"))
    return trend.orderBy(F.col("race_year").asc(), F.col("avg_points").desc())


# ---------------------------------------------------------------- reports over a landing folder


def dominant_drivers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All-time dominant drivers: at least 50 scored finishes, best mean score first."""
    return dominance_summary(RacingData(spark, landing_dir).scored_rows, "driver_name", DRIVER_MIN_FINISHES)


def dominant_drivers_2011_2020(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dominant drivers of the 2011-2020 seasons, the minimum counted inside the era."""
    return dominance_summary(RacingData(spark, landing_dir).scored_rows, "driver_name", DRIVER_MIN_FINISHES,
                             DRIVER_ERAS["2011_2020"])


def dominant_drivers_2001_2010(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dominant drivers of the 2001-2010 seasons, the minimum counted inside the era."""
    return dominance_summary(RacingData(spark, landing_dir).scored_rows, "driver_name", DRIVER_MIN_FINISHES,
                             DRIVER_ERAS["2001_2010"])


def dominant_teams(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All-time dominant teams over both cars' scored finishes: at least 100, best mean first."""
    return dominance_summary(RacingData(spark, landing_dir).scored_rows, "team_name", TEAM_MIN_FINISHES)


def dominant_teams_2011_2020(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dominant teams of the 2011-2020 seasons."""
    return dominance_summary(RacingData(spark, landing_dir).scored_rows, "team_name", TEAM_MIN_FINISHES,
                             TEAM_ERAS["2011_2020"])


def dominant_teams_2001_2011(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dominant teams of the 2001-2011 seasons (this era overlaps the next by one season)."""
    return dominance_summary(RacingData(spark, landing_dir).scored_rows, "team_name", TEAM_MIN_FINISHES,
                             TEAM_ERAS["2001_2011"])


def driver_ranking(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dominant drivers with their global rank by mean score."""
    return dominance_ranking(RacingData(spark, landing_dir).scored_rows, "driver_name", DRIVER_MIN_FINISHES,
                             "driver_rank")


def team_ranking(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dominant teams with their global rank by mean score."""
    return dominance_ranking(RacingData(spark, landing_dir).scored_rows, "team_name", TEAM_MIN_FINISHES, "team_rank")


def top_driver_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Season-by-season figures of the all-time top ten drivers."""
    return dominance_trend(RacingData(spark, landing_dir).scored_rows, "driver_name", DRIVER_MIN_FINISHES,
                           TOP_DRIVERS)


def top_team_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Season-by-season figures of the all-time top five teams."""
    return dominance_trend(RacingData(spark, landing_dir).scored_rows, "team_name", TEAM_MIN_FINISHES, TOP_TEAMS)


# ---------------------------------------------------------------- DuckDB check SQL
# DuckDB SQL over the raw feeds: the same reports from the scored finishes.
def _summary_sql(by: str, min_finishes: int, seasons: tuple[int, int] | None = None) -> str:
    where = f"WHERE race_year BETWEEN {seasons[0]} AND {seasons[1]}" if seasons else ""
    return (f"SELECT {by}, CAST(count(*) AS BIGINT) AS total_races, "
            f"CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points "
            f"FROM scored {where} GROUP BY {by} HAVING count(*) >= {min_finishes}")


def _trend_sql(by: str, min_finishes: int, k: int, rank_name: str) -> str:
    return (f"SELECT race_year, {by}, CAST(count(*) AS BIGINT) AS total_races, "
            f"CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points "
            f"FROM scored WHERE {by} IN (SELECT {by} FROM ("
            f"SELECT {by}, rank() OVER (ORDER BY avg_points DESC) AS {rank_name} "
            f"FROM ({_summary_sql(by, min_finishes)})) WHERE {rank_name} <= {k}) "
            f"GROUP BY race_year, {by} ORDER BY race_year, avg_points DESC")


def _scored_prefix() -> str:
    from chequered.plans import presentation, processed
    return "WITH " + processed.RESULTS_LAYERS_SQL.strip() + ",\n" + presentation.SCORED_FINISHES_SQL.strip() + "\n"


DOMINANT_DRIVERS_SQL = _scored_prefix() + _summary_sql("driver_name", DRIVER_MIN_FINISHES)
DOMINANT_DRIVERS_2011_2020_SQL = _scored_prefix() + _summary_sql("driver_name", DRIVER_MIN_FINISHES,
                                                                 DRIVER_ERAS["2011_2020"])
DOMINANT_DRIVERS_2001_2010_SQL = _scored_prefix() + _summary_sql("driver_name", DRIVER_MIN_FINISHES,
                                                                 DRIVER_ERAS["2001_2010"])
DOMINANT_TEAMS_SQL = _scored_prefix() + _summary_sql("team_name", TEAM_MIN_FINISHES)
DOMINANT_TEAMS_2011_2020_SQL = _scored_prefix() + _summary_sql("team_name", TEAM_MIN_FINISHES,
                                                               TEAM_ERAS["2011_2020"])
DOMINANT_TEAMS_2001_2011_SQL = _scored_prefix() + _summary_sql("team_name", TEAM_MIN_FINISHES,
                                                               TEAM_ERAS["2001_2011"])
DRIVER_RANKING_SQL = _scored_prefix() + (
    "SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank FROM ("
    + _summary_sql("driver_name", DRIVER_MIN_FINISHES) + ")")
TEAM_RANKING_SQL = _scored_prefix() + (
    "SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank FROM ("
    + _summary_sql("team_name", TEAM_MIN_FINISHES) + ")")
TOP_DRIVER_TREND_SQL = _scored_prefix() + _trend_sql("driver_name", DRIVER_MIN_FINISHES, TOP_DRIVERS,
                                                     "driver_rank")
TOP_TEAM_TREND_SQL = _scored_prefix() + _trend_sql("team_name", TEAM_MIN_FINISHES, TOP_TEAMS, "team_rank")

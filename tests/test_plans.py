"""Physical plans: no cartesian products or row-at-a-time Python, pruned scans, pushed filters."""

import os

import pytest
from pyspark.sql import functions as F

from chequered.plans import careers, dominance, laps, pits
from chequered.plans.model import RacingData

REPORTS = [dominance.dominant_drivers, dominance.top_team_trend, careers.driver_career_summary,
           careers.teammate_head_to_head, careers.finish_position_pivot, laps.circuit_lap_records,
           laps.gap_to_leader, laps.fastest_lap_per_race, pits.team_pit_stop_ranking, pits.pit_stints]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feeds(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_cartesian_or_python_rows(spark, feeds, report):
    plan = _plan(report(spark, feeds))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_results_chain_shuffles_once_and_prunes_columns(spark, feeds):
    plan = _plan(dominance.dominant_drivers(spark, feeds))
    results_scan = [line for line in plan.splitlines() if "results.parquet" in line][0]
    assert "fastestLapSpeed" not in results_scan and "statusId" not in results_scan
    assert plan.count("hashpartitioning(race_id") == 1


def test_season_filter_reaches_the_scan(spark, feeds):
    m = RacingData(spark, feeds)
    plan = _plan(m.raw.races().where(F.col("year") == 2020).select("raceId"))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2020)]" in plan


def test_laps_are_clustered_by_race_once(spark, feeds):
    for report in (laps.lap_time_summary, laps.gap_to_leader, laps.position_changes):
        plan = _plan(report(spark, feeds))
        assert plan.count("Exchange hashpartitioning(race_id") == plan.count("Exchange ") == 1
    assert "SortAggregate" not in _plan(laps.lap_time_summary(spark, feeds))

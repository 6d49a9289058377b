"""Samples, estimates and learned reports against exact figures and held-out seasons."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chequered.plans import careers, laps, models
from compare import duck


@pytest.fixture(scope="module")
def feeds(data_root):
    return os.path.join(data_root, "sf0.01")


def test_sample_is_repeatable_and_even_over_seasons(spark, feeds):
    rows = careers.sampled_results_by_season(spark, feeds).collect()
    again = careers.sampled_results_by_season(spark, feeds).repartition(3).collect()
    assert sorted(r.result_id for r in rows) == sorted(r.result_id for r in again)
    assert len({r.result_id for r in rows}) == len(rows)
    totals = duck(careers._with_current("SELECT race_year, count(*) AS n FROM cur GROUP BY ALL"), feeds)
    for season, n in totals.itertuples(index=False):
        drawn = sum(r.race_year == season for r in rows)
        assert abs(drawn - 0.1 * n) <= 4 * (0.09 * n) ** 0.5


def test_distinct_driver_estimates(spark, feeds):
    exact = duck("SELECT year, count(DISTINCT driverId) AS n FROM results JOIN races USING (raceId) GROUP BY year", feeds)
    found = {r.race_year: r.drivers_estimate for r in careers.approx_distinct_drivers_per_season(spark, feeds).collect()}
    assert set(found) == set(exact["year"])
    assert all(abs(found[year] - n) <= 0.05 * n for year, n in exact.itertuples(index=False))


def test_lap_quantile_estimates(spark, feeds):
    times = duck(laps._with_laps("SELECT circuitId AS c, milliseconds AS ms FROM laps_stored JOIN races "
                                 "ON raceId = race_id WHERE milliseconds IS NOT NULL"), feeds)
    by_circuit = {c: sorted(g) for c, g in times.groupby("c")["ms"]}
    rows = laps.approx_lap_time_quantiles(spark, feeds).collect()
    assert {r.circuit_id: r.n for r in rows} == {c: len(v) for c, v in by_circuit.items()}
    for r in rows:
        own = by_circuit[r.circuit_id]
        for q, value in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            low, high = int((q - 0.01) * r.n), min(int((q + 0.01) * r.n) + 1, r.n)
            assert own[max(low - 1, 0)] <= value <= own[high - 1]


def test_busiest_lap_drivers(spark, feeds):
    exact = duck("SELECT driverId AS d, count(*) / (SELECT count(*) FROM lap_times) AS share FROM lap_times GROUP BY d",
                 feeds).set_index("d")["share"]
    found = {r.driver_id: r.share_estimate for r in laps.heavy_hitter_lap_drivers(spark, feeds).collect()}
    assert set(exact[exact >= 0.05].index) <= set(found) <= set(exact[exact >= 0.04].index)
    assert all(abs(share - exact[d]) <= 0.005 for d, share in found.items())


def test_podium_chances_rank_later_seasons(spark, feeds):
    rows = models.predict_podium(spark, feeds).toPandas()
    assert rows["race_year"].min() > models.TRAIN_LAST_SEASON and rows["probability"].between(0, 1).all()
    ranks, podium = rows["probability"].rank(), rows["podium"] == 1
    wins = ranks[podium].sum() - podium.sum() * (podium.sum() + 1) / 2
    assert wins / (podium.sum() * (~podium).sum()) >= 0.75  # area under the ROC curve


def test_finish_prediction_is_no_worse_than_the_grid(spark, feeds):
    rows = models.predict_finish_position(spark, feeds).toPandas()
    grid = duck(careers._with_current("SELECT result_id, CASE grid WHEN 0 THEN count(*) OVER (PARTITION BY race_id) "
                                      "ELSE grid END AS slot FROM cur"), feeds)
    both = pd.merge(rows, grid, on="result_id")
    assert len(both) == len(rows) > 0
    error = (both["predicted_position"] - both["position"]).abs().mean()
    assert error <= 1.05 * (both["slot"] - both["position"]).abs().mean()


def test_styles_cover_every_driver_with_a_timed_lap(spark, feeds):
    rows = models.driver_style_clusters(spark, feeds)
    drivers = duck("SELECT count(DISTINCT driverId) AS n FROM lap_times WHERE milliseconds IS NOT NULL", feeds)["n"][0]
    assert rows.count() == drivers == rows.select("driver_id").distinct().count()
    assert 1 < rows.agg(F.count_distinct("cluster")).first()[0] <= models.STYLE_CLUSTERS


def test_styles_are_learnt_without_reading_the_laps_again(spark, feeds):
    plan = models.driver_style_clusters(spark, feeds)._jdf.queryExecution().optimizedPlan().toString()
    assert "lap_times" not in plan and "Aggregate" not in plan

"""Title odds, drivers against cars, the history of the standings and the repair of tables, against plain computations."""

import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from chequered.plans import forecasts, history, presentation, ratings
from chequered.plans.model import RacingData
from chequered.plans.warehouse import Warehouse
from chequered.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="module")
def feeds(data_root):
    return os.path.join(data_root, "sf0.001")


def _season(spark, folder, scores):
    """A made-up season: ``scores`` has one {driver: points} per race."""
    races = [(i + 1, 2001, f"2001-03-{i + 1:04d}") for i in range(len(scores))]
    spark.createDataFrame(races, "raceId long, year int, date string").write.parquet(f"{folder}/races.parquet")
    rows = [(10 * i + d, i + 1, d, p) for i, race in enumerate(scores) for d, p in race.items()]
    spark.createDataFrame(rows, "resultId long, raceId long, driverId long, points double").write.parquet(
        f"{folder}/results.parquet")
    for feed, known in (("races", 3), ("results", 4)):
        table = spark.read.parquet(f"{folder}/{feed}.parquet")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[feed].fields if f.name not in table.columns]
        if feed == "results":
            missing.append(F.lit("2001-12-01").alias("file_date"))
        table.select("*", *missing).write.parquet(f"{folder}/whole/{feed}.parquet")
    return f"{folder}/whole"


def test_title_odds_equal_every_possible_ending(spark, scratch_dir):
    scores = [{1: 10.0, 2: 6.5, 3: 1.0}, {1: 4.0, 2: 10.0, 4: None}, {2: 3.0, 1: 5.0, 3: 10.0}, {4: 99.0}, {1: 1.0}]
    found = {r.driver_id: (r.points, r.win_chance) for r in
             forecasts.title_odds(spark, _season(spark, scratch_dir, scores)).collect()}
    drivers, half = sorted({d for race in scores[:3] for d in race}), scores[:3]
    past = {d: [race.get(d) or 0.0 for race in half] for d in drivers}
    endings = [[sum(past[d]) + sum(drawn) for drawn in itertools.product(past[d], repeat=2)] for d in drivers]
    wins, n = Counter(), 0
    for totals in itertools.product(*endings):
        n += 1
        wins.update(d for d, t in zip(drivers, totals) if t == max(totals))
    assert {d: p for d, (p, _) in found.items()} == {d: sum(past[d]) for d in drivers}
    assert all(np.isclose(found[d][1], wins[d] / n) for d in drivers)


def test_endings_of_a_long_season():
    """Two results that differ by one point: the sum of many races is binomial."""
    races = 200_000
    exactly, at_most = forecasts._endings(7, np.array([3, 4]), races, 7 + 3 * races + races // 2, 7 + 4 * races)
    assert np.isclose(exactly[0], 1 / np.sqrt(np.pi * races / 2), rtol=1e-4) and np.isclose(at_most[0], 0.5 + exactly[0] / 2)
    assert np.isclose(at_most[-1], 1) and exactly[-1] < 1e-12


def test_title_odds_when_one_driver_is_out_of_reach(spark, scratch_dir):
    """Made-up season: two drivers win all but one race each, and the third can hardly ever catch them."""
    scores = [{1: 0.0 if i == 0 else 20.0, 2: 0.0 if i == 1 else 20.0, 3: 10.0} for i in range(2400)]
    odds = {r.driver_id: r.win_chance for r in forecasts.title_odds(spark, _season(spark, scratch_dir, scores)).collect()}
    assert np.isclose(odds[1], odds[2]) and 0.5 < odds[1] < 0.8 and odds[3] == 0


def test_drivers_and_cars_solve_the_system(spark, feeds):
    rows = RacingData(spark, feeds).scored_rows.select("driver_id", "race_year", "team_name", "calculated_points").collect()
    nodes = {node: i for i, node in enumerate(dict.fromkeys(k for r in rows for k in (r[0], r[1:3])))}
    mean = np.mean([r[3] for r in rows])
    matrix, right = 10 * np.eye(len(nodes)), np.zeros(len(nodes))
    for r in rows:
        driver, car = nodes[r[0]], nodes[r[1:3]]
        for a, b in ((driver, car), (car, driver)):
            matrix[a, a] += 1
            matrix[a, b] += 1
            right[a] += r[3] - mean
    want = mean + np.linalg.solve(matrix, right)
    cars = defaultdict(list)
    for r in rows:
        cars[r[0]].append(want[nodes[r[1:3]]])
    found = {r.driver_id: r for r in ratings.driver_versus_car(spark, feeds).collect()}
    assert found.keys() == cars.keys()
    for d, r in found.items():
        assert r.scored_races == len(cars[d])
        assert np.allclose([r.driver_score, r.car_score], [want[nodes[d]], np.mean(cars[d])], atol=1e-5)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_holds_the_standings_of_every_date(spark, data_root, scratch_dir, folder):
    landing = os.path.join(data_root, folder)
    columns = [*history.KEY, *history.VALUES]
    rows = history.driver_standings_history(spark, landing, f"{scratch_dir}/wh").collect()
    drops = sorted({r[0] for r in spark.read.parquet(f"{landing}/results.parquet").select("file_date").distinct().collect()})
    for drop in {drops[0], drops[len(drops) // 2], drops[-1]}:
        m = RacingData(spark, landing, upto=drop)
        want = Counter(tuple(r) for r in presentation.driver_standings_rows(m.race_results).select(*columns).collect())
        held = Counter(tuple(r[c] for c in columns) for r in rows
                       if r.valid_from <= drop and (r.valid_to is None or r.valid_to > drop))
        assert held == want
    by_key = defaultdict(list)
    for r in rows:
        by_key[tuple(r[c] for c in history.KEY)].append((r.valid_from, r.valid_to, r[4:7]))
    for periods in by_key.values():
        for a, b in itertools.pairwise(sorted(periods, key=lambda p: p[0])):
            assert a[1] < b[0] or a[1] == b[0] and a[2] != b[2]
    # The latest drop taken in again, and the later half taken in after the rest, change nothing.
    for since in (drops[-1], drops[len(drops) // 2]):
        history.take_in_drops(spark, landing, since, Warehouse(f"{scratch_dir}/wh"))
        assert Counter(history.driver_standings_history(spark, landing, f"{scratch_dir}/wh").collect()) == Counter(rows)

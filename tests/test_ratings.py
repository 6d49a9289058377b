"""Ratings against plain solutions, a withdrawn drop against a rebuild without it, and the race documents."""

import json
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chequered.plans import publish, ratings
from chequered.plans.model import RacingData
from chequered.plans.warehouse import PRESENTATION_TABLES, PROCESSED_TABLES


@pytest.fixture(scope="module")
def feeds(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def finishes(spark, feeds):
    """(season or null, race, {driver: position}) of all races with a classified finisher, oldest season first."""
    m, races = RacingData(spark, feeds), defaultdict(dict)
    years = {r.raceId: r.year for r in m.raw.races().collect()}
    for r in m.current_results.where("position IS NOT NULL").collect():
        races[r.race_id][r.driver_id] = r.position
    return sorted(((years.get(race), race, field) for race, field in races.items()), key=lambda r: (r[0] or 0, r[1]))


def test_strengths_solve_the_system(spark, feeds, finishes):
    drivers = sorted({d for _, _, field in finishes if len(field) > 1 for d in field})
    at = {d: i for i, d in enumerate(drivers)}
    matrix, wanted = 2 * np.eye(len(at)), np.ones(len(at))
    for _, _, field in finishes:
        for a in field:
            for b in field:
                if a != b:
                    matrix[at[a], at[a]] += 1
                    matrix[at[a], at[b]] -= 1
                    wanted[at[a]] += np.sign(field[b] - field[a]) / 2
    found = {r.driver_id: r.strength for r in ratings.driver_strength_win_totals(spark, feeds).collect()}
    assert set(found) == set(drivers)
    assert np.allclose([found[d] for d in drivers], np.linalg.solve(matrix, wanted), atol=1e-5)


def _most_likely_strengths(fields):
    """Strengths at which wins, one more than counted, equal the expected ones, found by repeating that balance."""
    drivers = sorted({d for field in fields if len(field) > 1 for d in field})
    at, games, wins = {d: i for i, d in enumerate(drivers)}, np.zeros((len(drivers),) * 2), np.ones(len(drivers))
    for a, b, field in ((a, b, field) for field in fields for a in field for b in field if a != b):
        games[at[a], at[b]] += 1
        wins[at[a]] += (field[a] < field[b]) + 0.5 * (field[a] == field[b])
    s = np.ones(len(drivers))
    for _ in range(200_000):
        new = wins / ((games / (s[:, None] + s)).sum(1) + 2 / (s + 1))
        if np.abs(new / s - 1).max() < 1e-10:
            break
        s = new
    return {d: (s[i], games[i].sum()) for d, i in at.items()}


def test_pairwise_strengths_are_the_most_likely_ones(spark, feeds, finishes):
    want = _most_likely_strengths([field for _, _, field in finishes])
    found = {r.driver_id: (r.strength, r.games) for r in ratings.driver_strength_pairwise(spark, feeds).collect()}
    assert found.keys() == want.keys() and all(np.allclose(found[d], want[d], rtol=5e-4) for d in want)


def test_pairwise_strengths_after_one_race_and_after_none(spark, scratch_dir, feeds, finishes):
    raw = spark.read.parquet(f"{feeds}/results.parquet")
    race = raw.where("position RLIKE '^[0-9]+$'").groupBy("raceId").count().orderBy(F.desc("count"), "raceId").first()[0]
    raw.where(F.col("raceId") == race).write.parquet(f"{scratch_dir}/results.parquet")
    want = _most_likely_strengths([field for _, found, field in finishes if found == race])  # its winner is unbeaten
    found = {r.driver_id: (r.strength, r.games) for r in ratings.driver_strength_pairwise(spark, scratch_dir).collect()}
    assert found.keys() == want.keys() and all(np.allclose(found[d], want[d], rtol=5e-4) for d in want)
    raw.where("false").write.parquet(f"{scratch_dir}/none/results.parquet")
    assert ratings.driver_strength_pairwise(spark, f"{scratch_dir}/none").count() == 0


def test_season_ratings_follow_the_formula(spark, feeds, finishes):
    rating, want = defaultdict(lambda: 1500.0), {}
    for year in sorted({y for y, _, _ in finishes if y}):
        gains = defaultdict(list)
        for _, _, field in (f for f in finishes if f[0] == year and len(f[2]) > 1):
            for a in field:
                gains[a].append(sum((field[a] < field[b]) + 0.5 * (field[a] == field[b])
                                    - 1 / (1 + 10 ** ((rating[b] - rating[a]) / 400)) for b in field if b != a) / (len(field) - 1))
        for driver, g in gains.items():
            rating[driver] += min(32, 700 / len(g)) * sum(g)
            want[driver, year] = (rating[driver], len(g))
    found = {(r.driver_id, r.race_year): (r.rating, r.rated_races)
             for r in ratings.driver_elo_ratings_by_season(spark, feeds).collect()}
    assert found.keys() == want.keys()
    assert all(np.allclose(found[k], want[k], atol=1e-6) for k in want)


def test_race_documents(spark, feeds, scratch_dir):
    rows = {r.race_id: r for r in publish.race_documents(spark, feeds, scratch_dir).collect()}
    files = [os.path.join(folder, name) for folder, _, names in os.walk(scratch_dir) for name in names if name.endswith(".json")]
    documents = [json.load(open(path)) for path in files]  # each file is one document
    assert len(documents) == len(rows) == spark.read.parquet(f"{feeds}/races.parquet").count()
    for document in documents:
        row = rows[document["race_id"]]
        assert [e["driver_id"] for e in document["entries"]] == [e.driver_id for e in row.entries]
        assert [len(e["stops"]) for e in document["entries"]] == [len(e.stops) for e in row.entries]
    assert sum(len(r.entries) for r in rows.values()) == RacingData(spark, feeds).current_results.join(
        spark.read.parquet(f"{feeds}/races.parquet").selectExpr("raceId AS race_id"), "race_id").count()


def _tables(spark, wh):
    """Rows of all tables, for load times only whether there is one."""
    out = {}
    for layer, names in ((wh.processed, PROCESSED_TABLES), (wh.presentation, PRESENTATION_TABLES)):
        for name in names:
            df = spark.read.parquet(layer(name))
            shown = [F.col(c).isNotNull().alias(c) if c.endswith("ed_date") or c == "ingestion_date" else F.col(c)
                     for c in sorted(df.columns)]
            out[name] = sorted(map(str, df.select(*shown).collect()))
    return out


def test_rows_of_many_passes_are_kept_in_few_parts(spark, monkeypatch):
    rows, cores = spark.range(100).withColumn("race_id", F.col("id") % 50), spark.sparkContext.defaultParallelism
    monkeypatch.setattr(ratings, "ROWS_IN_A_TASK", 4)
    for at_most, parts in ((1, cores), (400, max(100, cores))):
        kept = ratings._kept(rows, at_most, "race_id")
        assert kept.rdd.getNumPartitions() == parts and kept.count() == 100
        kept.unpersist()

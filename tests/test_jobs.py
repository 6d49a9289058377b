"""A small invented championship loaded batch by batch, checked against hand-worked figures.

Made-up data for the test: four drivers, two teams, four races over 2020-2021
and three weekly drops with a duplicate entry, a no-finish, half points, a team
switch, an unknown circuit, an unknown driver, a correction and a demotion.
"""

import csv
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from chequered.plans import change_feed, dominance, presentation, processed
from chequered.plans.model import RacingData
from chequered.sources import raw_files as rf

A, B, C = "2021-03-21", "2021-03-28", "2021-04-04"
DRIVERS = [(1, "Ana", "Alpha"), (2, "Ben", "Beta"), (3, "Cy", "Gamma"), (4, "Di", "Delta")]
TEAMS = [(1, "Red"), (2, "Blue")]
CIRCUITS = [1, 2]
# raceId, year, round, circuitId, date, time ('\N' = no start time)
RACES = [(10, 2020, 1, 1, "2020-07-05", "\\N"), (11, 2021, 1, 1, "2021-03-14", "15:00:00"),
         (12, 2021, 2, 2, "2021-03-21", "15:00:00"), (13, 2021, 3, 99, "2021-03-28", "14:00:00")]
# drop, resultId, raceId, driverId, constructorId, position text, points
RESULTS = [
    (A, 1, 10, 1, 1, "1", 25.0), (A, 2, 10, 2, 2, "2", 4.5), (A, 3, 10, 3, 2, "\\N", 0.0),
    (A, 4, 10, 4, 1, "11", 0.0), (A, 5, 10, 1, 1, "7", 6.0), (A, 6, 11, 1, 1, "1", 25.0),
    (A, 7, 11, 2, 2, "2", 18.0), (A, 8, 11, 3, 2, "10", 1.0),
    (B, 9, 12, 2, 2, "1", 25.0), (B, 10, 12, 1, 1, "2", 18.0), (B, 11, 12, 3, 1, "3", 15.0),
    (B, 12, 13, 4, 1, "1", 25.0), (B, 13, 12, 99, 1, "4", 12.0),
    (C, 8, 11, 3, 2, "9", 2.0), (C, 11, 12, 3, 1, "12", 0.0),
]
LAPS = [  # drop, raceId, driverId, lap, position, ms
    (A, 10, 1, 1, 1, 90000), (A, 10, 1, 1, 1, 90000), (A, 10, 1, 2, 1, 85000), (A, 10, 2, 1, 2, 91000),
    (B, 10, 2, 2, 1, 84000), (B, 11, 1, 1, 1, 80000), (C, 10, 1, 2, 1, 86000),
]


def _result_row(fd, rid, race, drv, team, pos, pts):
    return {"resultId": rid, "raceId": race, "driverId": drv, "constructorId": team, "number": drv, "grid": drv,
            "position": pos, "positionText": pos if pos != "\\N" else "R", "positionOrder": rid, "points": pts,
            "laps": 50, "time": "\\N", "milliseconds": "\\N", "fastestLap": "\\N", "rank": "\\N",
            "fastestLapTime": "\\N", "fastestLapSpeed": "\\N", "statusId": 1, "file_date": fd}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The feeds as Parquet tables, the form the reports read."""
    root = str(tmp_path_factory.mktemp("landing"))
    spark.createDataFrame([(c, f"c{c}", f"Circuit {c}", f"Town {c}", f"Country {c}", 1.0, 2.0, 10, "u")
                           for c in CIRCUITS],
                          "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
                          "lat DOUBLE, lng DOUBLE, alt INT, url STRING").write.parquet(f"{root}/circuits.parquet")
    spark.createDataFrame([(t, n.lower(), n, "X", "u") for t, n in TEAMS],
                          "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
                          ).write.parquet(f"{root}/constructors.parquet")
    spark.createDataFrame([(d, f.lower(), d, f[:3].upper(), (f, s), None, "N", "u") for d, f, s in DRIVERS],
                          "driverId BIGINT, driverRef STRING, number INT, code STRING, "
                          "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
                          ).write.parquet(f"{root}/drivers.parquet")
    spark.createDataFrame([(r, y, rd, c, f"GP {r}", d, t, "u") for r, y, rd, c, d, t in RACES],
                          "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date STRING, "
                          "time STRING, url STRING").write.parquet(f"{root}/races.parquet")
    spark.createDataFrame([_result_row(*r) for r in RESULTS]).selectExpr(
        "CAST(resultId AS BIGINT) resultId", "CAST(raceId AS BIGINT) raceId", "CAST(driverId AS BIGINT) driverId",
        "CAST(constructorId AS BIGINT) constructorId", "CAST(number AS INT) number", "CAST(grid AS INT) grid",
        "position", "positionText", "CAST(positionOrder AS INT) positionOrder", "points", "CAST(laps AS INT) laps",
        "time", "milliseconds", "fastestLap", "rank", "fastestLapTime", "fastestLapSpeed",
        "CAST(statusId AS INT) statusId", "file_date").write.parquet(f"{root}/results.parquet")
    spark.createDataFrame([(r, d, lap, p, "1:30.000", ms, fd) for fd, r, d, lap, p, ms in LAPS],
                          "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT, "
                          "file_date STRING").write.parquet(f"{root}/lap_times.parquet")
    return root


@pytest.fixture(scope="module")
def raw_root(tmp_path_factory):
    """The same feeds as dated CSV/JSON drops, the form the loaders read."""
    root = str(tmp_path_factory.mktemp("raw"))
    for fd in (A, B, C):
        def folder(feed):
            p = rf.drop_path(root, feed, fd)
            os.makedirs(p, exist_ok=True)
            return p
        with open(f"{folder('circuits')}/part-0.csv", "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(["circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt", "url"])
            for c in CIRCUITS:
                w.writerow([c, f"c{c}", f"Circuit {c}", f"Town {c}", f"Country {c}", 1.0, 2.0, 10, "u"])
        with open(f"{folder('races')}/part-0.csv", "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(["raceId", "year", "round", "circuitId", "name", "date", "time", "url"])
            for r, y, rd, c, d, t in RACES:
                w.writerow([r, y, rd, c, f"GP {r}", d, t, "u"])
        with open(f"{folder('constructors')}/part-0.json", "w") as fh:
            for t, n in TEAMS:
                fh.write(json.dumps({"constructorId": t, "constructorRef": n.lower(), "name": n,
                                     "nationality": "X", "url": "u"}) + "\n")
        with open(f"{folder('drivers')}/part-0.json", "w") as fh:
            for d, f, s in DRIVERS:
                fh.write(json.dumps({"driverId": d, "driverRef": f.lower(), "number": d, "code": f[:3].upper(),
                                     "name": {"forename": f, "surname": s}, "nationality": "N",
                                     "url": "u"}) + "\n")
        with open(f"{folder('results')}/part-0.json", "w") as fh:
            for r in RESULTS:
                if r[0] == fd:
                    row = _result_row(*r)
                    row.pop("file_date")
                    fh.write(json.dumps(row) + "\n")
        with open(f"{folder('lap_times')}/part-0.csv", "w", newline="") as fh:
            w = csv.writer(fh)
            for d, r, drv, lap, p, ms in LAPS:
                if d == fd:
                    w.writerow([r, drv, lap, p, "1:30.000", ms])
        with open(f"{folder('pit_stops')}/doc.json", "w") as fh:
            fh.write(json.dumps([{"raceId": 10, "driverId": 1, "stop": 1, "lap": 1, "time": "14:10:00",
                                  "duration": "21.500", "milliseconds": 21500}], indent=1))
        with open(f"{folder('qualifying')}/doc.json", "w") as fh:
            fh.write(json.dumps([{"qualifyId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "number": 1,
                                  "position": 1, "q1": "1:20.000", "q2": "\\N", "q3": ""}], indent=1))
    return root


def _standings(df, *cols):
    return {tuple(r[c] for c in cols): (r.total_points, r.wins, r["rank"]) for r in df.collect()}


def test_rebuild_after_two_drops(spark, landing):
    m = RacingData(spark, landing, upto=B)
    assert m.results.count() == 12
    assert m.race_results.count() == 10
    assert m.scored.count() == 9
    d = _standings(presentation.driver_standings_rows(m.race_results), "race_year", "driver_name", "team")
    assert d[(2020, "Ana Alpha", "Red")] == (25.0, 1, 1)
    assert d[(2020, "Ben Beta", "Blue")] == (4.5, 0, 2)
    assert d[(2020, "Cy Gamma", "Blue")] == (0.0, 0, 3) and d[(2020, "Di Delta", "Red")] == (0.0, 0, 3)
    assert d[(2021, "Ana Alpha", "Red")] == (43.0, 1, 1) and d[(2021, "Ben Beta", "Blue")] == (43.0, 1, 1)
    assert d[(2021, "Cy Gamma", "Red")] == (15.0, 0, 3) and d[(2021, "Cy Gamma", "Blue")] == (1.0, 0, 4)
    t = _standings(presentation.constructor_standings_rows(m.race_results), "race_year", "team")
    assert t == {(2020, "Red"): (25.0, 1, 1), (2020, "Blue"): (4.5, 0, 2),
                 (2021, "Red"): (58.0, 1, 1), (2021, "Blue"): (44.0, 1, 2)}
    one_batch = m.race_results.where(F.col("result_file_date") == B)
    b = _standings(presentation.driver_standings_rows(one_batch), "driver_name", "team")
    assert b == {("Ben Beta", "Blue"): (25.0, 1, 1), ("Ana Alpha", "Red"): (18.0, 0, 2),
                 ("Cy Gamma", "Red"): (15.0, 0, 3)}
    dom = dominance.dominance_summary(m.scored, "driver_name", 1).collect()
    assert [(r.driver_name, r.total_races, r.total_points) for r in dom] == [
        ("Di Delta", 1, 10), ("Ana Alpha", 3, 29), ("Ben Beta", 3, 28), ("Cy Gamma", 2, 9)]


def test_rebuild_after_correction_and_demotion(spark, landing):
    m = RacingData(spark, landing)
    assert (m.results.count(), m.race_results.count(), m.scored.count()) == (12, 10, 8)
    updated = [(r.driver_id, r.race_id, r.calculated_points) for r in m.scored.where("updated_date IS NOT NULL").collect()]
    assert updated == [(3, 11, 2)]
    t = _standings(presentation.constructor_standings_rows(m.race_results), "race_year", "team")
    assert t[(2021, "Blue")] == (45.0, 1, 1) and t[(2021, "Red")] == (43.0, 1, 2)


def test_change_feed_rebuilds_the_wide_results(spark, landing, scratch_dir):
    feed = change_feed.incremental_race_results(spark, landing, scratch_dir).collect()
    changes = {(r.file_date, r.race_id, r.driver_id): (r.change, r.position) for r in feed}
    assert len(changes) == len(feed) == 12
    assert {k[1:]: v for k, v in changes.items() if k[0] == C} == {(11, 3): ("updated", 9), (12, 3): ("updated", 12)}
    state = {}
    for r in sorted(feed, key=lambda r: r.file_date):
        state.pop((r.race_id, r.driver_id), None)
        if r.change != "removed":
            state[r.race_id, r.driver_id] = (r.position, r.points, r.team, r.result_file_date)
    assert state == {(r.race_id, r.driver_id): (r.position, r.points, r.team, r.result_file_date)
                     for r in RacingData(spark, landing).race_results.collect()}
    assert change_feed.incremental_race_results(spark, landing, scratch_dir).count() == 12
    with pytest.raises(RuntimeError):
        rows = spark.range(3)
        change_feed.check_against_rebuild(rows, rows.where("id > 0"))


def test_more_laps_are_clustered_in_more_parts(spark, landing, monkeypatch):
    laps = spark.read.parquet(f"{landing}/lap_times.parquet")
    few = processed.stored_lap_times(laps).drop("ingestion_date")
    monkeypatch.setattr(processed, "LAPS_IN_A_TASK", 0.25)
    many = processed.stored_lap_times(laps).drop("ingestion_date")
    assert many.rdd.getNumPartitions() == 4 * laps.count() and sorted(many.collect()) == sorted(few.collect())


def test_laps_are_cleaned_and_checked_with_one_shuffle(spark, landing):
    laps = processed.lap_times_batch(spark.read.parquet(f"{landing}/lap_times.parquet"))
    keys = list(processed.LAP_TIMES_KEY)
    checked = laps.groupBy(*keys, "file_date").count().groupBy(*keys).count()
    checked.collect()
    assert checked._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning") == 1


def test_parts_of_laps_are_not_merged_into_larger_ones(spark, landing):
    laps = processed.stored_lap_times(spark.read.parquet(f"{landing}/lap_times.parquet"))
    assert laps.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism

"""Operators and column functions on small rows built here, odd rows included."""

import datetime
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from chequered.functions import columns as C
from chequered.operators.dedupe import check_merge_keys, pick_one_per_key
from chequered.operators.ranking import number_runs, rank_globally, rank_scores_within, rank_within, top_k_with_ties
from chequered.operators.tables import read_table, upsert_columns, upsert_rows


def test_pick_one_per_key_lowest_and_latest(spark):
    df = spark.createDataFrame([
        (1, 10, "2025-01-06", "a"), (1, 10, "2025-01-06", "a"),  # exact repeat
        (1, 10, "2025-01-13", "b"), (2, 10, "2025-01-06", "c"), (None, 10, "2025-01-06", "n"),
    ], "k BIGINT, r BIGINT, file_date STRING, v STRING")
    latest = {(x.k, x.r): (x.file_date, x.v) for x in pick_one_per_key(df, ["k", "r"], "file_date", True).collect()}
    assert latest == {(1, 10): ("2025-01-13", "b"), (2, 10): ("2025-01-06", "c"), (None, 10): ("2025-01-06", "n")}
    earliest = {(x.k, x.r): x.v for x in pick_one_per_key(df, ["k", "r"], "file_date").collect()}
    assert earliest[(1, 10)] == "a"
    with pytest.raises(ValueError):
        pick_one_per_key(df, ["k", "file_date"], "file_date")


def test_hot_key_is_combined(spark):
    # One key holds most rows; the result is still one row with the right survivor.
    rows = [(1, i % 7, f"2025-01-{(i % 28) + 1:02d}") for i in range(3000)] + [(2, 0, "2025-01-01")]
    df = spark.createDataFrame(rows, "k INT, v INT, file_date STRING").repartition(8)
    out = {r.k: r.file_date for r in pick_one_per_key(df, ["k"], "file_date", True).collect()}
    assert out == {1: "2025-01-28", 2: "2025-01-01"}


def test_check_merge_keys(spark):
    ok = spark.createDataFrame([(1, 1), (1, 2)], "a INT, b INT")
    check_merge_keys(ok, ["a", "b"])
    with pytest.raises(ValueError, match="NULL"):
        check_merge_keys(spark.createDataFrame([(1, None)], "a INT, b INT"), ["a", "b"])
    with pytest.raises(ValueError, match="two different rows"):
        check_merge_keys(spark.createDataFrame([(1, 1, "x"), (1, 1, "y")], "a INT, b INT, c STRING"), ["a", "b"])


def _window_rank(rows, desc=True):
    ordered = sorted({v for v in rows if v is not None}, reverse=desc)
    out = {}
    for v in ordered:
        out[v] = 1 + sum(1 for w in rows if w is not None and ((w > v) if desc else (w < v)))
    if None in rows:
        out[None] = 1 + sum(1 for w in rows if w is not None)
    return out


@pytest.mark.parametrize("values", [
    [5.0, 3.0, 5.0, 1.0, None, 3.0, 3.0, 9.5],
    [1.0] * 50 + [2.0] * 3,
    [float(i % 17) for i in range(400)],
])
def test_rank_globally_matches_competition_rank(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, score DOUBLE")
    got = {r.id: r.rnk for r in rank_globally(df, [("score", True)], "rnk", partitions=4).collect()}
    expect = _window_rank(values)
    assert got == {i: expect[v] for i, v in enumerate(values)}
    local = {r.id: r.rnk for r in rank_within(df, [], [("score", True)], "rnk").collect()}
    assert got == local


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 9.0), ("b", 8.0), ("c", 8.0), ("d", 7.0)], "n STRING, s DOUBLE")
    assert sorted(r.n for r in top_k_with_ties(df, [("s", True)], 2).collect()) == ["a", "b", "c"]


def test_race_timestamp_rejects_malformed_times(spark):
    df = spark.createDataFrame([
        ("2020-05-03", "14:10:00"), ("2020-05-03", "14:00"), ("2020-05-03", "25:61:00"), ("2020-05-03", "2pm"),
        ("2020-05-03", ""), ("2020-05-03", "\\N"), ("2020-02-30", "12:00:00"), (None, "12:00:00"),
    ], "d STRING, t STRING")
    got = [r.ts for r in df.select(C.race_timestamp("d", "t").alias("ts")).collect()]
    assert got[0] == datetime.datetime(2020, 5, 3, 14, 10)
    assert got[1:] == [None] * 7


def test_text_parsers(spark):
    df = spark.createDataFrame([(" 7 ", "1:27.452", "+12.345", "1:32:05.123", "2:01.500")],
                               "p STRING, lap STRING, gap STRING, el STRING, dur STRING")
    r = df.select(C.int_or_null("p").alias("p"), C.lap_time_ms("lap").alias("lap"), C.gap_ms("gap").alias("gap"),
                  C.elapsed_ms("el").alias("el"), C.duration_ms("dur").alias("dur"),
                  C.int_or_null(F.lit("\\N")).alias("m"), C.int_or_null(F.lit("4.5")).alias("f"),
                  C.lap_time_ms(F.lit("1:7.452")).alias("bad")).first()
    assert (r.p, r.lap, r.gap, r.el, r.dur, r.m, r.f, r.bad) == (7, 87452, 12345, 5525123, 121500, None, None, None)


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([(("  Ana", "Alpha"),), ((None, "Beta"),), (None,)],
                               "name STRUCT<forename: STRING, surname: STRING>")
    assert [r.n for r in df.select(C.full_name("name").alias("n")).collect()] == ["  Ana Alpha", None, None]


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[full] = os.path.getmtime(full)
    return out


def test_upsert_rows_rewrites_only_touched_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    bucket = F.floor(F.col("race_id") / 10).cast("long")
    first = spark.createDataFrame([(1, 1, "a"), (2, 15, "b"), (3, 25, "c")], "id BIGINT, race_id BIGINT, v STRING")
    upsert_rows(spark, first, path, ["id", "race_id"], "race_bucket", bucket)
    before = _files(path)
    second = spark.createDataFrame([(2, 15, "B"), (4, 16, "d")], "id BIGINT, race_id BIGINT, v STRING")
    upsert_rows(spark, second, path, ["id", "race_id"], "race_bucket", bucket)
    upsert_rows(spark, second, path, ["id", "race_id"], "race_bucket", bucket)  # replay is harmless
    got = {(r.id, r.v) for r in read_table(spark, path).collect()}
    assert got == {(1, "a"), (2, "B"), (3, "c"), (4, "d")}
    after = _files(path)
    untouched = [f for f in before if "race_bucket=1" not in f]
    assert untouched and all(f in after and after[f] == before[f] for f in untouched)
    with pytest.raises(ValueError):
        upsert_rows(spark, spark.createDataFrame([(None, 1, "x")], "id BIGINT, race_id BIGINT, v STRING"), path,
                    ["id", "race_id"], "race_bucket", bucket)


def test_upsert_columns_updates_inserts_and_removes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "scored")
    bucket = F.floor(F.col("race_id") / 10).cast("long")
    schema = "driver_id BIGINT, race_id BIGINT, name STRING, position INT, created_date TIMESTAMP, updated_date TIMESTAMP"
    from chequered.sources.schemas import ddl_schema
    st = ddl_schema(schema)
    a = spark.createDataFrame([(1, 1, "Ana", 3), (2, 1, "Ben", 5), (3, 21, "Cy", 9)],
                              "driver_id BIGINT, race_id BIGINT, name STRING, position INT")
    upsert_columns(spark, a, path, ["driver_id", "race_id"], ["position"], partition_col="race_bucket",
                   partition_of=bucket, schema=st)
    b = spark.createDataFrame([(1, 1, "Renamed", 2), (4, 2, "Di", 1)],
                              "driver_id BIGINT, race_id BIGINT, name STRING, position INT")
    removed = spark.createDataFrame([(3, 21)], "driver_id BIGINT, race_id BIGINT")
    upsert_columns(spark, b, path, ["driver_id", "race_id"], ["position"], removed_keys=removed,
                   partition_col="race_bucket", partition_of=bucket, schema=st)
    rows = {r.driver_id: r for r in read_table(spark, path).collect()}
    assert set(rows) == {1, 2, 4}  # driver 3 removed; its emptied partition is cleared
    assert rows[1].name == "Ana" and rows[1].position == 2 and rows[1].updated_date is not None
    assert rows[4].updated_date is None and rows[4].created_date is not None
    assert rows[2].updated_date is None


def test_running_total_matches_window_with_a_hot_group(spark):
    from pyspark.sql import Window
    from chequered.operators.ranking import running_total
    # Group 1 holds most rows; values include NULL-free floats and ties in value.
    rows = [(1, i, float(i % 5)) for i in range(500)] + [(2, i, 1.5) for i in range(7)] + [(None, 0, 2.0)]
    df = spark.createDataFrame(rows, "g INT, o INT, v DOUBLE")
    got = {(r.g, r.o): r.c for r in running_total(df, ["g"], [("o", False)], F.col("v"), "c", partitions=6).collect()}
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.g, r.o): r.c for r in df.select("g", "o", F.sum("v").over(w).alias("c")).collect()}
    assert got == want


def test_rank_scores_within_equals_window_rank(spark):
    rows = [(g, i % 5 if i % 7 else None, i % 2) for g in (1, 1, None) for i in range(40)]
    df = spark.createDataFrame(rows, "g INT, a INT, b INT")
    order = [("a", True), ("b", False)]
    assert sorted(map(str, rank_scores_within(df, ["g"], order).collect())) == sorted(
        map(str, rank_within(df, ["g"], order).collect()))


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_runs_are_numbered_across_partitions(spark, partitions):
    teams = [1] * 9 + [None, None, 2] + [1] * 30 + [3, 1, 3] + [None] + [4] * 20
    df = spark.createDataFrame([(d, i, t) for d in (1, 2) for i, t in enumerate(teams[::d])], "d INT, at INT, team INT")
    got = number_runs(df, ["d"], [("at", False)], "team", "run", partitions).orderBy("d", "at").collect()
    for d in (1, 2):
        run, before, want = 0, None, []
        for team in teams[::d]:
            run += team is None or team != before
            before = team
            want.append(run)
        assert [r.run for r in got if r.d == d] == want

"""Upserts, registered names and late drops under conditions that could lose rows."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from chequered.operators import tables
from chequered.operators.tables import (create_layer, read_table, register_table, replace_groups, reset_layers,
                                        upsert_rows, write_partitioned)


def test_upsert_keeps_rows_without_success_markers(spark, scratch_dir):
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for ids in ([1, 2], [3]):
            rows = spark.createDataFrame([(i,) for i in ids], "id long")
            upsert_rows(spark, rows, f"{scratch_dir}/plain", ["id"])
            upsert_rows(spark, rows, f"{scratch_dir}/parts", ["id"], "part", F.col("id") % 2)
    finally:
        hadoop.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert not os.path.exists(f"{scratch_dir}/plain/_SUCCESS")
    assert {r.id for r in read_table(spark, f"{scratch_dir}/plain").collect()} == {1, 2, 3}
    assert {r.id for r in read_table(spark, f"{scratch_dir}/parts").collect()} == {1, 2, 3}


def test_emptied_partition_leaves_neighbours_alone(spark, scratch_dir):
    path = f"{scratch_dir}/seasons"
    rows = spark.createDataFrame([(1, 2001), (2, 2002), (3, 2003)], "id long, season int")
    write_partitioned(rows, path, "season")
    before = os.listdir(f"{path}/season=2001")
    replace_groups(spark, rows.where("season = 2003").withColumn("id", F.lit(9).cast("long")), path, "season",
                   [2002, 2003])
    assert sorted(map(tuple, read_table(spark, path, rows.schema).collect())) == [(1, 2001), (9, 2003)]
    assert os.listdir(f"{path}/season=2001") == before


@pytest.mark.parametrize("partition", ["part", None])
def test_a_stop_in_the_middle_of_an_upsert_loses_no_row(spark, scratch_dir, monkeypatch, partition):
    """The first upsert stops when the old files are gone and the new ones are not there yet."""
    path = f"{scratch_dir}/table"
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    upsert = lambda df: upsert_rows(spark, df, path, ["id"], partition, F.col("id") % 2)
    upsert(rows(1, 2, 3, 4))
    finish = tables._put_in_place

    def stop(spark, swap, path):
        shutil.rmtree(f"{path}/part=1" if partition else path)
        raise InterruptedError

    monkeypatch.setattr(tables, "_put_in_place", stop)
    with pytest.raises(InterruptedError):
        upsert(rows(5))
    monkeypatch.setattr(tables, "_put_in_place", finish)
    upsert(rows(5))
    upsert(rows(6))
    assert sorted(r.id for r in read_table(spark, path).collect()) == [1, 2, 3, 4, 5, 6]


def test_names_follow_the_warehouse_and_layers_reset(spark, scratch_dir):
    database = "safety_layer"
    create_layer(spark, database, f"{scratch_dir}/layer")
    for n in (1, 2):
        spark.range(n).write.parquet(f"{scratch_dir}/w{n}/numbers")
        register_table(spark, database, "numbers", f"{scratch_dir}/w{n}/numbers")
        assert spark.table(f"{database}.numbers").count() == n
    reset_layers(spark, {database: f"{scratch_dir}/layer"})
    assert not spark.catalog.listTables(database)
    assert spark.read.parquet(f"{scratch_dir}/w2/numbers").count() == 2
    register_table(spark, database, "numbers", f"{scratch_dir}/w1/numbers")
    assert spark.table(f"{database}.numbers").count() == 1


def _drop(spark, root, date, results, files=1):
    """One made-up results drop of (resultId, raceId, driverId)."""
    (spark.createDataFrame(results, "resultId long, raceId long, driverId long").repartition(files)
     .write.json(f"{root}/results.json/file_date={date}"))


def test_source_whose_keys_are_all_removed_is_worked_out_once(spark, scratch_dir):
    path, worked_out = f"{scratch_dir}/t", spark.sparkContext.accumulator(0)
    bucket = (F.col("id") % 2).cast("int")
    tables.upsert_rows(spark, spark.range(6).withColumn("v", F.lit(0)), path, ["id"], "b", bucket)

    def counted(parts):
        for part in parts:
            worked_out.add(len(part))
            yield part.assign(v=1)

    source = spark.range(2, 4).mapInPandas(counted, "id long, v int")
    tables.upsert_rows(spark, source, path, ["id"], "b", bucket, check=False, removed_keys=spark.range(2, 5), all_removed=True)
    assert sorted((r.id, r.v) for r in spark.read.parquet(path).collect()) == [(0, 0), (1, 0), (2, 1), (3, 1), (5, 0)]
    assert worked_out.value == 2

"""Race documents for a website or an API: each race with its circuit, classification and pit stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.plans.model import RacingData
from chequered.plans.warehouse import Warehouse

DOCUMENTS = "race_documents"


def race_document_rows(m: RacingData) -> DataFrame:
    """One row a race; its entries in finishing order, each with the driver's stops in theirs."""
    pair = ["race_id", "driver_id"]
    stops = m.pit_stops.groupBy(*pair).agg(F.sort_array(F.collect_list(F.struct("stop", "lap", "milliseconds"))).alias("stops"))
    people = m.drivers.select("driver_id", F.col("name").alias("driver_name"))
    teams = m.constructors.select("constructor_id", F.col("name").alias("team"))
    none = lambda column, kind: F.coalesce(column, F.array().cast(kind))
    stop_type = stops.schema["stops"].dataType
    entry = F.struct("position_order", "driver_id", "driver_name", "team", "grid", "position", "points",
                     none(F.col("stops"), stop_type).alias("stops"))
    # A field holds some twenty cars, so a race's entries fit one row.
    entries = (m.current_results.join(people, "driver_id", "left").join(teams, "constructor_id", "left")
               .join(stops, pair, "left").groupBy("race_id").agg(F.sort_array(F.collect_list(entry)).alias("entries")))
    entries = entries.select("race_id", F.transform("entries", lambda e: e.dropFields("position_order")).alias("entries"))
    circuits = m.circuits.select("circuit_id", F.col("name").alias("circuit_name"), "country")
    races = m.raw.races().select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round", F.col("name").alias("race_name"),
        F.col("date").alias("race_date"), F.col("circuitId").alias("circuit_id"))
    return races.join(circuits, "circuit_id", "left").join(entries, "race_id", "left").select(
        "race_id", "race_year", "round", "race_name", "race_date", "circuit_name", "country",
        none(F.col("entries"), entries.schema["entries"].dataType).alias("entries"))


def race_documents(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write one JSON document per race, a file each in a folder per season, and return the races as rows."""
    rows = race_document_rows(RacingData(spark, landing_dir))
    path = Warehouse.for_session(spark, warehouse).presentation(DOCUMENTS)
    (rows.withColumn("season", F.col("race_year")).write.mode("overwrite").partitionBy("season")
     .option("maxRecordsPerFile", 1).json(path))
    return rows

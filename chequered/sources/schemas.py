"""Declared schemas of the eight raw feeds and of the processed tables.

Raw feeds keep their camelCase field names. Ids are 64-bit integers. Text
fields of the results feed are declared as strings and typed after reading,
so a stray value such as the missing-value marker never changes a column's
type between batches.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Marker the raw feeds use for a missing value.
MISSING_MARKER = "\\N"

CIRCUITS_RAW = T.StructType([
    T.StructField("circuitId", T.LongType()),
    T.StructField("circuitRef", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("alt", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

RACES_RAW = T.StructType([
    T.StructField("raceId", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("circuitId", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("url", T.StringType()),
])

# The constructors feed is declared as a DDL string.
CONSTRUCTORS_RAW_DDL = (
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
)
CONSTRUCTORS_RAW = T.StructType([
    T.StructField("constructorId", T.LongType()),
    T.StructField("constructorRef", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("url", T.StringType()),
])

DRIVER_NAME = T.StructType([
    T.StructField("forename", T.StringType()),
    T.StructField("surname", T.StringType()),
])

DRIVERS_RAW = T.StructType([
    T.StructField("driverId", T.LongType()),
    T.StructField("driverRef", T.StringType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", DRIVER_NAME),
    T.StructField("dob", T.DateType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("url", T.StringType()),
])

RESULTS_RAW = T.StructType([
    T.StructField("resultId", T.LongType()),
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("constructorId", T.LongType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("grid", T.IntegerType()),
    T.StructField("position", T.StringType()),
    T.StructField("positionText", T.StringType()),
    T.StructField("positionOrder", T.IntegerType()),
    T.StructField("points", T.DoubleType()),
    T.StructField("laps", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("milliseconds", T.StringType()),
    T.StructField("fastestLap", T.StringType()),
    T.StructField("rank", T.StringType()),
    T.StructField("fastestLapTime", T.StringType()),
    T.StructField("fastestLapSpeed", T.StringType()),
    T.StructField("statusId", T.IntegerType()),
])

QUALIFYING_RAW = T.StructType([
    T.StructField("qualifyId", T.LongType()),
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("constructorId", T.LongType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("q1", T.StringType()),
    T.StructField("q2", T.StringType()),
    T.StructField("q3", T.StringType()),
])

PIT_STOPS_RAW = T.StructType([
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("stop", T.IntegerType()),
    T.StructField("lap", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("milliseconds", T.IntegerType()),
])

# Lap-time CSV parts carry no header, so columns bind by position.
LAP_TIMES_RAW = T.StructType([
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("lap", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("milliseconds", T.IntegerType()),
])

RAW_SCHEMAS = {
    "circuits": CIRCUITS_RAW,
    "races": RACES_RAW,
    "constructors": CONSTRUCTORS_RAW,
    "drivers": DRIVERS_RAW,
    "results": RESULTS_RAW,
    "qualifying": QUALIFYING_RAW,
    "pit_stops": PIT_STOPS_RAW,
    "lap_times": LAP_TIMES_RAW,
}

# Feeds that arrive in dated batches and carry a file_date column.
BATCH_FEEDS = ("results", "qualifying", "pit_stops", "lap_times")
SNAPSHOT_FEEDS = ("circuits", "races", "constructors", "drivers")


def with_file_date(schema: T.StructType) -> T.StructType:
    """The raw schema followed by the batch's file_date text."""
    return T.StructType(list(schema.fields) + [T.StructField("file_date", T.StringType())])


# Processed tables: column order and types as stored.
PROCESSED_DDL = {
    "circuits": "circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, country STRING, "
                "latitude DOUBLE, longitude DOUBLE, altitude INT, file_date STRING, ingestion_date TIMESTAMP",
    "races": "race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, "
             "race_timestamp TIMESTAMP, file_date STRING, ingestion_date TIMESTAMP",
    "constructor": "constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, "
                   "file_date STRING, ingestion_date TIMESTAMP",
    "driver": "driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, dob DATE, "
              "nationality STRING, file_date STRING, ingestion_date TIMESTAMP",
    "results": "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, "
               "grid INT, position INT, position_text STRING, position_order INT, points DOUBLE, laps INT, "
               "time STRING, milliseconds BIGINT, fastest_lap INT, rank INT, fastest_lap_time STRING, "
               "fastest_lap_speed DOUBLE, file_date STRING, ingestion_date TIMESTAMP",
    "pit_stops": "race_id BIGINT, driver_id BIGINT, stop INT, lap INT, time STRING, duration STRING, "
                 "milliseconds INT, file_date STRING, ingestion_date TIMESTAMP",
    "lap_times": "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds INT, "
                 "file_date STRING, ingestion_date TIMESTAMP",
    "qualifying": "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, "
                  "position INT, q1 STRING, q2 STRING, q3 STRING, file_date STRING, ingestion_date TIMESTAMP",
}

PRESENTATION_DDL = {
    "race_results": "race_id BIGINT, driver_id BIGINT, driver_name STRING, driver_nationality STRING, "
                    "driver_number INT, fastest_lap INT, grid INT, points DOUBLE, race_time STRING, "
                    "race_year INT, race_date DATE, race_name STRING, circuit_location STRING, team STRING, "
                    "position INT, result_file_date STRING, created_date TIMESTAMP",
    "calculated_race_results": "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, "
                               "race_id BIGINT, position INT, points INT, calculated_points INT, "
                               "created_date TIMESTAMP, updated_date TIMESTAMP",
    "driver_standings": "race_year INT, driver_name STRING, team STRING, driver_nationality STRING, "
                        "total_points DOUBLE, wins BIGINT, rank INT",
    "constructor_standings": "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT",
}


def ddl_schema(ddl: str) -> T.StructType:
    """Parse a table's DDL column list (needs an active Spark session)."""
    return T.StructType.fromDDL(ddl)

"""Readers of the raw CSV and JSON drops.

A raw root holds one folder per feed file, and inside it one folder per dated
drop, ``<raw_root>/<file>/file_date=<yyyy-MM-dd>/``. One drop is read by
pointing at its folder; every drop at once by pointing at the feed folder, in
which case Spark adds ``file_date`` from the folder names and prunes drops
from a filter on it. All readers take a declared schema except the inferring
one, so no drop can change a column's type.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# File (or folder) name of each feed inside a drop.
FEED_FILES = {
    "circuits": "circuits.csv",
    "races": "races.csv",
    "constructors": "constructors.json",
    "drivers": "drivers.json",
    "results": "results.json",
    "pit_stops": "pit_stops.json",
    "lap_times": "lap_times",
    "qualifying": "qualifying",
}

_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def validate_file_date(file_date: str) -> str:
    """Return ``file_date`` when it is a real 'yyyy-MM-dd' date; raise ValueError otherwise."""
    if not isinstance(file_date, str) or not _DATE.match(file_date):
        raise ValueError(f"file_date must be 'yyyy-MM-dd', got {file_date!r}")
    try:
        datetime.date.fromisoformat(file_date)
    except ValueError as exc:
        raise ValueError(f"file_date is not a calendar date: {file_date!r}") from exc
    return file_date


def feed_root(raw_root: str, feed: str) -> str:
    return f"{raw_root.rstrip('/')}/{FEED_FILES[feed]}"


def drop_path(raw_root: str, feed: str, file_date: str) -> str:
    """Folder of one feed's file in one dated drop."""
    return f"{feed_root(raw_root, feed)}/file_date={validate_file_date(file_date)}"


def read_csv_with_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header row; columns bind by position to the declared schema, text kept as written."""
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every headerless CSV part in a folder, bound by position to the declared schema."""
    return (spark.read.schema(schema).option("header", False).option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Line-delimited JSON with a declared schema (a StructType or a DDL string); fields bind by name."""
    return spark.read.schema(schema).json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Line-delimited JSON with column types inferred from the data (a sampling job runs first)."""
    return spark.read.json(path)


def read_json_multiline(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON documents spanning lines (each file one array of objects, or one object); a folder reads all files."""
    return spark.read.schema(schema).option("multiLine", True).json(path)

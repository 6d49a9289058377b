"""Raw feeds kept as Parquet tables in a landing folder.

A landing folder holds one ``<feed>.parquet`` per raw feed, with the raw
camelCase fields; the four batch feeds also carry ``file_date``. Columns are
selected and cast to the declared raw schema on read, so the rest of the
library sees one set of types whatever wrote the files, and Parquet column
pruning and filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.sources.schemas import BATCH_FEEDS, RAW_SCHEMAS


def read_feed(spark: SparkSession, landing_dir: str, feed: str, upto: str | None = None) -> DataFrame:
    """Read one raw feed from ``<landing_dir>/<feed>.parquet`` in its declared types.

    ``upto`` keeps only batches dated up to that file_date (pushed to the scan).
    """
    schema = RAW_SCHEMAS[feed]
    df = spark.read.parquet(f"{landing_dir.rstrip('/')}/{feed}.parquet")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if feed in BATCH_FEEDS:
        cols.append(F.col("file_date").cast("string").alias("file_date"))
        if upto is not None:
            df = df.where(F.col("file_date") <= F.lit(upto))
    return df.select(*cols)


class Landing:
    """Lazy access to the eight raw feeds of one landing folder."""

    def __init__(self, spark: SparkSession, landing_dir: str, upto: str | None = None):
        self.spark = spark
        self.landing_dir = landing_dir
        self.upto = upto

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.landing_dir, name, self.upto)

    def circuits(self) -> DataFrame:
        return self.feed("circuits")

    def races(self) -> DataFrame:
        return self.feed("races")

    def constructors(self) -> DataFrame:
        return self.feed("constructors")

    def drivers(self) -> DataFrame:
        return self.feed("drivers")

    def results(self) -> DataFrame:
        return self.feed("results")

    def qualifying(self) -> DataFrame:
        return self.feed("qualifying")

    def pit_stops(self) -> DataFrame:
        return self.feed("pit_stops")

    def lap_times(self) -> DataFrame:
        return self.feed("lap_times")

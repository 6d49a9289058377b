"""The racing data model over one landing folder of raw feeds.

``RacingData`` exposes the processed and presentation tables as lazy
DataFrames, each defined once and shared by the reports. Nothing is computed
until a report runs an action; Catalyst prunes the columns and pushes the
filters of each report down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chequered.plans import presentation, processed
from chequered.sources.landing import Landing

# Batch date given to snapshot loads when the caller names none.
DEFAULT_SNAPSHOT_DATE = "2025-01-06"


class RacingData:
    """Processed and presentation tables derived from the raw feeds in ``landing_dir``."""

    def __init__(self, spark: SparkSession, landing_dir: str, snapshot_date: str = DEFAULT_SNAPSHOT_DATE,
                 at=None, upto: str | None = None):
        """``upto``: only batches with a file_date up to this one count (the state after that batch)."""
        self.spark = spark
        self.raw = Landing(spark, landing_dir, upto)
        self.snapshot_date = snapshot_date
        self.at = at

    # processed layer
    @cached_property
    def circuits(self) -> DataFrame:
        return processed.circuits_table(self.raw.circuits(), self.snapshot_date, self.at)

    @cached_property
    def races(self) -> DataFrame:
        return processed.races_table(self.raw.races(), self.snapshot_date, self.at)

    @cached_property
    def constructors(self) -> DataFrame:
        return processed.constructors_table(self.raw.constructors(), self.snapshot_date, self.at)

    @cached_property
    def drivers(self) -> DataFrame:
        return processed.drivers_table(self.raw.drivers(), self.snapshot_date, self.at)

    @cached_property
    def results(self) -> DataFrame:
        return processed.stored_results(self.raw.results(), self.at)

    @cached_property
    def current_results(self) -> DataFrame:
        return processed.current_results(self.results)

    @cached_property
    def lap_times(self) -> DataFrame:
        return processed.stored_lap_times(self.raw.lap_times(), self.at)

    @cached_property
    def pit_stops(self) -> DataFrame:
        return processed.stored_pit_stops(self.raw.pit_stops(), self.at)

    @cached_property
    def qualifying(self) -> DataFrame:
        return processed.stored_qualifying(self.raw.qualifying(), self.at)

    # presentation layer
    @cached_property
    def race_results(self) -> DataFrame:
        return presentation.race_results_rows(self.current_results, self.races, self.circuits, self.drivers,
                                              self.constructors, self.at)

    @cached_property
    def scored_rows(self) -> DataFrame:
        """Scored top-ten finishes without the audit dates: what the dominance reports read."""
        return presentation.scored_finishes(self.current_results, self.races, self.drivers,
                                            self.constructors).drop("file_date")

    @cached_property
    def scored(self) -> DataFrame:
        """calculated_race_results as the batch-by-batch partial upserts leave it."""
        return presentation.scored_finishes_rebuilt(self.raw.results(), self.current_results, self.races,
                                                    self.drivers, self.constructors, self.at).drop("scored_on")

    @cached_property
    def results_with_races(self) -> DataFrame:
        """Current results with their race's season, date text and circuit."""
        races = self.raw.races().selectExpr("raceId AS race_id", "year AS race_year", "date AS race_date_text",
                                            "circuitId AS circuit_id")
        return self.current_results.join(races, "race_id", "inner")

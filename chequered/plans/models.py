"""Learned reports: podium chances, finishing positions and driving-style groups.

Features use only what is known before a race starts: the grid slot, the
race's qualifying position and form from earlier seasons (the driver's and the
team's podium rate and mean finish). Form is aggregated per driver and season
first and joined back on (driver, season), so no single driver's whole history
is ever gathered in one task. Models are Spark ML estimators trained on the
seasons up to 2022 and applied to 2023 onwards.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.operators.dedupe import pick_one_per_key
from chequered.plans.model import RacingData

TRAIN_LAST_SEASON = 2022
SEED = 7
STYLE_CLUSTERS = 4

FEATURES = ["grid_slot", "quali_slot", "entries", "prev_podium_rate", "prev_mean_finish", "prev_starts",
            "career_podium_rate", "team_prev_podium_rate"]


def _form(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per key and season: podium rate, mean classified finish and starts of the season before."""
    per_season = rows.groupBy(key, "race_year").agg(
        F.count(F.lit(1)).alias("_starts"),
        F.count(F.when(F.col("position").between(1, 3), 1)).alias("_podiums"),
        F.avg("position").alias("_mean_finish"))
    upto = Window.partitionBy(key).orderBy("race_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_season = per_season.withColumn("_career_podiums", F.sum("_podiums").over(upto)).withColumn(
        "_career_starts", F.sum("_starts").over(upto))
    # Attach each season's figures to the next season.
    return per_season.select(
        F.col(key), (F.col("race_year") + 1).alias("race_year"),
        (F.col("_podiums") / F.col("_starts")).alias(f"{prefix}prev_podium_rate"),
        F.col("_mean_finish").alias(f"{prefix}prev_mean_finish"),
        F.col("_starts").cast("double").alias(f"{prefix}prev_starts"),
        (F.col("_career_podiums") / F.col("_career_starts")).alias(f"{prefix}career_podium_rate"))


def entry_features(m: RacingData) -> DataFrame:
    """One row per current result with its pre-race features and outcome."""
    rows = m.results_with_races.select("result_id", "race_id", "driver_id", "constructor_id", "race_year",
                                       "grid", "position")
    entries = rows.groupBy("race_id").agg(F.count(F.lit(1)).cast("double").alias("entries"))
    quali = pick_one_per_key(m.qualifying.select("race_id", "driver_id", "qualify_id", "position"),
                             ["race_id", "driver_id"], by="qualify_id").select(
        "race_id", "driver_id", F.col("position").cast("double").alias("quali_position"))
    driver_form = _form(rows, "driver_id", "")
    team_form = _form(rows, "constructor_id", "team_").select("constructor_id", "race_year",
                                                                "team_prev_podium_rate")
    f = (rows.join(entries, "race_id").join(quali, ["race_id", "driver_id"], "left")
         .join(driver_form, ["driver_id", "race_year"], "left")
         .join(team_form, ["constructor_id", "race_year"], "left"))
    slot = F.when((F.col("grid").isNull()) | (F.col("grid") == 0), F.col("entries")).otherwise(F.col("grid"))
    return f.select(
        "result_id", "race_id", "driver_id", "race_year", "position",
        slot.cast("double").alias("grid_slot"),
        F.coalesce(F.col("quali_position"), F.col("entries")).alias("quali_slot"),
        "entries",
        F.coalesce(F.col("prev_podium_rate"), F.lit(0.0)).alias("prev_podium_rate"),
        F.coalesce(F.col("prev_mean_finish"), F.col("entries") / 2).alias("prev_mean_finish"),
        F.coalesce(F.col("prev_starts"), F.lit(0.0)).alias("prev_starts"),
        F.coalesce(F.col("career_podium_rate"), F.lit(0.0)).alias("career_podium_rate"),
        F.coalesce(F.col("team_prev_podium_rate"), F.lit(0.0)).alias("team_prev_podium_rate"))


def predict_podium(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Probability that an entry finishes in the top three, learnt on seasons up to 2022, for 2023 onwards."""
    m = RacingData(spark, landing_dir)
    data = entry_features(m).withColumn(
        "podium", F.when(F.col("position").between(1, 3), 1).otherwise(0).cast("int"))
    train = data.where(F.col("race_year") <= TRAIN_LAST_SEASON).withColumn("label", F.col("podium").cast("double"))
    test = data.where(F.col("race_year") > TRAIN_LAST_SEASON)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ]).fit(train)
    scored = model.transform(test)
    return scored.select("result_id", "race_id", "driver_id", "race_year", "podium",
                         vector_to_array("probability")[1].alias("probability"))


def predict_finish_position(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Finishing position of classified entries, learnt on seasons up to 2022, predicted for 2023 onwards."""
    m = RacingData(spark, landing_dir)
    data = entry_features(m).where(F.col("position").isNotNull())
    train = data.where(F.col("race_year") <= TRAIN_LAST_SEASON).withColumn("label", F.col("position").cast("double"))
    test = data.where(F.col("race_year") > TRAIN_LAST_SEASON)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
    ]).fit(train)
    return model.transform(test).select(
        "result_id", "race_id", "race_year", "position",
        F.greatest(F.lit(1.0), F.least(F.col("prediction"), F.col("entries"))).alias("predicted_position"))


def driver_style_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Drivers grouped by style: pace against the race median, lap-to-lap consistency and pit habits."""
    m = RacingData(spark, landing_dir)
    laps = m.lap_times.where(F.col("milliseconds").isNotNull()).select("race_id", "driver_id", "milliseconds")
    race_median = laps.groupBy("race_id").agg(F.percentile_approx("milliseconds", 0.5, 1000).alias("_med"))
    per_race = laps.join(race_median, "race_id").groupBy("race_id", "driver_id").agg(
        F.avg(F.col("milliseconds") / F.col("_med")).alias("_pace"),
        (F.stddev_samp("milliseconds") / F.avg("milliseconds")).alias("_spread"))
    pits = m.pit_stops.groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("_stops"),
                                                           F.avg("milliseconds").alias("_stop_ms"))
    joined = per_race.join(pits, ["race_id", "driver_id"], "left")
    per_driver = joined.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.avg("_pace").alias("relative_pace"),
        F.coalesce(F.avg("_spread"), F.lit(0.0)).alias("lap_spread"),
        F.avg(F.coalesce(F.col("_stops"), F.lit(0))).alias("stops_per_race"),
        F.coalesce(F.avg("_stop_ms"), F.lit(0.0)).alias("mean_stop_ms")).checkpoint()  # each step below reads it again
    cols = ["relative_pace", "lap_spread", "stops_per_race", "mean_stop_ms"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", k=STYLE_CLUSTERS, seed=SEED, predictionCol="cluster"),
    ]).fit(per_driver)
    return model.transform(per_driver).select("driver_id", "races", *cols, F.col("cluster").cast("int"))

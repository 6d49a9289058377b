"""Drivers compared with each other over their whole careers.

The first two ratings compare every pair of drivers in a race without making pairs: a
race is one row with an array of its entries, or a sum over them. So does the third,
which asks for the chance that one driver beats another. The last tells drivers from
their cars.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chequered.plans.model import RacingData

FIRST_RATING = 1500.0
# Rating points for a season of full success, and for all of a driver's races in it together.
MOST_PER_RACE, MOST_PER_SEASON = 32.0, 700.0
# Largest error left in any row of a system of equations.
TOLERANCE = 1e-5
# Largest relative error of a strength that stands for chances.
STRENGTH_TOLERANCE = 2e-4
# Races at the overall mean that each driver and car is given besides its own.
AVERAGE_RACES = 10
# Rows of a table that is read once a step of a solution which one task takes.
ROWS_IN_A_TASK = 200_000


def _kept(rows: DataFrame, at_most: int, key: str) -> DataFrame:
    """Rows kept for many passes, clustered by ``key`` in as many parts as ``at_most`` rows need.

    Each pass starts a task a part, so that many small parts would take longer than the work in them.
    """
    parts = max(ceil(at_most / ROWS_IN_A_TASK), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(parts, key).persist()


def driver_elo_ratings_by_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every driver's rating after each season in which they were rated.

    A race compares each finisher with all others: the share of them beaten against
    the share expected from the ratings before the season. Seasons follow each
    other; the races of one are worked out side by side.
    """
    found = RacingData(spark, landing_dir).results_with_races.where("position IS NOT NULL").select(
        "race_year", "race_id", "driver_id", "position")
    field = F.count(F.lit(1)).over(Window.partitionBy("race_id"))
    entries = found.withColumn("field", field).where("field > 1").persist()
    ratings = spark.createDataFrame([], "driver_id long, rating double, seasons array<struct<race_year:int,rating:double,rated_races:long>>")
    try:
        for year in [r[0] for r in entries.select("race_year").distinct().orderBy("race_year").collect()]:
            before = ratings.select("driver_id", "rating")
            rated = entries.where(F.col("race_year") == year).join(before, "driver_id", "left").select(
                "race_id", "driver_id", "position", F.coalesce("rating", F.lit(FIRST_RATING)).alias("rating"))
            races = rated.groupBy("race_id").agg(F.collect_list(F.struct("driver_id", "position", "rating")).alias("field"))

            def gain(one):
                """Points beyond expectation; comparing a driver with themselves adds and takes off one half."""
                def against(total, other):
                    scored = F.when(one["position"] < other["position"], 1.0).when(one["position"] == other["position"], 0.5)
                    expected = 1 / (1 + F.pow(F.lit(10.0), (other["rating"] - one["rating"]) / 400))
                    return total + F.coalesce(scored, F.lit(0.0)) - expected
                return F.aggregate("field", F.lit(0.0), against) / (F.size("field") - 1)

            gains = races.select(F.explode(F.transform("field", lambda one: F.struct(
                one["driver_id"].alias("driver_id"), gain(one).alias("gain")))).alias("e")).select("e.*")
            n = F.col("rated_races")
            season = gains.groupBy("driver_id").agg(F.sum("gain").alias("gain"), F.count(F.lit(1)).alias("rated_races")).select(
                "driver_id", "rated_races", (F.least(F.lit(MOST_PER_RACE), MOST_PER_SEASON / n) * F.col("gain")).alias("change"))
            after = F.coalesce("rating", F.lit(FIRST_RATING)) + F.coalesce("change", F.lit(0.0))
            own = F.filter(F.array(F.struct(F.lit(year).cast("int").alias("race_year"), after.alias("rating"), n.alias("rated_races"))),
                           lambda row: row["rated_races"].isNotNull())
            history = F.coalesce("seasons", F.array().cast(ratings.schema["seasons"].dataType))
            # Each season reads the ratings twice, so they are stored in between.
            ratings = ratings.join(season, "driver_id", "full_outer").select(
                "driver_id", after.alias("rating"), F.concat(history, own).alias("seasons")).checkpoint()
    finally:
        entries.unpersist()
    return ratings.select("driver_id", F.explode("seasons").alias("s")).select("driver_id", "s.*")


def _solve(unknowns: DataFrame, with_product: Callable[[DataFrame], DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """Solve a sparse symmetric linear system by conjugate gradients; returns the unknowns with their ``solution``.

    unknowns: a row each, with a first ``solution``, its ``error`` (right side less
    matrix times solution) and a positive ``weight`` close to the matrix's diagonal.
    with_product adds ``product``, the matrix times the column ``step``. No error above
    ``tolerance`` is left.
    """
    kept = [c for c in unknowns.columns if c not in ("solution", "error")]
    state = unknowns.withColumn("step", F.col("error") / F.col("weight")).checkpoint()
    weighted = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("weight"))
    while True:
        state = with_product(state).checkpoint()
        s = state.agg(F.max(F.abs("error")).alias("worst"), F.sum(F.col("step") * F.col("product")).alias("curve"),
                      weighted("error", "error").alias("ee"), weighted("error", "product").alias("ep"),
                      weighted("product", "product").alias("pp")).first()
        if s["worst"] is None or s["worst"] <= tolerance:
            return state.select(*kept, "solution")
        scale = s["ee"] / s["curve"]
        follow = max(0.0, s["ee"] - 2 * scale * s["ep"] + scale ** 2 * s["pp"]) / s["ee"]
        error = F.col("error") - scale * F.col("product")
        state = state.select(*kept, (F.col("solution") + scale * F.col("step")).alias("solution"), error.alias("error"),
                             (error / F.col("weight") + follow * F.col("step")).alias("step"))


def driver_strength_win_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every driver's strength from wins and losses against other drivers, adjusted for the strength of those.

    The strengths solve one sparse linear system with a row a driver, whose products
    with the matrix are sums over races. Its rows sum to 2, so no strength is further
    off than half the largest remaining error.
    """
    current = RacingData(spark, landing_dir).current_results.where("position IS NOT NULL")
    race, ahead = Window.partitionBy("race_id"), Window.partitionBy("race_id").orderBy("position")
    level = F.count(F.lit(1)).over(Window.partitionBy("race_id", "position")) - 1
    entries = current.select("race_id", "driver_id", (F.count(F.lit(1)).over(race) - 1).alias("others"),
                             (F.rank().over(ahead) - 1 + level / 2).alias("losses")).where("others > 0").persist()
    drivers = entries.groupBy("driver_id").agg(
        F.sum(F.col("others") - F.col("losses")).alias("wins"), F.sum("losses").alias("losses"), F.count(F.lit(1)).alias("races"))

    def with_product(state: DataFrame) -> DataFrame:
        sums = entries.select("race_id", "driver_id").join(state.select("driver_id", "step"), "driver_id").select(
            "driver_id", F.sum("step").over(race).alias("of_race")).groupBy("driver_id").agg(F.sum("of_race").alias("others"))
        product = (F.col("weight") + F.col("races")) * F.col("step") - F.col("others")
        return state.join(sums, "driver_id").select(*state.columns, product.alias("product"))

    left = (F.col("wins") - F.col("losses")) / 2  # what is missing if all strengths are one half
    weight = 2 + F.col("wins") + F.col("losses")
    try:
        return _solve(drivers.select("*", weight.alias("weight"), F.lit(0.5).alias("solution"), left.alias("error")),
                      with_product).select("driver_id", F.col("solution").alias("strength"), "wins", "losses")
    finally:
        entries.unpersist()


def driver_strength_pairwise(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every driver's strength s, such that one driver finishes ahead of another with chance s / (s + other s).

    All finishing orders count, a dead heat as half a win for each. A won and a lost
    game against a driver of strength 1 keep the strengths of the unbeaten finite. The most
    likely logarithms are found by Newton steps. Each solves a sparse linear system
    with a row a driver, whose products with the matrix are worked out race by race.
    """
    m = RacingData(spark, landing_dir)
    current = m.current_results.where("position IS NOT NULL")
    others = F.count(F.lit(1)).over(Window.partitionBy("race_id")) - 1
    entries = _kept(current.select("race_id", "driver_id", "position", others.alias("others")).where("others > 0"),
                    m.raw.results().count(), "race_id")

    def over_opponents(state: DataFrame, **terms: Callable[[Column, Column], Column]) -> DataFrame:
        """driver_id, and the sum of each term over all opponents in all races; a driver's term with themselves is added too."""
        fields = entries.select("race_id", "driver_id", "position").join(state, "driver_id").groupBy("race_id").agg(
            F.collect_list(F.struct("driver_id", "position", *(c for c in state.columns if c != "driver_id"))).alias("field"))
        total = lambda one, term: F.aggregate("field", F.lit(0.0), lambda so_far, other: so_far + term(one, other))
        sums = fields.select(F.explode(F.transform("field", lambda one: F.struct(
            one["driver_id"].alias("driver_id"), *(total(one, term).alias(name) for name, term in terms.items())))).alias("e"))
        return sums.select("e.*").groupBy("driver_id").agg(*(F.sum(name).alias(name) for name in terms))

    def chance(one: Column, other: Column) -> Column:
        return 1 / (1 + F.exp(other["log_strength"] - one["log_strength"]))

    def surplus(one: Column, other: Column) -> Column:
        won = F.when(one["position"] < other["position"], 1.0).when(one["position"] == other["position"], 0.5).otherwise(0.0)
        return won - chance(one, other)

    doubt = lambda one, other: chance(one, other) * chance(other, one)

    def with_product(state: DataFrame) -> DataFrame:
        sums = over_opponents(state.select("driver_id", "log_strength", "step"),
                              apart=lambda one, other: doubt(one, other) * (one["step"] - other["step"]))
        return state.join(sums, "driver_id").select(
            *state.columns, (F.col("apart") + F.col("slack") * F.col("step")).alias("product"))

    own = 1 / (1 + F.exp(-F.col("log_strength")))  # chance against strength 1
    try:
        state = entries.groupBy("driver_id").agg(F.sum("others").alias("games")).withColumn("log_strength", F.lit(0.0))
        while True:
            sums = over_opponents(state.select("driver_id", "log_strength"), surplus=surplus, doubt=doubt)
            slack = 2 * own * (1 - own)
            unknowns = state.join(sums, "driver_id").select(
                *state.columns, slack.alias("slack"), (F.col("doubt") + slack).alias("weight"), F.lit(0.0).alias("solution"),
                (F.col("surplus") + 1 - 2 * own).alias("error")).checkpoint()
            # Each row of the matrix exceeds the sum of its other entries by its slack, which bounds the way still to go.
            left = unknowns.agg(F.max(F.abs("error") / F.col("slack")).alias("way"), F.max(F.abs("error")).alias("error")).first()
            if left["way"] is None or left["way"] <= STRENGTH_TOLERANCE:
                return unknowns.select("driver_id", F.exp("log_strength").alias("strength"), "games")
            steps = _solve(unknowns, with_product, left["error"] / 20)
            longest = steps.agg(F.max(F.abs("solution"))).first()[0]
            share = min(1.0, 2 / longest)  # chances change too much for one step beyond that
            state = steps.select("driver_id", "games", (F.col("log_strength") + share * F.col("solution")).alias("log_strength"))
    finally:
        entries.unpersist()


def driver_versus_car(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How much of each driver's mean score in the top ten is their own, and how much their cars'.

    A car is one team in one season. Scores of drivers and cars explain each other,
    and both are drawn to the overall mean by AVERAGE_RACES races, so that few races
    say little. They solve one sparse linear system, whose products with the matrix
    are sums over each driver's races in each car. Its rows exceed the sum of their
    other entries by AVERAGE_RACES, which bounds what is left of the error.
    """
    m = RacingData(spark, landing_dir)
    driver = F.struct(F.lit(False).alias("car"), "driver_id", F.lit(0).alias("race_year"), F.lit("").alias("team_name"))
    car = F.struct(F.lit(True).alias("car"), F.lit(0).cast("long").alias("driver_id"), "race_year", "team_name")
    scored = m.scored_rows.groupBy("driver_id", "race_year", "team_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("calculated_points").alias("score")).select(
        driver.alias("node"), car.alias("other"), "n", "score")
    drives = _kept(scored, m.raw.results().count(), "other")
    try:
        mean = drives.agg(F.sum("score") / F.sum("n")).first()[0]
        links = drives.unionByName(drives.select(F.col("other").alias("node"), F.col("node").alias("other"), "n", "score"))
        nodes = links.groupBy("node").agg(F.sum("n").alias("n"), F.sum("score").alias("score"))

        def with_product(state: DataFrame) -> DataFrame:
            steps = state.select(F.col("node").alias("other"), "step")
            sums = links.join(steps, "other").groupBy("node").agg(F.sum(F.col("n") * F.col("step")).alias("others"))
            return state.join(sums, "node").select(
                *state.columns, (F.col("weight") * F.col("step") + F.col("others")).alias("product"))

        # Solved for the distance from the mean.
        apart = _solve(nodes.select("*", (F.col("n") + AVERAGE_RACES).alias("weight"), F.lit(0.0).alias("solution"),
                                    (F.col("score") - F.col("n") * F.lit(mean)).alias("error")), with_product)
        cars = drives.select("node", "other", F.col("n").alias("races")).join(
            apart.select(F.col("node").alias("other"), F.col("solution").alias("of_car")), "other").groupBy("node").agg(
            (F.sum(F.col("races") * F.col("of_car")) / F.sum("races")).alias("of_cars"))
        return apart.join(cars, "node").select(
            "node.driver_id", F.col("n").alias("scored_races"), (F.col("score") / F.col("n")).alias("mean_score"),
            (mean + F.col("solution")).alias("driver_score"), (mean + F.col("of_cars")).alias("car_score")).checkpoint()
    finally:
        drives.unpersist()

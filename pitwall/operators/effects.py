"""Separate driver from car: the places each driver and each team gains, judged together.

A result's gain is the mean finish of its race minus its own finish. It is split into an effect of the
driver and one of the team, which minimise the squared error plus ``penalty`` times the squared effects.
The penalty holds back effects known from few results and makes the solution unique.

The results are first counted per driver and team, which is all that the equations need. For given team
effects, the best driver effects follow directly, so conjugate gradients only search for the team effects. A
step joins and sums the counts once and writes one row per team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.config import new_run_path

PENALTY = 10.0
MAX_ERROR = 0.005   # of any effect, in places


def _written(df: DataFrame) -> DataFrame:
    """Written once and read back, so that no step repeats the ones before it."""
    path = new_run_path(df.sparkSession, "effects")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _driver_effects(pairs: DataFrame, teams: DataFrame, value: str, penalty: float, gain: bool) -> DataFrame:
    """(driver_id, n_driver, effect): what the results leave to drivers when ``value`` goes to their teams.

    Without ``gain`` the results count as 0, which gives the change that team effects alone cause.
    """
    left = -F.col("n") * F.col(value) + (F.col("gain") if gain else F.lit(0.0))
    return pairs.join(teams.select("team", value), "team").groupBy("driver_id").agg(
        F.sum("n").alias("n_driver"), (F.sum(left) / (F.sum("n") + penalty)).alias("effect"))


def _driver_share(pairs: DataFrame, drivers: DataFrame) -> DataFrame:
    """(team, from_drivers): the driver effects summed over each team's results."""
    return pairs.join(drivers.select("driver_id", "effect"), "driver_id").groupBy("team").agg(
        F.sum(F.col("n") * F.col("effect")).alias("from_drivers"))


def driver_team_effects(results: DataFrame, penalty: float = PENALTY, max_error: float = MAX_ERROR) -> DataFrame:
    """(kind, name, n_results, effect) of every driver and every team in the clean results.

    Names compare exactly. Results without a team or driver are left out, also from the mean of their race.
    Every effect is within ``max_error`` of the exact solution. An empty table gives an empty result.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0, else the effects are not unique")
    race = Window.partitionBy(*schemas.RACE_KEY)
    rows = results.where("team is not null and driver_id is not null and finish_pos is not null").select(
        "driver_id", "team", (F.avg("finish_pos").over(race) - F.col("finish_pos")).alias("gain"))
    pairs = _written(rows.groupBy("driver_id", "team").agg(F.count("*").alias("n"), F.sum("gain").alias("gain")))

    teams = pairs.groupBy("team").agg(F.sum("n").alias("n_team"), F.sum("gain").alias("gain")).withColumn(
        "effect", F.lit(0.0))
    start = _driver_share(pairs, _driver_effects(pairs, teams, "effect", penalty, gain=True))
    weight = F.col("n_team") + penalty
    # ``open`` is how far a team's equation is from being met, ``step`` the direction to search next.
    state = _written(teams.join(start, "team").select(
        "team", "n_team", "effect", (F.col("gain") - F.col("from_drivers")).alias("open")))
    state = state.withColumn("step", F.col("open") / weight)
    size = [F.sum(F.col("open") ** 2 / weight), F.max(F.abs("open"))]
    length, furthest = state.agg(*size).first()
    # Each equation's own factor exceeds the sum of its others by the penalty, which bounds the error.
    while furthest is not None and furthest > max_error * penalty:
        moved = _driver_share(pairs, _driver_effects(pairs, state, "step", penalty, gain=False))
        state = _written(state.join(moved, "team").withColumn(
            "change", weight * F.col("step") + F.col("from_drivers")).drop("from_drivers"))
        far = length / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = state.withColumns({"effect": F.col("effect") + far * F.col("step"),
                                   "open": F.col("open") - far * F.col("change")}).drop("change")
        before, (length, furthest) = length, state.agg(*size).first()
        state = state.withColumn("step", F.col("open") / weight + length / before * F.col("step"))

    drivers = _driver_effects(pairs, state, "effect", penalty, gain=True)
    return drivers.select(F.lit("driver").alias("kind"), F.col("driver_id").alias("name"),
                          F.col("n_driver").alias("n_results"), "effect").unionByName(
        state.select(F.lit("team").alias("kind"), F.col("team").alias("name"),
                     F.col("n_team").alias("n_results"), "effect"))

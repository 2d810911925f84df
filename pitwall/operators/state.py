"""Serving state: the latest form of each driver and team, and the cold-start defaults.

"Latest row per key" is an aggregate (``max_by`` over the chronological order), not a sorted
window, so Spark reduces each key on the map side and a huge key never lands in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.config import ensure_checkpoint_dir
from pitwall.operators.windows import DRIVER_KEY, DRIVER_ORDER, ordered_frames


def _latest(df: DataFrame, key: list[str], order: list[str], keep: list[str]) -> DataFrame:
    packed = F.struct(*[F.col(c) for c in keep])
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*key).agg(F.max_by(packed, ordering).alias("_last"))
            .select(*key, *[F.col(f"_last.{c}").alias(c) for c in keep]))


def latest_driver_state(features: DataFrame) -> DataFrame:
    """Each driver's four lagged features from the driver's latest feature row.

    The features of that row are already lagged, so the latest result itself is not counted.
    """
    keep = ["Date", "series_id", "Year", "Round", *schemas.DRIVER_FORM]
    out = _latest(features, ["driver_id"], ["Date", "series_id", "Round"], keep)
    return out.select(
        "driver_id", F.col("Date").alias("last_date"), F.col("series_id").alias("last_series_id"),
        F.col("Year").alias("last_year"), F.col("Round").alias("last_round"),
        *schemas.DRIVER_FORM)


def latest_team_state(features: DataFrame) -> DataFrame:
    """Each team name's team form from its latest feature row (exact text, across series)."""
    out = _latest(features.where(F.col("team").isNotNull()), ["team"],
                  ["Date", "series_id", "Round", "driver_id"], ["Date", "team_form_3"])
    return out.select("team", F.col("Date").alias("last_date"), "team_form_3")


def history_means(features: DataFrame) -> DataFrame:
    """One row: means of finish, grid and (non-null) points over the whole feature table."""
    return features.agg(
        F.avg(F.col("finish_pos").cast("double")).alias("mean_finish"),
        F.avg(F.col("grid_pos").cast("double")).alias("mean_grid"),
        F.avg("points").alias("mean_points"),
    )


@dataclass(frozen=True)
class ServingState:
    """Driver form by driver_id, team form by team, and one row of history means."""
    drivers: DataFrame
    teams: DataFrame
    means: DataFrame


def serving_state(features: DataFrame) -> ServingState:
    """Everything that serving needs to know of the history, from one pass over the feature table.

    Drivers, teams and the whole table are grouping sets of one aggregation. Its result, one row
    per driver and team, is checkpointed, so that no later join goes back to the features.
    """
    ensure_checkpoint_dir(features.sparkSession)
    race = ["Date", "series_id", "Round"]
    grouped = features.select(
        F.col("driver_id").alias("of_driver"), F.col("team").alias("of_team"), *race, "driver_id",
        *schemas.FORM_FEATURES, "finish_pos", "grid_pos", "points",
    ).groupingSets([["of_driver"], ["of_team"], []], "of_driver", "of_team").agg(
        F.grouping("of_driver").alias("no_driver"), F.grouping("of_team").alias("no_team"),
        F.max_by(F.struct(*schemas.DRIVER_FORM), F.struct(*race)).alias("driver"),
        F.max_by("team_form_3", F.struct(*race, "driver_id")).alias("team_form_3"),
        F.avg(F.col("finish_pos").cast("double")).alias("mean_finish"),
        F.avg(F.col("grid_pos").cast("double")).alias("mean_grid"),
        F.avg("points").alias("mean_points")).checkpoint()
    means = grouped.where("no_driver = 1 and no_team = 1")
    return ServingState(
        drivers=grouped.where("no_driver = 0").select(F.col("of_driver").alias("driver_id"), "driver.*"),
        teams=grouped.where("no_team = 0 and of_team is not null").select(F.col("of_team").alias("team"), "team_form_3"),
        # An aggregate has a row even where the history has none.
        means=means.agg(*(F.max(c).alias(c) for c in ("mean_finish", "mean_grid", "mean_points"))))


def fresh_driver_state(results: DataFrame) -> DataFrame:
    """Driver state over frames that end at the latest result, so that result counts too."""
    def frames(w):
        last3 = w.rowsBetween(-2, 0)
        return {
            "fresh_finish_3": F.avg(F.col("finish_pos").cast("double")).over(last3),
            "fresh_grid_3": F.avg(F.col("grid_pos").cast("double")).over(last3),
            "fresh_wins_5": F.sum((F.col("finish_pos") == 1).cast("double")).over(
                w.rowsBetween(-4, 0)),
        }

    base = results.select("driver_id", *DRIVER_ORDER, "finish_pos", "grid_pos", "points")
    framed = ordered_frames(base, DRIVER_KEY, DRIVER_ORDER, 4, frames,
                            ["finish_pos", "grid_pos", "points"])
    keep = ["Date", "fresh_finish_3", "fresh_grid_3", "fresh_wins_5", "points"]
    out = _latest(framed, DRIVER_KEY, DRIVER_ORDER, keep)
    return out.select(
        "driver_id", F.col("Date").alias("last_date"),
        F.col("fresh_finish_3").alias("roll_avg_finish_3"),
        F.col("fresh_grid_3").alias("roll_avg_grid_3"),
        F.col("fresh_wins_5").alias("roll_wins_5"),
        F.col("points").alias("prev_points"))


# -- reference SQL (DuckDB dialect) fragments over the ``features`` CTE, used by the tests --

STATE_SQL = """
driver_state AS (
    SELECT driver_id, Date AS last_date, series_id AS last_series_id, Year AS last_year,
           Round AS last_round, roll_avg_finish_3, roll_avg_grid_3, roll_wins_5, prev_points
    FROM (SELECT *, row_number() OVER (
              PARTITION BY driver_id ORDER BY Date DESC, series_id DESC, Round DESC) AS rn
          FROM features) WHERE rn = 1
),
team_state AS (
    SELECT team, Date AS last_date, team_form_3
    FROM (SELECT *, row_number() OVER (
              PARTITION BY team ORDER BY Date DESC, series_id DESC, Round DESC,
              driver_id DESC) AS rn
          FROM features WHERE team IS NOT NULL) WHERE rn = 1
),
means AS (
    SELECT avg(finish_pos) AS mean_finish, avg(grid_pos) AS mean_grid,
           avg(points) AS mean_points
    FROM features
)"""

FRESH_STATE_SQL = """
fresh_state AS (
    SELECT driver_id, Date AS last_date, f3 AS roll_avg_finish_3, g3 AS roll_avg_grid_3,
           w5 AS roll_wins_5, points AS prev_points
    FROM (SELECT *,
            avg(finish_pos) OVER (PARTITION BY driver_id ORDER BY Date, series_id, Round
                ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS f3,
            avg(grid_pos) OVER (PARTITION BY driver_id ORDER BY Date, series_id, Round
                ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS g3,
            CAST(sum(CASE WHEN finish_pos = 1 THEN 1 ELSE 0 END) OVER (
                PARTITION BY driver_id ORDER BY Date, series_id, Round
                ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS DOUBLE) AS w5,
            row_number() OVER (PARTITION BY driver_id
                ORDER BY Date DESC, series_id DESC, Round DESC) AS rn
          FROM clean_results) WHERE rn = 1
)"""

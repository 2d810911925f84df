"""The training feature table: lagged form, sprint flag and win label per result row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.columns import sprint_flag, win_label
from pitwall.operators.results import CLEAN_RESULTS_SQL, CURRENT_ROWS_SQL
from pitwall.operators.windows import driver_form, team_form

WARMUP_COLUMNS = ["roll_avg_finish_3", "roll_avg_grid_3", "team_form_3", "prev_points"]
ROW_KEY = ["series_id", "Year", "Round", "driver_id"]
# What the driver windows read of a result.
DRIVER_HISTORY = [*ROW_KEY, "Date", "finish_pos", "grid_pos", "points"]


def form_features(results: DataFrame) -> DataFrame:
    """All results rows with the five window features, before warm-up rows are removed.

    Driver windows run over every classified row; team windows over rows with a team name, so
    rows without a team feed their driver's windows and get a NULL team form. Windows run over the
    few columns they read. Their results are joined as one list per race, in which each row finds its
    driver: results that already lie together by race are not shuffled again.
    """
    history = results.where(F.col("driver_id").isNotNull())
    form = history
    drivers = driver_form(history.select(*DRIVER_HISTORY, "team"))
    # Teams read the rows that the driver windows have saved, not the results again.
    teams = team_form(drivers.select(*ROW_KEY, "Date", "team", "points"))
    for rows, names in ((drivers, schemas.DRIVER_FORM), (teams, ["team_form_3"])):
        per_race = rows.groupBy(*schemas.RACE_KEY).agg(
            F.collect_list(F.struct("driver_id", *names)).alias("_race"))
        own = F.filter("_race", lambda one: one["driver_id"] == F.col("driver_id"))
        form = (form.join(per_race, schemas.RACE_KEY, "left").withColumn("_own", F.explode_outer(own))
                .select(*form.columns, *(F.col(f"_own.{c}").alias(c) for c in names)))
    return form


def label_winner(df: DataFrame) -> DataFrame:
    """winner = 1 iff finish_pos = 1; races with zero or several winners are left as they are."""
    return df.withColumn("winner", win_label("finish_pos"))


def add_sprint_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("is_sprint", sprint_flag("EventName"))


def drop_warmup(df: DataFrame) -> DataFrame:
    """Remove rows whose lagged form is incomplete; they still fed the windows of later rows."""
    return df.dropna(subset=WARMUP_COLUMNS)


def add_features(results: DataFrame) -> DataFrame:
    """Clean results, in whichever columns they have, with their features and without warm-up rows."""
    return drop_warmup(label_winner(add_sprint_flag(form_features(results))))


def build_features(results: DataFrame) -> DataFrame:
    """The feature table from clean results: windows over all history, then warm-up removal."""
    return add_features(results).select(*schemas.FEATURES_COLUMNS)


def select_features(features: DataFrame, with_label: bool = True) -> DataFrame:
    """The nine model inputs in manifest order (grid as double), plus the label if asked."""
    cols = [F.col("grid_pos").cast("double").alias("grid_pos"),
            *[F.col(c) for c in schemas.MODEL_INPUTS[1:]]]
    if with_label:
        cols.append(F.col("winner"))
    return features.select(*schemas.RACE_KEY, *cols)


# -- reference SQL (DuckDB dialect), composed with the clean-results SQL, used by the tests --

FORM_SQL = """
driver_form AS (
    SELECT *,
        avg(finish_pos) OVER (PARTITION BY driver_id ORDER BY Date, series_id, Round
            ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll_avg_finish_3,
        avg(grid_pos) OVER (PARTITION BY driver_id ORDER BY Date, series_id, Round
            ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll_avg_grid_3,
        CAST(sum(CASE WHEN finish_pos = 1 THEN 1 ELSE 0 END) OVER (
            PARTITION BY driver_id ORDER BY Date, series_id, Round
            ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS DOUBLE) AS roll_wins_5,
        lag(points) OVER (PARTITION BY driver_id ORDER BY Date, series_id, Round) AS prev_points
    FROM clean_results
),
team_form AS (
    SELECT series_id, Year, Round, driver_id,
        avg(points) OVER (PARTITION BY team ORDER BY Date, series_id, Round, driver_id
            ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS team_form_3
    FROM clean_results WHERE team IS NOT NULL
),
all_form AS (
    SELECT d.*, t.team_form_3,
        CASE WHEN lower(d.EventName) LIKE '%sprint%' THEN 1 ELSE 0 END AS is_sprint,
        CASE WHEN d.finish_pos = 1 THEN 1 ELSE 0 END AS winner
    FROM driver_form d LEFT JOIN team_form t USING (series_id, Year, Round, driver_id)
),
features AS (
    SELECT * FROM all_form
    WHERE roll_avg_finish_3 IS NOT NULL AND roll_avg_grid_3 IS NOT NULL
      AND team_form_3 IS NOT NULL AND prev_points IS NOT NULL
)"""

# The training feature table.
BUILD_FEATURES_SQL = (
    "WITH " + ",".join([CURRENT_ROWS_SQL, CLEAN_RESULTS_SQL, FORM_SQL])
    + " SELECT * FROM features"
)

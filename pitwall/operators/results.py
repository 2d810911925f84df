"""From landed result rows to the clean multi-season results history.

The steps mirror how results are curated: keep the newest version of each race entrant, keep
only races on the schedule (testing excluded), stamp the event name and date, rename to the
engine's column names, drop rows without a finishing position and cast positions to integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.columns import event_date

ENTRANT_KEY = [*schemas.RACE_KEY, "DriverId"]


def latest_versions(results: DataFrame, key: list[str] | None = None,
                    order: str = "ingested_at") -> DataFrame:
    """Keep the newest version (largest ``ingested_at``) of each key; copies count once.

    A row number of one lets Spark read only the columns that a query uses, and drop older
    versions on the map side before the shuffle.
    """
    newest = Window.partitionBy(*(key or ENTRANT_KEY)).orderBy(F.col(order).desc())
    return results.withColumn("_version", F.row_number().over(newest)).where(
        F.col("_version") == 1).drop("_version")


def scheduled_events(schedule: DataFrame) -> DataFrame:
    """One row per raced round: race key, event name and calendar date. Testing is excluded."""
    return (schedule.where(F.col("EventFormat") != F.lit("testing"))
            .select("series_id", "Year", F.col("RoundNumber").alias("Round"), "EventName",
                    event_date("EventDate").alias("Date")))


def attach_event(results: DataFrame, events: DataFrame) -> DataFrame:
    """Stamp event name and date on each result; results of unscheduled rounds drop out.

    The schedule is joined as a plain equi-join: it grows with the number of series, so the
    strategy (broadcast or sort-merge) is left to the optimizer's size checks.
    """
    return results.join(events, schemas.RACE_KEY, "inner")


def normalize_columns(results: DataFrame) -> DataFrame:
    """Rename upstream result columns to the engine's names (exact, case-sensitive)."""
    present = {k: v for k, v in schemas.RENAMES.items() if k in results.columns}
    return results.withColumnsRenamed(present)


def drop_unclassified(results: DataFrame, position: str = "finish_pos") -> DataFrame:
    """Keep rows with a finishing position; retired and disqualified rows have one and stay."""
    return results.where(F.col(position).isNotNull())


def cast_positions(results: DataFrame) -> DataFrame:
    """Truncate finish and grid positions to int; a classified row without grid is an error.

    The check filters rows, so it runs whichever columns a query keeps. Its message names the
    event date, which keeps the check behind the join that drops unscheduled races.
    """
    date = F.col("Date").cast("string") if "Date" in results.columns else F.lit(None)
    missing = F.raise_error(F.concat_ws(
        " ", F.lit("classified result without a grid slot: series"), F.col("series_id").cast("string"),
        F.col("Year").cast("string"), F.lit("round"), F.col("Round").cast("string"), date,
        F.lit("driver"), F.col("driver_id"))).cast("boolean")
    # Spark may test the grid before it drops unclassified rows, so the check asks for both.
    wrong = F.col("finish_pos").isNotNull() & F.col("grid_pos").isNull()
    checked = results.where(F.when(wrong, missing).otherwise(F.lit(True)))
    return checked.withColumns({c: F.col(c).cast("int") for c in ("finish_pos", "grid_pos")})


def current_results(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Newest version of every entrant of every scheduled race, with event name and date.

    The rows are brought together by race first. They then lie right for the join of the schedule, for the
    newest version per race and driver and for later joins by race, so the full rows are shuffled once,
    whether the schedule is broadcast or not.
    """
    by_race = results.repartition(*schemas.RACE_KEY)
    return latest_versions(attach_event(by_race, scheduled_events(schedule)))


def clean_rows(current: DataFrame) -> DataFrame:
    """The classified rows among current ones that have their event, in the columns of the results history."""
    return cast_positions(drop_unclassified(normalize_columns(current))).select(*schemas.RESULTS_COLUMNS)


def build_results(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """The clean results history: one current row per classified driver per scheduled race."""
    return clean_rows(current_results(results, schedule))


# -- reference SQL (DuckDB dialect) over the landed tables, used by the tests ----------------

CURRENT_ROWS_SQL = """
current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series_id, Year, Round, DriverId ORDER BY ingested_at DESC) AS rn
        FROM race_results) WHERE rn = 1
),
events AS (
    SELECT series_id, Year, RoundNumber AS Round, EventName, EventDate AS Date
    FROM event_schedule WHERE EventFormat <> 'testing'
),
current_scheduled AS (
    SELECT c.*, e.EventName, e.Date FROM current_rows c JOIN events e USING (series_id, Year, Round)
)"""

CLEAN_RESULTS_SQL = """
clean_results AS (
    SELECT series_id, Year, Round, EventName, Date, DriverId AS driver_id,
           Abbreviation AS drv_abbr, BroadcastName AS drv_name, TeamName AS team,
           CAST(trunc(Position) AS INTEGER) AS finish_pos,
           CAST(trunc(GridPosition) AS INTEGER) AS grid_pos,
           CASE WHEN isnan(Points) THEN NULL ELSE Points END AS points,
           DriverNumber, TeamColor, TeamId, FirstName, LastName, FullName, HeadshotUrl,
           CountryCode, ClassifiedPosition, Q1, Q2, Q3, Time, Status,
           CASE WHEN isnan(Laps) THEN NULL ELSE Laps END AS Laps,
           CAST(ingested_at AS TIMESTAMP) AS ingested_at
    FROM current_scheduled
    WHERE Position IS NOT NULL AND NOT isnan(Position)
)"""

# The clean results history.
BUILD_RESULTS_SQL = f"WITH {CURRENT_ROWS_SQL}, {CLEAN_RESULTS_SQL} SELECT * FROM clean_results"

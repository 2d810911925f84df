"""Jobs over a folder of landed tables: results history, features, state and serving rows.

Every job takes the Spark session and the folder holding the tables (``race_results``,
``event_schedule``, ``score_requests``, ...) and returns a DataFrame. Jobs that persist a
table write it below ``out`` or, when ``out`` is not given, into a fresh folder under the
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.config import ensure_checkpoint_dir, new_run_path
from pitwall.functions.columns import sprint_flag
from pitwall.operators import features as feats
from pitwall.operators import quality, serving, splits, state, windows
from pitwall.operators import results as res
from pitwall.sources import sinks
from pitwall.sources import tables as sources
from pitwall.sources.tables import Tables

RACE = schemas.RACE_KEY
ROW_KEY = [*RACE, "driver_id"]


# -- results -------------------------------------------------------------------------------

def clean_results(spark: SparkSession, root: str, year_start: int | None = None,
                  year_end: int | None = None) -> DataFrame:
    """The clean results history, as a lazy plan (nothing written)."""
    t = Tables(spark, root)
    return res.build_results(t.results(year_start, year_end), t.schedule(year_start, year_end))


def build_results(spark: SparkSession, root: str, year_start: int | None = None,
                  year_end: int | None = None, out: str | None = None) -> DataFrame:
    """Build the clean results history and write it partitioned by season; returns the table."""
    table = clean_results(spark, root, year_start, year_end)
    return sinks.write_results(spark, table, out or new_run_path(spark, "results"))


def scan_results(spark: SparkSession, root: str, year_start: int | None = None,
                 year_end: int | None = None) -> DataFrame:
    return Tables(spark, root).results(year_start, year_end)


def scan_schedule(spark: SparkSession, root: str, year_start: int | None = None,
                  year_end: int | None = None) -> DataFrame:
    return Tables(spark, root).schedule(year_start, year_end)


def union_results(spark: SparkSession, root: str, more: tuple[str, ...] = ()) -> DataFrame:
    """The landed results of one or more folders as one table, aligned by column name.

    All folders are read by one scan; a column that some files lack is NULL in their rows.
    """
    return sources.scan_slices(spark, [root, *more])


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of each entrant of each scheduled race (NaN as NULL)."""
    t = Tables(spark, root)
    return res.current_results(t.results(), t.schedule())


def attach_event(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (res.attach_event(t.results(), res.scheduled_events(t.schedule()))
            .select(*RACE, "DriverId", "ingested_at", "EventName", "Date"))


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    renamed = res.normalize_columns(current_rows(spark, root))
    return renamed.select(*RACE, "driver_id", "drv_abbr", "drv_name", "team", "finish_pos",
                          "grid_pos", "points")


def drop_unclassified(spark: SparkSession, root: str) -> DataFrame:
    kept = res.drop_unclassified(current_rows(spark, root), "Position")
    return kept.select(*RACE, "DriverId", "Position", "Status", "ClassifiedPosition")


def cast_positions(spark: SparkSession, root: str) -> DataFrame:
    cleaned = res.cast_positions(res.drop_unclassified(
        res.normalize_columns(current_rows(spark, root))))
    return cleaned.select(*RACE, "driver_id", "finish_pos", "grid_pos")


def label_winner(spark: SparkSession, root: str) -> DataFrame:
    return feats.label_winner(clean_results(spark, root)).select(*ROW_KEY, "winner")


def event_date(spark: SparkSession, root: str) -> DataFrame:
    return res.scheduled_events(Tables(spark, root).raw_schedule()).select(*RACE, "Date")


def sprint_flag_table(spark: SparkSession, root: str) -> DataFrame:
    sched = Tables(spark, root).schedule()
    return sched.select("series_id", "Year", "RoundNumber", "EventName",
                        sprint_flag("EventName").alias("is_sprint"))


def quarantine_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Problem rows with reasons, written to a quarantine table; returns the table."""
    t = Tables(spark, root)
    bad = quality.quarantine_results(t.results(), t.raw_schedule())
    path = out or new_run_path(spark, "quarantine")
    bad.write.mode("errorifexists").partitionBy("reason").parquet(path)
    return spark.read.schema(bad.schema).parquet(path).select(*quality.VERSION_KEY, "reason", "n_rows")


def result_amendments(spark: SparkSession, root: str) -> DataFrame:
    return quality.result_amendments(Tables(spark, root).results())


# -- features ------------------------------------------------------------------------------

def features_plan(spark: SparkSession, root: str) -> DataFrame:
    """The training feature table. Planning it checkpoints the order of the form windows."""
    return feats.build_features(clean_results(spark, root))


def build_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the feature table over all history and write it partitioned by season."""
    return sinks.write_features(spark, features_plan(spark, root),
                                out or new_run_path(spark, "features"))


def write_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feature table to one location, in place of any earlier copy there."""
    table = sinks.write_features(spark, features_plan(spark, root), out or new_run_path(spark, "features"))
    return table.select(*schemas.STORED_FEATURES_COLUMNS)


def read_features(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Read a persisted feature table; by default the one this job writes first."""
    if path is None:
        path = new_run_path(spark, "features")
        sinks.write_features(spark, features_plan(spark, root), path)
    return sinks.read_features(spark, path).select(*schemas.STORED_FEATURES_COLUMNS)


def _driver_form(spark: SparkSession, root: str) -> DataFrame:
    return windows.driver_form(clean_results(spark, root).select(*feats.DRIVER_HISTORY))


def _all_form(spark: SparkSession, root: str) -> DataFrame:
    return feats.form_features(clean_results(spark, root))


def roll_avg_finish_3(spark: SparkSession, root: str) -> DataFrame:
    return _driver_form(spark, root).select(*ROW_KEY, "roll_avg_finish_3")


def roll_avg_grid_3(spark: SparkSession, root: str) -> DataFrame:
    return _driver_form(spark, root).select(*ROW_KEY, "roll_avg_grid_3")


def roll_wins_5(spark: SparkSession, root: str) -> DataFrame:
    return _driver_form(spark, root).select(*ROW_KEY, "roll_wins_5")


def prev_points(spark: SparkSession, root: str) -> DataFrame:
    return _driver_form(spark, root).select(*ROW_KEY, "prev_points")


def team_form_3(spark: SparkSession, root: str) -> DataFrame:
    base = clean_results(spark, root).select(*ROW_KEY, "Date", "team", "points")
    return windows.team_form(base).select(*ROW_KEY, "team", "team_form_3")


def drop_warmup(spark: SparkSession, root: str) -> DataFrame:
    return feats.drop_warmup(_all_form(spark, root)).select(*ROW_KEY)


def chronological_order(spark: SparkSession, root: str) -> DataFrame:
    return windows.chronological_order(clean_results(spark, root))


def team_race_form(spark: SparkSession, root: str) -> DataFrame:
    return windows.team_race_form(clean_results(spark, root))


def select_features(spark: SparkSession, root: str) -> DataFrame:
    return feats.select_features(features_plan(spark, root))


# -- state and splits ----------------------------------------------------------------------

def latest_driver_state(spark: SparkSession, root: str) -> DataFrame:
    return state.latest_driver_state(features_plan(spark, root))


def latest_team_state(spark: SparkSession, root: str) -> DataFrame:
    return state.latest_team_state(features_plan(spark, root))


def fresh_driver_state(spark: SparkSession, root: str) -> DataFrame:
    return state.fresh_driver_state(clean_results(spark, root))


def history_means(spark: SparkSession, root: str) -> DataFrame:
    return state.history_means(features_plan(spark, root))


def date_quantile(spark: SparkSession, root: str) -> DataFrame:
    return splits.date_quantile(features_plan(spark, root))


def approx_date_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return splits.approx_date_cutoff(features_plan(spark, root))


def split_by_season(spark: SparkSession, root: str, test_year_start: int = 2024) -> DataFrame:
    return splits.split_by_season(features_plan(spark, root), test_year_start).select(
        *ROW_KEY, "split")


def split_by_date(spark: SparkSession, root: str) -> DataFrame:
    return splits.split_by_date(features_plan(spark, root)).select(
        *ROW_KEY, "split", "cutoff_days")


# -- serving -------------------------------------------------------------------------------

def lookup_event(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return serving.lookup_event(t.requests(), t.raw_schedule())


def scan_entries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return serving.scan_entries(t.results(), serving.requested_races(t.requests()))


def _entrants(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of all requested races, renamed, before state is joined."""
    entries = scan_entries(spark, root)
    return res.normalize_columns(entries).withColumnRenamed("finish_pos", "Position")


def join_driver_state(spark: SparkSession, root: str) -> DataFrame:
    rows = _entrants(spark, root)
    joined = serving.join_driver_state(rows, state.latest_driver_state(features_plan(spark, root)))
    return joined.select(*ROW_KEY, *schemas.DRIVER_FORM)


def join_team_state(spark: SparkSession, root: str) -> DataFrame:
    rows = _entrants(spark, root)
    joined = serving.join_team_state(rows, state.latest_team_state(features_plan(spark, root)))
    return joined.select(*ROW_KEY, "team", "team_form_3")


def _requested_entrants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return serving.entrants(t.results(), t.raw_schedule(), t.requests())


def impute_cold_start(spark: SparkSession, root: str) -> DataFrame:
    known = state.serving_state(features_plan(spark, root))
    out = serving.join_latest_form(_requested_entrants(spark, root), known, count_col="n_imputed")
    return out.select(*ROW_KEY, *schemas.FORM_FEATURES, "n_imputed")


def serving_features(spark: SparkSession, root: str,
                     features: DataFrame | None = None) -> DataFrame:
    f = features if features is not None else features_plan(spark, root)
    return serving.with_latest_form(_requested_entrants(spark, root), f)


def cold_start_report(spark: SparkSession, root: str) -> DataFrame:
    return serving.cold_start_report(_requested_entrants(spark, root),
                                     state.serving_state(features_plan(spark, root)))


def entrants_and_features(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """All current rows of every race with a classified result, and the features of the classified ones.

    Point-in-time form reads both several times, so each is computed once and saved, in the columns that
    form and model use.
    """
    ensure_checkpoint_dir(spark)
    held = F.max(F.col("Position").isNotNull()).over(Window.partitionBy(*RACE))
    entrants = (current_rows(spark, root)
                .select(*RACE, "Date", "EventName", "DriverId", "TeamName", "Position", "GridPosition", "Points",
                        held.alias("_held")).where("_held").drop("_held").checkpoint())
    clean = res.cast_positions(res.drop_unclassified(res.normalize_columns(entrants)))
    return entrants, feats.add_features(clean).checkpoint()


def as_of_features(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time serving rows for every race of the results history."""
    return serving.as_of_features(*entrants_and_features(spark, root))


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.validate_requests(t.requests(), t.raw_schedule(), t.scenarios(), t.results())


# -- reference SQL (DuckDB dialect) of the jobs above, over views named like the tables -------

def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + " "


_BASE = (res.CURRENT_ROWS_SQL, res.CLEAN_RESULTS_SQL)
_FEATS = (*_BASE, feats.FORM_SQL)
_STATE = (*_FEATS, state.STATE_SQL)
_SERVING = (*_STATE, serving.SERVING_SQL)


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_RAW_RESULT_COLUMNS = ", ".join(
    _nan(f.name) + f" AS {f.name}" if f.name in schemas.NAN_COLUMNS
    else (f"CAST({f.name} AS TIMESTAMP) AS {f.name}" if f.name == "ingested_at" else f.name)
    for f in schemas.RACE_RESULTS.fields)

# Every landed result row, NaN as NULL.
SCAN_RESULTS_SQL = f"SELECT {_RAW_RESULT_COLUMNS} FROM race_results"
# Scheduled events without testing.
SCAN_SCHEDULE_SQL = "SELECT * FROM event_schedule WHERE EventFormat <> 'testing'"
# Current rows of every requested race.
SCAN_ENTRIES_SQL = (
    f"WITH {res.CURRENT_ROWS_SQL} SELECT {_RAW_RESULT_COLUMNS} FROM current_rows "
    "WHERE (series_id, Year, Round) IN (SELECT series_id, Year, Round FROM score_requests)")
# Landed rows of scheduled races with event name and date.
ATTACH_EVENT_SQL = (
    f"WITH {res.CURRENT_ROWS_SQL} SELECT r.series_id, r.Year, r.Round, r.DriverId, "
    "CAST(r.ingested_at AS TIMESTAMP) AS ingested_at, e.EventName, e.Date "
    "FROM race_results r JOIN events e USING (series_id, Year, Round)")
NORMALIZE_COLUMNS_SQL = (
    f"WITH {res.CURRENT_ROWS_SQL} SELECT series_id, Year, Round, DriverId AS driver_id, "
    "Abbreviation AS drv_abbr, BroadcastName AS drv_name, TeamName AS team, "
    f"{_nan('Position')} AS finish_pos, {_nan('GridPosition')} AS grid_pos, "
    f"{_nan('Points')} AS points FROM current_scheduled")
DROP_UNCLASSIFIED_SQL = (
    f"WITH {res.CURRENT_ROWS_SQL} SELECT series_id, Year, Round, DriverId, Position, Status, "
    "ClassifiedPosition FROM current_scheduled "
    "WHERE Position IS NOT NULL AND NOT isnan(Position)")
CAST_POSITIONS_SQL = (_with(*_BASE)
                      + "SELECT series_id, Year, Round, driver_id, finish_pos, grid_pos "
                        "FROM clean_results")
LABEL_WINNER_SQL = (_with(*_BASE) + "SELECT series_id, Year, Round, driver_id, "
                    "CASE WHEN finish_pos = 1 THEN 1 ELSE 0 END AS winner FROM clean_results")
EVENT_DATE_SQL = ("SELECT series_id, Year, RoundNumber AS Round, EventDate AS Date "
                  "FROM event_schedule WHERE EventFormat <> 'testing'")
SPRINT_FLAG_SQL = ("SELECT series_id, Year, RoundNumber, EventName, "
                   "CASE WHEN lower(EventName) LIKE '%sprint%' THEN 1 ELSE 0 END AS is_sprint "
                   "FROM event_schedule WHERE EventFormat <> 'testing'")
DROP_WARMUP_SQL = _with(*_FEATS) + "SELECT series_id, Year, Round, driver_id FROM features"
SELECT_FEATURES_SQL = (_with(*_FEATS) + "SELECT series_id, Year, Round, "
                       "CAST(grid_pos AS DOUBLE) AS grid_pos, roll_avg_finish_3, roll_avg_grid_3, "
                       "roll_wins_5, prev_points, team_form_3, driver_id, team, EventName, winner "
                       "FROM features")
STORED_FEATURES_SQL = (_with(*_FEATS) + "SELECT "
                       + ", ".join(schemas.STORED_FEATURES_COLUMNS) + " FROM features")


def _form_column(c: str) -> str:
    return (_with(*_FEATS) + f"SELECT series_id, Year, Round, driver_id, {c} FROM driver_form")


ROLL_AVG_FINISH_3_SQL = _form_column("roll_avg_finish_3")
ROLL_AVG_GRID_3_SQL = _form_column("roll_avg_grid_3")
ROLL_WINS_5_SQL = _form_column("roll_wins_5")
PREV_POINTS_SQL = _form_column("prev_points")
TEAM_FORM_3_SQL = (_with(*_FEATS) + "SELECT t.series_id, t.Year, t.Round, t.driver_id, c.team, "
                   "t.team_form_3 FROM team_form t JOIN clean_results c "
                   "USING (series_id, Year, Round, driver_id)")
CHRONOLOGICAL_ORDER_SQL = (
    _with(*_BASE) + "SELECT series_id, Year, Round, driver_id, team, "
    "CAST(row_number() OVER (PARTITION BY driver_id ORDER BY Date, series_id, Round) "
    "AS INTEGER) AS driver_seq, CASE WHEN team IS NULL THEN NULL ELSE CAST(row_number() OVER ("
    "PARTITION BY team ORDER BY Date, series_id, Round, driver_id) AS INTEGER) END AS team_seq "
    "FROM clean_results")
TEAM_RACE_FORM_SQL = (
    _with(*_BASE, """
team_race AS (
    SELECT team, series_id, Year, Round, min(Date) AS Date, avg(points) AS race_points
    FROM clean_results WHERE team IS NOT NULL GROUP BY ALL
),
team_race_form AS (
    SELECT *, avg(race_points) OVER (PARTITION BY team ORDER BY Date, series_id, Round
        ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS team_form_race_3
    FROM team_race
)""") + "SELECT c.series_id, c.Year, c.Round, c.driver_id, c.team, f.team_form_race_3 "
    "FROM clean_results c JOIN team_race_form f USING (team, series_id, Year, Round)")
LATEST_DRIVER_STATE_SQL = _with(*_STATE) + "SELECT * FROM driver_state"
LATEST_TEAM_STATE_SQL = _with(*_STATE) + "SELECT * FROM team_state"
HISTORY_MEANS_SQL = _with(*_STATE) + "SELECT * FROM means"
FRESH_DRIVER_STATE_SQL = _with(*_BASE, state.FRESH_STATE_SQL) + "SELECT * FROM fresh_state"
DATE_QUANTILE_SQL = (_with(*_FEATS) + "SELECT quantile_cont(CAST(Date - DATE '1970-01-01' "
                     "AS DOUBLE), 0.8) AS cutoff_days FROM features")
SPLIT_BY_SEASON_SQL = (_with(*_FEATS) + "SELECT series_id, Year, Round, driver_id, "
                       "CASE WHEN Year < 2024 THEN 'train' ELSE 'test' END AS split FROM features")
SPLIT_BY_DATE_SQL = (_with(*_FEATS, """
cutoff AS (SELECT quantile_cont(CAST(Date - DATE '1970-01-01' AS DOUBLE), 0.8) AS cutoff_days
           FROM features)""") + "SELECT series_id, Year, Round, driver_id, "
    "CASE WHEN CAST(Date - DATE '1970-01-01' AS DOUBLE) < cutoff_days THEN 'train' "
    "ELSE 'test' END AS split, cutoff_days FROM features CROSS JOIN cutoff")
LOOKUP_EVENT_SQL = (
    f"WITH {res.CURRENT_ROWS_SQL} SELECT r.series_id, r.Year, r.Round, "
    "(e.Date IS NOT NULL) AS found, e.EventName, e.Date "
    "FROM (SELECT DISTINCT series_id, Year, Round FROM score_requests) r "
    "LEFT JOIN events e USING (series_id, Year, Round)")
_ENTRANT_STATE = (
    f"WITH {res.CURRENT_ROWS_SQL}, {res.CLEAN_RESULTS_SQL}, {feats.FORM_SQL}, "
    f"{state.STATE_SQL}, entrants AS (SELECT * FROM current_rows WHERE (series_id, Year, Round) "
    "IN (SELECT series_id, Year, Round FROM score_requests)) ")
JOIN_DRIVER_STATE_SQL = (
    _ENTRANT_STATE + "SELECT e.series_id, e.Year, e.Round, e.DriverId AS driver_id, "
    "d.roll_avg_finish_3, d.roll_avg_grid_3, d.roll_wins_5, d.prev_points "
    "FROM entrants e LEFT JOIN driver_state d ON d.driver_id = e.DriverId")
JOIN_TEAM_STATE_SQL = (
    _ENTRANT_STATE + "SELECT e.series_id, e.Year, e.Round, e.DriverId AS driver_id, "
    "e.TeamName AS team, t.team_form_3 FROM entrants e LEFT JOIN team_state t "
    "ON t.team = e.TeamName")
IMPUTE_COLD_START_SQL = (
    _with(*_SERVING) + "SELECT series_id, Year, Round, driver_id, roll_avg_finish_3, "
    "roll_avg_grid_3, roll_wins_5, prev_points, team_form_3, n_imputed FROM serving")
SERVING_FEATURES_SQL = (_with(*_SERVING) + "SELECT "
                        + ", ".join(schemas.SERVING_COLUMNS) + " FROM serving")
COLD_START_REPORT_SQL = (
    _with(*_SERVING) + "SELECT series_id, Year, Round, count(*) AS n_entrants, "
    "count(*) FILTER (WHERE is_rookie) AS n_rookies, "
    "count(*) FILTER (WHERE is_new_team) AS n_new_team FROM serving GROUP BY ALL")
VALIDATE_REQUESTS_SQL = (
    f"WITH {res.CURRENT_ROWS_SQL} SELECT request_id, reason FROM (SELECT r.request_id, CASE "
    "WHEN r.Year < 2014 THEN 'bad_year' WHEN r.Round < 1 THEN 'bad_round' "
    "WHEN NOT EXISTS (SELECT 1 FROM events e WHERE e.series_id = r.series_id "
    "  AND e.Year = r.Year AND e.Round = r.Round) THEN 'unknown_round' "
    "WHEN r.scenario_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM scenarios s "
    "  WHERE s.scenario_id = r.scenario_id) THEN 'unknown_scenario' "
    "WHEN NOT EXISTS (SELECT 1 FROM race_results x WHERE x.series_id = r.series_id "
    "  AND x.Year = r.Year AND x.Round = r.Round) THEN 'no_entries' "
    "WHEN EXISTS (SELECT 1 FROM current_rows c WHERE c.series_id = r.series_id "
    "  AND c.Year = r.Year AND c.Round = r.Round "
    "  AND (c.GridPosition IS NULL OR isnan(c.GridPosition))) THEN 'missing_grid' END AS reason "
    "FROM score_requests r) WHERE reason IS NOT NULL")
QUARANTINE_RESULTS_SQL = f"""
WITH versions AS (
    SELECT series_id, Year, Round, DriverId, ingested_at, count(*) AS copies,
           any_value({_nan('Position')}) AS Position,
           any_value({_nan('GridPosition')}) AS GridPosition,
           any_value(TeamName) AS TeamName, any_value({_nan('Points')}) AS Points
    FROM race_results GROUP BY ALL
),
flagged AS (
    SELECT v.*, max(ingested_at) OVER (PARTITION BY series_id, Year, Round, DriverId) AS newest,
           EXISTS (SELECT 1 FROM event_schedule e WHERE e.series_id = v.series_id
                   AND e.Year = v.Year AND e.RoundNumber = v.Round
                   AND e.EventFormat <> 'testing') AS scheduled
    FROM versions v
),
problems AS (
    SELECT *, 'repeated' AS reason, copies - 1 AS n_rows FROM flagged WHERE copies > 1
    UNION ALL SELECT *, 'superseded', 1 FROM flagged WHERE ingested_at < newest
    UNION ALL SELECT *, 'unscheduled', 1 FROM flagged WHERE NOT scheduled
    UNION ALL SELECT *, 'no_position', 1 FROM flagged WHERE Position IS NULL
    UNION ALL SELECT *, 'no_grid', 1 FROM flagged
        WHERE Position IS NOT NULL AND GridPosition IS NULL
    UNION ALL SELECT *, 'null_team', 1 FROM flagged WHERE TeamName IS NULL
    UNION ALL SELECT *, 'null_points', 1 FROM flagged WHERE Points IS NULL
)
SELECT series_id, Year, Round, DriverId, CAST(ingested_at AS TIMESTAMP) AS ingested_at, reason,
       CAST(n_rows AS BIGINT) AS n_rows
FROM problems"""
RESULT_AMENDMENTS_SQL = f"""
SELECT series_id, Year, Round, DriverId, CAST(count(DISTINCT ingested_at) AS BIGINT) AS n_versions,
       CAST(min(ingested_at) AS TIMESTAMP) AS first_ingested_at,
       CAST(max(ingested_at) AS TIMESTAMP) AS last_ingested_at,
       arg_min_null({_nan('Points')}, ingested_at) AS Points_first,
       arg_max_null({_nan('Points')}, ingested_at) AS Points_last,
       arg_min_null(Status, ingested_at) AS Status_first, arg_max_null(Status, ingested_at) AS Status_last,
       arg_min_null({_nan('Position')}, ingested_at) AS Position_first,
       arg_max_null({_nan('Position')}, ingested_at) AS Position_last
FROM race_results GROUP BY series_id, Year, Round, DriverId
HAVING count(DISTINCT ingested_at) > 1"""

AS_OF_FEATURES_SQL = _with(*_FEATS, f"""
race_list AS (SELECT DISTINCT series_id, Year, Round FROM clean_results),
entrants AS (
    SELECT c.series_id, c.Year, c.Round, c.Date, c.EventName, c.DriverId AS driver_id,
           c.TeamName AS team, {_nan('c.GridPosition')} AS grid_pos
    FROM current_scheduled c JOIN race_list USING (series_id, Year, Round)
),
drv AS (
    SELECT * FROM (
        SELECT e.series_id, e.Year, e.Round, e.driver_id, f.roll_avg_finish_3,
               f.roll_avg_grid_3, f.roll_wins_5, f.prev_points,
               row_number() OVER (PARTITION BY e.series_id, e.Year, e.Round, e.driver_id
                   ORDER BY f.Date DESC, f.series_id DESC, f.Round DESC) AS rn
        FROM entrants e JOIN features f ON f.driver_id = e.driver_id AND f.Date < e.Date)
    WHERE rn = 1
),
tm AS (
    SELECT * FROM (
        SELECT e.series_id, e.Year, e.Round, e.driver_id, f.team_form_3,
               row_number() OVER (PARTITION BY e.series_id, e.Year, e.Round, e.driver_id
                   ORDER BY f.Date DESC, f.series_id DESC, f.Round DESC, f.driver_id DESC) AS rn
        FROM entrants e JOIN features f ON f.team = e.team AND f.Date < e.Date)
    WHERE rn = 1
),
day_means AS (
    SELECT d.Date, (SELECT avg(finish_pos) FROM features f WHERE f.Date < d.Date) AS m_f,
           (SELECT avg(grid_pos) FROM features f WHERE f.Date < d.Date) AS m_g,
           (SELECT avg(points) FROM features f WHERE f.Date < d.Date) AS m_p
    FROM (SELECT DISTINCT Date FROM entrants) d
)""") + """SELECT e.series_id, e.Year, e.Round, e.driver_id, e.team, e.grid_pos,
    coalesce(drv.roll_avg_finish_3, m.m_f) AS roll_avg_finish_3,
    coalesce(drv.roll_avg_grid_3, m.m_g) AS roll_avg_grid_3,
    coalesce(drv.roll_wins_5, 0.0) AS roll_wins_5, coalesce(drv.prev_points, 0.0) AS prev_points,
    coalesce(tm.team_form_3, m.m_p) AS team_form_3,
    CASE WHEN lower(e.EventName) LIKE '%sprint%' THEN 1 ELSE 0 END AS is_sprint
FROM entrants e
LEFT JOIN drv USING (series_id, Year, Round, driver_id)
LEFT JOIN tm USING (series_id, Year, Round, driver_id)
LEFT JOIN day_means m ON m.Date = e.Date"""

# Clean results and feature projections that the streaming jobs maintain.
STREAMED_RESULTS_SQL = (_with(*_BASE) + "SELECT series_id, Year, Round, driver_id, drv_abbr, "
                        "team, finish_pos, grid_pos, points, Status, EventName, Date, "
                        "ingested_at FROM clean_results")
STREAMED_FEATURES_SQL = (_with(*_FEATS) + "SELECT series_id, Year, Round, driver_id, team, "
                         "roll_avg_finish_3, roll_avg_grid_3, roll_wins_5, prev_points, "
                         "team_form_3, is_sprint, winner FROM features")
STREAMED_DRIVER_STATE_SQL = (_with(*_STATE) + "SELECT driver_id, last_date, roll_avg_finish_3, "
                             "roll_avg_grid_3, roll_wins_5, prev_points FROM driver_state")
STREAMED_TEAM_STATE_SQL = LATEST_TEAM_STATE_SQL

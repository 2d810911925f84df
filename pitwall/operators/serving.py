"""Model-ready rows for the races to score: entrants, latest form, cold-start defaults.

Many races are served in one job. Every requested race is a row of ``targets``; entrants of all
targets are joined to the driver and team state tables at once, and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.columns import sprint_flag
from pitwall.operators.results import latest_versions, scheduled_events
from pitwall.operators.state import ServingState, serving_state
from pitwall.operators.windows import carry_last

# Requests for seasons before this one, or for rounds below 1, are not served.
FIRST_SERVED_YEAR = 2014

RACE = schemas.RACE_KEY
SERVING_RENAMES = {k: v for k, v in schemas.RENAMES.items() if k != "Position"}


def requested_races(requests: DataFrame) -> DataFrame:
    return requests.select(*RACE).distinct()


def lookup_event(requests: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every requested race with its event name and date; ``found`` is false for unknown rounds."""
    events = scheduled_events(schedule).withColumn("found", F.lit(True))
    return (requested_races(requests).join(events, RACE, "left")
            .select(*RACE, F.coalesce("found", F.lit(False)).alias("found"), "EventName", "Date"))


def target_races(requests: DataFrame, schedule: DataFrame) -> DataFrame:
    """Requested races that can be served: valid season and round, and on the schedule."""
    valid = requests.where((F.col("Year") >= FIRST_SERVED_YEAR) & (F.col("Round") >= 1))
    return requested_races(valid).join(scheduled_events(schedule), RACE, "inner")


def scan_entries(results: DataFrame, races: DataFrame) -> DataFrame:
    """Current landed rows (newest version per driver) of the given races, starters or not."""
    landed = results.join(races.select(*RACE).distinct(), RACE, "left_semi")
    return latest_versions(landed)


def serving_rows(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Entrants renamed for serving, with event name, date and sprint flag.

    ``Position`` keeps its upstream name and type; grid and points stay doubles.
    """
    renamed = entries.withColumnsRenamed(SERVING_RENAMES)
    return (renamed.join(events.select(*RACE, "EventName", "Date"), RACE, "inner")
            .withColumn("is_sprint", sprint_flag("EventName")))


def join_driver_state(rows: DataFrame, driver_state: DataFrame) -> DataFrame:
    """Attach each entrant's latest driver form; drivers without history get NULLs."""
    return rows.join(driver_state.select("driver_id", *schemas.DRIVER_FORM), "driver_id", "left")


def join_team_state(rows: DataFrame, team_state: DataFrame) -> DataFrame:
    """Attach team form by the entrant's current team name, matched exactly."""
    return rows.join(team_state.select("team", "team_form_3"), "team", "left")


def impute_cold_start(rows: DataFrame, means: DataFrame, count_col: str | None = None
                      ) -> DataFrame:
    """Fill missing form with history means (finish, grid, points) or 0 (wins, points).

    ``means`` has exactly one row, so it is broadcast to every task.
    """
    filled = {
        "roll_avg_finish_3": F.col("mean_finish"),
        "roll_avg_grid_3": F.col("mean_grid"),
        "team_form_3": F.col("mean_points"),
        "roll_wins_5": F.lit(0.0),
        "prev_points": F.lit(0.0),
    }
    out = rows.crossJoin(F.broadcast(means.select("mean_finish", "mean_grid", "mean_points")))
    if count_col:
        missing = [F.col(c).isNull().cast("int") for c in filled]
        total = missing[0]
        for m in missing[1:]:
            total = total + m
        out = out.withColumn(count_col, total)
    out = out.withColumns({c: F.coalesce(F.col(c), v) for c, v in filled.items()})
    return out.drop("mean_finish", "mean_grid", "mean_points")


def join_latest_form(rows: DataFrame, state: ServingState, count_col: str | None = None) -> DataFrame:
    """Entrants with the latest form of their driver and team, cold starts imputed."""
    known = join_team_state(join_driver_state(rows, state.drivers), state.teams)
    return impute_cold_start(known, state.means, count_col)


def with_latest_form(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Serving rows with the latest form of driver and team in ``features``, cold starts imputed."""
    return join_latest_form(rows, serving_state(features)).select(*schemas.SERVING_COLUMNS)


def entrants(results: DataFrame, schedule: DataFrame, requests: DataFrame) -> DataFrame:
    """The entrants of every servable requested race, before their form is known."""
    targets = target_races(requests, schedule)
    # Results are matched with the requested races alone: Spark can tell that these are few and broadcasts
    # them, where it would shuffle all full rows for their join with the schedule.
    return serving_rows(scan_entries(results, requested_races(requests)), targets)


def serving_features(results: DataFrame, schedule: DataFrame, requests: DataFrame,
                     features: DataFrame) -> DataFrame:
    """Model-ready rows for every servable requested race, cold starts imputed."""
    return with_latest_form(entrants(results, schedule, requests), features)


def cold_start_report(rows: DataFrame, state: ServingState) -> DataFrame:
    """Per served race: entrants, rookies without driver state, entrants of unknown teams."""
    drivers = state.drivers.select("driver_id", F.lit(1).alias("_known_driver"))
    teams = state.teams.select("team", F.lit(1).alias("_known_team"))
    flagged = rows.select(*RACE, "driver_id", "team").join(drivers, "driver_id", "left").join(teams, "team", "left")
    return flagged.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("n_entrants"),
        F.count(F.when(F.col("_known_driver").isNull(), 1)).alias("n_rookies"),
        F.count(F.when(F.col("_known_team").isNull(), 1)).alias("n_new_team"),
    )


# -- point-in-time features ---------------------------------------------------------------

def _as_of(entrants: DataFrame, history: DataFrame, key: str, order: list[str],
           keep: list[str]) -> DataFrame:
    """For each entrant, ``keep`` from the key's latest history row dated before the race.

    Entrant and history rows are merged per key in date order, entrants first on a date so a
    race never sees history from its own date, and the latest history values are carried
    forward to each entrant by range blocks (see ``carry_last``), so a key as large as the
    shared 'Privateer' team is still spread over many tasks.
    """
    rest = [c for c in order if c != "Date"]
    ent = entrants.select(key, "Date", *rest, F.lit(0).alias("_kind"),
                          *[F.lit(None).cast("double").alias(c) for c in keep])
    hist = history.select(key, "Date", *rest, F.lit(1).alias("_kind"), *keep)
    both = ent.unionByName(hist).withColumn("_hist", F.col("_kind") == 1)
    carried = carry_last(both, [key], ["Date", "_kind", *rest], "_hist", keep, out="_state")
    out = carried.where(F.col("_kind") == 0)
    return out.select(key, *order, *[F.col(f"_state.{c}").alias(c) for c in keep])


def as_of_features(results_current: DataFrame, features: DataFrame, keep_event: bool = False
                   ) -> DataFrame:
    """Point-in-time serving features for every historical race, from earlier history only.

    ``results_current`` holds the current landed rows of every scheduled race with
    ``EventName`` and ``Date``. History for a race dated D is the feature rows dated before D.
    """
    extra = ["EventName"] if keep_event else []
    rows = results_current.select(
        *RACE, "Date", F.col("DriverId").alias("driver_id"), F.col("TeamName").alias("team"),
        F.col("GridPosition").alias("grid_pos"), sprint_flag("EventName").alias("is_sprint"), *extra)
    drv = _as_of(rows.select(*RACE, "Date", "driver_id"), features, "driver_id",
                 ["Date", "series_id", "Round", "Year"], schemas.DRIVER_FORM)
    tm = _as_of(rows.where(F.col("team").isNotNull()).select(*RACE, "Date", "team", "driver_id"),
                features.where(F.col("team").isNotNull()), "team",
                ["Date", "series_id", "Round", "Year", "driver_id"], ["team_form_3"])
    means = _means_before(features, rows.select("Date").distinct())
    out = (rows.join(drv.drop("Date"), [*RACE, "driver_id"], "left")
           .join(tm.drop("Date", "team"), [*RACE, "driver_id"], "left")
           .join(means, "Date", "left"))
    filled = out.withColumns({
        "roll_avg_finish_3": F.coalesce("roll_avg_finish_3", "mean_finish"),
        "roll_avg_grid_3": F.coalesce("roll_avg_grid_3", "mean_grid"),
        "team_form_3": F.coalesce("team_form_3", "mean_points"),
        "roll_wins_5": F.coalesce("roll_wins_5", F.lit(0.0)),
        "prev_points": F.coalesce("prev_points", F.lit(0.0)),
    })
    return filled.select(*RACE, "driver_id", "team", "grid_pos", *schemas.FORM_FEATURES,
                         "is_sprint", *extra)


def _means_before(features: DataFrame, dates: DataFrame) -> DataFrame:
    """History means over feature rows dated strictly before each requested date.

    Works on per-day sums: one row per distinct date on either side, so the ordered pass runs
    over a calendar-sized table, never over feature rows.
    """
    per_day = features.groupBy("Date").agg(
        F.sum(F.col("finish_pos").cast("double")).alias("s_f"), F.count("finish_pos").alias("n_f"),
        F.sum(F.col("grid_pos").cast("double")).alias("s_g"), F.count("grid_pos").alias("n_g"),
        F.sum("points").alias("s_p"), F.count("points").alias("n_p"))
    marks = dates.select("Date", *[F.lit(None).cast(t).alias(c) for c, t in
                                   [("s_f", "double"), ("n_f", "long"), ("s_g", "double"),
                                    ("n_g", "long"), ("s_p", "double"), ("n_p", "long")]],
                         F.lit(0).alias("_kind"))
    both = per_day.withColumn("_kind", F.lit(1)).unionByName(marks)
    w = Window.orderBy("Date", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    cum = both.select("Date", "_kind", *[F.sum(c).over(w).alias(c)
                                          for c in ["s_f", "n_f", "s_g", "n_g", "s_p", "n_p"]])
    return (cum.where(F.col("_kind") == 0).select(
        "Date",
        F.try_divide("s_f", "n_f").alias("mean_finish"),
        F.try_divide("s_g", "n_g").alias("mean_grid"),
        F.try_divide("s_p", "n_p").alias("mean_points")))



# -- reference SQL (DuckDB dialect) fragments, used by the tests ---------------------------

def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


SERVING_SQL = f"""
targets AS (
    SELECT DISTINCT r.series_id, r.Year, r.Round
    FROM score_requests r JOIN events e USING (series_id, Year, Round)
    WHERE r.Year >= 2014 AND r.Round >= 1
),
serving_rows AS (
    SELECT c.series_id, c.Year, c.Round, e.EventName, e.Date, c.DriverNumber,
           c.BroadcastName AS drv_name, c.Abbreviation AS drv_abbr, c.DriverId AS driver_id,
           c.TeamName AS team, c.TeamColor, c.TeamId, c.FirstName, c.LastName, c.FullName,
           c.HeadshotUrl, c.CountryCode, {_nan('c.Position')} AS Position, c.ClassifiedPosition,
           {_nan('c.GridPosition')} AS grid_pos, c.Q1, c.Q2, c.Q3, c.Time, c.Status,
           {_nan('c.Points')} AS points, {_nan('c.Laps')} AS Laps,
           CASE WHEN lower(e.EventName) LIKE '%sprint%' THEN 1 ELSE 0 END AS is_sprint
    FROM current_rows c JOIN targets t USING (series_id, Year, Round)
    JOIN events e USING (series_id, Year, Round)
),
serving_joined AS (
    SELECT s.*, d.roll_avg_finish_3 AS d_f, d.roll_avg_grid_3 AS d_g, d.roll_wins_5 AS d_w,
           d.prev_points AS d_p, ts.team_form_3 AS t_f,
           (d.driver_id IS NULL) AS is_rookie, (ts.team IS NULL) AS is_new_team
    FROM serving_rows s LEFT JOIN driver_state d ON d.driver_id = s.driver_id
    LEFT JOIN team_state ts ON ts.team = s.team
),
serving AS (
    SELECT series_id, Year, Round, EventName, Date, DriverNumber, drv_name, drv_abbr,
           driver_id, team, TeamColor, TeamId, FirstName, LastName, FullName, HeadshotUrl,
           CountryCode, Position, ClassifiedPosition, grid_pos, Q1, Q2, Q3, Time, Status,
           points, Laps,
           coalesce(d_f, m.mean_finish) AS roll_avg_finish_3,
           coalesce(d_g, m.mean_grid) AS roll_avg_grid_3,
           coalesce(d_w, 0.0) AS roll_wins_5, coalesce(d_p, 0.0) AS prev_points,
           coalesce(t_f, m.mean_points) AS team_form_3, is_sprint,
           CAST((d_f IS NULL) AS INTEGER) + CAST((d_g IS NULL) AS INTEGER)
             + CAST((d_w IS NULL) AS INTEGER) + CAST((d_p IS NULL) AS INTEGER)
             + CAST((t_f IS NULL) AS INTEGER) AS n_imputed,
           is_rookie, is_new_team
    FROM serving_joined CROSS JOIN means m
)"""

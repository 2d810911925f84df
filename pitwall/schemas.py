"""Declared schemas of the input tables and the column lists of the outputs.

Schemas are declared, never inferred: car numbers and team colours look numeric but are text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
DT, TS = T.DateType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RACE_RESULTS = _struct(
    ("series_id", L), ("Year", I), ("Round", I), ("DriverNumber", S), ("BroadcastName", S),
    ("Abbreviation", S), ("DriverId", S), ("TeamName", S), ("TeamColor", S), ("TeamId", S),
    ("FirstName", S), ("LastName", S), ("FullName", S), ("HeadshotUrl", S), ("CountryCode", S),
    ("Position", D), ("ClassifiedPosition", S), ("GridPosition", D), ("Q1", S), ("Q2", S),
    ("Q3", S), ("Time", S), ("Status", S), ("Points", D), ("Laps", D), ("ingested_at", TS),
)

EVENT_SCHEDULE = _struct(
    ("series_id", L), ("Year", I), ("RoundNumber", I), ("Country", S), ("Location", S),
    ("OfficialEventName", S), ("EventName", S), ("EventDate", DT), ("EventFormat", S),
)

SCENARIOS = _struct(
    ("scenario_id", S), ("w_grid", D), ("w_form", D), ("w_team", D), ("created_at", TS),
)

SCENARIO_OVERRIDES = _struct(("scenario_id", S), ("drv_abbr", S), ("column", S), ("value", S))

SCORE_REQUESTS = _struct(
    ("request_id", L), ("series_id", L), ("Year", I), ("Round", I), ("scenario_id", S),
    ("requested_at", TS),
)

FEATURE_EDITS = _struct(
    ("edit_id", L), ("scenario_id", S), ("series_id", L), ("Year", I), ("Round", I),
    ("drv_abbr", S), ("grid_pos", D), ("roll_avg_finish_3", D), ("roll_avg_grid_3", D),
    ("roll_wins_5", D), ("prev_points", D), ("team_form_3", D), ("edited_at", TS),
)

TABLE_SCHEMAS = {
    "race_results": RACE_RESULTS,
    "event_schedule": EVENT_SCHEDULE,
    "scenarios": SCENARIOS,
    "scenario_overrides": SCENARIO_OVERRIDES,
    "score_requests": SCORE_REQUESTS,
    "feature_edits": FEATURE_EDITS,
}

# The race key; series_id lets parallel championships share one job.
RACE_KEY = ["series_id", "Year", "Round"]

# Result measures that may arrive as NaN and are treated as missing.
NAN_COLUMNS = ["Position", "GridPosition", "Points", "Laps"]

# Upstream result column -> engine column name.
RENAMES = {
    "DriverId": "driver_id",
    "Abbreviation": "drv_abbr",
    "BroadcastName": "drv_name",
    "TeamName": "team",
    "Position": "finish_pos",
    "GridPosition": "grid_pos",
    "Points": "points",
}

# Columns carried through from the landed results unchanged.
PASS_THROUGH = [
    "DriverNumber", "TeamColor", "TeamId", "FirstName", "LastName", "FullName", "HeadshotUrl",
    "CountryCode", "ClassifiedPosition", "Q1", "Q2", "Q3", "Time", "Status", "Laps",
]

RESULTS_COLUMNS = [
    "series_id", "Year", "Round", "EventName", "Date", "driver_id", "drv_abbr", "drv_name",
    "team", "finish_pos", "grid_pos", "points", *PASS_THROUGH, "ingested_at",
]

DRIVER_FORM = ["roll_avg_finish_3", "roll_avg_grid_3", "roll_wins_5", "prev_points"]
FORM_FEATURES = [*DRIVER_FORM, "team_form_3"]

FEATURES_COLUMNS = [*RESULTS_COLUMNS, *FORM_FEATURES, "is_sprint", "winner"]

# The persisted feature table: what serving and training need.
STORED_FEATURES_COLUMNS = [
    "series_id", "Year", "Round", "EventName", "Date", "driver_id", "drv_abbr", "drv_name",
    "team", "finish_pos", "grid_pos", "points", *FORM_FEATURES, "is_sprint", "winner",
]

# Ordered model inputs: six numeric columns, then three categories.
NUMERIC_INPUTS = ["grid_pos", *FORM_FEATURES]
CATEGORY_INPUTS = ["driver_id", "team", "EventName"]
MODEL_INPUTS = [*NUMERIC_INPUTS, *CATEGORY_INPUTS]

SERVING_COLUMNS = [
    "series_id", "Year", "Round", "EventName", "Date", "DriverNumber", "drv_name", "drv_abbr",
    "driver_id", "team", "TeamColor", "TeamId", "FirstName", "LastName", "FullName",
    "HeadshotUrl", "CountryCode", "Position", "ClassifiedPosition", "grid_pos", "Q1", "Q2", "Q3",
    "Time", "Status", "points", "Laps", *FORM_FEATURES, "is_sprint",
]

# Ranked prediction table, in the column order of the exported files.
PREDICTION_COLUMNS = [
    "DriverNumber", "drv_name", "drv_abbr", "driver_id", "team", "TeamColor", "TeamId",
    "FirstName", "LastName", "FullName", "HeadshotUrl", "CountryCode", "Position",
    "ClassifiedPosition", "grid_pos", "Q1", "Q2", "Q3", "Time", "Status", "points", "Laps",
    "Year", "Round", "EventName", "Date", *FORM_FEATURES, "is_sprint", "win_prob",
]

LEADERBOARD_COLUMNS = ["drv_abbr", "team", "grid_pos", "win_prob"]

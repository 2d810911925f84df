"""The history, feature, state and serving jobs against their reference SQL (DuckDB)."""

from __future__ import annotations

import pytest

from oracle import assert_same, run_sql
from pitwall.plans import history as h
from pitwall.plans.modeling import EARLIER_WIN_RATES_SQL, earlier_win_rates

CASES = {
    "build_results": (h.clean_results, h.res.BUILD_RESULTS_SQL),
    "build_features": (h.features_plan, h.feats.BUILD_FEATURES_SQL),
    "scan_results": (h.scan_results, h.SCAN_RESULTS_SQL),
    "scan_schedule": (h.scan_schedule, h.SCAN_SCHEDULE_SQL),
    "scan_entries": (h.scan_entries, h.SCAN_ENTRIES_SQL),
    "attach_event": (h.attach_event, h.ATTACH_EVENT_SQL),
    "union_results": (h.union_results, h.SCAN_RESULTS_SQL),
    "normalize_columns": (h.normalize_columns, h.NORMALIZE_COLUMNS_SQL),
    "drop_unclassified": (h.drop_unclassified, h.DROP_UNCLASSIFIED_SQL),
    "cast_positions": (h.cast_positions, h.CAST_POSITIONS_SQL),
    "label_winner": (h.label_winner, h.LABEL_WINNER_SQL),
    "event_date": (h.event_date, h.EVENT_DATE_SQL),
    "sprint_flag": (h.sprint_flag_table, h.SPRINT_FLAG_SQL),
    "drop_warmup": (h.drop_warmup, h.DROP_WARMUP_SQL),
    "select_features": (h.select_features, h.SELECT_FEATURES_SQL),
    "roll_avg_finish_3": (h.roll_avg_finish_3, h.ROLL_AVG_FINISH_3_SQL),
    "roll_avg_grid_3": (h.roll_avg_grid_3, h.ROLL_AVG_GRID_3_SQL),
    "roll_wins_5": (h.roll_wins_5, h.ROLL_WINS_5_SQL),
    "prev_points": (h.prev_points, h.PREV_POINTS_SQL),
    "team_form_3": (h.team_form_3, h.TEAM_FORM_3_SQL),
    "chronological_order": (h.chronological_order, h.CHRONOLOGICAL_ORDER_SQL),
    "team_race_form": (h.team_race_form, h.TEAM_RACE_FORM_SQL),
    "latest_driver_state": (h.latest_driver_state, h.LATEST_DRIVER_STATE_SQL),
    "latest_team_state": (h.latest_team_state, h.LATEST_TEAM_STATE_SQL),
    "history_means": (h.history_means, h.HISTORY_MEANS_SQL),
    "fresh_driver_state": (h.fresh_driver_state, h.FRESH_DRIVER_STATE_SQL),
    "date_quantile": (h.date_quantile, h.DATE_QUANTILE_SQL),
    "split_by_season": (h.split_by_season, h.SPLIT_BY_SEASON_SQL),
    "split_by_date": (h.split_by_date, h.SPLIT_BY_DATE_SQL),
    "lookup_event": (h.lookup_event, h.LOOKUP_EVENT_SQL),
    "join_driver_state": (h.join_driver_state, h.JOIN_DRIVER_STATE_SQL),
    "join_team_state": (h.join_team_state, h.JOIN_TEAM_STATE_SQL),
    "impute_cold_start": (h.impute_cold_start, h.IMPUTE_COLD_START_SQL),
    "serving_features": (h.serving_features, h.SERVING_FEATURES_SQL),
    "cold_start_report": (h.cold_start_report, h.COLD_START_REPORT_SQL),
    "validate_requests": (h.validate_requests, h.VALIDATE_REQUESTS_SQL),
    "quarantine_results": (h.quarantine_results, h.QUARANTINE_RESULTS_SQL),
    "result_amendments": (h.result_amendments, h.RESULT_AMENDMENTS_SQL),
    "write_features": (h.write_features, h.STORED_FEATURES_SQL),
    "read_features": (h.read_features, h.STORED_FEATURES_SQL),
    "earlier_win_rates": (earlier_win_rates, EARLIER_WIN_RATES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, medium_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, medium_dir), run_sql(medium_dir, sql))


ODD_CASES = ["scan_results", "scan_schedule", "scan_entries", "attach_event", "normalize_columns",
             "drop_unclassified", "event_date", "sprint_flag", "lookup_event",
             "validate_requests", "quarantine_results", "result_amendments"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables_match_reference_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), run_sql(odd_dir, sql))

"""Evaluation over time: no season or race is judged by a model that has seen it."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.plans import history, modeling


def test_walk_forward_trains_on_earlier_seasons_only(spark, small_dir):
    years = {r["Year"]: r["count"] for r in history.features_plan(spark, small_dir).groupBy("Year").count().collect()}
    last = max(years)
    report = modeling.walk_forward_evaluation(spark, small_dir, first_test_year=last).collect()
    assert [(r["Year"], r["n_train"], r["n_test"]) for r in report] == [
        (last, sum(n for y, n in years.items() if y < last), years[last])]
    assert 0 <= report[0]["accuracy"] <= 1 and 0 <= report[0]["roc_auc"] <= 1


def test_backtest_has_one_row_per_race(spark, small_dir):
    clean = history.clean_results(spark, small_dir).where(F.col("Year") >= 2025)
    races = {tuple(r) for r in clean.select(*schemas.RACE_KEY).distinct().collect()}
    winners = {tuple(r) for r in clean.where("finish_pos = 1").select(*schemas.RACE_KEY, "driver_id").collect()}
    report = modeling.backtest_races(spark, small_dir, test_year_start=2025).collect()
    assert len(report) == len(races) and {tuple(r[:3]) for r in report} == races
    for r in report:
        assert 0 <= r["top_win_prob"] <= r["prob_sum"]
        assert (r["winner_rank"] == 1) == ((*r[:3], r["top_driver_id"]) in winners)

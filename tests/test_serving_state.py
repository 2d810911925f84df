"""Serving state from one pass, win rates in order of time, and scans over several folders."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import model, state, win_rates
from pitwall.operators.results import latest_versions
from pitwall.plans import history
from pitwall.sources.tables import Tables, store_by_driver


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_one_pass_equals_separate_aggregates(spark, small_dir):
    features = history.features_plan(spark, small_dir).cache()
    got = state.serving_state(features)
    assert rows_of(got.drivers) == rows_of(
        state.latest_driver_state(features).select("driver_id", *schemas.DRIVER_FORM))
    assert rows_of(got.teams) == rows_of(state.latest_team_state(features).select("team", "team_form_3"))
    means = state.history_means(features)
    for a, b in zip(got.means.first(), means.first()):
        assert abs(a - b) < 1e-9
    empty = state.serving_state(features.limit(0))
    assert empty.drivers.count() == empty.teams.count() == 0 and empty.means.first()["mean_grid"] is None


def test_serving_rows_don_t_read_the_features_again(spark, small_dir):
    features = history.build_features(spark, small_dir)
    plan = history.serving_features(spark, small_dir, features)._jdf.queryExecution().optimizedPlan().toString()
    assert "winner" not in plan and "roll_wins_5" in plan     # only the checkpointed state is left of them


def day(n):
    return datetime.date(2024, 1, n)


def test_rates_see_only_earlier_training_rows(spark):
    rows = [(1, "a", day(1), 1, "train"), (2, "a", day(1), 0, "train"), (3, "a", day(2), 1, "train"),
            (4, "a", day(5), 1, "test"), (5, "a", day(6), 0, "test"), (6, "b", day(6), 1, "test"), (7, None, day(3), 1, "train"),
            (8, None, day(4), 0, "train")]
    split = spark.createDataFrame(rows, "id int, driver_id string, Date date, winner int, split string").withColumns(
        {"team": F.lit("t"), "EventName": F.lit(None).cast("string")})
    got = {(r["id"], r["feature"]): (r["n_earlier"], r["win_rate"])
           for r in win_rates.earlier_win_rates(split, ["id"]).collect()}
    assert [got[i, "driver_id"] for i in range(1, 9)] == [
        (0, None), (0, None), (2, 0.5), (3, 2 / 3), (3, 2 / 3), (0, None), (0, None), (1, 1.0)]
    assert got[8, "team"] == got[8, "EventName"] == (4, 0.75) and got[4, "team"] == got[6, "team"] == (5, 0.6)


def test_every_driver_with_training_rows_affects_the_score(spark, small_dir):
    """Even those that none of the rows fitted on belongs to."""
    features = history.build_features(spark, small_dir)
    fitted = model.fit_gbt(features, model.TreeParams(max_iter=3), max_fit_rows=200)
    rates = fitted.stages[0].rates.where("feature = 'driver_id'")
    assert rates.count() == features.select("driver_id").distinct().count()
    one = features.limit(1).drop("driver_id")
    probe = one.crossJoin(rates.select(F.col("value").alias("driver_id")))
    seen = fitted.stages[0].transform(model.model_inputs(probe)).select("driver_id_win_rate").distinct().count()
    assert seen == rates.select("rate").distinct().count() > 10


def test_newest_versions_from_driver_buckets_need_no_shuffle(spark, small_dir, tmp_path):
    landed = Tables(spark, small_dir).results()
    bucketed = store_by_driver(landed, "landed_by_driver", str(tmp_path / "landed"), 8)
    newest = latest_versions(bucketed)
    assert "Exchange" not in newest._jdf.queryExecution().executedPlan().toString()
    key = [*schemas.RACE_KEY, "DriverId", "ingested_at", "Position"]
    assert rows_of(newest.select(*key)) == rows_of(latest_versions(landed).select(*key))
    spark.sql("drop table landed_by_driver")


def test_slices_with_unlike_columns_are_read_in_one_scan(spark, tmp_path):
    full = spark.createDataFrame([(1, 2024, 1, "a", 3.0, "x")], "series_id long, Year int, Round int, DriverId string, Points double, Extra string")
    full.drop("Extra").write.parquet(str(tmp_path / "a" / "race_results.parquet"))
    full.drop("Points").write.parquet(str(tmp_path / "b" / "race_results.parquet"))
    got = history.union_results(spark, str(tmp_path / "a"), (str(tmp_path / "b"),))
    assert got.columns == [*schemas.RACE_RESULTS.names, "Extra"]
    assert sorted((r["Points"] or 0, r["Extra"] or "") for r in got.collect()) == [(0, "x"), (3.0, "")]
    assert got._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1

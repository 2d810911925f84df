"""How often the jobs move full rows between tasks, when no table is small enough to broadcast."""

from __future__ import annotations

import re

import pytest

from pitwall.operators import model
from pitwall.plans import history, modeling


@pytest.fixture
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def test_results_are_shuffled_once_and_the_schedule_once(spark, small_dir, no_broadcast):
    assert len(exchanges(history.clean_results(spark, small_dir))) == 2


def test_form_is_joined_without_shuffling_results_by_driver(spark, small_dir, no_broadcast):
    found = exchanges(history.features_plan(spark, small_dir))
    assert found and "series_id, Year, Round, driver_id" not in found
    assert "series_id, Year, Round, DriverId" not in found


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_full_rows_are_shuffled_by_race_also_beside_a_broadcast_schedule(spark, small_dir):
    assert "series_id, Year, Round, DriverId" not in exchanges(history.features_plan(spark, small_dir))


def test_point_in_time_form_reads_saved_rows_and_never_the_results_again(spark, small_dir):
    assert "FileScan" not in plan_of(history.as_of_features(spark, small_dir))


def test_win_rates_read_saved_columns_and_no_copy_of_the_feature_table(spark, small_dir):
    assert "FileScan" not in plan_of(modeling.earlier_win_rates(spark, small_dir))


def test_full_rows_of_unrequested_races_are_not_shuffled(spark, small_dir):
    plan = plan_of(history.serving_features(spark, small_dir))
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan) and not re.search(r"SortMergeJoin .*LeftSemi", plan)


def test_input_vectors_carry_their_width_and_no_name_per_slot(spark, small_dir):
    rows = modeling.assemble_features(spark, small_dir)
    assert rows.schema["features"].metadata == {"ml_attr": {"num_attrs": rows.first()["width"]}}
    assert rows.rdd.map(lambda r: (r["features"].size == r["width"], r["features"].toArray()[6:].sum() <= 3)
                        ).distinct().collect() == [(True, True)]


def test_slots_never_gather_the_rows_of_a_category(spark, no_broadcast):
    rows = spark.createDataFrame([(1, "a", "T", "E")], "k int, driver_id string, team string, EventName string")
    plan = model.category_slots(rows, rows, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"SortMergeJoin \[feature#\d+\],", plan)

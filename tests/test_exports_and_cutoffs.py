"""Approximate cutoff rank bounds and JSON/CSV exports on small rows."""

from __future__ import annotations

import csv
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.columns import days_since_epoch
from pitwall.operators import splits
from pitwall.plans import history
from pitwall.sources import sinks


def test_approx_cutoff_is_a_present_day_within_rank_bounds(spark, small_dir):
    table = history.features_plan(spark, small_dir).withColumn("d", days_since_epoch("Date"))
    row = splits.approx_date_cutoff(table).first()
    n = table.count()
    assert row["n_rows"] == n
    cut = row["cutoff_days"]
    assert table.where(F.col("d") == cut).count() > 0
    assert table.where(F.col("d") <= cut).count() >= 0.79 * n
    assert table.where(F.col("d") >= cut).count() >= 0.19 * n


def test_json_export_keeps_null_fields_and_unicode(spark):
    # Made-up leaderboard rows for the test.
    rows = spark.createDataFrame(
        [(1, 2024, 3, 1, "ZOË", None, None, 0.5)],
        "series_id long, Year int, Round int, rank int, drv_abbr string, team string, "
        "grid_pos double, win_prob double")
    path = os.path.join(tempfile.mkdtemp(prefix="pitwall-json-"), "out")
    sinks.export_json(rows, path)
    lines = [json.loads(x) for f in glob.glob(f"{path}/part-*") for x in open(f, encoding="utf-8")]
    assert lines == [{"series_id": 1, "Year": 2024, "Round": 3, "rank": 1, "drv_abbr": "ZOË",
                      "team": None, "grid_pos": None, "win_prob": 0.5}]


def test_csv_files_carry_the_race_in_their_name(spark, small_dir):
    # Made-up predictions for the test, one name with a quote.
    types = {"series_id": "long", "Year": "int", "Round": "int", "rank": "int"}
    columns = list(dict.fromkeys(["series_id", "Year", "Round", "rank", *schemas.PREDICTION_COLUMNS]))
    given = {"series_id": 7, "Year": 2024, "Round": 1, "drv_name": 'A "Q" B'}
    rows = spark.createDataFrame([tuple({**given, "rank": k}.get(c) for c in columns) for k in (2, 1)],
                                 ", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns))
    path = os.path.join(tempfile.mkdtemp(prefix="pitwall-csv-"), "out")
    sinks.export_csv(rows, path)
    with open(f"{path}/series_id=7/prediction_2024_R01.csv", newline="", encoding="utf-8") as file:
        lines = list(csv.DictReader(file))
    assert len(lines) == 2 and all(line["drv_name"] == 'A "Q" B' for line in lines)
    assert {r["file"] for r in sinks.read_export_csv(spark, path).collect()} == {"prediction_2024_R01.csv"}


def test_narrow_queries_read_few_columns_and_guards_hold(spark, small_dir, odd_dir):
    # The checkpointed plan hides its scan, so the query's input is looked at.
    plan = history.clean_results(spark, small_dir).select("driver_id", "finish_pos")
    assert "HeadshotUrl" not in plan._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(Exception, match="without a grid slot"):
        history.label_winner(spark, odd_dir).collect()
    assert history.quarantine_results(spark, small_dir).columns[-2:] == ["reason", "n_rows"]

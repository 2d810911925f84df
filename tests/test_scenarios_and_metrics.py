"""What-if rules and hold-out metrics on small made-up rows, against brute force."""

from __future__ import annotations

import random

import pytest

from pitwall.operators import metrics

ROWS = "scenario_id string, _orig_abbr string, drv_abbr string, team string, " \
       "grid_pos double, roll_avg_finish_3 double, roll_avg_grid_3 double, roll_wins_5 double, " \
       "prev_points double, team_form_3 double, series_id long, Year int, Round int"


def _scored(spark, seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = [(rng.choice([0.1, 0.2, 0.25, 0.5, 0.9, rng.random()]), int(rng.random() < 0.2),
             rng.choice([2023, 2024])) for _ in range(n)]
    return rows, spark.createDataFrame(rows, "win_prob double, winner int, Year int")


def _brute_auc(rows):
    pos = [p for p, y, _ in rows if y == 1]
    neg = [p for p, y, _ in rows if y == 0]
    if not pos or not neg:
        return float("nan")
    pairs = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return pairs / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_and_bucketed_auc_against_brute_force(spark, seed):
    rows, df = _scored(spark, seed)
    exact = metrics.roc_auc(df).first()["roc_auc"]
    assert exact == pytest.approx(_brute_auc(rows), abs=1e-12)
    assert abs(metrics.approx_roc_auc(df).first()["roc_auc"] - exact) <= 0.01
    by_year = {r["Year"]: r["roc_auc"] for r in metrics.roc_auc(df, by=["Year"]).collect()}
    for year, value in by_year.items():
        assert value == pytest.approx(_brute_auc([r for r in rows if r[2] == year]), abs=1e-12)


def test_one_class_auc_is_nan_and_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(0.5, 0), (0.2, 0)], "win_prob double, winner int")
    assert metrics.roc_auc(df).first()["roc_auc"] != metrics.roc_auc(df).first()["roc_auc"]
    assert [r["predicted"] for r in metrics.threshold(df).orderBy("win_prob").collect()] == [0, 1]
    acc = metrics.accuracy(df).first()
    assert (acc["n_test"], acc["accuracy"]) == (2, 0.5)

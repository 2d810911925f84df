"""Intervals for the difference of two ROC areas, against plain resampling."""

from __future__ import annotations

import numpy as np
import pytest

from pitwall.operators import redraws

SCHEMA = "series_id int, Year int, Round int, winner int, a double, b double"


def made_up_races(n, rng):
    """Races of ten; model b sees the winner a little better than model a."""
    rows = []
    for race in range(n):
        strength = rng.normal(size=10)
        winner = int(np.argmax(strength + rng.normal(size=10)))
        for k in range(10):
            rows.append((1, 2024, race, int(k == winner), round(float(strength[k] + rng.normal() * 1.5), 1),
                         float(strength[k] + rng.normal())))
    return rows


def area(score, label, weight):
    order = np.argsort(score, kind="stable")
    score, label, weight = score[order], label[order], weight[order]
    values, at = np.unique(score, return_inverse=True)
    won, lost = (np.bincount(at, weight * (label == k), len(values)) for k in (1, 0))
    return (won * (lost.cumsum() - lost / 2)).sum() / (won.sum() * lost.sum())


def test_interval_matches_plain_resampling(spark):
    rng = np.random.default_rng(1)
    rows = made_up_races(120, rng)
    table = np.array(rows, float)
    race, label = table[:, 2].astype(int), table[:, 3]
    plain = []
    for _ in range(4000):
        weight = np.bincount(rng.integers(0, 120, 120), minlength=120)[race]
        plain.append(area(table[:, 5], label, weight) - area(table[:, 4], label, weight))
    low, high = np.quantile(plain, [0.025, 0.975])
    got = redraws.auc_difference_interval(spark.createDataFrame(rows, SCHEMA), "a", "b").first()
    ones = np.ones(len(rows))
    assert got["n_races"] == 120
    assert got["auc_a"] == pytest.approx(area(table[:, 4], label, ones))
    assert got["difference"] == pytest.approx(area(table[:, 5], label, ones) - got["auc_a"])
    assert abs(got["low"] - low) < 0.1 * (high - low) and abs(got["high"] - high) < 0.1 * (high - low)


def test_equal_scores_and_one_class(spark):
    table = spark.createDataFrame(made_up_races(20, np.random.default_rng(2)), SCHEMA)
    same = redraws.auc_difference_interval(table, "a", "a", redraws=50).first()
    assert same["difference"] == same["low"] == same["high"] == 0
    for few in (table.where("winner = 0"), table.limit(0)):
        assert all(np.isnan(x) for x in redraws.auc_difference_interval(few, "a", "b", redraws=50).first()[1:])


def test_areas_don_t_depend_on_how_rows_are_dealt():
    rng = np.random.default_rng(3)
    import pandas as pd

    rows = pd.DataFrame({"score": rng.integers(0, 30, 5000) / 10, "race": rng.integers(0, 400, 5000),
                         "winners": rng.integers(0, 2, 5000), "others": rng.integers(0, 3, 5000)}).sort_values("score")
    counts = redraws.race_counts(rows["race"].to_numpy(), 20)
    assert abs(redraws.race_counts(np.arange(50_000), 20).mean() - 1) < 0.01
    for cuts in ([0, 5000], [0, 7, 8, 9, 2500, 2501, 5000], range(0, 5001, 100)):
        cuts = list(cuts)
        pieces = []
        for start, end in zip(cuts, cuts[1:]):
            pieces += redraws.fold(redraws._pieces(rows.iloc[start:end], 20))
        whole = redraws.reduce(redraws.join_pieces, redraws.fold(pieces))
        for k in range(20):
            label = np.repeat([1, 0], len(rows))
            weight = np.concatenate([counts[:, k] * rows["winners"], counts[:, k] * rows["others"]])
            assert whole.right[k] / (whole.winners[k] * whole.others[k]) == pytest.approx(area(np.tile(rows["score"], 2), label, weight))

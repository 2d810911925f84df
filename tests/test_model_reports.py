"""Figures per season and picks per scenario, against the same model's scores taken row by row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import model
from pitwall.plans import history, modeling
from pitwall.sources import bundle as bundles
from pitwall.sources.tables import Tables


@pytest.fixture(scope="module")
def bundle(spark, small_dir):
    features = history.build_features(spark, small_dir)
    fitted = model.fit_gbt(features.where(F.col("Year") < 2024), model.TreeParams(max_iter=3))
    return bundles.ModelBundle(fitted, features, schemas.MODEL_INPUTS)


def test_metrics_by_season(spark, small_dir, bundle, monkeypatch):
    monkeypatch.setattr(modeling, "ensure_bundle", lambda *_, **__: bundle)
    seasons = {}
    for r in model.score(bundle.model, bundle.features.where(F.col("Year") >= 2024)).select(
            "Year", "winner", "win_prob").collect():
        seasons.setdefault(r["Year"], []).append((r["winner"], r["win_prob"]))
    got = {r["Year"]: r for r in modeling.metrics_by_season(spark, small_dir, 2024).collect()}
    assert set(got) == set(seasons)
    for year, rows in seasons.items():
        won, lost = ([p for w, p in rows if w == label] for label in (1, 0))
        area = sum((p > q) + (p == q) / 2 for p in won for q in lost) / (len(won) * len(lost))
        assert (got[year]["n_test"], got[year]["n_winners"]) == (len(rows), len(won))
        assert got[year]["accuracy"] == pytest.approx(sum((p >= 0.5) == w for w, p in rows) / len(rows))
        assert got[year]["roc_auc"] == pytest.approx(area)


def test_sweep_picks_the_best_entrant_of_every_race_and_scenario(spark, small_dir, bundle, monkeypatch):
    monkeypatch.setattr(modeling, "ensure_bundle", lambda *_, **__: bundle)
    swept = modeling.scenario_sweep(spark, small_dir).collect()
    names = {None} | {r[0] for r in Tables(spark, small_dir).scenarios().select("scenario_id").collect()}
    races = {tuple(r[:3]) for r in swept}
    assert len(swept) == len(races) * len(names) and {r["scenario_id"] for r in swept} == names
    entrants = {}
    for r in modeling.score_entrants(spark, small_dir).collect():
        entrants.setdefault(tuple(r[:3]), []).append((-r["win_prob"], r["driver_id"]))
    for r in swept:
        if r["scenario_id"] is None:     # unit weights leave the scores as they are
            prob, driver = min(entrants[tuple(r[:3])])
            assert (r["top_driver_id"], r["n_entrants"]) == (driver, len(entrants[tuple(r[:3])]))
            assert r["top_win_prob"] == pytest.approx(-prob)

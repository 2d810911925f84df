"""Effects of drivers and teams against the normal equations solved densely."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitwall.operators import effects

SCHEMA = "series_id long, Year int, Round int, driver_id string, team string, finish_pos int, n_results long"


def solved(rows, penalty):
    """{(kind, name): (results, effect)} of (race, driver, team, finish) rows."""
    races = {}
    for race, *_, finish in rows:
        races.setdefault(race, []).append(finish)
    names = sorted({("driver", d) for _, d, _, _ in rows} | {("team", t) for _, _, t, _ in rows})
    place = {name: i for i, name in enumerate(names)}
    design, gains = np.zeros((len(rows), len(names))), np.zeros(len(rows))
    for i, (race, driver, team, finish) in enumerate(rows):
        design[i, [place["driver", driver], place["team", team]]] = 1
        gains[i] = np.mean(races[race]) - finish
    found = np.linalg.solve(design.T @ design + penalty * np.eye(len(names)), design.T @ gains)
    return {name: (design[:, i].sum(), found[i]) for name, i in place.items()}


def assert_solves(got, rows, penalty=effects.PENALTY):
    expected = solved(rows, penalty)
    assert len(got) == len(expected)
    for r in got:
        n, effect = expected[r["kind"], r["name"]]
        assert r["n_results"] == n and r["effect"] == pytest.approx(effect, abs=effects.MAX_ERROR)


@pytest.mark.parametrize("penalty", [10.0, 0.5])
def test_effects_solve_the_equations(spark, penalty):
    draw = random.Random(3)
    rows = []
    for n in range(60):
        for finish, driver in enumerate(draw.sample(range(25), 12), 1):
            # A third of all results belong to one team; "T1" and "t1" are two teams.
            team = "shared" if draw.random() < 0.33 else draw.choice(["T1", "t1", f"t{driver % 7}"])
            rows.append(((1, 2020 + n % 3, n), f"d{driver}", team, finish))
    rows.append(((2, 2020, 1), "alone", "alone", 1))     # a race of one: no gain, an effect of 0
    table = spark.createDataFrame([(*race, d, t, f, 7) for race, d, t, f in rows]
                                  + [(1, 2020, 0, "d1", None, 30, None), (1, 2020, 0, None, "T1", 1, None)], SCHEMA)
    got = effects.driver_team_effects(table, penalty).collect()
    assert_solves(got, rows, penalty)
    assert {r["name"]: r["effect"] for r in got}["alone"] == pytest.approx(0, abs=effects.MAX_ERROR)


def test_no_results_and_no_penalty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert effects.driver_team_effects(empty).collect() == []
    with pytest.raises(ValueError, match="penalty"):
        effects.driver_team_effects(empty, 0)

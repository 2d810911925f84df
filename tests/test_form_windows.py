"""Form windows on a small hand-made history, and block-independence of the skew-safe windows.

The race rows below are made up for the tests.
"""

from __future__ import annotations

import datetime
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import features as feats
from pitwall.operators import serving, state
from pitwall.operators.windows import carry_last, driver_frames, ordered_frames

# Five rounds; each cell is (grid, finish, points). Drivers a, b race for team X; c, d for Y.
ROUNDS = {
    1: {"a": (1, 1, 25), "b": (2, 2, 18), "c": (3, 3, 15)},
    2: {"a": (2, 3, 15), "b": (1, 1, 25), "c": (3, 2, 18)},
    3: {"a": (1, 1, 25), "b": (3, None, 0), "c": (2, 2, 18)},
    4: {"a": (3, 2, 18), "b": (2, 3, 15), "c": (1, 1, 25)},
    5: {"a": (1, 1, 25), "b": (2, 2, 18), "c": (3, 4, 12), "d": (4, 3, 15)},
}
TEAMS = {"a": "X", "b": "X", "c": "Y", "d": "Y"}

# Expected (roll_avg_finish_3, roll_avg_grid_3, roll_wins_5, prev_points, team_form_3).
EXPECTED = {
    (2, "a"): (1, 1, 1, 25, Fraction(43, 2)), (2, "b"): (2, 2, 0, 18, Fraction(58, 3)),
    (2, "c"): (3, 3, 0, 15, 15), (3, "a"): (2, Fraction(3, 2), 1, 15, Fraction(58, 3)),
    (3, "c"): (Fraction(5, 2), 3, 0, 18, Fraction(33, 2)),
    (4, "a"): (Fraction(5, 3), Fraction(4, 3), 2, 25, Fraction(65, 3)),
    (4, "b"): (Fraction(3, 2), Fraction(3, 2), 1, 25, Fraction(68, 3)),
    (4, "c"): (Fraction(7, 3), Fraction(8, 3), 0, 18, 17),
    (5, "a"): (2, 2, 2, 18, Fraction(58, 3)), (5, "b"): (2, Fraction(5, 3), 1, 15, Fraction(58, 3)),
    (5, "c"): (Fraction(5, 3), 2, 1, 25, Fraction(61, 3)),
}


def clean_rows(spark):
    rows = []
    for rnd, cells in ROUNDS.items():
        for drv, (grid, finish, pts) in cells.items():
            if finish is None:
                continue
            rows.append((1, 2020, rnd, f"Event {rnd}", datetime.date(2020, rnd, 1), drv,
                         drv.upper(), drv.upper(), TEAMS[drv], finish, grid, float(pts)))
    cols = ["series_id", "Year", "Round", "EventName", "Date", "driver_id", "drv_abbr",
            "drv_name", "team", "finish_pos", "grid_pos", "points"]
    df = spark.createDataFrame(rows, cols)
    extra = {c: F.lit(None).cast("string") for c in schemas.PASS_THROUGH if c != "Laps"}
    return (df.withColumns(extra).withColumn("Laps", F.lit(None).cast("double"))
            .withColumn("ingested_at", F.lit(None).cast("timestamp"))
            .withColumn("finish_pos", F.col("finish_pos").cast("int"))
            .withColumn("grid_pos", F.col("grid_pos").cast("int"))
            .withColumn("Year", F.col("Year").cast("int"))
            .withColumn("Round", F.col("Round").cast("int"))
            .select(*schemas.RESULTS_COLUMNS))


def test_features_match_hand_computed_values(spark):
    got = feats.build_features(clean_rows(spark)).collect()
    assert len(got) == len(EXPECTED)
    for r in got:
        want = EXPECTED[(r["Round"], r["driver_id"])]
        have = (r["roll_avg_finish_3"], r["roll_avg_grid_3"], r["roll_wins_5"],
                r["prev_points"], r["team_form_3"])
        assert have == pytest.approx([float(x) for x in want])


def test_history_means_and_serving_for_next_round(spark):
    history = feats.build_features(clean_rows(spark))
    means = state.history_means(history).first()
    assert means["mean_finish"] == pytest.approx(2.0)
    assert means["mean_grid"] == pytest.approx(21 / 11)
    assert means["mean_points"] == pytest.approx(214 / 11)
    # Round 6: b moved to team Y, c to a new team Z, d has a single earlier result.
    entrants = spark.createDataFrame(
        [("a", "X", 2.0), ("b", "Y", 1.0), ("c", "Z", 3.0), ("d", "Y", 4.0)],
        "driver_id string, team string, grid_pos double")
    rows = serving.join_team_state(
        serving.join_driver_state(entrants, state.latest_driver_state(history)),
        state.latest_team_state(history))
    out = {r["driver_id"]: r for r in serving.impute_cold_start(rows, state.history_means(history))
           .collect()}
    assert (out["a"]["roll_wins_5"], out["a"]["prev_points"]) == (2.0, 18.0)
    assert out["b"]["team_form_3"] == pytest.approx(61 / 3)
    assert out["c"]["team_form_3"] == pytest.approx(214 / 11)
    assert out["d"]["roll_avg_grid_3"] == pytest.approx(21 / 11)
    assert (out["d"]["roll_wins_5"], out["d"]["prev_points"]) == (0.0, 0.0)


def _random_history(spark, seed: int):
    """One key holds about a third of the rows; points are sometimes missing."""
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        key = "hot" if rng.random() < 0.35 else f"k{rng.randrange(20)}"
        day = datetime.date(2015, 1, 1) + datetime.timedelta(days=rng.randrange(3000))
        pts = None if rng.random() < 0.1 else float(rng.randrange(26))
        rows.append((key, day, rng.randrange(3), i, rng.randrange(1, 21), rng.randrange(1, 21),
                     pts))
    return spark.createDataFrame(
        rows, "driver_id string, Date date, series_id long, Round int, finish_pos int, "
              "grid_pos int, points double")


@pytest.mark.parametrize("blocks", [1, 3, 7])
def test_block_windows_equal_single_partition_windows(spark, blocks):
    df = _random_history(spark, 7)
    order = ["Date", "series_id", "Round"]
    plain_w = Window.partitionBy("driver_id").orderBy(*order)
    expected = df.withColumns(driver_frames(plain_w)).withColumn(
        "seq", F.row_number().over(plain_w))
    got = ordered_frames(df, ["driver_id"], order, 5, driver_frames,
                         ["finish_pos", "grid_pos", "points"], seq_col="seq", blocks=blocks)
    cols = ["driver_id", "Round", "roll_avg_finish_3", "roll_avg_grid_3", "roll_wins_5",
            "prev_points", "seq"]
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, expected.select(*cols).collect()))


@pytest.mark.parametrize("blocks", [1, 5])
def test_running_sums_and_carry_forward(spark, blocks):
    df = _random_history(spark, 11).withColumn("flag", F.col("finish_pos") <= 3)
    order = ["Date", "series_id", "Round"]
    w = Window.partitionBy("driver_id").orderBy(*order)
    expected = df.withColumns({
        "total": F.sum("grid_pos").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "last_top3": F.last(F.when(F.col("flag"), F.col("finish_pos")), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, -1)),
    })
    summed = ordered_frames(df, ["driver_id"], order, 1, lambda _: {}, [],
                            running={"total": "grid_pos"}, blocks=blocks)
    carried = carry_last(df, ["driver_id"], order, "flag", ["finish_pos"], blocks=blocks)
    got = summed.join(carried.select("driver_id", "Round", F.col("_carried.finish_pos")
                                     .alias("last_top3")), ["driver_id", "Round"])
    cols = ["driver_id", "Round", "total", "last_top3"]
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, expected.select(*cols).collect()))


try:
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st
except ImportError:
    given = None

if given is not None:
    @settings(max_examples=4, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "x", "y"]),
                              st.integers(0, 400), st.integers(1, 20),
                              st.one_of(st.none(), st.integers(0, 25))),
                    min_size=1, max_size=80, unique_by=lambda r: (r[0], r[1])),
           st.integers(1, 6))
    def test_block_windows_property(spark, rows, blocks):
        data = [(k, datetime.date(2015, 1, 1) + datetime.timedelta(days=d), 0, d, f, f,
                 None if p is None else float(p)) for k, d, f, p in rows]
        df = spark.createDataFrame(
            data, "driver_id string, Date date, series_id long, Round int, finish_pos int, "
                  "grid_pos int, points double")
        order = ["Date", "series_id", "Round"]
        plain = df.withColumns(driver_frames(Window.partitionBy("driver_id").orderBy(*order)))
        got = ordered_frames(df, ["driver_id"], order, 5, driver_frames,
                             ["finish_pos", "grid_pos", "points"], blocks=blocks)
        cols = ["driver_id", "Round", "roll_avg_finish_3", "roll_wins_5", "prev_points"]
        assert sorted(map(tuple, got.select(*cols).collect())) == \
            sorted(map(tuple, plain.select(*cols).collect()))

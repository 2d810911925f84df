"""How sure a difference between two models is: ROC areas over redrawn races.

The entrants of a race stand or fall together, so whole races are redrawn. In each redraw a race counts
as often as a Poisson(1) draw says, which follows from a hash of the race: every task finds the
same count without being told. That equals drawing as many races as there are, with replacement, but
for the exact total, which a ratio such as the ROC area doesn't notice.

Rows are sorted by score across tasks. A task folds its stretch of scores into at most three pieces: its
first score, its last one, and everything between. Neighbours share no more than those end scores, so
pieces fold on to the whole area. What reaches the driver is three pieces per task, however many rows
there are or share one score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators.metrics import roc_auc

REDRAWS = 1000
ROWS_AT_ONCE = 2048
# Chance that a Poisson(1) draw is at most 0, 1, 2, ...
AT_MOST = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))


class Piece(NamedTuple):
    """Scores from ``low`` to ``high``. Each array has one figure per redraw.

    ``right`` counts pairs of a winner above another entrant, half for equal scores.
    """
    low: float
    high: float
    winners: np.ndarray
    others: np.ndarray
    right: np.ndarray


def race_counts(races: np.ndarray, redraws: int) -> np.ndarray:
    """How often each race, given by a hash, counts in each redraw."""
    with np.errstate(over="ignore"):
        x = races.astype(np.uint64)[:, None] + np.arange(1, redraws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(AT_MOST, (x >> np.uint64(11)) / 2.0**53, side="right")


def join_pieces(x: Piece, y: Piece) -> Piece:
    """Two neighbours, or two halves of one score, as one piece."""
    winners, others = x.winners + y.winners, x.others + y.others
    if x.low == x.high == y.low == y.high:
        return Piece(x.low, x.high, winners, others, winners * others / 2)
    return Piece(x.low, y.high, winners, others, x.right + y.right + y.winners * x.others)


def fold(pieces: list[Piece]) -> list[Piece]:
    """At most three pieces for the same scores: the first score, those between, and the last score."""
    merged: list[Piece] = []
    for piece in sorted(pieces, key=lambda p: (p.low, p.high)):
        same = merged and merged[-1].low == merged[-1].high == piece.low == piece.high
        merged.append(join_pieces(merged.pop(), piece) if same else piece)
    return merged if len(merged) < 4 else [merged[0], reduce(join_pieces, merged[1:-1]), merged[-1]]


def _pieces(rows: pd.DataFrame, redraws: int) -> list[Piece]:
    scores, starts = np.unique(rows["score"].to_numpy(), return_index=True)
    counts = race_counts(rows["race"].to_numpy(), redraws).astype(np.float64)
    winners, others = (np.add.reduceat(counts * rows[c].to_numpy()[:, None], starts) for c in ("winners", "others"))
    ends = [Piece(scores[i], scores[i], winners[i], others[i], winners[i] * others[i] / 2)
            for i in sorted({0, len(scores) - 1})]
    if len(scores) < 3:
        return ends
    w, o = winners[1:-1], others[1:-1]
    right = (w * (o.cumsum(axis=0) - o / 2)).sum(axis=0)
    return [ends[0], Piece(scores[1], scores[-2], w.sum(axis=0), o.sum(axis=0), right), ends[1]]


def redrawn_areas(scored: DataFrame, prob: str, race: list[str], label: str, redraws: int) -> np.ndarray:
    """The ROC area of each redraw; NaN for one without a winner or without anyone else."""
    won: Column = F.coalesce(F.col(label) == 1, F.lit(False))
    score = F.when(F.isnan(prob), F.lit(float("inf"))).otherwise(F.coalesce(F.col(prob).cast("double"), F.lit(float("-inf"))))
    rows = scored.select(score.alias("score"), F.xxhash64(*race).alias("race"), won.cast("long").alias("won")).groupBy(
        "score", "race").agg(F.sum("won").alias("winners"), F.sum(1 - F.col("won")).alias("others"))

    def fold_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: list[Piece] = []
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                pieces = fold(pieces + _pieces(batch.iloc[at:at + ROWS_AT_ONCE], redraws))
        if pieces:
            yield pd.DataFrame(pieces)

    folded = rows.repartitionByRange("score", "race").sortWithinPartitions("score").mapInPandas(
        fold_task, "low double, high double, winners array<double>, others array<double>, right array<double>")
    pieces = [Piece(r[0], r[1], *map(np.array, r[2:])) for r in folded.collect()]
    if not pieces:
        return np.full(redraws, np.nan)
    whole = reduce(join_pieces, fold(pieces))
    with np.errstate(invalid="ignore"):
        return whole.right / (whole.winners * whole.others)


def auc_difference_interval(scored: DataFrame, prob_a: str, prob_b: str, race: list[str] = schemas.RACE_KEY,
                            label: str = "winner", redraws: int = REDRAWS) -> DataFrame:
    """One row: both models' ROC areas, their difference (b - a) and its 95% interval, low to high.

    Every figure is NaN if the rows have one class only.
    """
    spark = scored.sparkSession
    n_races = scored.select(*race).distinct().count()
    area_a, area_b = (roc_auc(scored, prob=p, label=label).first()["roc_auc"] for p in (prob_a, prob_b))
    low = high = float("nan")
    if area_a == area_a:
        differences = (redrawn_areas(scored, prob_b, race, label, redraws)
                       - redrawn_areas(scored, prob_a, race, label, redraws))
        low, high = map(float, np.nanquantile(differences, [0.025, 0.975]))
    return spark.createDataFrame([(n_races, area_a, area_b, area_b - area_a, low, high)],
                                 "n_races long, auc_a double, auc_b double, difference double, low double, high double")

"""Chronological train/test splits of the feature table.

Windows are computed over all history before any split, so early test rows keep their past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import days_since_epoch

# Share of rows (by date) that train under the default split.
TRAIN_SHARE = 0.8


def split_by_season(features: DataFrame, test_year_start: int) -> DataFrame:
    """split = 'train' for seasons before ``test_year_start``, else 'test'."""
    return features.withColumn(
        "split", F.when(F.col("Year") < F.lit(int(test_year_start)), "train").otherwise("test"))


def date_quantile(features: DataFrame, q: float = TRAIN_SHARE) -> DataFrame:
    """One row: the exact, linearly interpolated ``q`` quantile of Date in days since 1970.

    Spark's exact ``percentile`` keeps one counter per distinct value and combines partial
    counts map-side; distinct race dates are calendar-bounded, so memory stays small.
    """
    return features.agg(F.percentile(days_since_epoch("Date"), F.lit(q)).alias("cutoff_days"))


def approx_date_cutoff(features: DataFrame, q: float = TRAIN_SHARE,
                       accuracy: int = 10000) -> DataFrame:
    """One row: a date (days) whose rank is within 1/accuracy of the ``q`` quantile, and n."""
    return features.agg(
        F.percentile_approx(days_since_epoch("Date"), F.lit(q), F.lit(accuracy))
        .cast("double").alias("cutoff_days"),
        F.count(F.lit(1)).alias("n_rows"))


def split_by_date(features: DataFrame, cutoff: DataFrame | None = None) -> DataFrame:
    """Default split: rows dated before the cutoff train, the rest test; races stay whole.

    The cutoff is a one-row table, broadcast next to every feature row.
    """
    cutoff = cutoff if cutoff is not None else date_quantile(features)
    return (features.crossJoin(F.broadcast(cutoff.select("cutoff_days")))
            .withColumn("split", F.when(days_since_epoch("Date") < F.col("cutoff_days"), "train")
                        .otherwise("test")))


def chronological_split(features: DataFrame, test_year_start: int | None = None) -> DataFrame:
    """Season split when ``test_year_start`` is given, else the date-quantile split."""
    if test_year_start is not None:
        return split_by_season(features, test_year_start)
    return split_by_date(features).drop("cutoff_days")

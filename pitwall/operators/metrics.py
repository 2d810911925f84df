"""Hold-out quality metrics over scored rows: accuracy, exact and bucketed ROC-AUC, hit rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import predicted_class
from pitwall.operators.windows import ordered_frames



def threshold(scored: DataFrame, prob: str = "win_prob") -> DataFrame:
    """Predicted class at the fixed 0.5 threshold (exactly 0.5 is a win)."""
    return scored.withColumn("predicted", predicted_class(prob))


def accuracy(scored: DataFrame, by: list[str] | None = None, prob: str = "win_prob",
             label: str = "winner") -> DataFrame:
    """n_test and the share of rows whose thresholded prediction equals the label."""
    hit = (predicted_class(prob) == F.col(label)).cast("double")
    grouped = scored.groupBy(*(by or []))
    return grouped.agg(F.count(F.lit(1)).alias("n_test"), F.avg(hit).alias("accuracy"))


def roc_auc(scored: DataFrame, by: list[str] | None = None, prob: str = "win_prob",
            label: str = "winner") -> DataFrame:
    """Exact pooled ROC area: share of (positive, negative) pairs ranked right, ties half.

    Rows are first reduced to one row per distinct score (and group). The number of negatives
    below each score is a running sum over scores in order, computed by range blocks, so no
    single task orders all scores. NaN when a group has only one class.
    """
    by = by or []
    per_score = scored.groupBy(*by, prob).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
        F.sum((F.col(label) != 1).cast("long")).alias("_neg"))
    ordered = ordered_frames(per_score, by, [prob], 1, lambda w: {}, [],
                             running={"_neg_upto": "_neg"})
    summed = ordered.groupBy(*by).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * ((F.col("_neg_upto") - F.col("_neg")) + F.col("_neg") / 2.0))
        .alias("_pairs"))
    return _finish(summed, by)


def _finish(summed: DataFrame, by: list[str]) -> DataFrame:
    pairs = F.col("n_pos") * F.col("n_neg")
    auc = F.when(pairs > 0, F.col("_pairs") / pairs.cast("double")).otherwise(F.lit(float("nan")))
    return summed.select(*by, F.col("n_pos").cast("long").alias("n_pos"),
                         F.col("n_neg").cast("long").alias("n_neg"), auc.alias("roc_auc"))


def approx_roc_auc(scored: DataFrame, prob: str = "win_prob", label: str = "winner",
                   buckets: int = 100000) -> DataFrame:
    """ROC area from fixed-width score buckets on [0, 1]; pairs in one bucket count half.

    The bucket table has at most ``buckets + 1`` rows whatever the input size, so the ordered
    pass over it is small. With 100,000 buckets only scores closer than 1e-5 are merged.
    """
    bucket = F.least(F.floor(F.col(prob) * buckets), F.lit(buckets)).cast("long")
    per_bucket = scored.where(F.col(prob).isNotNull()).groupBy(bucket.alias("_b")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
        F.sum((F.col(label) != 1).cast("long")).alias("_neg"))
    below = F.coalesce(F.sum("_neg").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    summed = per_bucket.withColumn("_below", below).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_pairs"))
    return _finish(summed.select(F.coalesce("n_pos", F.lit(0)).alias("n_pos"),
                                 F.coalesce("n_neg", F.lit(0)).alias("n_neg"), "_pairs"), [])


def pick_hit_rate(ranked_top: DataFrame) -> DataFrame:
    """Per season: counted races, share whose top pick won, share whose pole-sitter won.

    ``ranked_top`` has one row per race with ``top_won`` and ``pole_won`` flags and
    ``has_winner``.
    """
    counted = ranked_top.where(F.col("has_winner"))
    return counted.groupBy("Year").agg(
        F.count(F.lit(1)).alias("n_races"),
        F.avg(F.col("top_won").cast("double")).alias("top_pick_won"),
        F.avg(F.col("pole_won").cast("double")).alias("pole_won"))

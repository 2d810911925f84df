"""Win rates of drivers, teams and events as numeric model inputs.

A one-hot block has a slot per value the trees were fitted on, so with many drivers most are unknown to it.
A win rate covers every value that has training rows. It is counted in order of time: a training row
gets the rate of the rows dated before it, never its own label, one of the same date or a later one.
Rows to be scored get the rate over all training rows.

Rows are summed per value and date first. The running sums behind that see at most one row per
date of a value, so a name shared by a large part of all rows costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import schemas

# A value starts with the win rate of a field of twenty, and as much weight as twenty rows.
START_RATE, START_ROWS = 0.05, 20

RATE_INPUTS = {c: f"{c}_win_rate" for c in schemas.CATEGORY_INPUTS}


def _per_value(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per input row and category: ``keep``, feature, value."""
    values = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in schemas.CATEGORY_INPUTS))
    return rows.select(*keep, F.explode(values).alias("one")).select(*keep, "one.*")


def count_by_date(rows: DataFrame, trains: Column) -> DataFrame:
    """(feature, value, Date, n, wins, n_earlier, wins_earlier) for every value and date of ``rows``.

    ``trains`` tells the rows whose labels count.
    """
    label = F.when(trains, F.col("winner"))
    per_date = _per_value(rows.select("Date", *schemas.CATEGORY_INPUTS, label.alias("label")), "Date", "label").groupBy(
        "feature", "value", "Date").agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("wins"))
    earlier = Window.partitionBy("feature", "value").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    return per_date.select("*", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier")
                                  for c in ("n", "wins")))


def earlier_win_rates(split: DataFrame, key: list[str]) -> DataFrame:
    """Per row and category: the value, its earlier training rows and their win rate (null without any)."""
    counts = count_by_date(split, F.col("split") == "train").alias("c")
    rows = _per_value(split, *key, "Date").alias("r")
    same = ((F.col("r.feature") == F.col("c.feature")) & F.col("r.value").eqNullSafe(F.col("c.value"))
            & (F.col("r.Date") == F.col("c.Date")))
    return rows.join(counts, same).select(
        *key, "r.feature", "r.value", F.col("n_earlier").cast("long").alias("n_earlier"),
        F.when(F.col("n_earlier") > 0, F.col("wins_earlier") / F.col("n_earlier")).alias("win_rate"))


def _rate(wins: str, n: str) -> Column:
    return (F.col(wins) + START_RATE * START_ROWS) / (F.col(n) + START_ROWS)


def _attach(rows: DataFrame, rates: DataFrame, on: list[str]) -> DataFrame:
    """Add one rate column per category from (feature, value, *on, rate); the starting rate where there is none."""
    for c, name in RATE_INPUTS.items():
        own = rates.where(F.col("feature") == c).select(
            F.col("value").alias("_value"), *(F.col(k).alias(f"_{k}") for k in on), F.col("rate").alias(name))
        same = F.col(c).eqNullSafe(F.col("_value"))
        for k in on:
            same &= F.col(k) == F.col(f"_{k}")
        rows = rows.join(own, same, "left").drop("_value", *(f"_{k}" for k in on)).fillna(START_RATE, [name])
    return rows


def attach_earlier_rates(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Training rows with the rates of the rows before them, from ``count_by_date``."""
    return _attach(rows, counts.withColumn("rate", _rate("wins_earlier", "n_earlier")), ["Date"])


class CategoryRates(Transformer, MLWritable):
    """The model stage that gives rows to be scored the rates over all training rows.

    The rates are a table of one row per value, saved beside the stage; they never pass through the driver.
    """

    def __init__(self, rates: DataFrame):
        super().__init__()
        self.rates = rates

    @classmethod
    def of(cls, counts: DataFrame) -> CategoryRates:
        totals = counts.groupBy("feature", "value").agg(F.sum("wins").alias("wins"), F.sum("n").alias("n"))
        return cls(totals.select("feature", "value", _rate("wins", "n").alias("rate")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _attach(dataset, self.rates, [])

    def write(self) -> MLWriter:
        return _RatesWriter(self)

    @classmethod
    def load(cls, path: str) -> CategoryRates:
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        stage = cls(spark.read.parquet(f"{path}/rates"))
        stage._resetUid(metadata["uid"])
        return stage


class _RatesWriter(MLWriter):
    def __init__(self, stage: CategoryRates):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.rates.write.parquet(f"{path}/rates")

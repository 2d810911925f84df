"""Laws of the pipeline: unit weights are neutral, splits partition the rows, order is free."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import splits
from pitwall.operators import features as feats
from pitwall.plans import history


def test_splits_are_disjoint_complete_and_keep_races_whole(spark, small_dir):
    table = history.features_plan(spark, small_dir)
    n = table.count()
    for split in (splits.split_by_date(table), splits.split_by_season(table, 2024)):
        assert split.count() == n
        assert split.where(F.col("split").isNull()).count() == 0
        divided = (split.groupBy(*schemas.RACE_KEY).agg(F.countDistinct("split").alias("k"))
                   .where(F.col("k") > 1))
        assert divided.count() == 0


def test_features_do_not_depend_on_input_order_or_partitioning(spark, small_dir):
    clean = history.clean_results(spark, small_dir)
    shuffled = clean.repartition(5, F.rand(3)).sortWithinPartitions(F.rand(4))
    cols = ["series_id", "Year", "Round", "driver_id", *schemas.FORM_FEATURES]
    a = feats.build_features(clean).select(*cols).collect()
    b = feats.build_features(shuffled).select(*cols).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_later_results_never_change_earlier_driver_form(spark, small_dir):
    clean = history.clean_results(spark, small_dir)
    cut = clean.where(F.col("Year") <= 2020)
    cols = ["series_id", "Year", "Round", "driver_id", *schemas.DRIVER_FORM]
    full = feats.form_features(clean).where(F.col("Year") <= 2020).select(*cols)
    early = feats.form_features(cut).select(*cols)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, early.collect()))

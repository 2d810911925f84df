"""The win classifier: encodings, scoring laws, bundle round trip and hold-out quality."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import metrics, model, splits
from pitwall.plans import history, modeling
from pitwall.sources import bundle as bundles

FAST = model.TreeParams(max_iter=5)


@pytest.fixture(scope="module")
def small_features(spark, small_dir):
    return history.features_plan(spark, small_dir).cache()


def test_category_slots_follow_text_order_and_unseen_is_null(spark):
    train = spark.createDataFrame([("b", "T", None), ("a", "T", "E")],
                                  "driver_id string, team string, EventName string")
    rows = spark.createDataFrame([(1, "a", "T", None), (2, "new", "T", "E")],
                                 "k int, driver_id string, team string, EventName string")
    got = {(r["k"], r["feature"]): (r["width"], r["slot"])
           for r in model.category_slots(train, rows, ["k"]).collect()}
    assert got[(1, "driver_id")] == (2, 0)
    assert got[(2, "driver_id")] == (2, None)
    assert got[(1, "EventName")] == (2, 1)       # a missing value sorts after every text
    assert got[(2, "EventName")] == (2, 0)


def test_probabilities_unseen_categories_and_reload(spark, small_features):
    train = small_features.where(F.col("Year") < 2024)
    fitted = model.fit_gbt(train, params=FAST)
    probe = (small_features.where(F.col("Year") >= 2024)
             .withColumn("driver_id", F.concat(F.lit("never-seen-"), F.col("driver_id")))
             .withColumn("EventName", F.lit(None).cast("string")))
    scored = model.score(fitted, probe).select("win_prob")
    stats = scored.agg(F.min("win_prob"), F.max("win_prob"), F.count("win_prob")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0 and stats[2] == probe.count()

    root = os.path.join(tempfile.mkdtemp(prefix="pitwall-bundle-"), "bundle")
    bundles.save_bundle(spark, root, fitted, small_features)
    loaded = bundles.load_bundle(spark, root)
    assert loaded.columns == schemas.MODEL_INPUTS
    before = model.score(fitted, small_features).select("series_id", "Year", "Round",
                                                        "driver_id", "win_prob")
    after = model.score(loaded.model, loaded.features).select("series_id", "Year", "Round",
                                                              "driver_id", "win_prob")
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))


def test_trees_are_fitted_on_a_bounded_sample_of_the_whole_split(spark):
    rows = spark.range(20_000).withColumn("Year", F.col("id") % 10)
    sample = model.fit_sample(rows, 2000, seed=1)
    counts = {r["Year"]: r["count"] for r in sample.groupBy("Year").count().collect()}
    assert len(counts) == 10 and all(150 < n < 250 for n in counts.values())
    assert sorted(sample.collect()) == sorted(model.fit_sample(rows, 2000, seed=1).collect())
    assert model.fit_sample(rows, 20_000, seed=1).count() == 20_000


def test_trees_see_every_row_and_as_many_inputs_for_any_number_of_drivers(spark):
    # Made-up rows: 25,000 drivers with one row each.
    rows = spark.range(25_000).select(
        F.concat(F.lit("d"), "id").alias("driver_id"), F.lit("T").alias("team"), F.lit("E").alias("EventName"),
        F.lit("2020-01-01").cast("date").alias("Date"), (F.col("id") % 20 == 0).cast("int").alias("winner"),
        *((F.col("id") % 20 + 1).cast("double").alias(c) for c in schemas.NUMERIC_INPUTS))
    trees = model.fit_gbt(rows, model.TreeParams(max_iter=1)).stages[-1]
    assert trees.numFeatures == len(schemas.MODEL_INPUTS)
    assert trees.trees[0]._call_java("rootNode").impurityStats().count() == 25_000


@pytest.mark.parametrize("part", ["model", "features", "columns"])
def test_a_bundle_without_one_part_is_incomplete(spark, small_features, part):
    root = os.path.join(tempfile.mkdtemp(prefix="pitwall-bundle-"), "bundle")
    fitted = model.fit_gbt(small_features.limit(300), params=model.TreeParams(max_iter=1))
    path = bundles.save_bundle(spark, root, fitted, small_features.limit(10))
    assert bundles.bundle_complete(spark, root)
    os.rename(f"{path}/{part}", f"{path}/gone")
    assert not bundles.bundle_complete(spark, root)
    with pytest.raises(bundles.BundleError, match={"features": "feature table", "columns": "column list"}.get(part, part)):
        bundles.load_bundle(spark, root)


def test_a_table_without_its_data_files_is_an_error(spark):
    from pyspark.sql import types as T

    from pitwall.sources.versioned import TableMissingError, VersionedTable

    root = os.path.join(tempfile.mkdtemp(prefix="pitwall-table-"), "table")
    table = VersionedTable(spark, root, T.StructType([T.StructField("x", T.LongType())]), [])
    table.replace(spark.range(0).toDF("x"))
    assert table.read().count() == 0
    table.replace(spark.range(5).toDF("x"))
    assert table.read().count() == 5
    for name in os.listdir(root):
        if not name.startswith("_"):
            os.rename(os.path.join(root, name), os.path.join(root, f"_{name}"))
    with pytest.raises(TableMissingError):
        table.read()


def test_missing_bundle_parts_are_named(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="pitwall-bundle-"), "none")
    with pytest.raises(bundles.BundleError, match="model, feature table and input list"):
        bundles.load_bundle(spark, root)
    with pytest.raises(bundles.BundleError, match="model"):
        bundles.load_parts(spark, root)


def test_hold_out_quality_at_least_grid_order(spark, medium_dir):
    feats = history.features_plan(spark, medium_dir)
    _, report, scored = modeling.fit_and_evaluate(feats, None)
    auc = report.first()["roc_auc"]
    test = splits.split_by_date(feats).where(F.col("split") == "test")
    grid = metrics.roc_auc(test.withColumn("win_prob", 1.0 / (1.0 + F.col("grid_pos"))))
    assert auc >= grid.first()["roc_auc"] - 0.05


def test_unseen_value_encodes_as_all_zeros(spark):
    train = spark.createDataFrame([("a", "T", "E"), ("b", "T", "E"), ("c", "U", "F")],
                                  "driver_id string, team string, EventName string")
    probe = train.unionByName(spark.createDataFrame(
        [("never-seen", "T", "E")], "driver_id string, team string, EventName string"))
    numeric = {c: F.lit(1.0) for c in schemas.NUMERIC_INPUTS}
    encoders = model.fit_encoders(model.model_inputs(train.withColumns(numeric)))
    vectors = {r["driver_id"]: r["features"].toArray().tolist()
               for r in encoders.transform(model.model_inputs(probe.withColumns(numeric)))
               .collect()}
    assert all(len(v) == 6 + 3 + 2 + 2 for v in vectors.values())
    assert vectors["never-seen"][6:9] == [0.0, 0.0, 0.0]
    assert vectors["b"][6:9] == [0.0, 1.0, 0.0]

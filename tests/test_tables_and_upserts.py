"""Versioned tables, incremental upserts and the persisted feature table."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from pitwall.operators import results as res
from pitwall.plans import history
from pitwall.sources import sinks
from pitwall.sources.versioned import TableMissingError, VersionedTable


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="pitwall-test-"), name)


def test_versioned_replace_and_partition_upsert(spark):
    path = _fresh("t")
    table = VersionedTable(spark, path, spark.createDataFrame([], "k int, p int, v string").schema,
                           ["p"])
    with pytest.raises(TableMissingError):
        table.read()
    table.replace(spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], "k int, p int, v string"))
    table.upsert_partitions(spark.createDataFrame([(3, 2, "c")], "k int, p int, v string"),
                            spark.createDataFrame([(2,), (5,)], "p int"), batch="b1")
    assert sorted(map(tuple, table.read().collect())) == [(1, 1, "a"), (3, 2, "c")]
    assert table.batch_applied("b1") and not table.batch_applied("b2")
    table.replace(spark.createDataFrame([(9, 9, "z")], "k int, p int, v string"))
    assert [tuple(r) for r in table.read().collect()] == [(9, 9, "z")]


def test_feature_table_round_trip_and_missing_table(spark, small_dir):
    path = _fresh("features")
    with pytest.raises(FileNotFoundError, match="feature table"):
        sinks.read_features(spark, path)
    plan = history.features_plan(spark, small_dir)
    first = sinks.write_features(spark, plan, path)
    again = sinks.write_features(spark, plan, path)
    assert first.schema == again.schema
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, plan.collect()))


def test_classified_row_without_grid_fails(spark, odd_dir):
    with pytest.raises(Exception, match="without a grid slot"):
        history.clean_results(spark, odd_dir).collect()

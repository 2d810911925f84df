"""Test fixtures: a local Spark session and the folders of test tables."""

from spark_fixtures import medium_dir, odd_dir, small_dir, spark

__all__ = ["medium_dir", "odd_dir", "small_dir", "spark"]

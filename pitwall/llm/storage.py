"""Intermediate tables in the shared folder, so that a lost executor never costs earlier work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.config import new_run_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps read the table instead of repeating the work behind it. Its size is known to the
    optimizer, and its rows carry no partitioning, so joins on a skewed key can be split.
    """
    path = new_run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")

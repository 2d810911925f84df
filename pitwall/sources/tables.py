"""Scans of the landed tables with declared schemas.

Each table is read from ``{root}/{name}.parquet`` (a file or a folder of Parquet files).
Filters on ``Year`` are applied directly on the scan so they reach the Parquet reader, and
result measures are normalised from NaN to NULL as they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import schemas
from pitwall.functions.columns import nan_to_null


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def _year_range(df: DataFrame, year_start: int | None, year_end: int | None) -> DataFrame:
    if year_start is not None:
        df = df.where(F.col("Year") >= F.lit(int(year_start)))
    if year_end is not None:
        df = df.where(F.col("Year") <= F.lit(int(year_end)))
    return df


def normalise_results(df: DataFrame) -> DataFrame:
    """NaN in the result measures becomes NULL; everything else is kept as stored."""
    return df.withColumns({c: nan_to_null(c) for c in schemas.NAN_COLUMNS if c in df.columns})


def scan_results(
    spark: SparkSession, root: str, year_start: int | None = None, year_end: int | None = None
) -> DataFrame:
    """All landed result rows of the given seasons, as a bag: copies and versions stay."""
    df = _year_range(read_table(spark, root, "race_results"), year_start, year_end)
    return normalise_results(df)


def scan_slices(spark: SparkSession, roots: list[str]) -> DataFrame:
    """The landed result rows of several folders in one scan, aligned by column name.

    The result has the declared columns, then those that only some files have. A column that a
    file lacks is NULL in its rows.
    """
    paths = [table_path(root, "race_results") for root in roots]
    found = spark.read.option("mergeSchema", True).parquet(*paths).schema  # reads file footers only
    declared = schemas.RACE_RESULTS
    extra = [f for f in found.fields if f.name not in declared.names]
    return normalise_results(spark.read.schema(T.StructType([*declared.fields, *extra])).parquet(*paths))


def store_by_driver(results: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Keep landed results as a catalog table in ``buckets`` of drivers, for jobs that read them often.

    All versions of a race entrant lie in one bucket, sorted, so choosing the newest ones and any window or
    sum per driver need no shuffle. Choose as many buckets as give files of a few hundred MB. A driver is one
    of very many, so buckets stay even. The table must not exist yet.
    """
    rows = results.repartition(buckets, "DriverId")     # one file per bucket
    rows.write.bucketBy(buckets, "DriverId").sortBy("DriverId", *schemas.RACE_KEY).option("path", path).saveAsTable(table)
    return results.sparkSession.table(table)


def scan_schedule(
    spark: SparkSession, root: str, year_start: int | None = None, year_end: int | None = None
) -> DataFrame:
    """Scheduled events of the given seasons; pre-season testing is left out."""
    df = _year_range(read_table(spark, root, "event_schedule"), year_start, year_end)
    return df.where(F.col("EventFormat") != F.lit("testing"))


class Tables:
    """The input tables of one deployment, read lazily from a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def results(self, year_start: int | None = None, year_end: int | None = None) -> DataFrame:
        return scan_results(self.spark, self.root, year_start, year_end)

    def schedule(self, year_start: int | None = None, year_end: int | None = None) -> DataFrame:
        return scan_schedule(self.spark, self.root, year_start, year_end)

    def raw_schedule(self) -> DataFrame:
        return read_table(self.spark, self.root, "event_schedule")

    def scenarios(self) -> DataFrame:
        return read_table(self.spark, self.root, "scenarios")

    def overrides(self) -> DataFrame:
        return read_table(self.spark, self.root, "scenario_overrides")

    def requests(self) -> DataFrame:
        return read_table(self.spark, self.root, "score_requests")

    def edits(self) -> DataFrame:
        return read_table(self.spark, self.root, "feature_edits")

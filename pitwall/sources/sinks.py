"""Persisted tables and exports: feature and results tables, CSV and JSON predictions.

Tables are written as versioned, season-partitioned Parquet (see ``versioned``): a new write
replaces the previous contents atomically and never deletes files. Exports are written into
new folders only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import schemas
from pitwall.sources.versioned import TableMissingError, VersionedTable


def _schema_of(columns: list[str], types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, types[c], True) for c in columns])


_TYPES = {
    **{f.name: f.dataType for f in schemas.RACE_RESULTS.fields},
    "EventName": T.StringType(), "Date": T.DateType(), "driver_id": T.StringType(),
    "drv_abbr": T.StringType(), "drv_name": T.StringType(), "team": T.StringType(),
    "finish_pos": T.IntegerType(), "grid_pos": T.IntegerType(), "points": T.DoubleType(),
    **{c: T.DoubleType() for c in schemas.FORM_FEATURES},
    "is_sprint": T.IntegerType(), "winner": T.IntegerType(),
}

RESULTS_SCHEMA = _schema_of(schemas.RESULTS_COLUMNS, _TYPES)
FEATURES_SCHEMA = _schema_of(schemas.FEATURES_COLUMNS, _TYPES)


def feature_table(spark: SparkSession, path: str) -> VersionedTable:
    """The persisted feature table, partitioned by season."""
    return VersionedTable(spark, path, FEATURES_SCHEMA, ["Year"])


def results_table(spark: SparkSession, path: str) -> VersionedTable:
    """The persisted clean results history, partitioned by season."""
    return VersionedTable(spark, path, RESULTS_SCHEMA, ["Year"])


def write_features(spark: SparkSession, features: DataFrame, path: str) -> DataFrame:
    """Replace the feature table at ``path`` with ``features``; returns the table read back."""
    table = feature_table(spark, path)
    table.replace(features)
    return read_features(spark, path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Load the feature table; a missing or unreadable table is an error naming it."""
    try:
        return feature_table(spark, path).read()
    except TableMissingError as exc:
        raise FileNotFoundError(f"feature table missing at {path}") from exc


def write_results(spark: SparkSession, results: DataFrame, path: str) -> DataFrame:
    table = results_table(spark, path)
    table.replace(results)
    return table.read()


def prediction_file_name(year: F.Column, rnd: F.Column) -> F.Column:
    """prediction_{Year}_R{Round as two digits}.csv"""
    return F.format_string("prediction_%d_R%02d.csv", year, rnd)


def export_csv(ranked: DataFrame, path: str, race_cols: list[str] | None = None) -> None:
    """Write one CSV per race (header, no index), rows in rank order, columns as exported.

    Files land as ``{path}/series_id=S/prediction_{Year}_R{Round:02d}.csv``. The race key drives
    the shuffle, so each race's rows are written by one task, sorted by rank, and a large number of
    races is written in parallel; each file then moves from its own folder to its name.
    """
    race_cols = race_cols or schemas.RACE_KEY
    out = (ranked.withColumn("file", prediction_file_name(F.col("Year"), F.col("Round")))
           .repartition(*[F.col(c) for c in race_cols])
           .sortWithinPartitions(*race_cols, "rank")
           .select("series_id", "file", *schemas.PREDICTION_COLUMNS))
    (out.write.mode("errorifexists").partitionBy("series_id", "file")
     .option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').csv(path))
    _name_files(ranked.sparkSession, path)


def _name_files(spark: SparkSession, path: str) -> None:
    """Turn each folder ``file=NAME`` with one part file into a file ``NAME`` beside it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    files = jvm_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for series in files.listStatus(jvm_path(path)):
        for folder in files.listStatus(series.getPath()) if series.isDirectory() else ():
            name = folder.getPath().getName().removeprefix("file=")
            for part in files.listStatus(folder.getPath()):
                if not files.rename(part.getPath(), jvm_path(series.getPath(), name)):
                    raise OSError(f"can't name {part.getPath()} {name}")
            files.delete(folder.getPath(), True)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported prediction files back with their declared column types."""
    types = {**_TYPES, "grid_pos": T.DoubleType(), "win_prob": T.DoubleType(),
             "Position": T.DoubleType(), "Year": T.IntegerType(), "Round": T.IntegerType()}
    schema = T.StructType(
        [T.StructField(c, types[c], True) for c in schemas.PREDICTION_COLUMNS]
        + [T.StructField("series_id", T.LongType(), True)])
    # Empty text is written quoted ("") and NULL as an empty field; a NUL null marker keeps the
    # two apart when reading back.
    return (spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd")
            .option("nullValue", "\u0000").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("escape", '"')
            .option("basePath", path).csv(path).withColumn("file", F.col("_metadata.file_name")))


def export_json(leaderboard: DataFrame, path: str) -> None:
    """Write JSON lines of leaderboard records; NULL fields are written, never dropped."""
    (leaderboard.write.mode("errorifexists").option("ignoreNullFields", False).json(path))

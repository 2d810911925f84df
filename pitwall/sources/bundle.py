"""The model bundle: fitted pipeline, feature table and ordered input list, saved together.

A bundle folder holds attempts. Each save writes its three parts into a fresh attempt folder
and then records the attempt in ``_committed``; loading takes the newest committed attempt.
A save that stops half way is never loaded, and nothing is overwritten or deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pitwall import schemas
from pitwall.config import new_token, small_table
from pitwall.sources.sinks import feature_table

PARTS = ("model", "features", "columns")
_COMMIT_SCHEMA = T.StructType([T.StructField("attempt", T.StringType())])
_COLUMNS_SCHEMA = T.StructType([T.StructField("columns", T.ArrayType(T.StringType()))])


class BundleError(FileNotFoundError):
    """A bundle, or one of its parts, is missing or unreadable."""


@dataclass
class ModelBundle:
    model: PipelineModel
    features: DataFrame
    columns: list[str]


def _attempt_path(root: str, attempt: str) -> str:
    return f"{root.rstrip('/')}/attempt={attempt}"


class BundleWriter:
    """Writes one bundle attempt part by part; ``commit`` makes it the bundle to load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attempt = new_token()
        self.path = _attempt_path(self.root, self.attempt)

    @property
    def features_path(self) -> str:
        return f"{self.path}/features"

    def write_features(self, features: DataFrame) -> DataFrame:
        """Persist the feature table and return it read back, which cuts its lineage."""
        table = feature_table(self.spark, self.features_path)
        table.replace(features)
        return table.read()

    def write_model(self, model: PipelineModel) -> None:
        model.write().save(f"{self.path}/model")

    def write_columns(self, columns: list[str] | None = None) -> None:
        cols = list(columns or schemas.MODEL_INPUTS)
        (small_table(self.spark, [(cols,)], _COLUMNS_SCHEMA).coalesce(1)
         .write.json(f"{self.path}/columns"))

    def commit(self) -> str:
        (small_table(self.spark, [(self.attempt,)], _COMMIT_SCHEMA).coalesce(1)
         .write.json(f"{self.root}/_committed/a={self.attempt}"))
        return self.path


def save_bundle(spark: SparkSession, root: str, model: PipelineModel, features: DataFrame,
                columns: list[str] | None = None) -> str:
    """Save model, feature table and input list as a new attempt, then commit it."""
    writer = BundleWriter(spark, root)
    writer.write_features(features)
    writer.write_model(model)
    writer.write_columns(columns)
    return writer.commit()


def latest_attempt(spark: SparkSession, root: str) -> str | None:
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{root.rstrip('/')}/_committed")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return commits.agg(F.max("attempt")).first()[0]


def bundle_complete(spark: SparkSession, root: str) -> bool:
    """True when the newest committed attempt has all three parts."""
    try:
        load_bundle(spark, root)
    except BundleError:
        return False
    return True


def load_parts(spark: SparkSession, path: str) -> ModelBundle:
    """Load the three parts stored under ``path``; a missing part is an error naming it."""
    try:
        model = PipelineModel.load(f"{path}/model")
    except Exception as exc:
        raise BundleError(f"model not found or unreadable at {path}/model") from exc
    try:
        feats = feature_table(spark, f"{path}/features").read()
    except Exception as exc:
        raise BundleError(f"feature table not found or unreadable at {path}/features") from exc
    try:
        row = spark.read.schema(_COLUMNS_SCHEMA).json(f"{path}/columns").first()
    except AnalysisException as exc:
        raise BundleError(f"input column list not found at {path}/columns") from exc
    if row is None or not row["columns"]:
        raise BundleError(f"input column list is empty at {path}/columns")
    return ModelBundle(model, feats, list(row["columns"]))


def load_bundle(spark: SparkSession, root: str) -> ModelBundle:
    """Load the newest committed bundle under ``root``."""
    attempt = latest_attempt(spark, root)
    if attempt is None:
        raise BundleError(f"no saved bundle at {root}: model, feature table and input list "
                          "are missing")
    return load_parts(spark, _attempt_path(root, attempt))

"""Append-only partitioned Parquet tables with atomic commits.

Writers never delete or overwrite files. Each write lands under a new version folder
``{root}/pitwall_version={version}/{partition columns}/`` and becomes visible only when its
commit record is written to ``{root}/_commits/``. A commit either replaces the whole table or replaces some
partitions (an upsert at partition grain). Readers pick, per partition, the newest committed
version. A job that stops before its commit leaves nothing visible, so a rerun neither loses
nor repeats rows; superseded versions stay on storage until a retention job removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pitwall.config import new_token, small_table

VERSION_COLUMN = "pitwall_version"
REPLACE, UPSERT = "replace", "upsert"


class TableMissingError(FileNotFoundError):
    """The table has no committed version at the given location."""


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_cols: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_cols = list(partition_cols)
        part_types = {f.name: f.dataType for f in schema.fields}
        self._commit_schema = T.StructType(
            [T.StructField(VERSION_COLUMN, T.StringType()), T.StructField("kind", T.StringType()),
             T.StructField("batch", T.StringType()), T.StructField("n_rows", T.LongType())]
            + [T.StructField(c, part_types[c]) for c in self.partition_cols]
        )

    # -- layout ---------------------------------------------------------------------------
    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _data_schema(self) -> T.StructType:
        data = [f for f in self.schema.fields if f.name not in self.partition_cols]
        parts = [f for f in self.schema.fields if f.name in self.partition_cols]
        parts = sorted(parts, key=lambda f: self.partition_cols.index(f.name))
        return T.StructType([*data, T.StructField(VERSION_COLUMN, T.StringType()), *parts])

    # -- commit log -----------------------------------------------------------------------
    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(self._commit_schema).json(self.commits_path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return small_table(self.spark, [], self._commit_schema)
            raise

    def exists(self) -> bool:
        return bool(self.commits().where(F.col("kind") == REPLACE).limit(1).count())

    def applied_batches(self) -> DataFrame:
        """Batch ids of committed writes, for exactly-once bookkeeping."""
        return self.commits().where(F.col("batch").isNotNull()).select("batch").distinct()

    def batch_applied(self, batch: str) -> bool:
        return bool(self.commits().where(F.col("batch") == F.lit(batch)).limit(1).count())

    def _commit(self, version: str, kind: str, batch: str | None, partitions: DataFrame | None,
                n_rows: int = 0):
        places = {tuple(r) for r in partitions.select(*self.partition_cols).collect()} if partitions is not None else set()
        rows = [(version, kind, batch, n_rows, *place) for place in [(None,) * len(self.partition_cols), *places]]
        # One file per commit, so the commit record appears in a single rename.
        small_table(self.spark, rows, self._commit_schema).coalesce(1).write.mode("errorifexists").json(f"{self.commits_path}/c={version}")

    # -- writes ---------------------------------------------------------------------------
    def _write_version(self, df: DataFrame, version: str) -> None:
        cols = [f.name for f in self.schema.fields]
        out = df.select(*cols).withColumn(VERSION_COLUMN, F.lit(version))
        (out.write.mode("append")
         .partitionBy(VERSION_COLUMN, *self.partition_cols)
         .parquet(self.root))

    def _rows_written(self, version: str) -> int:
        """Counted from the files, so that a later read can tell an empty table from a lost one."""
        try:
            data = self.spark.read.schema(self._data_schema()).option(
                "basePath", self.root).parquet(self.root)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return 0
            raise
        return data.where(F.col(VERSION_COLUMN) == version).count()

    def replace(self, df: DataFrame, batch: str | None = None) -> str:
        """Replace the whole table with ``df`` in one commit."""
        version = new_token()
        self._write_version(df, version)
        self._commit(version, REPLACE, batch, None, self._rows_written(version))
        return version

    def upsert_partitions(self, df: DataFrame, touched: DataFrame, batch: str | None = None) -> str:
        """Replace the partitions listed in ``touched`` with the rows of ``df``.

        ``df`` holds the complete new content of those partitions; a touched partition with no
        rows in ``df`` becomes empty. Every task writes a file per partition that it has rows of, so the
        rows of a partition should lie in few tasks.
        """
        if not self.exists():
            self._commit(new_token(), REPLACE, None, None)
        version = new_token()
        self._write_version(df, version)
        self._commit(version, UPSERT, batch, touched)
        return version

    # -- reads ----------------------------------------------------------------------------
    def read(self) -> DataFrame:
        commits = self.commits().collect()
        newest = max((c for c in commits if c["kind"] == REPLACE), key=lambda c: c[VERSION_COLUMN], default=None)
        if newest is None:
            raise TableMissingError(f"no committed table at {self.root}")
        latest = newest[VERSION_COLUMN]
        if newest["n_rows"] and not self._rows_written(latest):
            raise TableMissingError(f"the data files of the table at {self.root} are missing")
        names = [f.name for f in self.schema.fields]
        try:
            data = (self.spark.read.schema(self._data_schema())
                    .option("basePath", self.root).parquet(self.root))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return small_table(self.spark, [], self.schema)
            raise
        if not self.partition_cols:
            return data.where(F.col(VERSION_COLUMN) == latest).select(*names)
        upserted: dict[str, str] = {}
        for c in commits:
            if c["kind"] == UPSERT and c[VERSION_COLUMN] > latest and c[self.partition_cols[0]] is not None:
                place = "/".join(str(c[p]) for p in self.partition_cols)
                upserted[place] = max(upserted.get(place, ""), c[VERSION_COLUMN])
        # Plain conditions on the folder names: Spark leaves out superseded files while it plans.
        place = F.concat_ws("/", *(F.col(c).cast("string") for c in self.partition_cols))
        unchanged = (F.col(VERSION_COLUMN) == latest) & ~place.isin(list(upserted))
        changed = F.concat_ws("/", place, VERSION_COLUMN).isin([f"{at}/{version}" for at, version in upserted.items()])
        return data.where(unchanged | changed).select(*names)

"""Session helpers and the shared folder that jobs write to.

Jobs that persist tables or models without an explicit output path write below the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all executors, so written
tables survive the loss of any executor and can cut long lineages.
"""

from __future__ import annotations

import hashlib
import time
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LIBRARY_FOLDER = "pitwall"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for written tables"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpoints go to ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``shared_path(spark, "bundles", key)``."""
    return "/".join([checkpoint_root(spark), LIBRARY_FOLDER, *parts])


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; never reused, so nothing is overwritten."""
    return shared_path(spark, "runs", name, new_token())


def small_table(spark: SparkSession, rows: list, schema: StructType) -> DataFrame:
    """A few known rows as a table. It is part of the query plan: no Python worker starts to deliver it."""
    columns = [pa.array([row[i] for row in rows]) for i in range(len(schema.names))]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)


_last_stamp = 0


def new_token() -> str:
    """A unique token that sorts after every token made before it.

    Microseconds since the epoch, forced strictly increasing within the process, then random
    hex so that tokens of concurrent processes never collide.
    """
    global _last_stamp
    stamp = max(time.time_ns() // 1000, _last_stamp + 1)
    _last_stamp = stamp
    return f"{stamp:017d}-{uuid.uuid4().hex[:12]}"


def stable_key(*parts: object) -> str:
    """A short stable hash of the given values, used to name reusable artifacts."""
    text = "\x1f".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]

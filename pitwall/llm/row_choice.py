"""Carry decisions made on narrow rows back to whole documents.

An id alone doesn't name a row: it may be missing, or stand for several texts. Decisions are
therefore found by the id together with a key of the row's content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.key_filter import flag_members, key_filter
from pitwall.llm.storage import stored


def take_rows(docs: DataFrame, decisions: DataFrame, row_key: Column) -> DataFrame:
    """``docs`` with its rows as often as ``decisions`` (doc_id, row_key, copies, n_rows) says.

    ``n_rows`` rows that agree in id and key share one decision and its ``copies``. A row without a
    decision is taken once. A filter of fixed size lets such rows pass where they are read; only rows that may
    have another decision are joined, so that their texts alone are shuffled. Columns of ``docs`` may have any name.
    """
    found = stored(decisions.where("copies != 1 or n_rows != 1").select(
        F.col("doc_id").alias("found_id"), F.col("row_key").alias("found_key"), "copies", "n_rows",
        F.xxhash64("doc_id", "row_key").alias("both")), "row-decisions")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), row_key.alias("key")).withColumn(
        "row_hash", F.xxhash64("id", "key"))
    marked = flag_members(rows, "row_hash", key_filter(found, "both"), "decided")
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("key") == F.col("found_key"))
    joined = marked.where("decided").join(found.drop("both"), same, "left").where("n_rows is null or n_rows = 1")
    taken = marked.where("not decided").select("row", F.lit(1).alias("copies")).unionByName(
        joined.select("row", F.coalesce("copies", F.lit(1)).cast("int").alias("copies")))
    repeated = found.where("n_rows > 1").drop("both")
    if not repeated.isEmpty():
        once = rows.join(repeated, same).dropDuplicates(["id", "key"])
        taken = taken.unionByName(once.select("row", F.col("copies").cast("int")))
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")

"""Exact document dedup by progressive refinement.

Documents are grouped by length first, then by a hash of a short prefix, and only texts that
still share a group are hashed in full. Texts never leave the scan: what is shuffled are counts
per length and per prefix, and one narrow row per document. Which groups survive a step is passed
to the next scan as a filter of fixed size.

Texts are equal when they are identical after lower-casing A-Z. Defined cases:

* a null text counts as empty, and all empty texts are equal;
* of equal texts the row with the largest id stays; a null id never wins over another id;
* rows that repeat one id and text are one document delivered more than once: they count as rows of
  the group and share its decision, and ``drop_exact_duplicates`` keeps one of them;
* an id that stands for several texts is decided text by text;
* an empty table gives an empty result; other columns of the input, whatever their names, are
  not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.key_filter import flag_members, key_filter
from pitwall.llm.row_choice import take_rows
from pitwall.llm.storage import read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def _digest(text: Column) -> Column:
    return F.sha2(lower_ascii(text), 256)


def _shared(df: DataFrame, key: str) -> DataFrame:
    """A filter over the values of ``key`` that more than one row has."""
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
    return key_filter(repeated, key)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 256, hash_all: bool = False) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``text_sha256`` is the digest of the normalised text. It is null for texts that an earlier
    step showed to be unique, unless ``hash_all`` asks for the digest of every document.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    by_length = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    by_prefix = flag_members(by_length, "n_bytes", _shared(by_length, "n_bytes"), "same_length")
    by_prefix = by_prefix.withColumn("prefix_key", F.when(F.col("same_length"), F.xxhash64(
        "n_bytes", lower_ascii(F.left("text", F.lit(prefix_chars))))))
    candidates = flag_members(by_prefix, "prefix_key", _shared(by_prefix, "prefix_key"), "candidate")
    digest = _digest(F.col("text"))
    hashed = stored(candidates.select(
        "doc_id", "n_bytes", "candidate",
        (digest if hash_all else F.when(F.col("candidate"), digest)).alias("text_sha256")),
        "exact-dedup-digests")

    # Grouping by length as well leaves the join below an exchange of its own on both sides, so
    # a digest that a large part of all rows share is split over many tasks.
    groups = (hashed.where("candidate").groupBy("n_bytes", "text_sha256")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").drop("n_bytes"))
    columns = ["doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
               F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256"]
    grouped = hashed.where("candidate").join(groups, "text_sha256", "left").select(*columns)
    single = hashed.where("not candidate").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        "text_sha256")
    return grouped.unionByName(single).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    copies = stored(exact_duplicates(docs).where("group_size > 1"), "exact-dedup-copies")
    decisions = copies.groupBy(
        "doc_id", F.col("text_sha256").alias("row_key")).agg(
        F.max(F.col("kept").cast("int")).alias("copies"), F.count("*").alias("n_rows"))
    return take_rows(docs, decisions, _digest(F.coalesce("text", F.lit(""))))


def exact_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with its group of equal texts and the digest of its text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), hash_all=True)

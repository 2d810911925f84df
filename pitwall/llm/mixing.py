"""Mix sources to target weights by systematic sampling of whole documents.

Sources are numbered by code point, null last, and weigh ``WEIGHTS`` in turn. They share a budget
of words, but no source gets more than ``MAX_REPEATS`` times its own size; what it can't take is
shared again by weight. A source's target over its size is the expected number of copies of each
of its documents. Lined up, those expectations form a prefix sum, and a document is emitted once
for every whole number its stretch of the sum crosses, after one random offset is added.

Documents line up by size class, so that small and large ones are taken evenly. The offset is the
one of ``OFFSETS`` seeded candidates per source that brings the source's words nearest to its
target.

Positions are counted in exact integers: reruns take the same copies, and no document is taken
more than ``MAX_REPEATS`` times. Counts per block of documents are summed first; a window never
holds the documents of a whole source.

Defined cases: a null text has size 0; documents of size 0 may be taken and add no words; the null
source is a source of its own; a source without words has target 0; rows that repeat an id are
documents of their own; an empty table gives an empty result. Columns other than the id, source
and text are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.row_choice import take_rows
from pitwall.llm.storage import read_table, stored

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_REPEATS = 2
OFFSETS = 64
UNIT_BITS = 24          # positions on the prefix sum are whole numbers of 1 / UNIT copies
UNIT = 1 << UNIT_BITS
SIZE_CLASSES = 16       # per doubling of the size
BLOCKS = 1024           # per size class
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sharing the excess again until no source is above its limit ends where every source has
    ``min(limit, weight x level)`` for one common level. Ordered by limit over weight, the sources
    that stop at their limit come first, so running sums give the level.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.select("source", "source_size", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("limit"))
    everything = Window.partitionBy()
    in_turn = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * budget
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    # The level as it would be if this source were the first that stays below its limit.
    levels = weighed.withColumn("level", left / weight_left)
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    level = F.min(F.when(fits, F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    return levels.select("source", "source_size", F.least(
        "limit", F.coalesce(F.col("weight") * level["level"], F.col("limit"))).alias("target"))


def _row_key(source_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(source_col), F.lit(0), F.col(text_col))


def _copies(offset: Column) -> Column:
    """Whole numbers in the document's stretch of the prefix sum, moved by ``offset``."""
    end = F.col("place") * F.col("rate") + offset
    return F.shiftright(end, UNIT_BITS) - F.shiftright(end - F.col("rate"), UNIT_BITS)


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, seed: int = 7) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies, taken, row_key."""
    size_class = F.floor(F.log2(F.col("size") + 1) * SIZE_CLASSES).cast("int")
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _row_key(source_col, text_col).alias("row_key"))
        .withColumn("size_class", size_class)
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")),
        "mix-sizes")
    block = ["source", "size_class", "block"]
    blocks = sized.groupBy(*block).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, budget)
    rate = F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size") * UNIT)).otherwise(0).cast("long")
    # At most SIZE_CLASSES x 31 x BLOCKS rows per source, however many documents it has.
    earlier = Window.partitionBy("source").orderBy("size_class", "block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = blocks.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    starts = starts.alias("s").join(targets.withColumn("rate", rate).alias("t"), same_source).select(
        "s.*", "t.source_size", "t.target", "t.rate")

    in_block = Window.partitionBy(*block).orderBy("size", "doc_id")
    ranked = sized.withColumn("in_block", F.row_number().over(in_block))
    same_block = reduce(Column.__and__, (F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in block))
    placed = stored(ranked.alias("r").join(starts.alias("s"), same_block).select(
        "r.doc_id", "r.source", "r.size", "r.row_key", "s.source_size", "s.target", "s.rate",
        (F.col("start") + F.col("in_block")).alias("place")), "mix-places")

    offsets = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(k)), F.lit(UNIT)) for k in range(OFFSETS)]
    misses = placed.groupBy("source").agg(F.first("target").alias("target"), *(
        F.sum(F.col("size") * _copies(o)).alias(f"words_{k}") for k, o in enumerate(offsets)))
    best = F.array_min(F.array(*(F.struct(
        F.abs(F.col(f"words_{k}") - F.col("target")).alias("miss"), o.alias("offset"))
        for k, o in enumerate(offsets))))["offset"]
    chosen = misses.select("source", best.alias("offset"))
    return placed.alias("p").join(chosen.alias("c"), F.col("p.source").eqNullSafe(
        F.col("c.source"))).withColumn("copies", _copies(F.col("offset"))).select(
        "doc_id", "p.source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"), "row_key")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as many times as it is taken."""
    decisions = mix(docs, **options).groupBy("doc_id", "row_key").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("n_rows"))
    return take_rows(docs, decisions, _row_key("source", "text"))


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with its source's target and the words that the mix takes of it."""
    return mix(read_table(spark, tables_dir, "documents"))

"""Exact search for the largest inner products, block at a time.

Vectors are lined up so that similar ones are neighbours, and cut into ranges: large ones, each the
work of one task, and blocks of ``BLOCK`` vectors within them. A block keeps its vectors, its forward
index, and per component the largest and the smallest value. For a query those give the largest
score that any vector of the block can have. A query takes blocks in the order of that bound, several
at a time, and stops at the first whose bound is below its ``k``-th best score so far.

Queries search the range they lie in first. The score of their ``k``-th best there goes with them to
all other ranges, where only blocks that can beat it are scored. Queries travel in groups, so a task holds
one range and one group. The result is exact for any data; how much is skipped depends on how well the
vectors fall into clusters.

Defined cases: vectors of another length than most, null ones, and those with null or non-finite
components take no part (see ``whole_vectors``); equal scores go to the smaller id; rows that
repeat an id are candidates each, but not for queries of that id, and the smallest of their vectors is
the one that asks; rows without an id take no part; an empty table gives an empty result; other columns are
not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import read_table, stored
from pitwall.llm.vector_search import Node
from pitwall.llm.whole_vectors import matrix, whole_vectors

SAMPLE_ROWS = 20_000        # vectors on which the order is fitted
BLOCK = 64
RANGE_ROWS = 1 << 16        # vectors a task holds at most, about
QUERY_ROWS = 1 << 13
QUERIES_AT_ONCE = 1 << 10
TASKS = 16                  # ranges of a table that would fit one task
FOUND = "query_id long, vec_id long, score long"


class Blocks:
    """The forward index of one range of vectors, with the bounds of its blocks."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.ids, starts = ids, np.arange(0, len(vectors), BLOCK)
        self.vectors = vectors
        self.most = np.maximum.reduceat(vectors, starts)
        self.least = np.minimum.reduceat(vectors, starts)

    def search(self, queries: np.ndarray, query_ids: np.ndarray, beat: np.ndarray, k: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query's position, id, score) of the ``k`` best of each query that score at least ``beat``."""
        # Products of doubles are exact up to 2^53, and much faster than those of longs.
        largest = max(np.abs(queries).max(initial=0), np.abs(self.most).max(), np.abs(self.least).max())
        kind = np.float64 if int(largest) ** 2 * queries.shape[1] < 2**53 else np.int64
        queries, vectors = queries.astype(kind), self.vectors.astype(kind)
        bounds = (np.maximum(queries, 0) @ self.most.astype(kind).T
                  + np.minimum(queries, 0) @ self.least.astype(kind).T).astype(np.int64)
        order = np.argsort(-bounds, axis=1, kind="stable")
        kth = beat.copy()
        best = [np.zeros(0, np.int64)] * 3
        asking, done, step = np.arange(len(queries)), 0, 4
        while done < order.shape[1]:
            asking = asking[bounds[asking, order[asking, done]] >= kth[asking]]
            if not len(asking):
                break
            blocks = order[asking, done:done + step]
            row, at = np.nonzero(bounds[asking[:, None], blocks] >= kth[asking, None])
            asked, blocks = asking[row], blocks[row, at]
            by_block = np.argsort(blocks, kind="stable")
            found = [best]
            for group in np.split(by_block, np.flatnonzero(np.diff(blocks[by_block])) + 1):
                own, start = asked[group], blocks[group[0]] * BLOCK
                scores = (queries[own] @ vectors[start:start + BLOCK].T).astype(np.int64)
                ids = self.ids[start:start + BLOCK]
                row, at = np.nonzero((scores >= kth[own, None]) & (ids != query_ids[own, None]))
                found.append([own[row], ids[at], scores[row, at]])
            best = first_of_each(*map(np.concatenate, zip(*found)), k)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
            last = np.searchsorted(best[0], full, side="right") - 1
            kth[full] = np.maximum(kth[full], best[2][last])
            done, step = done + step, step * 2
        return tuple(best)


def first_of_each(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` best rows of each query, ordered by query, then best first."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return [query[first], ids[first], scores[first]]


def _in_ranges(vectors: DataFrame, width: int) -> DataFrame:
    """Add ``place``, which neighbours have in common, and ``part``, the range a vector belongs to."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE_ROWS).toArrow()
    tree = Node(matrix(sample["vector"], width).astype(np.float64), np.random.default_rng(13), iter(range(SAMPLE_ROWS)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaf = tree.place(matrix(batch.column(1), width).astype(np.float64))
                yield batch.append_column("place", pa.array(leaf, pa.int32()))

    placed = stored(vectors.mapInArrow(place, "vec_id long, vector array<int>, place int"), "placed-vectors")
    sizes = placed.groupBy("place").count().orderBy("place").collect()  # at most SAMPLE_ROWS leaves
    most = min(RANGE_ROWS, max(BLOCK, -(-sum(r["count"] for r in sizes) // TASKS)))
    ranges, part, filled = [], 0, 0
    for leaf, n in sizes:
        if filled and filled + n > most:
            part, filled = part + 1, 0
        pieces = -(-n // most)      # a leaf of many vectors takes several ranges of its own
        ranges.append((leaf, part, pieces))
        part, filled = (part + pieces, 0) if pieces > 1 else (part, filled + n)
    known = vectors.sparkSession.createDataFrame(ranges, "place int, first int, pieces int")
    return placed.join(F.broadcast(known), "place").select(
        "vec_id", "vector", "place",
        (F.col("first") + F.monotonically_increasing_id() % F.col("pieces")).cast("int").alias("part"))


def _ordered(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and ids of one range, neighbours together."""
    vectors, ids = matrix(table["vector"], width), table["vec_id"].to_numpy()
    order = np.lexsort((ids, table["place"].to_numpy()))
    return vectors[order], ids[order]


def _search(asked: pa.Table, own: pa.Table, width: int, k: int) -> pa.Table:
    """The queries of one table against the vectors of another."""
    found = [pa.table([pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])]
    if len(own):
        blocks = Blocks(*_ordered(own, width))
        for start in range(0, len(asked), QUERIES_AT_ONCE):
            some = asked.slice(start, QUERIES_AT_ONCE)
            query_ids = some["query_id"].to_numpy()
            row, ids, scores = blocks.search(matrix(some["vector"], width), query_ids, some["beat"].to_numpy(), k)
            found.append(pa.table({"query_id": query_ids[row], "vec_id": ids, "score": scores}))
    return pa.concat_tables(found)


def search_exact(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of each query with the other vectors: query_id, rank, vec_id, score.

    Components count as floor(scale * x). ``is_query`` is a condition on ``vec_id``.
    """
    width = vectors.groupBy(F.size(vector_col).alias("width")).count().where("width > 0").orderBy(
        F.desc("count"), "width").first()
    width = width["width"] if width else 1
    with_id = vectors.where(F.col(id_col).isNotNull())
    whole = stored(whole_vectors(with_id, scale, width, id_col, vector_col), "whole-vectors")
    ranged = stored(_in_ranges(whole, width), "vector-ranges")
    queries = ranged.where(is_query).groupBy("vec_id").agg(F.min(F.struct("vector", "part")).alias("q")).select(
        F.col("vec_id").alias("query_id"), "q.vector", "q.part")
    nothing = F.lit(np.iinfo(np.int64).min)

    def search(asked: pa.Table, own: pa.Table) -> pa.Table:
        return _search(asked, own, width, k)

    at_home = stored(queries.withColumn("beat", nothing).groupBy("part").cogroup(ranged.groupBy("part")).applyInArrow(
        search, FOUND), "found-at-home")
    beat = at_home.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("beat")).where(F.col("n") == k)
    asking = stored(queries.join(beat, "query_id", "left").select(
        "query_id", "vector", "part", F.coalesce("beat", nothing).alias("beat")), "asking-vectors")

    groups = -(-asking.count() // QUERY_ROWS) or 1
    last_part = ranged.agg(F.max("part")).first()[0] or 0
    visiting = asking.withColumn("queries", F.pmod(F.xxhash64("query_id"), F.lit(groups))).withColumn(
        "visits", F.explode(F.sequence(F.lit(0), F.lit(last_part)))).where("visits != part")
    visited = ranged.withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    away = visiting.groupBy("visits", "queries").cogroup(visited.groupBy("part", "queries")).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return at_home.unionByName(away).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def best_products_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth row of ``embeddings``."""
    return search_exact(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)

"""Approximate nearest neighbours by inner product, through a hierarchical k-means tree.

The tree is fitted on a sample of at most ``SAMPLE_ROWS`` vectors; every vector is then put into the
leaf it descends to. A query visits leaves best bin first: a priority queue holds the branches not
yet taken, and the one whose centre has the largest inner product comes next. How many leaves to
visit is calibrated: for ``CALIBRATION_QUERIES`` queries the true neighbours are found among all
vectors, and visits are widened until ``TARGET_RECALL`` of those neighbours are in visited leaves.
A query whose leaves hold too few vectors goes on to further ones.

Leaves are searched as tasks of bounded size: a leaf with many vectors or many queries is split in
blocks on both sides, and every pair of blocks is searched.

Defined cases: vectors that are null, empty, zero, of another length than most, or hold a null or
non-finite component take no part, neither as queries nor as candidates; equal scores go to the
smaller id; repeated ids are candidates each; with fewer candidates than asked for, all found are
returned; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import read_table, stored

SAMPLE_ROWS = 20_000
LEAF_SAMPLE = 400           # a node with fewer sampled vectors is a leaf
BRANCHES = 8
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.97
BLOCK_ROWS = 4096
QUERIES_AT_ONCE = 32


class Node:
    """A node of the tree: the centres of its branches, and the branches; a leaf has neither."""

    def __init__(self, sample: np.ndarray, rng: np.random.Generator, numbers: Iterator[int]):
        self.leaf, self.centres, self.branches = None, None, []
        if len(sample) >= LEAF_SAMPLE:
            centres, owner = k_means(sample, BRANCHES, rng)
            if np.bincount(owner).max() < len(sample):
                self.centres = centres
                self.branches = [Node(sample[owner == k], rng, numbers) for k in range(len(centres))]
                return
        self.leaf = next(numbers)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector descends to, by the nearest centre."""
        if self.leaf is not None:
            return np.full(len(vectors), self.leaf)
        owner, found = nearest(vectors, self.centres), np.empty(len(vectors), np.int64)
        for k, branch in enumerate(self.branches):
            found[owner == k] = branch.place(vectors[owner == k])
        return found

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which their branch promises the largest inner product."""
        queue: list[tuple[float, int, Node]] = [(0.0, 0, self)]
        pushed = 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if node.leaf is not None:
                yield node.leaf
            for promise, branch in zip(node.centres @ query if node.branches else (), node.branches):
                pushed += 1
                heapq.heappush(queue, (-float(promise), pushed, branch))


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(axis=1) - 2 * (vectors @ centres.T)).argmin(axis=1)


def k_means(sample: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8
            ) -> tuple[np.ndarray, np.ndarray]:
    """Centres with at least one vector each, and the centre of every vector."""
    centres = sample[rng.choice(len(sample), k, replace=False)]
    for _ in range(rounds):
        owner = nearest(sample, centres)
        centres = np.stack([sample[owner == j].mean(axis=0) for j in np.unique(owner)])
    owner = nearest(sample, centres)
    used = np.unique(owner)
    return centres[used], np.searchsorted(used, owner)


def top_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                k: int) -> pd.DataFrame:
    """The ``k`` best vectors of each query but itself, exact among those given."""
    found = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        asked, own = queries[start:start + QUERIES_AT_ONCE], query_ids[start:start + QUERIES_AT_ONCE]
        rough = asked @ vectors.T
        rough[own[:, None] == ids[None]] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, [-k]] if len(vectors) > k else np.full((len(own), 1), -np.inf)
        # Products of one matrix may differ in the last bits, so ties are settled on exact sums.
        margin = 1e-9 * np.maximum(1.0, np.abs(np.where(np.isfinite(least), least, 0.0)))
        row, near = np.nonzero((rough >= least - margin) & (rough > -np.inf))
        exact = (vectors[near] * asked[row]).sum(axis=1)
        order = np.lexsort((ids[near], -exact, row))
        row, near, exact = row[order], near[order], exact[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[near], "score": exact})[first])
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _usable(vector: Column) -> Column:
    """Finite, with a component that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def calibrate(tree: Node, placed: DataFrame, queries: DataFrame, k: int, target: float = TARGET_RECALL) -> int:
    """How many leaves to visit so that ``target`` of the true neighbours are found."""
    asked = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).toPandas()
    if asked.empty:
        return 1
    probes, probe_ids = _matrix(asked["vector"]), asked["vec_id"].to_numpy()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = top_matches(probes, probe_ids, _matrix(batch["vector"]), batch["vec_id"].to_numpy(), k)
            yield found.merge(batch[["vec_id", "leaf"]], on="vec_id")

    true = _best(placed.mapInPandas(scan, "query_id long, vec_id long, score double, leaf long"), k).toPandas()
    order = {i: {leaf: n for n, leaf in enumerate(tree.best_first(q), 1)} for i, q in zip(probe_ids, probes)}
    visits = np.sort([order[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"])])
    return int(visits[int(np.ceil(target * len(visits))) - 1]) if len(visits) else 1


def leaves_to_visit(tree: Node, query: np.ndarray, visits: int, ids: dict[int, int], k: int) -> list[int]:
    """The ``visits`` best leaves, and more until they hold ``k`` candidates.

    ``ids`` has the number of ids in each leaf; one of them may be the query's own.
    """
    leaves, others = [], 0
    for leaf in tree.best_first(query):
        if len(leaves) >= visits and others >= k:
            break
        leaves.append(leaf)
        others += max(0, ids.get(leaf, 0) - 1)
    return leaves


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
           vector_col: str = "embedding", target: float = TARGET_RECALL) -> DataFrame:
    """The ``k`` nearest found for each query row: query_id, rank, vec_id, score.

    ``is_query`` is a condition on ``vec_id``.
    """
    usable = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).where(
        F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    width = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    usable = usable.where(F.size("vector") == (width["width"] if width else 0))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    tree = Node(_matrix(sample["vector"]) if len(sample) else np.zeros((0, 1)), np.random.default_rng(11),
                iter(range(SAMPLE_ROWS)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.place(_matrix(batch["vector"])))

    kind = usable.schema["vector"].dataType.simpleString()
    placed = stored(usable.mapInPandas(place, f"vec_id long, vector {kind}, leaf long"), "vector-leaves")
    queries = placed.where(is_query).select("vec_id", "vector")
    visits = calibrate(tree, placed, queries, k, target)
    ids = dict(placed.groupBy("leaf").agg(F.count_distinct("vec_id")).collect())  # at most SAMPLE_ROWS leaves

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query in batch.itertuples(index=False):
                leaves = leaves_to_visit(tree, np.asarray(query.vector, float), visits, ids, k)
                yield pd.DataFrame({"vec_id": query.vec_id, "vector": [query.vector] * len(leaves), "leaf": leaves})

    visiting = stored(queries.mapInPandas(route, f"vec_id long, vector {kind}, leaf long"), "vector-visits")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    # One row per leaf of the tree, so at most SAMPLE_ROWS.
    counts = F.broadcast(stored(blocks(placed, "n_own").join(blocks(visiting, "n_asked"), "leaf"), "vector-blocks"))

    def dealt(rows: DataFrame, own: str, other: str, n_own: str, n_other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return rows.join(counts, "leaf").select(
            "leaf", "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.col(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(n_other) - 1)).alias(other))

    def match(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or own.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return top_matches(_matrix(asked["vector"]), asked["vec_id"].to_numpy(), _matrix(own["vector"]),
                           own["vec_id"].to_numpy(), k)

    pair = ["leaf", "block", "asked"]
    matches = dealt(visiting, "asked", "block", "n_asked", "n_own").groupBy(*pair).cogroup(
        dealt(placed, "block", "asked", "n_own", "n_asked").groupBy(*pair)).applyInPandas(
        match, "query_id long, vec_id long, score double")
    return _best(matches, k).select("query_id", "rank", "vec_id", "score")


def neighbours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth row of ``embeddings``."""
    return search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)

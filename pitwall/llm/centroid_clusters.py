"""k-means over whole-number vectors, with the nearest centroid found by equal-average equal-variance search.

Centroids are sorted by the mean of their components. A vector starts at the centroids whose mean is
nearest to its own and scans outward. Two inequalities spare it most distances: with ``k`` components,

    distance^2 >= (difference of sums)^2 / k + (difference of deviations)^2

where the deviation is the length of a vector after its mean is taken off. The first term alone grows
along the scan, so a vector is finished when it exceeds the best distance so far; both together reject
a single centroid. Distances that remain are computed in whole numbers, and equal ones go to the smaller
centroid number. A whole batch of vectors takes each step of the scan at once.

Every round reads the vectors where they are stored. Tasks send on one row of sums per centroid, so
a cluster that holds a large part of all vectors costs no more than a small one.

Defined cases: see ``whole_vectors`` for the vectors that take part; ids are not looked at beyond the
choice of the first centroids, so rows that repeat one are clustered each, and rows without an id are
the last to start a cluster; with fewer vectors than centroids there are as many centroids as vectors;
an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.storage import read_table, stored
from pitwall.llm.whole_vectors import matrix, whole_vectors

LONGEST = 2**63 - 1
ROUNDING = 1e-9  # more than floating-point sums can be off, relative to the size of their terms


class CentroidSearch:
    """Centroids in the order of their sums, which is that of their means."""

    def __init__(self, centroids: np.ndarray):
        self.numbers = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.numbers]
        self.sums, self.deviations = self.sums_and_deviations(self.centroids)

    @staticmethod
    def sums_and_deviations(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors.sum(axis=1), np.linalg.norm(vectors - vectors.mean(axis=1, keepdims=True), axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, and the squared distance to it."""
        sums, deviations = self.sums_and_deviations(vectors)
        best = np.full(len(vectors), LONGEST)
        number = np.full(len(vectors), len(self.numbers))
        above = np.searchsorted(self.sums, sums)     # next centroid to look at on either side
        below = above - 1
        scanning = np.arange(len(vectors))
        while len(scanning):
            low, high, own = below[scanning], above[scanning], sums[scanning]
            gap_below = np.where(low >= 0, own - self.sums[low], LONGEST)
            gap_above = np.where(high < len(self.sums), self.sums[high % len(self.sums)] - own, LONGEST)
            upward = gap_above < gap_below
            at, gap = np.where(upward, high, low), np.minimum(gap_above, gap_below).astype(np.float64)
            by_mean = gap * gap / vectors.shape[1] * (1 - ROUNDING)
            going = (np.minimum(gap_above, gap_below) < LONGEST) & (by_mean <= best[scanning])
            scanning, at, upward, by_mean = scanning[going], at[going], upward[going], by_mean[going]
            above[scanning] += upward
            below[scanning] -= ~upward

            spread, other = deviations[scanning], self.deviations[at]
            apart = np.maximum(np.abs(spread - other) - ROUNDING * (spread + other), 0)
            near = by_mean + apart * apart * (1 - ROUNDING) <= best[scanning]
            rows, at = scanning[near], at[near]
            difference = vectors[rows] - self.centroids[at]
            distance = np.einsum("ij,ij->i", difference, difference)
            better = (distance < best[rows]) | (distance == best[rows]) & (self.numbers[at] < number[rows])
            best[rows[better]], number[rows[better]] = distance[better], self.numbers[at[better]]
        return number, best


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose id has the smallest hash."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64)


def _mean_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the floor of its vectors' mean; one without vectors stays."""
    search, width = CentroidSearch(centroids), centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if len(batch):
                points = matrix(batch.column(0), width)
                owner, _ = search.nearest(points)
                order = np.argsort(owner, kind="stable")
                present, starts = np.unique(owner[order], return_index=True)
                sums[present] += np.add.reduceat(points[order], starts)
                counts += np.bincount(owner, minlength=len(counts))
        place = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(sums.ravel()), pa.array(counts[place // width])], ["place", "total", "n"])

    # One row per component of a centroid, whatever the number of vectors.
    totals = vectors.select("vector").mapInArrow(add_up, "place long, total long, n long").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0").collect()
    moved = centroids.copy()
    for row in totals:
        moved.flat[row["place"]] = int(row["total"]) // row["n"]
    return moved


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, width: int = 64, seed: int = 1,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, cluster, distance (squared), and figures of its cluster.

    ``cluster_inertia`` and ``inertia`` are the sums of distances over the cluster and over all vectors,
    ``centroid_sha256`` is the digest of the centroid's components as text. Sums beyond a long are given
    as the largest long.
    """
    whole = stored(whole_vectors(vectors, scale, width, id_col, vector_col), "whole-vectors")
    centroids = first_centroids(whole, k, seed).reshape(-1, width)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _mean_centroids(whole, centroids)
    search = CentroidSearch(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                owner, distance = search.nearest(matrix(batch.column(1), width))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(owner, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    assigned = stored(whole.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    sums = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}  # one row per centroid
    figures = [(c, min(total, LONGEST), min(sum(sums.values()), LONGEST),
                hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
               for c, total in sums.items()]
    known = vectors.sparkSession.createDataFrame(
        figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clusters_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector of ``embeddings`` with its cluster, of 16, after three rounds."""
    return cluster(read_table(spark, tables_dir, "embeddings"))

"""Centroid clustering and exact search over whole-number vectors, against brute force."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm.centroid_clusters import CentroidSearch, cluster
from pitwall.llm.exact_search import Blocks, search_exact
from pitwall.llm.whole_vectors import largest_component, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, vector string, cluster string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in vectors], SCHEMA)


def odd_rows(start, width):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.5] * (width - 1), [0.5] * (width + 1), [nan] + [0.5] * (width - 1), [inf] * width, [None] + [0.5] * (width - 1)]
    return [(start + i, v) for i, v in enumerate(odd)]


def test_components_are_floored_and_bounded(spark):
    vectors = [(1, [0.25, -0.01]), (2, [3e38, -3e38]), (None, [-1.0, 0.999])]
    rows = {r["vec_id"]: r["vector"] for r in whole_vectors(table(spark, vectors + odd_rows(10, 2)), 64, 2).collect()}
    most = largest_component(2)
    assert rows == {1: [16, -1], 2: [most, -most], None: [-64, 63]}


@pytest.mark.parametrize("spread", [1, 1000, 10**8])
def test_nearest_centroid_equals_full_scan(spread):
    rng = np.random.default_rng(spread)
    centroids = rng.integers(-spread, spread + 1, (40, 6))
    centroids[7] = centroids[3]     # ties go to the smaller number
    vectors = np.concatenate([rng.integers(-spread, spread + 1, (3000, 6)), centroids])
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    number, distance = CentroidSearch(centroids).nearest(vectors)
    assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def plain_clusters(vectors, k, rounds):
    """Clusters of {id: whole vector} in plain Python."""
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        owners = {i: nearest(v)[1] for i, v in vectors.items()}
        for n in set(owners.values()):
            own = [vectors[i] for i in vectors if owners[i] == n]
            centroids[n] = [sum(c) // len(own) for c in zip(*own)]
    return {i: (*nearest(v)[::-1], hashlib.sha256(",".join(map(str, centroids[nearest(v)[1]])).encode()).hexdigest())
            for i, v in vectors.items()}


def test_clusters_match_plain_python(spark):
    rng = np.random.default_rng(4)
    floats = np.float32(rng.normal(size=(400, 5)) * 0.3)
    floats[100:250] = floats[0]     # one very common vector
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(floats)]
    rows = cluster(table(spark, vectors + odd_rows(1000, 5)), k=7, width=5).collect()
    expected = plain_clusters({i: [math.floor(64 * x) for x in v] for i, v in vectors}, 7, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid_sha256"]) for r in rows} == expected
    assert {r["inertia"] for r in rows} == {sum(d for _, d, _ in expected.values())}
    assert all(r["cluster_inertia"] == sum(d for c, d, _ in expected.values() if c == r["cluster"]) for r in rows)


def test_clusters_of_few_vectors(spark):
    few = table(spark, [(1, [0.5, 0.5]), (2, [-0.5, 0.0]), (None, [0.5, 0.25])])
    assert {r["distance"] for r in cluster(few, k=16, width=2).collect()} == {0}
    assert cluster(few.limit(0), width=2).count() == 0


def test_blocks_are_searched_exactly():
    rng = np.random.default_rng(5)
    for spread in (3, 10**8):       # many ties; products beyond the exact range of doubles
        vectors, ids = rng.integers(-spread, spread + 1, (700, 4)), rng.permutation(700)
        queries, own = vectors[:50], ids[:50]
        beat = np.full(50, np.iinfo(np.int64).min)
        row, found, scores = Blocks(vectors, ids).search(queries, own, beat, 6)
        for q in range(50):
            products = {int(i): int(s) for i, s in zip(ids, vectors @ queries[q]) if i != own[q]}
            expected = sorted(products.items(), key=lambda p: (-p[1], p[0]))[:6]
            assert list(zip(found[row == q], scores[row == q])) == expected


def test_exact_search_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(9, 8))
    floats = np.float32(centres[rng.integers(0, 9, 2500)] + rng.normal(size=(2500, 8)) * 0.2)
    floats[500:1300] = floats[0]
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(floats)]
    docs = table(spark, [*vectors, *odd_rows(5000, 8), (None, [1.0] * 8)])
    found = {}
    for r in search_exact(docs, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = np.floor(256 * floats.astype(np.float64)).astype(np.int64)
    assert sorted(found) == list(range(0, 2500, 50))
    for query, near in found.items():
        products = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(2500), -products)) if i != query][:5]
        assert near == [(n, i, products[i]) for n, i in enumerate(order, 1)]


def test_exact_search_of_small_tables(spark):
    few = table(spark, [(0, [0.5, 0.5]), (1, [0.5, 0.5]), (1, [1.0, 0.0]), (50, [-1.0, -1.0])])
    rows = search_exact(few, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 32768), (0, 2, 1, 32768), (0, 3, 50, -65536),
                                        (50, 1, 0, -65536), (50, 2, 1, -65536), (50, 3, 1, -65536)]
    assert search_exact(few.limit(0), F.col("vec_id") == 0).count() == 0
    assert search_exact(few.limit(1), F.col("vec_id") >= 0).count() == 0

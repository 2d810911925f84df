"""SimHash near-duplicates: fingerprints linked through a vantage-point tree.

Each text becomes a 64-bit fingerprint of its word shingles. Distinct fingerprints are dealt to
shards by a vantage-point tree: a node holds one fingerprint and a radius, and splits the others
by their Hamming distance to it. For two fingerprints at distance d there is always a point
half-way between them, so both reach that point's shard if each visits every shard within
``ceil(d / 2)`` bits of itself. The triangle inequality tells which branches that are, most of the
time only one, and no close pair is lost at a boundary. Inside a shard the distance to a second
vantage point prunes again before fingerprints are compared.

The tree is built from a sample of bounded size; it decides where fingerprints meet, never which
ones link. A shard above ``SHARD_ROWS`` is compared in blocks, as several tasks.

Defined cases: a null text counts as empty; a text without words has fingerprint zero, which links
like any other; a text with fewer words than a shingle is one shingle; a component is named by its
smallest id, or null when all its ids are null; rows that repeat a text share one fingerprint and
one component; an id that stands for several texts has a row, and a component, for each; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.row_choice import take_rows
from pitwall.llm.storage import read_table, stored

SAMPLE_ROWS = 1 << 14
SHARD_ROWS = 20_000
HASHES_AT_ONCE = 1 << 18


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The fingerprint as an unsigned number: each bit set in over half of the shingle hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # A-Z only, as bytes
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)))
                   ) if n > 1 or len(words) == words_per_shingle else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        block = np.fromiter(hashes, "<u8", min(HASHES_AT_ONCE, n - start))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_per_shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint, text_key): the 64 bits as a signed long, and a hash of the exact text."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, words_per_shingle) for t in texts), "<u8", len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"),
                       fingerprint(text_col).alias("fingerprint"), F.xxhash64(text_col).alias("text_key"))


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def build_tree(sample: np.ndarray, levels: int, first: int = 1):
    """A nested (vantage, radius, inside, outside); a leaf is the number of its shard."""
    if levels and len(sample) > 2:
        away = distance(sample, sample[0])
        inside = away <= np.median(away)
        if not inside.all():
            return (sample[0], int(away[inside].max()),
                    build_tree(sample[inside], levels - 1, 2 * first),
                    build_tree(sample[~inside], levels - 1, 2 * first + 1))
    return first


def shards_within(tree, prints: np.ndarray, reach: int, rows: np.ndarray | None = None
                  ) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, rows of ``prints`` that are within ``reach`` bits of a point of that shard)."""
    rows = np.arange(len(prints)) if rows is None else rows
    if isinstance(tree, int):
        yield tree, rows
        return
    vantage, radius, inside, outside = tree
    away = distance(prints[rows], vantage).astype(np.int64)
    yield from shards_within(inside, prints, reach, rows[away - reach <= radius])
    yield from shards_within(outside, prints, reach, rows[away + reach > radius])


def close_pairs(prints: np.ndarray, max_bits: int, at_once: int = 256
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs at most ``max_bits`` apart, each once, in blocks.

    Ordered by distance to a vantage point, a fingerprint can only be close to those whose
    distance differs by ``max_bits`` at most.
    """
    if len(prints) < 2:
        return
    away = distance(prints, prints[0]).astype(np.int64)
    order = np.argsort(away, kind="stable")
    away, ordered = away[order], prints[order]
    for start in range(0, len(ordered), at_once):
        stop = min(start + at_once, len(ordered))
        end = np.searchsorted(away, away[stop - 1] + max_bits, "right")
        i, j = np.nonzero(distance(ordered[start:stop, None], ordered[None, start:end]) <= max_bits)
        later = j > i
        yield order[start + i[later]], order[start + j[later]]


def spanning_links(nodes: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """One link from each connected node to the root of its tree, instead of every pair."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    for left, right in pairs:
        for a, b in zip(nodes[left].tolist(), nodes[right].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    joined = [(x, root(x)) for x in list(parent)]
    return pd.DataFrame([x for x in joined if x[0] != x[1]], columns=["a", "b"], dtype="int64")


def near_links(prints: DataFrame, max_bits: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (a, b) that connect all ``prints`` (node, fingerprint) within ``max_bits``.

    Fingerprints must be distinct and nodes non-null. ``prints`` is read several times.
    """
    n = prints.count()
    sample = np.array([r[0] for r in prints.select("fingerprint").orderBy(
        F.xxhash64("fingerprint")).limit(SAMPLE_ROWS).collect()], np.int64).view(np.uint64)
    tree = build_tree(sample, levels=max(0, int(np.ceil(np.log2(max(1, n / shard_rows))))))
    reach = (max_bits + 1) // 2

    def count_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = shards_within(tree, batch["fingerprint"].to_numpy().view(np.uint64), reach)
            yield pd.DataFrame([(k, len(rows)) for k, rows in found], columns=["shard", "n"])

    sizes = prints.select("fingerprint").mapInPandas(count_shards, "shard long, n long").groupBy(
        "shard").agg(F.sum("n").alias("n")).collect()  # one row per leaf of the tree
    blocks = {r["shard"]: -(-r["n"] // (2 * shard_rows)) for r in sizes}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A copy for every pair of blocks of its shard that a fingerprint belongs to."""
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for shard, rows in shards_within(tree, values, reach):
                k = max(1, blocks.get(shard, 1))
                own = ((values[rows] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(k)
                for other in range(k):
                    yield batch.iloc[rows].assign(
                        shard=shard, low=np.minimum(own, other).astype(np.int64),
                        high=np.maximum(own, other).astype(np.int64))

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        return spanning_links(shard["node"].to_numpy(),
                              close_pairs(shard["fingerprint"].to_numpy().view(np.uint64), max_bits))

    dealt = prints.mapInPandas(deal, "node long, fingerprint long, shard long, low long, high long")
    return dealt.groupBy("shard", "low", "high").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id, text_key."""
    prints = stored(fingerprints(docs, id_col, text_col, words_per_shingle), "simhash-fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
                      "simhash-distinct")
    labels = components(near_links(distinct.where("node is not null").select("node", "fingerprint"),
                                   max_bits))
    named = stored(distinct.join(labels, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")), "simhash-components")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id",
        "text_key")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    If that id stands for several different texts of the component, they all stay, and so do
    different texts of a component without any id. Of rows that repeat id and text, one stays.
    """
    rows = near_duplicates(docs, words_per_shingle=words_per_shingle, max_bits=max_bits)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).cast("int")
    decisions = rows.groupBy("doc_id", F.col("text_key").alias("row_key")).agg(
        F.max(kept).alias("copies"), F.count("*").alias("n_rows"))
    return take_rows(docs, decisions, F.xxhash64("text"))


def simhash_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with its fingerprint and its component of near-duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))

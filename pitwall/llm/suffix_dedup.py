"""Remove byte strings of a given length that occur more than once, over a whole corpus.

Every position where such a string could start is a window of ``length`` bytes. Equal windows have
the same least hash among the short strings inside them, so that hash says where windows can meet.
Neighbouring windows of a document mostly share it and travel together, as one stretch of text.

1. Stretches are counted by a digest. All windows of a stretch that occurs twice are repeated, and
   a stretch whose key nothing else has holds no repeated window.
2. What is left are stretches that are partly alike, or repeat windows of their own. Their texts are dealt to tasks by key, and a
   run-length index finds the repeated windows: the Burrows-Wheeler transform of a task's texts,
   kept as runs, with the longest match sampled at both ends of each run. Streaming over the text,
   the match length falls by one from byte to byte until the next sample.
3. A key with more text than one task should index is resolved by counting a hash of each window.

Only stretches are shuffled, and the texts of documents that hold a repeated or a partly repeated
one. Matches never cross documents. Defined cases: a null text counts as empty; texts shorter than
``length`` are never cut; rows that repeat an id are taken for copies of one document, and what
repeats in any of them is cut in all; a document without an id is matched against but not cut; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.key_filter import flag_members, key_filter
from pitwall.llm.storage import read_table, stored

LENGTH = 400
SEED_BYTES = 64             # the short strings inside a window, a power of two
STRETCH_WINDOWS = 4096      # longer stretches are cut
WINDOWS_AT_ONCE = 1 << 18
INDEX_BYTES = 1 << 20       # text that one task indexes at a time
CUT_BYTES = 1 << 22         # bytes of stretches that one batch holds
HOT_KEY_BYTES = 1 << 22     # text of one key beyond which windows are counted by hash
MIX = np.uint64(0x9E3779B97F4A7C15)
ROOT = 0xD6E8FEB86659FD93


def rolling_hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each ``width`` bytes, built by doubling; ``width`` is a power of two."""
    found, factor, span = raw.astype(np.uint64), ROOT, 1
    found += np.uint64(1)
    while span < width:
        longer = found[:-span] * np.uint64(factor)
        longer += found[span:]
        found, factor, span = longer, factor * factor % (1 << 64), 2 * span
    found *= MIX
    found ^= found >> np.uint64(31)
    return found


def window_keys(hashes: np.ndarray, spread: int) -> np.ndarray:
    """For each window, the least hash of the ``spread`` short strings inside it."""
    least, span = hashes, 1
    while 2 * span <= spread:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = spread - span
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def stretches_of(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(key, digest, first window, number of windows, periodic) of every run of windows with one key.

    A stretch can only repeat windows of its own if it holds the string behind its key twice.
    """
    raw, view = np.frombuffer(text, np.uint8), memoryview(text)
    width = min(SEED_BYTES, 1 << (length.bit_length() - 1))
    spread = length - width + 1
    for base in range(0, len(text) - length + 1, WINDOWS_AT_ONCE):
        hashes = rolling_hashes(raw[base:base + WINDOWS_AT_ONCE + length - 1], width)
        keys = window_keys(hashes, spread)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts = np.concatenate([[0], cuts, [len(keys)]])
        if (np.diff(starts) > STRETCH_WINDOWS).any():
            starts = np.concatenate([*(np.arange(a, b, STRETCH_WINDOWS) for a, b in
                                       zip(starts[:-1], starts[1:])), [len(keys)]])
        firsts = starts[:-1]
        for key, first, n in zip(keys[firsts], firsts.tolist(), np.diff(starts).tolist()):
            periodic = np.count_nonzero(hashes[first:first + n + spread - 1] == key) > 1
            first += base
            digest = xxhash.xxh3_64_intdigest(view[first:first + n + length - 1])
            yield int(key) - (1 << 63), digest - (1 << 63), first, n, int(periodic)


def stretches(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, unnamed, key, digest, first, n, periodic) of all documents.

    ``unnamed`` is a hash of the text of a document without an id, else null.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, unnamed, rows, owners = batch.column(0), batch.column(1), [], []
            for at, text in enumerate(batch.column(2)):
                before = len(rows)
                rows.extend(stretches_of((text.as_py() or "").encode("utf-8", "surrogatepass"), length))
                owners.append(np.full(len(rows) - before, at))
                if len(rows) > 200_000 or at == len(ids) - 1:
                    table, owner = np.array(rows, np.int64).reshape(-1, 5).T, pa.array(np.concatenate(owners))
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(owner), unnamed.take(owner), *(pa.array(c) for c in table)],
                        ["doc_id", "unnamed", "key", "digest", "first", "n", "periodic"])
                    rows, owners = [], []

    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed")
    return docs.select("doc_id", unnamed, "text").mapInArrow(
        cut, "doc_id long, unnamed long, key long, digest long, first long, n long, periodic long")


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """The suffix array by prefix doubling, and (width, ranks of all substrings of that width)."""
    n, width, levels = len(text), 1, []
    ranks = text.astype(np.int64)
    while True:
        levels.append((width, ranks.astype(np.int32)))
        joined = (ranks + 1) * (max(n, 256) + 2)
        joined[:max(0, n - width)] += ranks[width:] + 1
        order = np.argsort(joined, kind="stable")
        ordered = joined[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        ranks = np.empty(n, np.int64)
        ranks[order] = new
        width *= 2
        if new[-1] == n - 1:
            return order, levels


def common_prefix(levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of the suffixes at ``a`` and at ``b``, pairwise."""
    n = len(levels[0][1])
    total = np.zeros(len(a), np.int64)
    for width, ranks in reversed(levels):
        x, y = a + total, b + total
        inside = np.maximum(x, y) + width <= n
        total += width * (inside & (ranks[np.minimum(x, n - 1)] == ranks[np.minimum(y, n - 1)]))
    return total


class RunLengthIndex:
    """The run ends of a text's Burrows-Wheeler transform, each with the match to its neighbour."""

    def __init__(self, text: np.ndarray):
        order, levels = suffix_order(text)
        before = text[order - 1].astype(np.int64)
        before[order == 0] = -1
        ends = np.flatnonzero(before[1:] != before[:-1])  # the last rank of a run, but for the last run
        matches = common_prefix(levels, order[ends], order[ends + 1])
        self.size = len(text)
        self.samples = [self._by_position(np.append(order[ends + 1], order[0]), np.append(matches, 0)),
                        self._by_position(np.append(order[ends], order[-1]), np.append(matches, 0))]

    @staticmethod
    def _by_position(at: np.ndarray, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(at)
        return at[order], matches[order]

    def matching_statistics(self) -> np.ndarray:
        """For each position, the longest string from there that also starts elsewhere in the text.

        Inside a run, stepping one byte on shortens the match with the neighbouring suffix by one.
        """
        longest = np.zeros(self.size, np.int64)
        for at, matches in self.samples:
            lengths = np.diff(np.append(at, self.size))
            fallen = np.arange(at[0], self.size) - np.repeat(at, lengths)
            longest[at[0]:] = np.maximum(longest[at[0]:], np.repeat(matches, lengths) - fallen)
        return longest


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, whether the window at each position occurs elsewhere in these texts."""
    joined = np.concatenate([part for t in texts for part in (
        np.frombuffer(t, np.uint8).astype(np.int16) + 1, np.zeros(1, np.int16))])
    repeated = RunLengthIndex(joined).matching_statistics() >= length
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return [repeated[s:s + len(t) - length + 1] for s, t in zip(starts, texts)]


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def cut_texts(holders: DataFrame) -> DataFrame:
    """(doc_id, key, bytes, first, once, raw): the bytes of every stretch in ``cuts``, read off its document's text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, cuts = batch.columns
            bounds, names = cuts.offsets.to_numpy(), ["key", "bytes", "first", "once"]
            for at, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
                own = pa.RecordBatch.from_struct_array(cuts.values.slice(start, stop - start))
                text, firsts, sizes = memoryview(texts[at].as_buffer()), own["first"].to_numpy(), own["size"].to_numpy()
                parts = np.cumsum(sizes, dtype=np.int64) // CUT_BYTES    # a long text goes out in several batches
                edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(sizes)]
                for a, b in zip(edges[:-1], edges[1:]):
                    raw = pa.array([text[f:f + n] for f, n in zip(firsts[a:b], sizes[a:b])], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(ids[at], b - a), *(own[c].slice(a, b - a) for c in names), raw],
                        ["doc_id", *names, "raw"])

    return holders.select("doc_id", F.col("text").cast("binary"), "cuts").mapInArrow(
        cut, "doc_id long, key long, bytes long, first long, once boolean, raw binary")


def _index_ranges(length: int):
    def ranges(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for doc_id, first, once, windows in zip(group["doc_id"], group["first"], group["once"],
                                                repeated_windows(group["raw"].tolist(), length)):
            if once:  # else its windows are known already, or its document has no id
                found += [(doc_id, first + a, first + b) for a, b in zip(*runs(windows))]
        return pd.DataFrame(found, columns=["doc_id", "start", "stop"], dtype="int64")
    return ranges


def _window_hashes(length: int):
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                view = memoryview(row.raw)
                found = [xxhash.xxh3_64_intdigest(view[i:i + length]) - (1 << 63)
                         for i in range(len(view) - length + 1)]
                yield pd.DataFrame({"doc_id": row.doc_id, "once": row.once, "key": row.key,
                                    "window": found, "start": row.first + np.arange(len(found))})
    return hashes


def repeated_ranges(docs: DataFrame, length: int = LENGTH, hot_key_bytes: int = HOT_KEY_BYTES) -> DataFrame:
    """(doc_id, start, stop): windows that occur elsewhere, as half-open ranges of their starts.

    ``docs`` has doc_id and text. Ranges of a document don't overlap, but may adjoin.
    """
    every = stored(stretches(docs, length), "suffix-stretches")
    keys = every.groupBy("key").agg(
        F.count("*").alias("in_key"), (F.min("digest") != F.max("digest")).alias("differ"),
        (F.max("periodic") == 1).alias("own")).where("in_key > 1 or own")
    shared = stored(every.join(keys, "key"), "suffix-shared")
    # Grouping by key as well gives the join an exchange of its own, which can split a hot digest.
    copies = shared.groupBy("digest", "key").agg(
        F.count("*").alias("copies"), F.min(F.struct("unnamed", "doc_id", "first")).alias("at"),
        F.first("n").alias("n"), F.first(F.expr("differ or own")).alias("mixed"))
    copies = stored(copies, "suffix-copies")
    whole = shared.join(copies.where("copies > 1").select("digest", F.col("key").alias("same_key")),
                        "digest").where("key = same_key and doc_id is not null").select(
        "doc_id", F.col("first").alias("start"), (F.col("first") + F.col("n")).alias("stop"))

    # One text per distinct stretch, taken from a document that holds it, with an id if there is one.
    size = F.col("n") + length - 1
    mixed = copies.where("mixed")
    open_keys = mixed.groupBy("key").agg(F.sum(size).alias("bytes"), F.min("copies").alias("fewest")
                                         ).where("fewest = 1").select("key", "bytes")
    wanted = mixed.join(open_keys, "key").select(
        "at.doc_id", "at.unnamed", F.struct("key", "bytes", F.col("at.first").alias("first"), size.cast("int").alias("size"),
                              ((F.col("copies") == 1) & F.col("at.doc_id").isNotNull()).alias("once")).alias("cut"))
    wanted = stored(wanted.groupBy("doc_id", "unnamed").agg(F.collect_list("cut").alias("cuts")), "suffix-wanted")
    named = wanted.where("doc_id is not null").drop("unnamed")
    others = wanted.where("unnamed is not null").drop("doc_id")
    nameless = _with_any(docs.where("doc_id is null").select(F.xxhash64("text").alias("unnamed"), "text"), others,
                         key="unnamed").dropDuplicates(["unnamed"]).join(others, "unnamed")
    holders = _with_any(docs, named).join(named, "doc_id").select("doc_id", "text", "cuts").unionByName(
        nameless.select(F.lit(0).cast("long").alias("doc_id"), "text", "cuts"))  # never cut, so any id will do
    texts = stored(cut_texts(holders), "suffix-texts")

    few = texts.where(F.col("bytes") <= hot_key_bytes)
    total = few.agg(F.sum(F.octet_length("raw"))).first()[0] or 0
    parts = max(1, total // INDEX_BYTES)
    indexed = few.groupBy(F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part")).applyInPandas(
        _index_ranges(length), "doc_id long, start long, stop long")
    hashed = texts.where(F.col("bytes") > hot_key_bytes).mapInPandas(
        _window_hashes(length), "doc_id long, once boolean, key long, window long, start long")
    twice = hashed.groupBy("window", "key").count().where("count > 1").select(
        "window", F.col("key").alias("same_key"))
    counted = hashed.where("once").join(twice, "window").where("key = same_key").select(
        "doc_id", "start", (F.col("start") + 1).alias("stop"))
    return whole.unionByName(indexed).unionByName(counted)


def _with_any(docs: DataFrame, ids: DataFrame, flag: bool = True, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that may be (or, without ``flag``, surely aren't) among ``ids``."""
    marked = flag_members(docs, key, key_filter(ids, key), "_any")
    return marked.where(F.col("_any") if flag else ~F.col("_any")).drop("_any")


def cut_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                hot_key_bytes: int = HOT_KEY_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept (the bytes that are left)."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = stored(repeated_ranges(docs, length, hot_key_bytes).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("ranges")), "suffix-ranges")

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, ranges):
            raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            edges = np.zeros(len(raw) + 1, np.int32)
            for r in own if own is not None else ():
                edges[r["start"]] += 1
                edges[min(r["stop"] + length - 1, len(raw))] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            rows.append((int(gone.sum()), len(runs(gone)[0]), raw[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    touched = _with_any(docs, ranges).join(ranges, "doc_id", "left").select(
        "doc_id", n_bytes, cut("text", "ranges").alias("c")).select("doc_id", "n_bytes", "c.*")
    whole = _with_any(docs, ranges, flag=False).select(
        "doc_id", n_bytes, F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.encode("text", "UTF-8").alias("kept"))
    return touched.unionByName(whole)


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every row of ``documents`` without byte strings of 400 that occur elsewhere."""
    return cut_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

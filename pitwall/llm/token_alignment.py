"""Align the tokens of two tokenizers over the same texts, and rate each link by how common it is.

Vocabulary A is byte-level BPE, vocabulary B a SentencePiece model. Both encode a space and the text, so
their tokens cover the same bytes. Offsets at which tokens of both end cut them into groups; tokens
whose bytes overlap are linked.

Most groups are one token of each, often many in a row. There, the token ends of A and B agree along a
diagonal: ``a[i] == b[i + shift]``. Stretches of 1, 2, 4, ... ends are compared at the current shift
until one differs, and halved again to find the exact place, so a long run takes few comparisons.
The irregular group behind it is walked token by token, and its end gives the shift for the next run.

The count of a pair of ids is the number of documents in which it is linked. Documents keep their distinct
pairs beside them; only counted pairs are shuffled. The most frequent pairs, up to ``FREQUENT``, are looked
up in a table that every task holds, and the many rare ones by a join.

Defined cases: a null or empty text, and one that the tokens of A or B don't spell out (such as a text
with U+2581, which B reads as a space), has no tokens, and every figure is zero; strings of special
tokens are ordinary text; texts may have any length; rows that repeat an id or text count as documents of
their own; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.storage import read_table, stored

FILE_A, FILE_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level BPE cuts a text before merging; part of the vocabulary's definition.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{4096}")
FREQUENT = 1 << 20
STEPS = 8           # levels of frequency per doubling of the count
ROWS_AT_ONCE = 256
BYTES_AT_ONCE = 1 << 22


class ByteTokenizer:
    """Byte-level BPE from the JSON file of a tokenizer."""

    def __init__(self, file: bytes):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.plain = Tokenizer.from_str(file.decode())
        self.plain.encode_special_tokens = True
        described = json.loads(file)
        special = {t["content"] for t in described["added_tokens"]}
        # Printable bytes stand for themselves in the file, the others for characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        value = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
        ids = {t: i for t, i in described["model"]["vocab"].items() if t not in special}
        ranks = {bytes(value[c] for c in token): i for token, i in ids.items()}
        self.raw = [b""] * (max(described["model"]["vocab"].values()) + 1)
        for token, i in ranks.items():
            self.raw[i] = token
        self.fast = Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``. Every byte has a token, so they always spell it out."""
        if LONG_SPACE.search(text):  # the fast library's pattern can't take very long white space
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.int64)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


class PieceTokenizer:
    """A SentencePiece model that puts a space in front of a text."""

    def __init__(self, file: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=file)
        size = range(self.model.vocab_size())
        self.raw = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                    for i in size for p in [self.model.id_to_piece(i)]]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


def overlaps(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Positions in ``a`` and ``b`` of the tokens that overlap, in order.

    Both lists hold the ends of tokens that cover the same bytes.
    """
    left: list[int] = []
    right: list[int] = []
    i = j = 0
    n = len(a)
    while i < n:
        end_a, end_b = a[i], b[j]
        while end_a != end_b:       # an irregular group
            left.append(i)
            right.append(j)
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        start, shift = i, j - i
        i += 1
        width = 1
        while i < n and a[i:i + width] == b[i + shift:i + shift + width]:
            i += width
            width *= 2
        while width > 1 and i < n:
            width //= 2
            if a[i:i + width] == b[i + shift:i + shift + width]:
                i += width
        if i > n:
            i = n
        left += range(start, i)
        right += range(start + shift, i + shift)
        j = i + shift
    return left, right


class Aligner:
    """Encodes texts with both vocabularies and links the tokens."""

    def __init__(self, file_a: bytes, file_b: bytes):
        self.a, self.b = ByteTokenizer(file_a), PieceTokenizer(file_b)
        self.bytes_a, self.bytes_b = (np.array([len(r) for r in t.raw]) for t in (self.a, self.b))
        # Every id as text with what may follow it: another token of its side, or the end of that side.
        self.text_a = np.array([f"{i}{end}" for end in ",|" for i in range(len(self.a.raw))], object)
        self.text_b = np.array([f"{i}{end}" for end in ",;" for i in range(len(self.b.raw))], object)

    def align(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """n_a, n_b, n_groups, n_links, groups_sha256, distinct id pairs and how often each is linked."""
        nothing = np.zeros(0, np.int64)
        if not text:
            return 0, 0, 0, 0, "", nothing, nothing
        whole = " " + text
        ids_b = self.b.encode(text)
        if b"".join(map(self.b.raw.__getitem__, ids_b)) != whole.encode():
            return 0, 0, 0, 0, "", nothing, nothing
        ids_a, ids_b = self.a.encode(whole), np.frombuffer(array("q", ids_b), np.int64)
        ends_a, ends_b = self.bytes_a[ids_a].cumsum(), self.bytes_b[ids_b].cumsum()
        left, right = (np.frombuffer(array("q", x), np.int64) for x in overlaps(ends_a.tolist(), ends_b.tolist()))
        cut = ends_a[left] == ends_b[right]
        pairs, times = np.unique(ids_a[left] * len(self.b.raw) + ids_b[right], return_counts=True)
        groups = self.groups(ids_a, ids_b, left[cut], right[cut])
        return (len(ids_a), len(ids_b), int(cut.sum()), len(left), hashlib.sha256(groups.encode()).hexdigest(),
                pairs, times)

    def groups(self, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """The groups as text, ``a1,a2|b1;a3|b2``, from the positions of their last tokens."""
        text = np.empty(len(ids_a) + len(ids_b), object)
        ends_a, ends_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        ends_a[last_a] = ends_b[last_b] = 1
        # In front of a token stand those of its own side and the other side's earlier groups.
        before_a = np.concatenate([[0], last_b + 1])[ends_a.cumsum() - ends_a]
        before_b = (last_a + 1)[ends_b.cumsum() - ends_b]
        text[np.arange(len(ids_a)) + before_a] = self.text_a[ids_a + ends_a * len(self.a.raw)]
        text[np.arange(len(ids_b)) + before_b] = self.text_b[ids_b + ends_b * len(self.b.raw)]
        return "".join(text.tolist())[:-1]


@lru_cache(maxsize=1)
def aligner(file_a: bytes, file_b: bytes) -> Aligner:
    """Built once per process, not once per task."""
    return Aligner(file_a, file_b)


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = min(ROWS_AT_ONCE, max(1, len(batch) * BYTES_AT_ONCE // max(1, batch.nbytes)))
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values).astype(kind.to_pandas_dtype())))


def align_documents(docs: DataFrame, file_a: str, file_b: str, id_col: str = "doc_id", text_col: str = "text"
                    ) -> tuple[DataFrame, int]:
    """One row per document with its links, and the number of B's ids.

    The columns are row (a number of its own), doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs
    (distinct, as A's id times the number of B's ids plus B's id) and times (links of each pair).
    """
    with open(file_a, "rb") as a, open(file_b, "rb") as b:
        files = a.read(), b.read()
    sizes = [len(t.raw) for t in (aligner(*files).a, aligner(*files).b)]
    narrow = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                         F.col(text_col).alias("text"))
    kind, name = (pa.int32(), "int") if sizes[0] * sizes[1] < 2**31 else (pa.int64(), "long")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*files)
        for batch in _small_batches(batches):
            n_a, n_b, n_groups, n_links, digest, pairs, times = zip(*map(both.align, batch.column(2).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups, n_links)),
                 pa.array(digest), _lists(pairs, kind), _lists(times, pa.int32())],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    id_kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(align, f"row long, doc_id {id_kind}, n_a long, n_b long, n_groups long, n_links long, "
                             f"groups_sha256 string, pairs array<{name}>, times array<int>"), sizes[1]


def count_pairs(aligned: DataFrame, ids_b: int) -> DataFrame:
    """(pair, n_docs, best): documents that link a pair, and whether no pair of its A id has more."""
    counted = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count("*").alias("n_docs")), "linked-pairs")
    id_a = F.floor(F.col("pair") / ids_b).cast("int")
    highest = counted.groupBy(id_a.alias("id_a")).agg(F.max("n_docs").alias("highest"))
    # At most one row per id of A's vocabulary.
    return counted.join(F.broadcast(highest), id_a == F.col("id_a")).select(
        "pair", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best"))


def _frequent(pairs: DataFrame, most: int) -> DataFrame:
    """The pairs above the lowest frequency that leaves at most ``most`` of them."""
    level = F.floor(F.log2("n_docs") * STEPS)
    kept, least = 0, None
    for row in pairs.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        kept += row["count"]
        if kept > most:
            break
        least = row["level"]
    return pairs.where(level >= least) if least is not None else pairs.limit(0)


def rate_links(aligned: DataFrame, pairs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """One row per document: its figures, n_best and count_sum.

    ``n_best`` is the number of links whose pair is the most common one of its A id, ``count_sum`` the sum of
    the counts over all links.
    """
    known = _frequent(pairs, frequent).toArrow().sort_by("pair")
    table = aligned.sparkSession.sparkContext.broadcast(
        [known[c].to_numpy() for c in ("pair", "n_docs")] + [known["best"].to_numpy().astype(np.int64)])
    narrow = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times")
    figures = narrow.columns[:-2]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n_docs, best = table.value
        for batch in _small_batches(batches):
            pairs, times = (batch.column(c).flatten().to_numpy() for c in (7, 8))
            ends = np.concatenate([[0], batch.column(7).value_lengths().to_numpy().cumsum()])
            at = np.searchsorted(known, pairs)
            found = at < len(known)
            found[found] = known[at[found]] == pairs[found]
            at = at[found]

            def total(values: np.ndarray) -> np.ndarray:
                running = np.zeros(len(pairs) + 1, np.int64)
                running[1:][found] = values[at] * times[found]
                return np.diff(running.cumsum()[ends])

            rest_ends = np.concatenate([[0], (~found).cumsum()])[ends].astype(np.int32)
            rest = [pa.ListArray.from_arrays(rest_ends, pa.array(x[~found])) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:7], pa.array(total(best)), pa.array(total(n_docs)), *rest],
                [*figures, "n_best", "count_sum", "rest", "rest_times"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in narrow.schema[:-2])
    rated = stored(narrow.mapInArrow(look_up, f"{kinds}, n_best long, count_sum long, rest "
                                     f"{narrow.schema['pairs'].dataType.simpleString()}, rest_times array<int>"),
                   "rated-links")
    rare = rated.select("row", F.explode(F.arrays_zip("rest", "rest_times")).alias("link")).select(
        "row", F.col("link.rest").alias("pair"), F.col("link.rest_times").alias("times"))
    rare = rare.join(pairs, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("rare_sum"))
    return rated.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def compare_tokenizers(docs: DataFrame, file_a: str | None = None, file_b: str | None = None) -> DataFrame:
    """Every document's alignment between two vocabularies, with its links rated over all documents."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    aligned, ids_b = align_documents(docs, file_a or os.path.join(folder, FILE_A), file_b or os.path.join(folder, FILE_B))
    aligned = stored(aligned, "aligned-documents")
    return rate_links(aligned, stored(count_pairs(aligned, ids_b), "rated-pairs"))


def alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alignment of every whole text of ``documents``."""
    return compare_tokenizers(read_table(spark, tables_dir, "documents"))

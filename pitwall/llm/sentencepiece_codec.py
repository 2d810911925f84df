"""Encode and decode texts with the vocabulary of a SentencePiece BPE model.

A text is cut into words that carry their leading spaces as marks. The distinct new words of a
group of documents are sorted, so that they form a trie read depth-first: each word takes over the
forward states of the prefix it shares with the word before it, and only the rest is computed.

The state of a prefix is the last piece of its encoding. Among all pieces that could end there,
exactly one goes with the state in front of it: the one that merging would leave apart from the
piece before. That makes the forward pass give the same pieces as merging by score does, for every
prefix at once. A process remembers words across tasks: up to ``WORDS_KNOWN`` of them, and of as many older
ones those that keep coming.

Each document is encoded where it is; nothing is shuffled. Defined cases: a null text has no
pieces and decodes to an empty text; characters that no piece has become their UTF-8 bytes; the mark
character itself (U+2581) in a text decodes to a space, as in the original library; texts and
words may have any length; repeated rows are encoded each; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.storage import read_table

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
WORDS_KNOWN = 250_000
PAIRS_KNOWN = 250_000
ROWS_AT_ONCE = 1024
CHARS_AT_ONCE = 1 << 21


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceCodec:
    """The pieces of one model, with their scores, and what has been encoded so far."""

    def __init__(self, pieces: list[str], scores: list[float], special: set[int], byte_ids: list[int]):
        self.pieces, self.scores, self.special, self.byte_ids = pieces, scores, special, byte_ids
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special and i not in set(byte_ids)}
        # Every ending of a piece, with the piece's id or -1: reading backwards stops early.
        self.endings = {p[at:]: -1 for p in self.ids for at in range(1, len(p))} | self.ids
        # A line end that no piece contains ends a word, too, so that more words are alike.
        stop = "" if any("\n" in p for p in self.ids) else "\n"
        self.words = re.compile(f"{stop}|{MARK}*[^{MARK}{stop}]+|{MARK}+" if stop else
                                f"{MARK}*[^{MARK}]+|{MARK}+")
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.raw = [b"" if i in special else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        for value, i in enumerate(byte_ids):
            self.raw[i] = bytes([value])

    def __reduce__(self):
        return shared_codec, (tuple(self.pieces), tuple(self.scores), frozenset(self.special), tuple(self.byte_ids))

    @classmethod
    def load(cls, path: str) -> PieceCodec:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.vocab_size())
        return cls([model.id_to_piece(i) for i in every], [model.get_score(i) for i in every],
                   {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)},
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def merged(self, text: str) -> list[str]:
        """``text`` merged pair by pair, best score first, leftmost on a tie."""
        parts = list(text)
        while True:
            best = min(((-self.scores[i], at) for at in range(len(parts) - 1)
                        if (i := self.ids.get(parts[at] + parts[at + 1])) is not None), default=None)
            if best is None:
                return parts
            at = best[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether ``left`` (may be empty) and ``right`` are the encoding of their joined text."""
        found = self.apart.get((left, right))
        if found is None:
            if len(self.apart) >= PAIRS_KNOWN:
                self.apart.clear()
            found = self.merged(left + right) == ([left, right] if left else [right])
            self.apart[left, right] = found
        return found

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words in sorted order, reusing the states of shared prefixes."""
        before, last, path = "", [""], [None]  # path: (path before the piece, ids of the piece)
        endings, apart = self.endings, self.apart
        for word in sorted(words):
            shared = len(os.path.commonprefix((word, before)))
            del last[shared + 1:], path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                while start >= 0 and (i := endings.get(word[start:end])) is not None:
                    pair = last[start], word[start:end]
                    if i >= 0 and ((known := apart.get(pair)) or
                                   known is None and self.stay_apart(*pair)):
                        last.append(pair[1])
                        path.append((path[start], (i,)))
                        break
                    start -= 1
                else:  # no piece ends here: the character stands for itself
                    last.append("")
                    path.append((path[end - 1], [self.byte_ids[b] for b in word[end - 1].encode()]))
            parts, step = [], path[-1]
            while step:
                step, ids = step
                parts.append(ids)
            self.known[word] = tuple(chain.from_iterable(reversed(parts)))
            before = word

    def split(self, text: str | None) -> list[str]:
        return self.words.findall(MARK + text.replace(" ", MARK)) if text else []

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The piece ids of each text."""
        group: list[list[str]] = []
        chars = 0
        for at, text in enumerate(texts):
            group.append(self.split(text))
            chars += len(text or "")
            if chars >= CHARS_AT_ONCE or at == len(texts) - 1:
                words = set(chain.from_iterable(group))
                new = [word for word in words if word not in self.known]
                if len(self.known) + len(new) > WORDS_KNOWN:
                    self.older, self.known, new = self.known, {}, words
                self.known.update((word, self.older[word]) for word in new if word in self.older)
                self.learn(word for word in new if word not in self.older)
                for words in group:
                    yield np.fromiter(chain.from_iterable(map(self.known.__getitem__, words)), np.int32)
                group, chars = [], 0

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def shared_codec(pieces: tuple[str, ...], scores: tuple[float, ...], special: frozenset[int],
                 byte_ids: tuple[int, ...]) -> PieceCodec:
    """The process's codec: what it has learned in one task serves the next."""
    return PieceCodec(list(pieces), list(scores), set(special), list(byte_ids))


def encode_documents(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, token_ids, n_tokens, decodes (whether decoding gives the text)."""
    codec = PieceCodec.load(model_path or default_model())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, len(b), ROWS_AT_ONCE)):
            texts = batch.column(1).to_pylist()
            ids = list(codec.encode(texts))
            ends = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate([np.zeros(0, np.int32), *ids])
            same = [codec.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                 pa.array(np.diff(ends), pa.int64()), pa.array(same, pa.bool_())],
                ["doc_id", "token_ids", "n_tokens", "decodes"])

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(encode, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, "
                             "token_ids array<int>, n_tokens long, decodes boolean")


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, text) from (doc_id, token_ids)."""
    codec = PieceCodec.load(model_path or default_model())

    @F.udf("string", useArrow=True)
    def text_of(ids):
        return codec.decode(ids)

    return encoded.select("doc_id", text_of("token_ids").alias("text"))


def tokens_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of every whole text of ``documents``, checked by decoding them."""
    return encode_documents(read_table(spark, tables_dir, "documents"))

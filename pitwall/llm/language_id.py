"""Language identification by a bidirectional gated recurrent network over UTF-8 bytes.

The network reads a text in windows of ``WINDOW`` bytes, in both directions, and gives every
byte position a probability for each language. A document's probabilities are the mean over
all positions of its whole text. It is trained in numpy by backpropagation through time on the
driver, from at most ``ROWS_PER_LANGUAGE`` labelled documents per language, each with
``WINDOWS_PER_ROW`` windows from anywhere in its text; the weights are a few hundred kilobytes.
Prediction runs where the documents are and shuffles nothing.

Defined cases: a null text, or one without a letter, is ``und`` with score 0; rows without a
language aren't trained on; without any labelled row every document is ``und``; an empty table
gives an empty result; a null id counts as held out; rows that repeat are predicted each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import read_table

WINDOW = 64
HIDDEN = 8
ROWS_PER_LANGUAGE = 1000
WINDOWS_PER_ROW = 4
WINDOWS_AT_ONCE = 4096
HOLD = 30.0  # update-gate input of byte 0: the state passes over padding unchanged


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


@dataclass
class Direction:
    """One reading direction. The first axis of ``table`` and ``recur`` is update, reset, candidate."""

    table: np.ndarray    # (3, 256, hidden): what each byte adds to the gates
    recur: np.ndarray    # (3, hidden, hidden): what the state adds
    out: np.ndarray      # (languages, hidden)

    @classmethod
    def new(cls, rng: np.random.Generator, languages: int, hidden: int) -> Direction:
        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        made = cls(draw(3, 256, hidden), draw(3, hidden, hidden), draw(languages, hidden))
        made.table[0, 0] = HOLD
        return made

    def run(self, steps: list[np.ndarray], keep: list | None = None):
        """Yield the output scores (languages, windows) of each step; ``keep`` gets the states."""
        shape, work = (len(steps[0]), self.recur.shape[1]), None
        state, scores = np.zeros(shape, np.float32), np.empty((len(self.out), shape[0]), np.float32)
        for step in steps:
            if work is None or keep is not None:  # arrays are used again unless they are kept
                work = [np.empty(shape, np.float32) for _ in range(6)]
            own, update, reset, fresh, given, after = work
            for kind, gate in enumerate((update, reset)):
                np.matmul(state, self.recur[kind], out=gate)
                gate += self.table[kind].take(step, axis=0, out=given, mode="clip")
                _sigmoid(gate)
            np.matmul(state, self.recur[2], out=own)
            self.table[2].take(step, axis=0, out=fresh, mode="clip")
            fresh += np.multiply(reset, own, out=given)
            np.tanh(fresh, out=fresh)
            if keep is not None:
                keep.append((state, update, reset, fresh, own))
            np.subtract(state, fresh, out=after)
            after *= update
            after += fresh
            state, work[5] = after, state
            yield np.matmul(self.out, state.T, out=scores)

    def gradients(self, steps: list[np.ndarray], keep: list, errors: list[np.ndarray]) -> list[np.ndarray]:
        """Backpropagation through time; ``errors`` are the gradients of the scores per step."""
        d_recur, d_out, inputs = np.zeros_like(self.recur), np.zeros_like(self.out), []
        d_state = np.zeros_like(keep[0][0])
        for (before, update, reset, fresh, own), error in zip(reversed(keep), reversed(errors)):
            d_out += error @ (fresh + update * (before - fresh))
            d_state = d_state + error.T @ self.out
            d_fresh = d_state * (1 - update) * (1 - fresh * fresh)
            d_update = d_state * (before - fresh) * update * (1 - update)
            d_reset = d_fresh * own * reset * (1 - reset)
            inputs.append(np.stack([d_update, d_reset, d_fresh]))
            through = np.stack([d_update, d_reset, d_fresh * reset])
            d_recur += before.T @ through
            d_state = d_state * update + (through @ self.recur.transpose(0, 2, 1)).sum(axis=0)
        which, parts = np.concatenate(steps[::-1]), np.concatenate(inputs, axis=1)
        d_table = np.stack([[np.bincount(which, column, 256) for column in part.T] for part in parts])
        d_table[:, :, 0] = 0
        return [d_table.transpose(0, 2, 1).astype(np.float32), d_recur, d_out]


@dataclass
class ByteTagger:
    """Labels every byte of a window with a probability per language."""

    languages: list[str]
    forward: Direction
    backward: Direction

    def label(self, windows: np.ndarray, keep: tuple[list, list] | None = None) -> np.ndarray:
        """(positions, languages, windows) probabilities of an array (windows, positions)."""
        steps = list(windows.T.astype(np.intp))
        scores = np.empty((len(steps), len(self.languages), len(windows)), np.float32)
        for at, score in enumerate(self.forward.run(steps, keep and keep[0])):
            scores[at] = score
        for at, score in enumerate(self.backward.run(steps[::-1], keep and keep[1])):
            scores[len(steps) - 1 - at] += score
        np.exp(scores, out=scores)  # states lie in (-1, 1), so scores stay small
        scores /= np.add.reduce(scores, axis=1, keepdims=True)
        return scores

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """(documents, languages): the mean probabilities over all bytes of each text."""
        counts = np.array([-(-len(t) // WINDOW) for t in texts])
        joined = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts))
        windows = np.frombuffer(joined, np.uint8).reshape(-1, WINDOW)
        owner = np.repeat(np.arange(len(texts)), counts)
        total = np.zeros((len(self.languages), len(texts)))
        for start in range(0, len(windows), WINDOWS_AT_ONCE):
            block = windows[start:start + WINDOWS_AT_ONCE]
            sums = np.einsum("tcb,bt->cb", self.label(block), (block != 0).astype(np.float32))
            for language, row in enumerate(sums):
                total[language] += np.bincount(owner[start:start + len(block)], row, len(texts))
        return (total / np.maximum(total.sum(axis=0), 1e-9)).T


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], hidden: int = HIDDEN,
          batches: int = 300, batch_rows: int = 256, rate: float = 0.02, seed: int = 5) -> ByteTagger:
    """Fit on windows (rows, WINDOW) of bytes; every batch has as many rows of each language."""
    rng = np.random.default_rng(seed)
    model = ByteTagger(languages, Direction.new(rng, len(languages), hidden),
                       Direction.new(rng, len(languages), hidden))
    weights = [w for d in (model.forward, model.backward) for w in (d.table, d.recur, d.out)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    rows_of = [np.flatnonzero(labels == k) for k in range(len(languages))]
    for t in range(1, batches + 1):
        truth = rng.integers(len(languages), size=batch_rows)
        block = windows[[rng.choice(rows_of[k]) for k in truth]]
        keep: tuple[list, list] = ([], [])
        errors = model.label(block, keep)
        errors[:, truth, np.arange(batch_rows)] -= 1
        errors *= (block.T != 0)[:, None] / np.float32(block.size)
        steps, errors = list(np.ascontiguousarray(block.T)), list(errors)
        found = (model.forward.gradients(steps, keep[0], errors)
                 + model.backward.gradients(steps[::-1], keep[1], errors[::-1]))
        step = rate * min(1.0, 2 * (1 - t / (batches + 1)))
        for w, g, m, v in zip(weights, found, first, second):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= step * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return model


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the ids, never trained on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(True))


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        rows_per_language: int = ROWS_PER_LANGUAGE) -> ByteTagger | None:
    """Train on the labelled documents that aren't held out; None if there are none."""
    raw, key = F.encode(text_col, "UTF-8"), F.xxhash64(id_col, F.lit("train"))
    spread = F.greatest(F.octet_length(text_col) - WINDOW + 1, F.lit(1))
    cuts = [F.substring(raw, (F.pmod(F.xxhash64(id_col, F.lit(k)), spread) + 1).cast("int"),
                        F.lit(WINDOW)) for k in range(WINDOWS_PER_ROW)]
    rows = docs.where(~held_out(id_col) & F.col(lang_col).isNotNull() & has_letter(F.col(text_col))
                      ).select(F.col(lang_col).alias("lang"), key.alias("key"), F.array(*cuts).alias("cuts"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    sample = rows.withColumn("place", place).where(F.col("place") <= rows_per_language).orderBy(
        "lang", "place").select("lang", "cuts").collect()
    if not sample:
        return None
    languages = sorted({r["lang"] for r in sample})
    cut = b"".join(bytes(c).ljust(WINDOW, b"\0") for r in sample for c in r["cuts"])
    labels = np.repeat([languages.index(r["lang"]) for r in sample], WINDOWS_PER_ROW)
    return train(np.frombuffer(cut, np.uint8).reshape(-1, WINDOW), labels, languages)


def predict(docs: DataFrame, model: ByteTagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with one more column ``_language``: a struct of lang and score."""
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn("_language", unknown)

    @F.pandas_udf("lang string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        found = model.documents([(t or "").encode("utf-8", "surrogatepass") for t in texts])
        return pd.DataFrame({"lang": np.array(model.languages, object)[found.argmax(axis=1)],
                             "score": np.clip(found.max(axis=1), 0.0, 1.0)})

    return docs.withColumn("_language", F.when(has_letter(F.col(text_col)), language(text_col)
                                               ).otherwise(unknown))


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             lang_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score."""
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return predict(narrow, fit(docs, id_col, text_col, lang_col)).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("_language.lang").alias("lang_pred"),
        F.col("_language.score").alias("score"))


def keep_identified(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """``docs`` without the documents whose language can't be told.

    Without labelled rows to learn from, every document that has a letter is kept.
    """
    model = fit(docs)
    if model is None:
        return docs.where(has_letter(F.col("text")))
    told = predict(docs.select(F.struct("*").alias("row")), model, "row.text")  # columns of docs may have any name
    return told.where((F.col("_language.lang") != "und") & (F.col("_language.score") >= min_score)
                      ).select("row.*")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every whole text of ``documents``."""
    return identify(read_table(spark, tables_dir, "documents"))

"""Document quality from the text and from where it was found, by hierarchical empirical Bayes.

A logistic classifier over a few text statistics, fitted on all labelled documents that aren't held
out, gives each document a probability of being good. Summed per host and per path, these make the
sites' own rates. A host's rate is shrunk toward the rate of all documents, a path's toward its
host's. How strongly follows from how much the rates of sites differ beyond chance, so a site with few
documents says little. A document's log-odds are moved by how far its path is from the rate of all,
with the document itself left out.

Defined cases: a null text counts as empty, and so is not good; null hosts and paths are sites of their
own; labels that are null aren't learned from; without labels of both kinds every document is as good
as the share of labels says (1 without any); repeated rows are scored each; an empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.storage import read_table, stored

KEEP_FROM = 0.5
SURE = 1e-4  # probabilities stay this far from 0 and 1
FEATURES = ["log_words", "word_length", "distinct_share", "symbol_share", "digit_share", "upper_share", "line_share"]


def text_statistics(text: Column) -> list[Column]:
    """The columns of ``FEATURES``."""
    text = F.coalesce(text, F.lit(""))
    chars, words = F.greatest(F.length(text), F.lit(1)), F.split(F.trim(text), r"\s+")
    n = F.size(words)

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    values = [F.log1p(n.cast("double")), chars / n, F.size(F.array_distinct(words)) / F.pow(n, F.lit(0.9)),
              share(r"[^\p{L}\p{N}\s]"), share(r"\d"), share(r"\p{Lu}"), share(r"\n")]
    return [v.cast("double").alias(name) for v, name in zip(values, FEATURES)]


def held_out(id_col: str = "doc_id") -> Column:
    return F.coalesce(F.pmod(F.xxhash64(F.col(id_col), F.lit("quality")), F.lit(5)) == 0, F.lit(True))


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(SURE)), F.lit(1 - SURE))
    return F.log(p / (1 - p))


def classify(described: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``text_quality``, the classifier's probability, to rows with ``FEATURES``."""
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    learned = described.where(~F.col("held_out")).join(known, "doc_id")
    state = learned.agg(F.avg("quality").alias("rate"), F.count_distinct("quality").alias("kinds")).first()
    if state["kinds"] < 2:
        return described.withColumn("text_quality", F.lit(1.0 if state["rate"] is None else state["rate"]))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="quality", regParam=1e-3, maxIter=50).fit(assembler.transform(learned))
    return model.transform(assembler.transform(described)).withColumn(
        "text_quality", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def prior_strength(sites: DataFrame, rate: Column) -> Column:
    """How many documents the prior of a site is worth, by the method of moments.

    ``sites`` has n and good. The more rates differ beyond chance, the less the prior is worth.
    """
    chance = rate * (1 - rate)
    spread = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - rate, 2)) - chance * (F.count("*") - 1)
    room = F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n")
    least = F.greatest(chance * 1e-4, F.lit(1e-9))
    between = F.when(room > 0, F.greatest(spread / room, least)).otherwise(least)
    return F.greatest(chance / between - 1, F.lit(1.0))


def score_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, host, path, held_out, text_quality, path_rate, quality, kept."""
    described = stored(docs.select(F.col(id_col).alias("doc_id"), host.cast("string").alias("host"),
                                   path.cast("string").alias("path"), held_out(id_col).alias("held_out"),
                                   *text_statistics(F.col(text_col))), "quality-features")
    scored = stored(classify(described, labels).drop(*FEATURES), "quality-scores")
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_quality").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    rate = F.lit(total if total is not None else 1.0)
    strengths = [table.agg(prior_strength(table, rate)).first()[0] or 1.0 for table in (hosts, paths)]

    sites = paths.alias("p").join(hosts.alias("h"), F.col("p.host").eqNullSafe(F.col("h.host"))).select(
        "p.host", "p.path", F.col("p.n").alias("path_n"), F.col("p.good").alias("path_good"),
        F.col("h.n").alias("host_n"), F.col("h.good").alias("host_good"))
    own = F.col("text_quality")
    host_rate = (F.col("host_good") - own + strengths[0] * rate) / (F.col("host_n") - 1 + strengths[0])
    path_rate = (F.col("path_good") - own + strengths[1] * host_rate) / (F.col("path_n") - 1 + strengths[1])
    log_odds = _log_odds(own) + _log_odds(path_rate) - _log_odds(rate)
    return scored.alias("d").join(sites.alias("s"), F.col("d.host").eqNullSafe(F.col("s.host"))
                                  & F.col("d.path").eqNullSafe(F.col("s.path"))).select(
        "doc_id", "d.host", "d.path", "held_out", "text_quality", path_rate.alias("path_rate"),
        (1 / (1 + F.exp(-log_odds))).alias("quality")).withColumn("kept", F.col("quality") >= KEEP_FROM)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every row of ``documents``.

    Documents name a source but no path, so a source's languages stand for its paths.
    """
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                         F.col("source"), F.col("lang"))

"""The win classifier: category encoding, input assembly, boosted trees and scoring.

The model takes six unscaled numeric inputs and three categories (driver, team, event name). A category
enters as the value's win rate (see ``win_rates``), so the trees see nine inputs, however many drivers,
teams and events there are, and are fitted on every training row. MLlib's tree learner visits every input
of every row: with a slot per driver its work would grow with rows x drivers.

``one_hot`` and ``assemble_features`` give the categories as one-hot blocks in text order instead, where a
value never seen in training is all zeros.

Trees: 100 rounds of depth-3 boosting with learning rate 0.1 and seed 42, log loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.config import ensure_checkpoint_dir
from pitwall.operators.win_rates import RATE_INPUTS, CategoryRates, attach_earlier_rates, count_by_date
from pitwall.operators.windows import ordered_frames

# Labelled rows per task while the trees are fitted.
ROWS_PER_TASK = 200_000
# Text standing in for a missing category: it sorts after every other text, so a missing value
# is its own category placed after all named ones.
MISSING_CATEGORY = "\uffff"

LABEL = "winner"
PROB = "win_prob"


@dataclass(frozen=True)
class TreeParams:
    """Boosting parameters: 100 rounds of depth-3 trees, learning rate 0.1, seed 42."""
    max_iter: int = 100
    max_depth: int = 3
    step_size: float = 0.1
    seed: int = 42
    max_bins: int = 256


def _filled(c: str) -> str:
    return f"_cat_{c}"


def _index(c: str) -> str:
    return f"_idx_{c}"


def _onehot(c: str) -> str:
    return f"_ohe_{c}"


def category_slots(train: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """One-hot layout of each category: its block width and the slot of each row's value.

    Slots follow text order (code points, case-sensitive); a NULL category, when present in
    training, takes the last slot. Values never seen in training get a NULL slot (all zeros).
    """
    feats = schemas.CATEGORY_INPUTS

    def long_form(df: DataFrame, with_key: bool) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                          for c in feats])
        cols = [*key] if with_key else []
        return df.select(*cols, F.explode(pairs).alias("_p")).select(
            *cols, "_p.feature", "_p.value")

    vocab = long_form(train, False).distinct().withColumn("_null", F.col("value").isNull())
    numbered = ordered_frames(vocab, ["feature"], ["_null", "value"], 1, lambda w: {}, [],
                              seq_col="_seq")
    widths = vocab.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("width"))
    slots = numbered.select("feature", "value", (F.col("_seq") - 1).alias("slot"))
    # One row per category: joined by shuffle, all rows would meet in as many tasks.
    out = long_form(rows, True).join(F.broadcast(widths), "feature", "left")
    joined = out.join(slots.withColumnRenamed("feature", "_f").withColumnRenamed("value", "_v"),
                      (out["feature"] == F.col("_f")) & out["value"].eqNullSafe(F.col("_v")),
                      "left")
    return joined.select(*key, "feature", "value",
                         F.coalesce("width", F.lit(0)).alias("width"), F.col("slot").cast("int"))


def fit_encoders(train: DataFrame) -> PipelineModel:
    """Fit the category encoders and the input assembler on the training rows."""
    fill = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"coalesce({c}, '{MISSING_CATEGORY}') AS {_filled(c)}" for c in schemas.CATEGORY_INPUTS)
        + " FROM __THIS__")
    filled = fill.transform(train)
    stages = [fill, *(StringIndexer(
        inputCol=_filled(c), outputCol=_index(c), stringOrderType="alphabetAsc",
        handleInvalid="keep").fit(filled.select(_filled(c))) for c in schemas.CATEGORY_INPUTS)]
    indexed = PipelineModel(stages=stages).transform(train)
    # The indexer maps values unseen in training to its last index; dropping the last one-hot
    # slot makes them all zeros, and every block has one slot per training value.
    stages.append(OneHotEncoder(
        inputCols=[_index(c) for c in schemas.CATEGORY_INPUTS],
        outputCols=[_onehot(c) for c in schemas.CATEGORY_INPUTS],
        dropLast=True, handleInvalid="error").fit(indexed))
    inputs = [*schemas.NUMERIC_INPUTS, *[_onehot(c) for c in schemas.CATEGORY_INPUTS]]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error"))
    return PipelineModel(stages=stages)


def input_width(encoders: PipelineModel) -> int:
    """Length of the vectors that ``fit_encoders`` assembles: the numeric inputs and a slot per training value."""
    one_hot = next(s for s in encoders.stages if isinstance(s, OneHotEncoderModel))
    return len(schemas.NUMERIC_INPUTS) + sum(n - 1 for n in one_hot.categorySizes)


def model_inputs(rows: DataFrame) -> DataFrame:
    """The nine inputs with numeric columns as doubles, ready for the pipeline."""
    return rows.withColumns({c: F.col(c).cast("double") for c in schemas.NUMERIC_INPUTS})


def assemble_features(train: DataFrame, rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the encoders on ``train`` and return them with ``rows`` assembled into ``features``."""
    prefix = fit_encoders(model_inputs(train))
    return prefix, prefix.transform(model_inputs(rows))


def fit_sample(train: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """About ``max_rows`` rows spread over the whole split by a hash of the row; all, if fewer."""
    share = min(1.0, max_rows / max(1, train.count()))
    slots = 1 << 30
    place = F.pmod(F.xxhash64(*train.columns, F.lit(seed)), F.lit(slots))
    return train.where(place < int(share * slots))


def fit_gbt(train: DataFrame, params: TreeParams = TreeParams(), max_fit_rows: int | None = None
            ) -> PipelineModel:
    """Fit boosted trees on labelled training rows (label ``winner``) with their ``Date``.

    All rows are fitted on, unless ``max_fit_rows`` asks for a sample of them.
    """
    train = model_inputs(train).select(*schemas.MODEL_INPUTS, "Date", LABEL)
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    counts = count_by_date(train, F.lit(True)).checkpoint()
    rates = CategoryRates.of(counts)
    if max_fit_rows is not None:
        train = fit_sample(train, max_fit_rows, params.seed)
    n_rows = counts.where(F.col("feature") == schemas.CATEGORY_INPUTS[0]).agg(F.sum("n")).first()[0] or 0
    assembler = VectorAssembler(inputCols=[*schemas.NUMERIC_INPUTS, *RATE_INPUTS.values()], outputCol="features",
                                handleInvalid="error")
    # Each round of boosting runs several short stages, so tasks are few and large.
    tasks = max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK)
    points = assembler.transform(attach_earlier_rates(train, counts)).select(
        "features", F.col(LABEL).cast("double").alias(LABEL)).coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trees = GBTClassifier(
            labelCol=LABEL, featuresCol="features", maxIter=params.max_iter,
            maxDepth=params.max_depth, stepSize=params.step_size, seed=params.seed,
            maxBins=params.max_bins, lossType="logistic", subsamplingRate=1.0,
            featureSubsetStrategy="all", minInstancesPerNode=1).fit(points)
    finally:
        points.unpersist()
    return PipelineModel(stages=[rates, assembler, trees])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``win_prob``, the class-1 probability of each row on its own (not normalised)."""
    before = rows.columns
    scored = model.transform(model_inputs(rows))
    prob = vector_to_array(F.col("probability"))[1]
    out = scored.withColumn(PROB, prob)
    return out.select(*[c for c in before if c != PROB], PROB)

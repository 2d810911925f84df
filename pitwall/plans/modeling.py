"""Training, evaluation and scoring jobs over a folder of landed tables.

Training writes the feature table into the bundle first and trains from the table read back,
so the long window lineage is computed once and the fit reads plain Parquet. Scoring jobs load
the committed bundle and never train; ``ensure_bundle`` trains one where none is complete.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.config import new_run_path, shared_path, stable_key
from pitwall.operators import metrics, model, ranking, scenarios, serving, splits, win_rates
from pitwall.operators import features as feats
from pitwall.operators import results as res
from pitwall.operators.quality import request_status
from pitwall.plans import history
from pitwall.sources import bundle as bundles
from pitwall.sources import sinks
from pitwall.sources.tables import Tables

RACE = schemas.RACE_KEY
ROW_KEY = [*RACE, "driver_id"]


def default_bundle_root(spark: SparkSession, root: str, test_year_start: int | None = None) -> str:
    """Where the bundle trained from ``root`` lives by default, below the shared folder."""
    key = stable_key(os.path.abspath(root) if "://" not in root else root, test_year_start)
    return shared_path(spark, "bundles", key)


# -- training ------------------------------------------------------------------------------

def _columns_for_scoring(*extra: str) -> list[str]:
    """Row key, the nine model inputs and ``extra``, each once."""
    return list(dict.fromkeys([*ROW_KEY, *schemas.MODEL_INPUTS, *extra]))


def evaluate(scored_test: DataFrame, n_train: DataFrame) -> DataFrame:
    """One row: n_train, n_test, accuracy at 0.5 and exact pooled ROC-AUC."""
    acc = metrics.accuracy(scored_test)
    auc = metrics.roc_auc(scored_test).select("roc_auc")
    return (n_train.crossJoin(acc).crossJoin(auc)
            .select("n_train", "n_test", "accuracy", "roc_auc"))


def fit_and_evaluate(features: DataFrame, test_year_start: int | None = None,
                     params: model.TreeParams = model.TreeParams()
                     ) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on the chronological train split only; returns model, metrics and scored test rows."""
    split = splits.chronological_split(features, test_year_start)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    fitted = model.fit_gbt(train, params)
    scored = model.score(fitted, test.select(*_columns_for_scoring("Date", "winner")))
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    return fitted, evaluate(scored, n_train), scored


def train_and_evaluate(spark: SparkSession, root: str, test_year_start: int | None = None,
                       bundle_root: str | None = None,
                       params: model.TreeParams = model.TreeParams()) -> DataFrame:
    """Build features, fit the win classifier, save the bundle and return hold-out metrics."""
    bundle_root = bundle_root or default_bundle_root(spark, root, test_year_start)
    writer = bundles.BundleWriter(spark, bundle_root)
    table = writer.write_features(history.features_plan(spark, root))
    fitted, report, _ = fit_and_evaluate(table, test_year_start, params)
    writer.write_model(fitted)
    writer.write_columns()
    writer.commit()
    return spark.createDataFrame(report.collect(), report.schema)


def ensure_bundle(spark: SparkSession, root: str, bundle_root: str | None = None,
                  test_year_start: int | None = None) -> bundles.ModelBundle:
    """Load the committed bundle, training one first when none exists."""
    bundle_root = bundle_root or default_bundle_root(spark, root, test_year_start)
    try:
        return bundles.load_bundle(spark, bundle_root)
    except bundles.BundleError:
        train_and_evaluate(spark, root, test_year_start, bundle_root)
        return bundles.load_bundle(spark, bundle_root)


def train_job(spark: SparkSession, root: str, train_start: int | None = None,
              train_end: int | None = None, test_year_start: int | None = None,
              force_train: bool = False, reuse_model: bool = False,
              bundle_root: str | None = None, out: str | None = None) -> DataFrame:
    """Train or reuse, as the command-line entry decides; one row describing what happened.

    ``force_train`` trains; otherwise ``reuse_model`` trains only when no complete bundle
    exists; otherwise it trains when both seasons are given and loads when not.
    """
    bundle_root = bundle_root or default_bundle_root(spark, root, test_year_start)
    if force_train:
        need = True
    elif reuse_model:
        need = not bundles.bundle_complete(spark, bundle_root)
    else:
        need = train_start is not None and train_end is not None
    if need:
        if train_start is None or train_end is None:
            raise ValueError("training needs both train_start and train_end")
        t = Tables(spark, root)
        results = res.build_results(t.results(train_start, train_end),
                                    t.schedule(train_start, train_end))
        written = sinks.write_results(spark, results, out or new_run_path(spark, "results"))
        writer = bundles.BundleWriter(spark, bundle_root)
        table = writer.write_features(feats.build_features(written))
        fitted, report, _ = fit_and_evaluate(table, test_year_start)
        writer.write_model(fitted)
        writer.write_columns()
        writer.commit()
        row = report.crossJoin(table.agg(F.count(F.lit(1)).alias("n_feature_rows"))).first()
        data = [(True, row["n_feature_rows"], row["accuracy"], row["roc_auc"])]
    else:
        loaded = bundles.load_bundle(spark, bundle_root)
        data = [(False, loaded.features.count(), None, None)]
    return spark.createDataFrame(
        data, "trained boolean, n_feature_rows bigint, accuracy double, roc_auc double")


def model_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Save a bundle, load it back and describe its three parts."""
    loaded = ensure_bundle(spark, root)
    stages = [type(s).__name__ for s in loaded.model.stages]
    n = loaded.features.count()
    return spark.createDataFrame(
        [(stages, n, loaded.columns)],
        "model_stages array<string>, n_feature_rows bigint, columns array<string>")


# -- encodings and trees ---------------------------------------------------------------------

def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """One-hot slots of driver, team and event name, learned on the date-split train rows."""
    table = sinks.write_features(spark, history.features_plan(spark, root), new_run_path(spark, "slot_features"))
    train = splits.split_by_date(table).where(F.col("split") == "train")
    return model.category_slots(train, table, ROW_KEY)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Every feature row with its assembled input vector (six numerics, three one-hot blocks)."""
    # Cutoff, encoders and rows all read the features, so they are computed once.
    table = sinks.write_features(spark, history.features_plan(spark, root), new_run_path(spark, "input_features"))
    train = splits.split_by_date(table).where(F.col("split") == "train")
    encoders, assembled = model.assemble_features(train, table)
    width = model.input_width(encoders)
    # The vectors stay sparse. Their column says how wide they are, without a name for every slot: each
    # written file would repeat the names.
    return assembled.select(*ROW_KEY, F.col("features").alias("features", metadata={"ml_attr": {"num_attrs": width}}),
                            F.lit(width).alias("width"))


def earlier_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each feature row's driver, team and event with the win rate of their earlier training rows."""
    # Cutoff, counts and rows all read the features, so they are computed once, in the columns in use.
    table = history.features_plan(spark, root).select(*ROW_KEY, "Date", "team", "EventName", "winner").checkpoint()
    return win_rates.earlier_win_rates(splits.split_by_date(table), ROW_KEY)


# Reference SQL (DuckDB dialect) of the job above.
EARLIER_WIN_RATES_SQL = f"""
WITH split_rows AS ({history.SPLIT_BY_DATE_SQL}),
all_rows AS (
    SELECT f.*, s.split FROM ({feats.BUILD_FEATURES_SQL}) f
    JOIN split_rows s USING (series_id, Year, Round, driver_id)
),
pairs AS (
    SELECT series_id, Year, Round, driver_id, Date, split, winner, 'driver_id' AS feature, driver_id AS value
    FROM all_rows
    UNION ALL SELECT series_id, Year, Round, driver_id, Date, split, winner, 'team', team FROM all_rows
    UNION ALL SELECT series_id, Year, Round, driver_id, Date, split, winner, 'EventName', EventName FROM all_rows
)
SELECT series_id, Year, Round, driver_id, feature, value,
       count(CASE WHEN split = 'train' THEN 1 END) OVER earlier AS n_earlier,
       avg(CASE WHEN split = 'train' THEN winner END) OVER earlier AS win_rate
FROM pairs
WINDOW earlier AS (PARTITION BY feature, value ORDER BY Date
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def fit_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Fit the trees on the default train split; one row per tree with its weight and size."""
    loaded = ensure_bundle(spark, root)
    trees = loaded.model.stages[-1]
    rows = [(i, float(w), t.numNodes, t.depth)
            for i, (w, t) in enumerate(zip(trees.treeWeights, trees.trees))]
    return spark.createDataFrame(rows, "tree int, weight double, num_nodes int, depth int")


# -- scoring -------------------------------------------------------------------------------

def score_entrants(spark: SparkSession, root: str) -> DataFrame:
    """Win probability of every serving row with a grid slot, one row at a time."""
    loaded = ensure_bundle(spark, root)
    rows = history.serving_features(spark, root, loaded.features)
    scored = model.score(loaded.model, rows.where(F.col("grid_pos").isNotNull()))
    return scored.select(*ROW_KEY, "win_prob")


def valid_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    status = request_status(t.requests(), t.raw_schedule(), t.scenarios(), t.results())
    return status.where(F.col("reason").isNull()).select("request_id", *RACE, "scenario_id")


def _scenario_rows(spark: SparkSession, root: str, features: DataFrame, requests: DataFrame,
                   stage: str = "edits") -> DataFrame:
    """Serving rows of each distinct (race, scenario) requested, with the scenario applied.

    ``stage`` is how far the scenario goes: "weights", "overrides" or "edits". Requests that
    repeat a race and scenario share one set of rows and one scoring pass; rows are expanded
    to requests only at the end.
    """
    t = Tables(spark, root)
    rows = history.serving_features(spark, root, features)
    combos = requests.select(*RACE, "scenario_id").distinct()
    per_combo = scenarios.keep_originals(rows.join(combos, RACE, "inner"))
    out = scenarios.apply_weights(per_combo, scenarios.scenario_weights(t.scenarios()))
    if stage in ("overrides", "edits"):
        out = scenarios.apply_overrides(out, t.overrides())
    if stage == "edits":
        out = scenarios.replace_features(out, t.edits())
    return out


def _stage_for_requests(spark: SparkSession, root: str, stage: str) -> DataFrame:
    requests = valid_requests(spark, root)
    rows = _scenario_rows(spark, root, history.features_plan(spark, root), requests, stage)
    return attach_requests(rows, requests)


def scenario_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each valid request's entrants with inputs scaled by the scenario's weights."""
    out = _stage_for_requests(spark, root, "weights")
    return out.select("request_id", "driver_id", *schemas.NUMERIC_INPUTS)


def apply_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Weighted entrants with the scenario's manual overrides applied."""
    out = _stage_for_requests(spark, root, "overrides")
    return out.select("request_id", "driver_id", "drv_abbr", "drv_name", "team", "Status",
                      "points", *schemas.NUMERIC_INPUTS, "n_overrides")


def replace_features(spark: SparkSession, root: str) -> DataFrame:
    """Weighted and overridden entrants with the scenario's table edits applied."""
    out = _stage_for_requests(spark, root, "edits")
    return out.select("request_id", "driver_id", *schemas.NUMERIC_INPUTS, "edited")


def ranked_scenarios(spark: SparkSession, root: str, requests: DataFrame, whatif: bool,
                     bundle_root: str | None = None) -> DataFrame:
    """Score and rank each distinct (race, scenario) of ``requests`` with the saved bundle.

    Scoring never trains: a bundle that is missing, or lacks a part, is an error.
    """
    loaded = bundles.load_bundle(spark, bundle_root or default_bundle_root(spark, root))
    rows = _scenario_rows(spark, root, loaded.features, requests,
                          "edits" if whatif else "weights")
    scored = model.score(loaded.model, rows)
    return ranking.rank_entrants(scored, [*scenarios.ORIGINAL_RACE, "scenario_id"])


def attach_requests(ranked: DataFrame, requests: DataFrame) -> DataFrame:
    """Attach ranked (race, scenario) rows to every request of that race and scenario."""
    req = requests.select("request_id", *[F.col(c).alias(f"_r_{c}") for c in RACE],
                          F.col("scenario_id").alias("_r_sid"))
    cond = ([F.col(o) == F.col(f"_r_{c}") for o, c in zip(scenarios.ORIGINAL_RACE, RACE)]
            + [F.col("scenario_id").eqNullSafe(F.col("_r_sid"))])
    return ranked.join(req, cond, "inner").drop(*[f"_r_{c}" for c in RACE], "_r_sid")


def predict_race(spark: SparkSession, root: str, bundle_root: str | None = None) -> DataFrame:
    """Ranked leaderboard of every valid request under its scenario's weights."""
    requests = valid_requests(spark, root)
    ranked = ranked_scenarios(spark, root, requests, whatif=False, bundle_root=bundle_root)
    out = attach_requests(ranked, requests)
    return out.select("request_id", "rank", "driver_id", "drv_abbr", "team", "grid_pos",
                      "win_prob")


def predict_whatif(spark: SparkSession, root: str, bundle_root: str | None = None) -> DataFrame:
    """Full ranked prediction table of every valid request under weights, overrides, edits."""
    requests = valid_requests(spark, root)
    ranked = ranked_scenarios(spark, root, requests, whatif=True, bundle_root=bundle_root)
    out = attach_requests(ranked, requests)
    return out.select("request_id", "scenario_id", "rank", "win_prob", *schemas.SERVING_COLUMNS)


def scenario_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Top pick of every servable race under every scenario's weights (and unit weights).

    The output is races x scenarios by definition; the scenario table is joined to the
    entrants as a product because every entrant meets every scenario.
    """
    t = Tables(spark, root)
    loaded = ensure_bundle(spark, root)
    rows = history.serving_features(spark, root, loaded.features)
    bad = rows.where(F.col("grid_pos").isNull()).select(*RACE).distinct()
    rows = rows.join(bad, RACE, "left_anti")
    weights = scenarios.scenario_weights(t.scenarios())
    unit = spark.createDataFrame([(None, 1.0, 1.0, 1.0)],
                                 "scenario_id string, w_grid double, w_form double, w_team double")
    all_weights = weights.unionByName(unit)
    weight_rows = all_weights.select(F.col("scenario_id").alias("_sid"), *scenarios.WEIGHTS)
    swept = rows.crossJoin(weight_rows)
    scaled = swept.withColumns({c: F.col(c) * F.col(w)
                                for c, w in scenarios.WEIGHTED_INPUTS.items()})
    scored = model.score(loaded.model, scaled.drop(*scenarios.WEIGHTS))
    best = F.min_by(F.struct("driver_id", "win_prob"),
                    F.struct(F.col("win_prob").isNull(), -F.col("win_prob"), F.col("driver_id")))
    per_pair = scored.groupBy(*RACE, "_sid").agg(
        F.count(F.lit(1)).alias("n_entrants"), best.alias("_top"))
    return per_pair.select(*RACE, F.col("_sid").alias("scenario_id"), "n_entrants",
                           F.col("_top.driver_id").alias("top_driver_id"),
                           F.col("_top.win_prob").alias("top_win_prob"))


# -- evaluation jobs -----------------------------------------------------------------------

def hold_out_rows(spark: SparkSession, root: str, test_year_start: int | None = None
                  ) -> tuple[PipelineModel, DataFrame]:
    """The trained model and the hold-out rows of its feature table."""
    loaded = ensure_bundle(spark, root, test_year_start=test_year_start)
    split = splits.chronological_split(loaded.features, test_year_start)
    return loaded.model, split.where(F.col("split") == "test").select(
        *_columns_for_scoring("winner"))


def metrics_by_season(spark: SparkSession, root: str, test_year_start: int | None = None
                      ) -> DataFrame:
    """Hold-out accuracy and ROC-AUC of the trained model per test season."""
    scored = model.score(*hold_out_rows(spark, root, test_year_start))
    acc = scored.groupBy("Year").agg(
        F.count(F.lit(1)).alias("n_test"), F.sum("winner").cast("long").alias("n_winners"),
        F.avg((metrics.predicted_class("win_prob") == F.col("winner")).cast("double"))
        .alias("accuracy"))
    auc = metrics.roc_auc(scored, by=["Year"]).select("Year", "roc_auc")
    return acc.join(auc, "Year").select("Year", "n_test", "n_winners", "accuracy", "roc_auc")


def walk_forward_evaluation(spark: SparkSession, root: str, first_test_year: int = 2018
                            ) -> DataFrame:
    """Season by season: train on all earlier seasons, test on the next one."""
    writer_path = new_run_path(spark, "walk_forward")
    table = sinks.write_features(spark, history.features_plan(spark, root), writer_path)
    years = [r[0] for r in table.where(F.col("Year") >= first_test_year)
             .select("Year").distinct().orderBy("Year").collect()]
    reports = []
    for y in years:
        upto = table.where(F.col("Year") <= y)
        _, report, _ = fit_and_evaluate(upto, y)
        reports.append(report.select(F.lit(y).alias("Year"), "*").first())
    return spark.createDataFrame(
        [tuple(r) for r in reports],
        "Year int, n_train bigint, n_test bigint, accuracy double, roc_auc double")


def backtest_races(spark: SparkSession, root: str, test_year_start: int = 2024) -> DataFrame:
    """Per test-season race: the model's top pick, where the winner ranked, probability sum.

    Entrants carry point-in-time features, so each race is scored only from earlier history.
    """
    t = Tables(spark, root)
    clean = history.clean_results(spark, root)
    table = sinks.write_features(spark, feats.build_features(clean),
                                 new_run_path(spark, "backtest_features"))
    train = table.where(F.col("Year") < test_year_start)
    fitted = model.fit_gbt(train)
    races = clean.where(F.col("Year") >= test_year_start).select(*RACE).distinct()
    current = res.current_results(t.results(), t.schedule()).join(races, RACE, "left_semi")
    entrants = serving.as_of_features(current, table, keep_event=True)
    entrants = entrants.where(F.col("grid_pos").isNotNull())
    scored = model.score(fitted, entrants)
    ranked = ranking.rank_entrants(scored, RACE)
    winners = clean.where(F.col("finish_pos") == 1).select(*ROW_KEY, F.lit(True).alias("_won"))
    flagged = ranked.join(winners, ROW_KEY, "left")
    per_race = flagged.groupBy(*RACE).agg(
        F.min(F.when(F.col("_won"), F.col("rank"))).alias("winner_rank"),
        F.sum("win_prob").alias("prob_sum"),
        F.min_by(F.struct("driver_id", "win_prob"), "rank").alias("_top"))
    return per_race.select(*RACE, F.col("_top.driver_id").alias("top_driver_id"),
                           F.col("_top.win_prob").alias("top_win_prob"),
                           F.col("winner_rank").cast("int"), "prob_sum")



def train_all_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Retrain from every season present in the landed results (forced training)."""
    span = Tables(spark, root).results().agg(F.min("Year"), F.max("Year")).first()
    return train_job(spark, root, train_start=span[0], train_end=span[1], force_train=True)


# -- reference SQL (DuckDB dialect) of the scenario stages, used by the tests ----------------

def _scenario_sql() -> dict[str, str]:
    from pitwall.plans.history import VALIDATE_REQUESTS_SQL, _SERVING, _with

    fields = {f.name: f.dataType for f in _serving_types()}
    numeric = [c for c, t in fields.items() if t in ("double", "int", "bigint")]
    parse = {
        c: ("o.value" if fields[c] == "string"
            else "CAST(try_cast(trim(o.value) AS DOUBLE) AS "
                 + {"double": "DOUBLE", "int": "INTEGER", "bigint": "BIGINT"}[fields[c]] + ")"
            if c in numeric else "try_cast(trim(o.value) AS DATE)")
        for c in fields
    }
    cols = ", ".join(
        f"max(CASE WHEN o.\"column\" = '{c}' THEN {parse[c]} END) AS ov_{c}" for c in fields)
    hits = " + ".join(
        f"count(CASE WHEN o.\"column\" = '{c}' AND {parse[c]} IS NOT NULL THEN 1 END)"
        for c in fields)
    ctes = _with(*_SERVING, f"""
rejected AS ({VALIDATE_REQUESTS_SQL}),
valid AS (
    SELECT * FROM score_requests WHERE request_id NOT IN (SELECT request_id FROM rejected)
),
weighted AS (
    SELECT v.request_id, v.scenario_id, s.drv_abbr AS orig_abbr, s.* EXCLUDE (is_rookie,
               is_new_team, n_imputed, grid_pos, roll_avg_finish_3, roll_avg_grid_3,
               roll_wins_5, prev_points, team_form_3),
           s.grid_pos * coalesce(w.w_grid, 1.0) AS grid_pos,
           s.roll_avg_finish_3 * coalesce(w.w_form, 1.0) AS roll_avg_finish_3,
           s.roll_avg_grid_3 * coalesce(w.w_form, 1.0) AS roll_avg_grid_3,
           s.roll_wins_5 * coalesce(w.w_form, 1.0) AS roll_wins_5,
           s.prev_points * coalesce(w.w_form, 1.0) AS prev_points,
           s.team_form_3 * coalesce(w.w_team, 1.0) AS team_form_3
    FROM valid v JOIN serving s USING (series_id, Year, Round)
    LEFT JOIN scenarios w ON w.scenario_id = v.scenario_id
),
ov AS (
    SELECT o.scenario_id, o.drv_abbr, {cols}, {hits} AS n_overrides
    FROM (SELECT DISTINCT * FROM scenario_overrides) o GROUP BY ALL
),
overridden AS (
    SELECT w.request_id, w.scenario_id, w.orig_abbr,
           {", ".join(f"CASE WHEN ov.ov_{c} IS NOT NULL THEN ov.ov_{c} ELSE w.{c} END AS {c}"
                      for c in fields)},
           coalesce(ov.n_overrides, 0) AS n_overrides
    FROM weighted w LEFT JOIN ov ON ov.scenario_id = w.scenario_id
        AND ov.drv_abbr = w.orig_abbr
),
edit AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY scenario_id, series_id, Year, Round, drv_abbr
        ORDER BY edited_at DESC, edit_id DESC) AS rn FROM feature_edits) WHERE rn = 1
),
edited AS (
    SELECT o.request_id, o.driver_id,
           {", ".join(f"coalesce(e.{c}, o.{c}) AS {c}" for c in schemas.NUMERIC_INPUTS)},
           e.edit_id IS NOT NULL AS edited
    FROM overridden o LEFT JOIN edit e ON e.scenario_id = o.scenario_id
        AND e.series_id = o.series_id AND e.Year = o.Year AND e.Round = o.Round
        AND e.drv_abbr = o.orig_abbr
)""")
    return {
        "scenario_weights": ctes + "SELECT request_id, driver_id, "
        + ", ".join(schemas.NUMERIC_INPUTS) + " FROM weighted",
        "apply_overrides": ctes + "SELECT request_id, driver_id, drv_abbr, drv_name, team, "
        "Status, points, " + ", ".join(schemas.NUMERIC_INPUTS)
        + ", CAST(n_overrides AS INTEGER) AS n_overrides FROM overridden",
        "replace_features": ctes + "SELECT * FROM edited",
    }


def _serving_types() -> list:
    from pyspark.sql import types as T

    from pitwall.sources.sinks import _TYPES

    types = {**_TYPES, "Position": T.DoubleType(), "grid_pos": T.DoubleType()}

    class Field:
        def __init__(self, name, dtype):
            self.name, self.dataType = name, dtype.simpleString()

    return [Field(c, types[c]) for c in schemas.SERVING_COLUMNS]


SCENARIO_STAGE_SQL = _scenario_sql()
SCENARIO_WEIGHTS_SQL = SCENARIO_STAGE_SQL["scenario_weights"]
APPLY_OVERRIDES_SQL = SCENARIO_STAGE_SQL["apply_overrides"]
REPLACE_FEATURES_SQL = SCENARIO_STAGE_SQL["replace_features"]

"""Model jobs: the time split, the expected-goals model and its coefficients.

Model inputs are checkpointed to the session's shared checkpoint folder before
fitting, so the many passes of an optimiser read a materialised table and a
lost executor recomputes from there rather than from the raw event scan.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.functions.market import market_favourite
from matchlab.functions.stats import NORMAL_975, chi2_sf, normal_two_sided_p
from matchlab.ml import logistic as lg
from matchlab.ml.categories import category_steps
from matchlab.ml.diagnostics import vif_table
from matchlab.ml.shots import XG_FEATURES, located_shots, with_time_split, xg_features
from matchlab.operators import market as mk
from matchlab.operators import shots as so
from matchlab.operators.matches import time_positions
from matchlab.session import cut_lineage, scratch_path, sized_for_fitting
from matchlab.sources.tables import load_current_matches, load_events, read_table

XG_C = 1.0


def split_shots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model shots with features and their 80/20 time split, materialised once."""
    events = load_events(spark, base_dir, "match_id", "is_shot", "is_goal", "x", "y", "qualifiers")
    rows = cut_lineage(xg_features(located_shots(events, load_current_matches(spark, base_dir))))
    return sized_for_fitting(with_time_split(rows, "shot_id"))


def time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each located shot marked 'train' (earliest 80% in time order) or 'test'."""
    return split_shots(spark, base_dir).select(F.col("shot_id").alias("id"), "split")


def fit_xg(train: DataFrame, c: float = XG_C, weight: str | None = None) -> PipelineModel:
    """The expected-goals pipeline: median fill, population scaling, L2 logistic."""
    return lg.fit_logistic(train, XG_FEATURES, "is_goal", c=c, weight=weight, exact_median=False)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """shot_id, match_id, is_goal, xg and predicted (xg >= 0.5) for ``rows``."""
    scored = model.transform(rows)
    xg = lg.positive_probability(scored)
    return scored.select("shot_id", "match_id", "is_goal", xg.alias("xg"),
                         (xg >= 0.5).cast("int").alias("predicted"))


def evaluation(scored: DataFrame) -> dict:
    """Test-set metrics of scored shots: AUC, log loss, Brier, threshold scores."""
    forecast = scored.select(F.col("xg").alias("p"), F.col("is_goal").alias("y"))
    metrics = {}
    for frame in (mk.roc_auc(forecast), mk.probability_metrics(forecast), mk.threshold_metrics(forecast)):
        metrics.update(frame.first().asDict())
    return metrics


def train_xg_model(spark: SparkSession, base_dir: str, out_dir: str | None = None):
    """Fit on the earliest 80% of shots, save the pipeline and test metrics, return (model, test scores)."""
    shots = split_shots(spark, base_dir)
    model = fit_xg(shots.where(F.col("split") == "train"))
    test = score(model, shots.where(F.col("split") == "test"))
    out_dir = out_dir or scratch_path(spark, "xg-model")
    model.write().save(f"{out_dir}/pipeline")
    metrics = evaluation(test)
    spark.createDataFrame([(json.dumps(metrics, default=str),)], "metrics STRING").coalesce(1).write.mode(
        "errorifexists").text(f"{out_dir}/test_metrics")
    return model, test


def load_xg_model(path: str) -> PipelineModel:
    """Reload a saved expected-goals pipeline (preprocessing and model) for scoring."""
    return PipelineModel.load(f"{path.rstrip('/')}/pipeline")


def xg_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected-goals probability and 0/1 prediction of every test shot."""
    return train_xg_model(spark, base_dir)[1]


def coefficient_table(model: PipelineModel, features: list[str]) -> list[tuple[str, float, float]]:
    """(term, coefficient, odds ratio) rows of a fitted binary logistic pipeline."""
    lr = lg.last_stage(model)
    coefs = [float(v) for v in lr.coefficients.toArray()]
    rows = [(f, w, math.exp(w)) for f, w in zip(features, coefs)]
    rows.append(("intercept", float(lr.intercept), math.exp(float(lr.intercept))))
    return rows


def xg_model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised coefficients and odds ratios of the expected-goals model."""
    shots = split_shots(spark, base_dir)
    model = fit_xg(shots.where(F.col("split") == "train"))
    return spark.createDataFrame(coefficient_table(model, XG_FEATURES),
                                 "term STRING, coefficient DOUBLE, odds_ratio DOUBLE")


VIF_COLUMNS = ["hs", "hst", "hc", "hf", "hy", "hr"]
HOME_GOALS_FEATURES = ["hs", "hst", "hc", "hf", "hy", "hr"]
ODDS = ["b365h", "b365d", "b365a"]
# Shot features of the full logit: geometry, big chance, pressure, build-up and first touch.
FULL_SHOT_FEATURES = ["distance", "angle", "big_chance", "defensive_pressure", "buildup_passes",
                      "buildup_unique_players", "buildup_decentralized", "first_touch"]


def impute_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main-bookmaker odds filled with training medians and standardised by training statistics.

    Training rows are the earliest 80% of current matches in time order.
    """
    matches = load_current_matches(spark, base_dir)
    positions = time_positions(matches)
    n = positions.count()
    rows = matches.join(positions, "match_id")
    train = rows.where(F.col("position") < int(0.8 * n))
    step = lg.scaling_transformer(lg.training_scaling(train, ODDS))
    return step.transform(rows).select("match_id", *[F.col(f"{c}{lg.SCALED_SUFFIX}").alias(f"z_{c}") for c in ODDS])


def vif(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance inflation factor and severity band of each home match statistic."""
    rows = vif_table(load_current_matches(spark, base_dir), VIF_COLUMNS)
    return spark.createDataFrame(rows, "feature STRING, vif DOUBLE, band STRING")


def home_goals_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS of home goals on same-match home statistics: coefficients, in-sample R^2 and RMSE."""
    cols = HOME_GOALS_FEATURES + ["fthg"]
    m = load_current_matches(spark, base_dir).dropna(subset=cols).select(*cols)
    model = lg.fit_linear(m, HOME_GOALS_FEATURES, "fthg")
    lr = lg.last_stage(model)
    rows = [("intercept", float(lr.intercept))]
    rows += [(f, float(w)) for f, w in zip(HOME_GOALS_FEATURES, lr.coefficients.toArray())]
    rows += [("r2", float(lr.summary.r2)), ("rmse", float(lr.summary.rootMeanSquaredError))]
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE")


def full_shot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model shots with the four xG features plus defensive pressure and build-up, and the time split."""
    events = read_table(spark, base_dir, "match_events")
    base = split_shots(spark, base_dir)
    pressure = so.defensive_pressure(events).withColumnRenamed("id", "shot_id")
    buildup = so.buildup_window(events).withColumnRenamed("id", "shot_id")
    return sized_for_fitting(base.join(pressure, "shot_id", "left").join(buildup, "shot_id", "left"))


def logit_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpenalised logit of goal on raw shot features of the training shots, with inference.

    Per term: coefficient, standard error, z, two-sided p and 95% interval;
    per model (on every row): n, log-likelihood, null log-likelihood,
    McFadden R^2 and the likelihood-ratio p-value.
    """
    train = full_shot_features(spark, base_dir).where(F.col("split") == "train")
    data = VectorAssembler(inputCols=FULL_SHOT_FEATURES, outputCol="features").transform(
        train.select(*FULL_SHOT_FEATURES, F.col("is_goal").cast("double").alias("label")))
    glr = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=100, tol=1e-10, regParam=0.0)
    model = glr.fit(data)
    s = model.summary
    names = FULL_SHOT_FEATURES + ["intercept"]
    estimates = [float(v) for v in model.coefficients.toArray()] + [float(model.intercept)]
    ses = [float(v) for v in s.coefficientStandardErrors]
    ll, ll0 = -s.deviance / 2.0, -s.nullDeviance / 2.0
    df_model = len(FULL_SHOT_FEATURES)
    llr_p = chi2_sf(s.nullDeviance - s.deviance, df_model)
    rows = []
    for name, b, se in zip(names, estimates, ses):
        z = b / se if se > 0 else float("nan")
        rows.append((name, b, se, z, normal_two_sided_p(z), b - NORMAL_975 * se, b + NORMAL_975 * se,
                     int(s.numInstances), ll, ll0, 1.0 - ll / ll0 if ll0 else None, llr_p))
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE, std_error DOUBLE, z DOUBLE, "
                                       "p_value DOUBLE, ci_low DOUBLE, ci_high DOUBLE, n BIGINT, "
                                       "log_likelihood DOUBLE, null_log_likelihood DOUBLE, "
                                       "mcfadden_r2 DOUBLE, llr_p_value DOUBLE")


def result_labels(train: DataFrame) -> list[str]:
    """The match results that occur, in the order of their labels."""
    return sorted(r.ftr for r in train.select("ftr").distinct().collect())


def labelled(rows: DataFrame, labels: list[str]) -> DataFrame:
    """``rows`` with ``label``, the place of ``ftr`` in ``labels``."""
    return rows.withColumn("label", (F.array_position(F.array(*map(F.lit, labels)), F.col("ftr")) - 1).cast("double"))


def saved_result_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Home, draw and away probabilities of the latest 20% of matches, from a model of the earlier ones.

    The model knows the main bookmaker's odds and the referee. Fill values,
    scaling, referees and coefficients are saved as one pipeline to ``out_dir``, by
    default a fresh folder under the session's checkpoint folder, and the forecast
    comes from the reloaded pipeline. A referee unknown to it adds nothing.
    """
    matches = load_current_matches(spark, base_dir).select("match_id", "match_date", "ftr", "referee", *ODDS)
    positions = time_positions(matches)
    cut = int(0.8 * positions.count())
    rows = sized_for_fitting(matches.join(positions, "match_id"))
    train, later = rows.where(F.col("position") < cut), rows.where(F.col("position") >= cut).drop("ftr")
    labels = result_labels(train)
    share = {r: F.lit(0.0) for r in "HDA"}
    if not labels:
        return later.limit(0).select("match_id", *[p.alias(f"prob_{r.lower()}") for r, p in share.items()])
    if len(labels) == 1:
        return later.select("match_id", *[F.lit(float(r == labels[0])).alias(f"prob_{r.lower()}") for r in "HDA"])
    known = train.agg(*[F.count(c).alias(c) for c in ODDS]).first()
    steps = category_steps(train, "referee", "referees")
    model = lg.fit_logistic(labelled(train, labels), [c for c in ODDS if known[c]], "label", family="multinomial",
                            unscaled=["referees"] if steps else [], first=steps)
    out_dir = out_dir or scratch_path(spark, "result-model")
    model.write().save(out_dir)
    chance = vector_to_array(F.col("probability"))
    share |= {r: chance[i] for i, r in enumerate(labels)}
    return PipelineModel.load(out_dir).transform(later).select("match_id", *[share[r].alias(f"prob_{r.lower()}") for r in "HDA"])


def core_models_in_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training scores of the home-goals and the result model, fitted on all matches, beside the market's.

    Per model: the matches it used, its metric and score. Matches with a missing
    value in a model's columns are left out of that model; the market is scored on
    those of the result model.
    """
    matches = load_current_matches(spark, base_dir)
    goals = sized_for_fitting(matches.select(*HOME_GOALS_FEATURES, "fthg").dropna())
    results = sized_for_fitting(matches.select(*ODDS, "ftr").dropna())
    n_goals, n_results = goals.count(), results.count()
    error = lg.last_stage(lg.fit_linear(goals, HOME_GOALS_FEATURES, "fthg")).summary.meanSquaredError if n_goals else None
    labels = result_labels(results)
    hits = None
    if len(labels) > 1:
        model = lg.fit_logistic(labelled(results, labels), ODDS, "label", scale=False, family="multinomial")
        hits = model.transform(labelled(results, labels)).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    elif labels:
        hits = 1.0
    shortest = market_favourite(*[-F.col(c) for c in ODDS])
    market = results.agg(F.avg((shortest == F.col("ftr")).cast("double"))).first()[0]
    rows = [("linear", n_goals, "mse", error), ("logistic", n_results, "accuracy", hits), ("market", n_results, "accuracy", market)]
    return spark.createDataFrame(rows, "model string, n long, metric string, score double")

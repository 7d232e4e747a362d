"""Model evaluation jobs: calibrated xG variants, walk-forward match models and the feature-block search.

Every fit reads a checkpointed table. Independent fits (folds, feature sets)
are submitted from a small thread pool: Spark runs the jobs of one session
concurrently, so many small fits share the cluster instead of queueing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlab.functions.market import market_favourite
from matchlab.ml import logistic as lg
from matchlab.operators import market as mk
from matchlab.operators import matches as mo
from matchlab.operators.ordering import time_blocks
from matchlab.plans import features as fe
from matchlab.plans.models import FULL_SHOT_FEATURES, full_shot_features
from matchlab.session import cut_lineage, sized_for_fitting
from matchlab.sources.tables import load_current_matches

CALIBRATION_FOLDS = 5
FOLDS = 5
PARALLEL_FITS = 4
CLIP = 1e-15
RESULT_CLASSES = ["A", "D", "H"]
RESULT_ITER = 3000


# Expected-goals variants -------------------------------------------------------------------------

def margin() -> Column:
    """The binary logistic's linear score w.x + b, from a scored frame."""
    return vector_to_array(F.col("rawPrediction"))[1]


def platt_fit(margins: DataFrame):
    """Platt scaling of held-out margins: an unpenalised logistic with smoothed targets.

    Targets are (N+ + 1) / (N+ + 2) for goals and 1 / (N- + 2) for misses. A
    soft target t is fitted exactly by two weighted rows (label 1 with weight
    t, label 0 with weight 1 - t).
    """
    counts = {r["is_goal"]: r["count"] for r in margins.groupBy("is_goal").count().collect()}
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    hi, lo = (pos + 1.0) / (pos + 2.0), 1.0 / (neg + 2.0)
    t = F.when(F.col("is_goal") == 1, F.lit(hi)).otherwise(F.lit(lo))
    doubled = margins.select("margin", F.explode(F.array(
        F.struct(F.lit(1).alias("label"), t.alias("w")),
        F.struct(F.lit(0).alias("label"), (1 - t).alias("w")))).alias("r")).select(
        "margin", F.col("r.label").alias("label"), F.col("r.w").alias("w"))
    model = lg.fit_logistic(doubled, ["margin"], "label", weight="w", scale=False, penalised=False)
    lr = lg.last_stage(model)
    return float(lr.coefficients[0]), float(lr.intercept)


def calibrated_scores(train: DataFrame, test: DataFrame, folds: int = CALIBRATION_FOLDS) -> DataFrame:
    """Test shots scored by the mean of ``folds`` sigmoid-calibrated logistic models.

    Training shots are cut into ``folds`` stratified blocks in time order
    (each class split into consecutive blocks, no shuffling). Each model is
    fitted on the other blocks and calibrated on its held-out block.
    """
    goals, misses = train.where(F.col("is_goal") == 1), train.where(F.col("is_goal") == 0)
    blocked = cut_lineage(goals.withColumn("_block", time_blocks(goals, folds, "shot_id")).unionByName(
        misses.withColumn("_block", time_blocks(misses, folds, "shot_id"))))

    def one(fold):
        model = lg.fit_logistic(blocked.where(F.col("_block") != fold), FULL_SHOT_FEATURES, "is_goal",
                                exact_median=False)
        held = model.transform(blocked.where(F.col("_block") == fold)).select(margin().alias("margin"), "is_goal")
        a, b = platt_fit(held)
        scored = model.transform(test)
        return scored.select("shot_id", F.lit(fold).alias("fold"),
                             (1 / (1 + F.exp(-(F.lit(a) * margin() + F.lit(b)))))
                             .alias("p_fold"))

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        parts = list(pool.map(one, range(folds)))
    return union_all(parts).groupBy("shot_id").agg(F.avg("p_fold").alias("p"))


def variant_metrics(name: str, scored: DataFrame) -> DataFrame:
    """One row of test metrics for a variant's (p, y) scores."""
    f = scored.select("p", F.col("is_goal").alias("y"))
    row = mk.probability_metrics(f).crossJoin(mk.roc_auc(f)).crossJoin(
        mk.threshold_metrics(f).select("accuracy", "precision", "recall", "f1"))
    return row.select(F.lit(name).alias("variant"), "*")


def xg_calibrated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted, class-balanced and five-fold sigmoid-calibrated xG models compared on the test shots.

    All use the eight shot features (geometry, big chance, pressure, build-up,
    first touch), median fill and population scaling, L2 logistic with C = 1,
    trained on the earliest 80% of shots. Rows are sorted by Brier score;
    ``rate_gap`` is |mean p - goal rate|.
    """
    shots = full_shot_features(spark, base_dir)
    train, test = shots.where(F.col("split") == "train"), shots.where(F.col("split") == "test")
    truth = test.select("shot_id", "is_goal")
    counts = {r["is_goal"]: r["count"] for r in train.groupBy("is_goal").count().collect()}
    n = sum(counts.values())
    weighted = train.withColumn("_w", F.when(F.col("is_goal") == 1, F.lit(n / (2.0 * max(counts.get(1, 1), 1))))
                                .otherwise(F.lit(n / (2.0 * max(counts.get(0, 1), 1)))))
    plain = lg.fit_logistic(train, FULL_SHOT_FEATURES, "is_goal", exact_median=False)
    balanced = lg.fit_logistic(weighted, FULL_SHOT_FEATURES, "is_goal", weight="_w", exact_median=False)

    def scores(model):
        s = model.transform(test)
        return s.select("shot_id", "is_goal", lg.positive_probability(s).alias("p"))

    calibrated = calibrated_scores(train, test).join(truth, "shot_id")
    table = (variant_metrics("unweighted", scores(plain))
             .unionByName(variant_metrics("balanced", scores(balanced)))
             .unionByName(variant_metrics("calibrated", calibrated)))
    return table.withColumn("rate_gap", F.abs(F.col("mean_p") - F.col("rate"))).orderBy("brier")


# Walk-forward match models -------------------------------------------------------------------------

def match_model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The match feature table with the result label index (A = 0, D = 1, H = 2), materialised."""
    table = fe.match_feature_table(spark, base_dir)
    label = F.when(F.col("ftr") == "A", 0).when(F.col("ftr") == "D", 1).when(F.col("ftr") == "H", 2)
    return sized_for_fitting(table.withColumn("result_label", label.cast("double")))


def fold_roles(table: DataFrame, folds: int = FOLDS) -> DataFrame:
    """(fold, match_id, role) of the walk-forward folds over the table's matches in time order."""
    return mo.walk_forward_folds(mo.time_positions(table.select("match_id", "match_date")), folds)


def stored_fold(table: DataFrame, roles: DataFrame, fold: int) -> DataFrame:
    """The rows of one fold with their role, stored in partitions that suit the optimisers' many passes."""
    return sized_for_fitting(table.join(roles.where(F.col("fold") == fold), "match_id"))


def fold_predictions(rows: DataFrame, fold: int, goal_features: list[str], result_features: list[str]) -> DataFrame:
    """Out-of-fold predictions of one stored fold: total goals by OLS and result by multinomial logistic."""
    train, test = rows.where(F.col("role") == "train"), rows.where(F.col("role") == "test")
    reg = lg.fit_linear(train, goal_features, "total_goals", scale=True)
    clf = lg.fit_logistic(train, result_features, "result_label", family="multinomial", max_iter=RESULT_ITER)
    goals = reg.transform(test).select("match_id", F.col("prediction").alias("predicted_total_goals"))
    probs = clf.transform(test)
    p = vector_to_array(F.col("probability"))
    result = probs.select(
        "match_id",
        F.element_at(F.array(*[F.lit(c) for c in RESULT_CLASSES]), F.col("prediction").cast("int") + 1)
        .alias("predicted_result"),
        *[p[i].alias(f"proba_{c}") for i, c in enumerate(RESULT_CLASSES)])
    market = test.select("match_id", F.lit(fold).alias("fold"), "total_goals", F.col("ftr").alias("actual_result"),
                         market_favourite(F.col("implied_prob_h"), F.col("implied_prob_d"),
                                          F.col("implied_prob_a")).alias("market_pick"))
    return market.join(goals, "match_id").join(result, "match_id")


def walk_forward(table: DataFrame, goal_features: list[str], result_features: list[str],
                 folds: int = FOLDS, roles: DataFrame | None = None) -> DataFrame:
    """Out-of-fold rows of every walk-forward fold; preprocessing and models refitted per fold."""
    roles = roles if roles is not None else cut_lineage(fold_roles(table, folds))
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        parts = list(pool.map(lambda i: fold_predictions(stored_fold(table, roles, i), i, goal_features, result_features),
                              range(1, folds + 1)))
    return union_all(parts)


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_metrics(oof: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per fold: goals RMSE, MAE and R^2; result accuracy, macro F1 and log loss; market accuracy."""
    err = F.col("total_goals") - F.col("predicted_total_goals")
    p_true = (F.when(F.col("actual_result") == "A", F.col("proba_A"))
              .when(F.col("actual_result") == "D", F.col("proba_D")).otherwise(F.col("proba_H")))
    # Macro F1 averages over the classes that occur as a result or a prediction.
    per_class, occurs = [], []
    for c in RESULT_CLASSES:
        tp = F.count_if((F.col("predicted_result") == c) & (F.col("actual_result") == c))
        pred = F.count_if(F.col("predicted_result") == c)
        actual = F.count_if(F.col("actual_result") == c)
        per_class.append(F.when(pred + actual > 0, 2.0 * tp / (pred + actual)).otherwise(0.0))
        occurs.append((pred + actual > 0).cast("int"))
    keys = [*by, "fold"]
    mean_goals = F.avg("total_goals").over(Window.partitionBy(*keys))
    with_mean = oof.withColumn("_mean_goals", mean_goals)
    return with_mean.groupBy(*keys).agg(
        F.count("*").alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        (1 - F.try_divide(F.sum(err * err), F.sum(F.pow(F.col("total_goals") - F.col("_mean_goals"), 2))))
        .alias("r2"),
        F.avg((F.col("predicted_result") == F.col("actual_result")).cast("double")).alias("accuracy"),
        F.try_divide(sum(per_class, F.lit(0.0)), sum(occurs, F.lit(0))).alias("macro_f1"),
        (-F.avg(F.log(F.least(F.greatest(p_true, F.lit(CLIP)), F.lit(1 - CLIP))))).alias("log_loss"),
        F.avg((F.col("market_pick") == F.col("actual_result")).cast("double")).alias("market_accuracy"),
    ).orderBy(*keys)


def walk_forward_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold rows of the walk-forward match models: predictions, class probabilities, market pick."""
    return walk_forward(match_model_table(spark, base_dir), fe.REFEREE_FEATURES, fe.MARKET_FEATURES)


def edge_betting_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per walk-forward fold and overall: return of betting where the result model beats the market."""
    odds = load_current_matches(spark, base_dir).select("match_id", "b365h", "b365d", "b365a")
    return mk.edge_bets(walk_forward_predictions(spark, base_dir).join(odds, "match_id"))


def match_outcome_walk_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per walk-forward fold: total-goals and result model metrics beside the market favourite's accuracy."""
    return fold_metrics(walk_forward_predictions(spark, base_dir))


# Feature-block search --------------------------------------------------------------------------------

def feature_sets() -> dict[str, list[str]]:
    """The six feature blocks, three market combinations and all features together."""
    blocks = {
        "odds": fe.MARKET_FEATURES, "referee": fe.REFEREE_FEATURES, "strength": fe.STRENGTH_FEATURES,
        "recent_match_form": fe.FORM_FEATURES, "recent_events": fe.EVENT_FORM_FEATURES,
        "diffs": ["strength_rating_diff", *fe.DIFF_FEATURES],
    }
    sets = dict(blocks)
    sets["odds+strength"] = blocks["odds"] + blocks["strength"]
    sets["odds+referee"] = blocks["odds"] + blocks["referee"]
    sets["odds+referee+strength"] = blocks["odds"] + blocks["referee"] + blocks["strength"]
    sets["all"] = list(dict.fromkeys(fe.MATCH_FEATURES))
    return sets


def feature_subset_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walk-forward CV of each feature set for both models, ranked.

    Goals models rank by mean RMSE, then MAE, then R^2 descending; result
    models by mean accuracy and macro F1 descending, then log loss.
    """
    table = match_model_table(spark, base_dir)
    roles = cut_lineage(fold_roles(table, FOLDS))
    stored = {fold: stored_fold(table, roles, fold) for fold in range(1, FOLDS + 1)}
    tasks = [(name, cols, fold) for name, cols in feature_sets().items() for fold in stored]

    def run(task):
        name, cols, fold = task
        # Each fold's predictions are small; materialising them here runs the fits in parallel
        # and keeps the union of all folds a plain scan.
        return cut_lineage(fold_predictions(stored[fold], fold, cols, cols).withColumn("feature_set", F.lit(name)))

    with ThreadPoolExecutor(2 * PARALLEL_FITS) as pool:
        oof = union_all(list(pool.map(run, tasks)))
    sizes = F.create_map(*[x for name, cols in feature_sets().items() for x in (F.lit(name), F.lit(len(cols)))])
    out = fold_metrics(oof, by=("feature_set",)).groupBy("feature_set").agg(
        *[F.avg(c).alias(c) for c in ("rmse", "mae", "r2", "accuracy", "macro_f1", "log_loss", "market_accuracy")])
    out = out.select("feature_set", sizes[F.col("feature_set")].alias("n_features"), *out.columns[1:])
    return out.select(
        "*",
        F.rank().over(Window.orderBy("rmse", "mae", F.col("r2").desc())).alias("goals_rank"),
        F.rank().over(Window.orderBy(F.col("accuracy").desc(), F.col("macro_f1").desc(), "log_loss"))
        .alias("result_rank"))

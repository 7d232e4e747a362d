"""Further reports over the shot, player and match tables.

Conversion by pressure level, player metric pairs, role exemplars, the xG
model's distance deciles and ROC curve, a shot-distance histogram, the
walk-forward summary, a result model on odds and match statistics with its
classification report, the final match-model coefficients, and the variance
inflation of the screened shot features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlab.functions.geometry import GOALMOUTH_ZONES
from matchlab.functions.market import normalised_home_probability
from matchlab.ml import logistic as lg
from matchlab.ml.diagnostics import vif_table
from matchlab.operators import market as mk
from matchlab.operators import shots as so
from matchlab.operators.ordering import exact_percentiles, kth_smallest
from matchlab.operators.profile import equal_width_bin
from matchlab.plans import evaluation as evl
from matchlab.plans import features as fe
from matchlab.plans.models import fit_xg, score, split_shots
from matchlab.plans.players import distinct_players
from matchlab.plans.roles import player_roles
from matchlab.session import cut_lineage, sized_for_fitting
from matchlab.sources.tables import is_true, load_current_matches, read_table

PRESSURE_CAP = 5
EXEMPLARS = 5
HISTOGRAM_BINS = 20
HOLD_OUT = 0.2
SEED = 42
ROC_BUCKETS = 1 << 16


def conversion_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goal rate per level of defensive pressure (capped at 5) and of build-up players."""
    events = read_table(spark, base_dir, "match_events")
    shots = events.where(is_true("is_shot")).select("id", is_true("is_goal").cast("int").alias("goal")).distinct()
    rows = (shots.join(so.defensive_pressure(events), "id").join(so.buildup_window(events), "id")
            .select("goal", F.inline(F.array(
                F.struct(F.lit("defensive_pressure").alias("feature"),
                         F.least(F.col("defensive_pressure"), F.lit(PRESSURE_CAP)).alias("level")),
                F.struct(F.lit("buildup_unique_players").alias("feature"),
                         F.col("buildup_unique_players").alias("level"))))))
    return rows.groupBy("feature", "level").agg(F.count("*").alias("shots"), F.sum("goal").alias("goals"),
                                                 F.avg("goal").alias("goal_rate"))


def player_metric_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete (x, y) pairs per fantasy player: xG against goals, and price against points."""
    players = distinct_players(spark, base_dir)
    pairs = [("xG", "goals_scored"), ("price", "total_points")]
    long = players.select("id", "position", F.inline(F.array(*[
        F.struct(F.lit(f"{a}~{b}").alias("pair"), F.col(a).cast("double").alias("x"),
                 F.col(b).cast("double").alias("y")) for a, b in pairs])))
    return long.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def role_exemplars(spark: SparkSession, base_dir: str, k: int = EXEMPLARS) -> DataFrame:
    """The ``k`` players of each role cluster with the highest bonus-points rate per 90.

    A rank filter over a per-cluster window lets Spark keep only the top k per
    cluster in each task before the shuffle.
    """
    roles = player_roles(spark, base_dir)
    w = Window.partitionBy("cluster").orderBy(F.col("bps_p90").desc(), F.col("id"))
    ranked = roles.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = distinct_players(spark, base_dir).select("id", "web_name", "team", "position")
    return ranked.join(names, "id").select("cluster", F.col("rank").cast("int").alias("rank"), "id", "web_name",
                                           "team", "position", "bps_p90")


def _test_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    shots = split_shots(spark, base_dir)
    model = fit_xg(shots.where(F.col("split") == "train"))
    test = shots.where(F.col("split") == "test")
    return score(model, test).join(test.select("shot_id", "distance"), "shot_id")


def xg_distance_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per decile of shot distance on the test shots: mean distance, goal rate and mean xG.

    Edges are exact percentiles with duplicates merged; bins are right-closed
    with the minimum in the first.
    """
    scored = cut_lineage(_test_scores(spark, base_dir))
    edges = sorted(set(exact_percentiles(scored, "distance", [i / 10 for i in range(11)]) or []))
    b = mk.right_closed_bin(F.col("distance"), edges) if len(edges) > 1 else F.lit(0)
    return scored.groupBy(b.alias("bin")).agg(
        F.count("*").alias("shots"), F.avg("distance").alias("mean_distance"),
        F.avg("is_goal").alias("goal_rate"), F.avg("xg").alias("mean_xg"))


def roc_curve(scores: DataFrame) -> DataFrame:
    """False and true positive rates at every distinct score, thresholds from high to low.

    Rows are first reduced to counts per distinct score. Running totals from
    the top score down are built in two levels: totals per score bucket with
    a running sum over the (at most 65,536) buckets, then a running sum within
    each bucket, so no window holds all scores. The bucket table is bounded
    by the bucket count, which is what makes broadcasting it safe.
    """
    per_p = scores.groupBy("p").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    per_p = per_p.withColumn("_bucket", F.least(F.floor(F.col("p") * ROC_BUCKETS), F.lit(ROC_BUCKETS - 1)))
    buckets = per_p.groupBy("_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    offsets = buckets.select("_bucket", F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
                             F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
                             F.sum("_bp").over(every).alias("_tp"), F.sum("_bn").over(every).alias("_tn"))
    within = Window.partitionBy("_bucket").orderBy(F.col("p").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = per_p.select("p", "_bucket", F.sum("pos").over(within).alias("_cp"), F.sum("neg").over(within).alias("_cn"))
    j = cum.join(F.broadcast(offsets), "_bucket")
    return j.select(F.col("p").alias("threshold"),
                    F.try_divide((F.col("_on") + F.col("_cn")).cast("double"), F.col("_tn")).alias("fpr"),
                    F.try_divide((F.col("_op") + F.col("_cp")).cast("double"), F.col("_tp")).alias("tpr"))


def xg_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC curve of the expected-goals model on the test shots."""
    scored = _test_scores(spark, base_dir).select(F.col("xg").alias("p"), F.col("is_goal").alias("y"))
    return roc_curve(scored)


def shot_distance_histogram(spark: SparkSession, base_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of shot distance per outcome (goal or not), with the density per class."""
    shots = split_shots(spark, base_dir)
    r = shots.agg(F.min("distance").alias("lo"), F.max("distance").alias("hi")).first()
    b = equal_width_bin(F.col("distance"), r["lo"], r["hi"], bins)
    counts = shots.groupBy("is_goal", b.alias("bin")).agg(F.count("*").alias("shots"))
    width = ((r["hi"] - r["lo"]) / bins) if r["hi"] is not None and r["hi"] > r["lo"] else 1.0
    per_class = F.sum("shots").over(Window.partitionBy("is_goal"))
    return counts.select("is_goal", "bin",
                         (F.lit(r["lo"]) + F.col("bin") * F.lit(width)).alias("bin_start"),
                         "shots", (F.col("shots") / (per_class * F.lit(width))).alias("density"))


def walk_forward_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample sd across the walk-forward folds of each match-model metric."""
    folds = evl.match_outcome_walk_forward(spark, base_dir)
    metrics = ["rmse", "mae", "r2", "accuracy", "macro_f1", "log_loss", "market_accuracy"]
    long = folds.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                           for m in metrics])))
    return long.groupBy("metric").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
                                      F.count("value").alias("folds"))


def stratified_hold_out(rows: DataFrame, key: str, label: str, fraction: float = HOLD_OUT,
                        seed: int = SEED) -> DataFrame:
    """Add ``hold_out``: per class, the ceil(fraction n_class) rows with the lowest seeded hash of ``key``.

    The per-class hash cut is found exactly with bucketed counts, so no class
    is ever sorted in one task.
    """
    hashed = rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    counts = {r[label]: r["count"] for r in hashed.groupBy(label).count().collect()}
    cond = F.lit(False)
    for cls, n in counts.items():
        k = -(-int(fraction * n * 1_000_000) // 1_000_000)
        if k <= 0:
            continue
        cut = kth_smallest(hashed.where(F.col(label) == cls), "_h", k - 1)
        cond = cond | ((F.col(label) == cls) & (F.col("_h") <= cut))
    return hashed.withColumn("hold_out", cond).drop("_h")


def classification_report(pred: DataFrame, classes: list[str]) -> DataFrame:
    """Per class precision, recall, F1 and support, then macro and weighted means and accuracy."""
    aggs = [F.count("*").alias("_n"), F.count_if(F.col("actual") == F.col("predicted")).alias("_ok")]
    for c in classes:
        aggs += [F.count_if((F.col("actual") == c) & (F.col("predicted") == c)).alias(f"tp_{c}"),
                 F.count_if(F.col("predicted") == c).alias(f"pp_{c}"),
                 F.count_if(F.col("actual") == c).alias(f"ap_{c}")]
    wide = pred.agg(*aggs)
    rows = []
    for c in classes:
        p = F.coalesce(F.try_divide(F.col(f"tp_{c}").cast("double"), F.col(f"pp_{c}")), F.lit(0.0))
        r = F.coalesce(F.try_divide(F.col(f"tp_{c}").cast("double"), F.col(f"ap_{c}")), F.lit(0.0))
        f = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0)
        rows.append(F.struct(F.lit(c).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                             F.col(f"ap_{c}").alias("support")))
    per_class = wide.select("_n", "_ok", F.inline(F.array(*rows)))
    macro = per_class.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                          F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), F.sum("support").alias("support"))
    weighted = per_class.agg(
        F.lit("weighted avg").alias("label"),
        *[(F.sum(F.col(m) * F.col("support")) / F.sum("support")).alias(m) for m in ("precision", "recall", "f1")],
        F.sum("support").alias("support"))
    accuracy = wide.select(F.lit("accuracy").alias("label"), *[(F.col("_ok") / F.col("_n")).alias(m)
                                                              for m in ("precision", "recall", "f1")],
                           F.col("_n").alias("support"))
    return per_class.drop("_n", "_ok").unionByName(macro).unionByName(weighted).unionByName(accuracy)


ODDS_STATS_FEATURES = ["prob_h", "prob_d", "prob_a", "hs", "as_", "hst", "ast"]


def result_model_odds_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification report of an unscaled multinomial logistic for the result on odds and match shots.

    Features are the margin-free b365 probabilities and both sides' shots and
    shots on target (same-match statistics, so a descriptive model, not a
    forecast). A seeded 20% hold-out per result class is scored.
    """
    m = load_current_matches(spark, base_dir)
    ph, pd, pa = F.col("implied_prob_h"), F.col("implied_prob_d"), F.col("implied_prob_a")
    total = ph + pd + pa
    rows = m.select("match_id", "ftr", "hs", "as_", "hst", "ast",
                    normalised_home_probability(ph, pd, pa).alias("prob_h"),
                    F.try_divide(pd, total).alias("prob_d"), F.try_divide(pa, total).alias("prob_a"))
    rows = rows.dropna().withColumn(
        "label", F.when(F.col("ftr") == "A", 0.0).when(F.col("ftr") == "D", 1.0).otherwise(2.0))
    split = sized_for_fitting(stratified_hold_out(rows, "match_id", "ftr"))
    model = lg.fit_logistic(split.where(~F.col("hold_out")), ODDS_STATS_FEATURES, "label", scale=False,
                            family="multinomial", max_iter=evl.RESULT_ITER)
    pred = model.transform(split.where(F.col("hold_out"))).select(
        F.col("ftr").alias("actual"),
        F.element_at(F.array(*[F.lit(c) for c in evl.RESULT_CLASSES]), F.col("prediction").cast("int") + 1)
        .alias("predicted"))
    return classification_report(pred, ["H", "D", "A"])


def match_model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised coefficients of the total-goals and result models fitted on every match."""
    table = evl.match_model_table(spark, base_dir)
    reg = lg.last_stage(lg.fit_linear(table, fe.REFEREE_FEATURES, "total_goals", scale=True))
    clf = lg.last_stage(lg.fit_logistic(table, fe.MARKET_FEATURES, "result_label", family="multinomial",
                                        max_iter=evl.RESULT_ITER))
    rows = [("total_goals", None, t, float(w)) for t, w in zip(fe.REFEREE_FEATURES, reg.coefficients.toArray())]
    rows.append(("total_goals", None, "intercept", float(reg.intercept)))
    matrix = clf.coefficientMatrix.toArray()
    for i, cls in enumerate(evl.RESULT_CLASSES):
        rows += [("result", cls, t, float(w)) for t, w in zip(fe.MARKET_FEATURES, matrix[i])]
        rows.append(("result", cls, "intercept", float(clf.interceptVector[i])))
    return spark.createDataFrame(rows, "model STRING, class STRING, term STRING, coefficient DOUBLE")


def screened_features(df: DataFrame, cols: list[str]) -> list[str]:
    """Drop the 'unknown' zone dummy, the last remaining zone dummy, and columns constant on complete rows."""
    dummies = sorted(c for c in cols if c.startswith("porteria_zone_"))
    dropped = {"porteria_zone_unknown"}
    kept_dummies = [d for d in dummies if d not in dropped]
    if kept_dummies:
        dropped.add(kept_dummies[-1])
    present = [c for c in cols if c in df.columns and c not in dropped]
    complete = df.dropna(subset=present)
    r = complete.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(present)],
                     *[F.max(c).alias(f"hi{i}") for i, c in enumerate(present)]).first()
    return [c for i, c in enumerate(present) if r[f"lo{i}"] is not None and r[f"lo{i}"] != r[f"hi{i}"]]


def shot_feature_vif(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance inflation of the screened shot features (geometry, flags, pressure, build-up, zones)."""
    shots = fe.scored_shot_table(spark, base_dir)
    cols = screened_features(shots, fe.PROVISIONAL_FEATURES + [f"porteria_zone_{z}" for z in GOALMOUTH_ZONES])
    rows = vif_table(shots.dropna(subset=cols), cols)
    return spark.createDataFrame(rows, "feature STRING, vif DOUBLE, band STRING")

"""Which expected-goals variant to use: balanced, calibrated and unweighted models compared on later shots."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.ml import logistic as lg
from matchlab.operators import market as mk
from matchlab.operators.ordering import time_blocks
from matchlab.plans.evaluation import CALIBRATION_FOLDS, PARALLEL_FITS, margin, platt_fit, union_all
from matchlab.plans.expected_goals import shot_model_table, training_scalings, with_goal_probability
from matchlab.plans.models import FULL_SHOT_FEATURES
from matchlab.session import cut_lineage, scratch_path

VARIANTS = ["logit_balanced", "logit_calibrated", "logit_unweighted"]


def calibrated_model(train: DataFrame, scalings: list[lg.Scaling], folds: int = CALIBRATION_FOLDS) -> PipelineModel:
    """The mean of ``folds`` models, each calibrated by a sigmoid on the block of shots it wasn't fitted on.

    Each class is cut into consecutive blocks in time order. The models share the
    scaling, and the result is one pipeline whose last step writes the mean
    probability out as an expression.
    """
    parts = [train.where(F.col("is_goal") == y) for y in (0, 1)]
    blocked = cut_lineage(union_all([part.withColumn("block", time_blocks(part, folds, "shot_id")) for part in parts]))

    def one(fold: int) -> str:
        model = lg.fit_logistic(blocked.where(F.col("block") != fold), FULL_SHOT_FEATURES, "is_goal", scalings=scalings)
        slope, shift = platt_fit(model.transform(blocked.where(F.col("block") == fold)).select(margin().alias("margin"), "is_goal"))
        fitted = lg.last_stage(model)
        terms = [f"{float(w)!r}D * `{c}`" for w, c in zip(fitted.coefficients.toArray(), lg.scaled_names(FULL_SHOT_FEATURES))]
        return f"1 / (1 + EXP(-({slope!r}D * ({' + '.join(terms)} + {float(fitted.intercept)!r}D) + {shift!r}D)))"

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        chances = list(pool.map(one, range(folds)))
    mean = SQLTransformer(statement=f"SELECT *, ({' + '.join(chances)}) / {folds} AS p FROM __THIS__")
    return PipelineModel([lg.scaling_transformer(scalings), mean])


def variant_row(name: str, scored: DataFrame) -> tuple:
    """Name and test metrics of one variant."""
    forecast = scored.select("p", F.col("is_goal").alias("y"))
    m = mk.probability_metrics(forecast).first()
    return name, mk.roc_auc(forecast).first()[0], m.log_loss, m.brier, m.mean_p, m.rate, m.overestimate_ratio


def with_winners(rows: list[tuple]) -> list[tuple]:
    """``rows`` with a 1 per criterion for the best row: AUC, log loss, Brier score and closeness to the goal rate.

    Ties go to the first name, and a missing metric never wins.
    """
    criteria = [lambda r: None if r[1] is None else -r[1], lambda r: r[2], lambda r: r[3], lambda r: None if r[4] is None else abs(r[4] - r[5])]
    best = [min(((c(r), r[0]) for r in rows if c(r) is not None), default=(None, None))[1] for c in criteria]
    return [(*r, *[int(r[0] == name) for name in best]) for r in rows]


def xg_variant_choice(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Balanced, calibrated and unweighted expected-goals models on the later shots, with the best one per criterion.

    Under ``out_dir``, by default a fresh folder under the session's checkpoint
    folder, each variant's pipeline is saved as ``<variant>/model`` and its
    calibration curve over ten quantile bins as ``<variant>/calibration``.
    """
    out_dir = out_dir or scratch_path(spark, "xg-variants")
    shots = shot_model_table(spark, base_dir)
    train, test = shots.where("split = 'train'"), shots.where("split = 'test'")
    scalings = training_scalings(train)
    sizes = {r.is_goal: r["count"] for r in train.groupBy("is_goal").count().collect()}
    weight = F.lit(float(sum(sizes.values()))) / (2 * F.when(F.col("is_goal") == 1, F.lit(sizes.get(1, 1))).otherwise(F.lit(sizes.get(0, 1))))
    models = {
        "logit_balanced": lg.fit_logistic(train.withColumn("weight", weight), FULL_SHOT_FEATURES, "is_goal", weight="weight", scalings=scalings),
        "logit_calibrated": calibrated_model(train, scalings),
        "logit_unweighted": lg.fit_logistic(train, FULL_SHOT_FEATURES, "is_goal", scalings=scalings),
    }
    rows = []
    for name in VARIANTS:
        models[name].write().save(f"{out_dir}/{name}/model")
        scored = cut_lineage(with_goal_probability(models[name], test))
        mk.calibration_curve(scored.select("p", F.col("is_goal").alias("y"))).write.parquet(f"{out_dir}/{name}/calibration")
        rows.append(variant_row(name, scored))
    return spark.createDataFrame(with_winners(rows), "variant string, auc_roc double, log_loss double, brier_score double, mean_xg double, goal_rate double, "
                                 "overestimate_ratio double, best_auc int, best_log_loss int, best_brier int, closest_rate int")

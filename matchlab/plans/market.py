"""Jobs evaluating the betting market's forecasts of match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.operators import market as mk
from matchlab.sources.tables import load_current_matches


def _forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.home_forecast(load_current_matches(spark, base_dir))


def market_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the ROC curve of the market's home-win forecast."""
    return mk.roc_auc(_forecast(spark, base_dir))


def market_calibration_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean forecast and observed home-win rate per decile of the market forecast."""
    return mk.calibration_curve(_forecast(spark, base_dir))


def odds_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home-win rate over ten equal-width bins of the raw home implied probability 1 / b365h."""
    m = load_current_matches(spark, base_dir).where(F.col("b365h").isNotNull())
    values = m.select((F.lit(1.0) / F.col("b365h")).alias("v"), (F.col("ftr") == "H").cast("int").alias("y"))
    return mk.equal_width_calibration(values)


def market_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the market favourite, with the full confusion matrix."""
    return mk.favourite_benchmark(load_current_matches(spark, base_dir))


def market_probability_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log loss, Brier score and totals of the market's home-win forecast."""
    return mk.probability_metrics(_forecast(spark, base_dir))


def market_threshold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and scores of the market home-win forecast at 0.5."""
    return mk.threshold_metrics(_forecast(spark, base_dir))

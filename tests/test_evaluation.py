"""Values of the evaluation helpers on small inputs worked out by hand."""

import random

import pytest

from matchlab.operators.ordering import kth_smallest
from matchlab.plans.evaluation import fold_metrics


def test_kth_smallest_over_the_full_integer_range(spark):
    rng = random.Random(1)
    values = [rng.randrange(-2 ** 63, 2 ** 63) for _ in range(500)] + [-2 ** 63, 2 ** 63 - 1, 7, 7, 7]
    df = spark.createDataFrame([(v,) for v in values], "h long")
    for k in (0, 250, len(values) - 1):
        assert kth_smallest(df, "h", k, readable=10) == sorted(values)[k]


def test_macro_f1_averages_over_the_classes_that_occur(spark):
    # Made-up predictions: fold 1 has no draw, fold 2 predicts one draw wrongly.
    rows = [(1, 2.0, 2.0, "H", "H", "H"), (1, 1.0, 1.5, "A", "A", "H"), (2, 3.0, 2.0, "H", "D", "H"), (2, 0.0, 1.0, "H", "H", "H")]
    oof = spark.createDataFrame([(*r, 0.2, 0.3, 0.5) for r in rows],
                                "fold int, total_goals double, predicted_total_goals double, actual_result string, predicted_result string, "
                                "market_pick string, proba_A double, proba_D double, proba_H double")
    got = {r.fold: r for r in fold_metrics(oof).collect()}
    assert got[1].macro_f1 == pytest.approx(1.0)
    assert got[2].macro_f1 == pytest.approx((2 / 3 + 0) / 2)
    assert got[1].accuracy == 1.0 and got[1].market_accuracy == 0.5
    assert got[1].rmse == pytest.approx((0.25 / 2) ** 0.5)

"""Reports and shared helpers against brute-force references, exact round trips and invariants."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlab.operators import filters
from matchlab.plans import models, reports
from matchlab.session import scratch_path
from matchlab.sources import tables
from tests.compare import normalise
from tests.conftest import duck_for


def brute_roc(scores, labels):
    positives = sum(labels)
    negatives = len(labels) - positives
    out = {}
    for t in set(scores):
        tp = sum(1 for p, y in zip(scores, labels) if p >= t and y == 1)
        fp = sum(1 for p, y in zip(scores, labels) if p >= t and y == 0)
        out[t] = (fp / negatives, tp / positives)
    return out


def test_roc_curve_matches_brute_force(spark):
    # Made-up scores with ties, both ends of [0, 1], and two scores sharing one bucket.
    rows = [(0.9, 1), (0.9, 0), (0.3, 1), (0.3, 1), (0.1, 0), (1.0, 1), (0.0, 0), (0.50001, 0),
            (0.500011, 1), (0.2, 0)]
    df = spark.createDataFrame(rows, "p DOUBLE, y INT")
    got = {r["threshold"]: (r["fpr"], r["tpr"]) for r in reports.roc_curve(df).collect()}
    want = brute_roc([p for p, _ in rows], [y for _, y in rows])
    assert got.keys() == want.keys()
    for t, rates in want.items():
        assert got[t] == pytest.approx(rates)


def test_classification_report_matches_brute_force(spark):
    # Made-up labels; 'D' is never predicted, so its precision falls back to 0.
    pairs = [("H", "H"), ("H", "A"), ("A", "A"), ("D", "H"), ("A", "H"), ("H", "H"), ("D", "A")]
    pred = spark.createDataFrame(pairs, "actual STRING, predicted STRING")
    got = {r["label"]: r for r in reports.classification_report(pred, ["H", "D", "A"]).collect()}
    f1s, supports = [], []
    for c in "HDA":
        tp = sum(a == c and p == c for a, p in pairs)
        pp = sum(p == c for _, p in pairs)
        ap = sum(a == c for a, _ in pairs)
        prec = tp / pp if pp else 0.0
        rec = tp / ap if ap else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        f1s.append(f1)
        supports.append(ap)
        row = got[c]
        assert (row["precision"], row["recall"], row["f1"], row["support"]) == pytest.approx((prec, rec, f1, ap))
    assert got["accuracy"]["f1"] == pytest.approx(sum(a == p for a, p in pairs) / len(pairs))
    assert got["macro avg"]["f1"] == pytest.approx(np.mean(f1s))
    assert got["weighted avg"]["f1"] == pytest.approx(np.dot(f1s, supports) / sum(supports))


def test_stratified_hold_out_takes_ceil_fraction_per_class(spark):
    rows = [(i, "H" if i % 2 else ("D" if i % 3 else "A")) for i in range(1, 58)]
    df = spark.createDataFrame(rows, "match_id BIGINT, ftr STRING")
    first = reports.stratified_hold_out(df, "match_id", "ftr").toPandas()
    for _, group in first.groupby("ftr"):
        assert group["hold_out"].sum() == math.ceil(0.2 * len(group))
    again = reports.stratified_hold_out(df, "match_id", "ftr").toPandas()
    assert set(first[first.hold_out].match_id) == set(again[again.hold_out].match_id)


def test_complete_cases_and_recode(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0), (float("inf"), 3.0), (4.0, float("-inf")), (5.0, 6.0)],
                               "a DOUBLE, b DOUBLE")
    assert sorted(tuple(r) for r in filters.complete_cases(df, ["a", "b"]).collect()) == [(1.0, 2.0), (5.0, 6.0)]
    codes = spark.createDataFrame([("H",), ("A",), ("X",), (None,)], "c STRING")
    mapped = [r[0] for r in codes.select(filters.recode(F.col("c"), filters.RESULT_LABELS)).collect()]
    assert mapped == ["Home win", "Away win", None, None]
    kept = [r[0] for r in codes.select(filters.recode(F.col("c"), filters.RESULT_LABELS, keep_unknown=True)).collect()]
    assert kept == ["Home win", "Away win", "X", None]


def test_event_filters_match_sql(spark, root):
    base = f"{root}/odd"
    events = tables.read_table(spark, base, "match_events")
    con = duck_for(base)
    misses = con.execute("SELECT count(*) FROM match_events "
                         "WHERE coalesce(is_shot, false) AND NOT coalesce(is_goal, false)").fetchone()[0]
    assert filters.filter_events(events, "misses").count() == misses
    half = con.execute("SELECT count(*) FROM match_events WHERE x BETWEEN 50 AND 100 AND y BETWEEN 0 AND 100")
    assert filters.pitch_region(events, x=filters.ATTACKING_HALF).count() == half.fetchone()[0]
    passes = con.execute("SELECT count(*) FROM match_events WHERE event_type IN ('Pass', 'Tackle')").fetchone()[0]
    assert filters.filter_events(events, ["Pass", "Tackle"]).count() == passes


def test_csv_round_trip_and_materialize_or_load(spark, root):
    matches = tables.read_table(spark, f"{root}/odd", "matches")
    out = scratch_path(spark, "csv")
    tables.write_csv(matches, out)
    back = tables.read_csv_table(spark, out, "matches")
    assert normalise(back.toPandas()) == normalise(matches.toPandas())
    with pytest.raises(Exception):
        tables.write_csv(matches, out)

    path = scratch_path(spark, "stored")
    builds = []

    def build():
        builds.append(1)
        return matches.select("id", "ftr")

    first = tables.materialize_or_load(spark, path, build, ["id", "ftr"])
    second = tables.materialize_or_load(spark, path, build, ["id", "ftr"])
    assert builds == [1]
    assert first.count() == second.count() == matches.count()
    with pytest.raises(ValueError):
        tables.materialize_or_load(spark, path, build, ["id", "not_stored"])


def test_saved_xg_model_scores_the_same(spark, root):
    base = f"{root}/sf0.01"
    out = scratch_path(spark, "xg")
    _, test = models.train_xg_model(spark, base, out)
    reloaded = models.load_xg_model(out)
    again = models.score(reloaded, models.split_shots(spark, base).where(F.col("split") == "test"))
    a = test.toPandas().sort_values("shot_id").reset_index(drop=True)
    b = again.toPandas().sort_values("shot_id").reset_index(drop=True)
    assert np.allclose(a["xg"], b["xg"])
    assert (a["predicted"] == b["predicted"]).all()


def test_conversion_by_level_counts_every_shot_once_per_feature(spark, root):
    got = reports.conversion_by_level(spark, f"{root}/sf0.01").toPandas()
    totals = got.groupby("feature")["shots"].sum()
    assert totals["defensive_pressure"] == totals["buildup_unique_players"]
    assert got[got.feature == "defensive_pressure"]["level"].max() <= reports.PRESSURE_CAP
    assert np.allclose(got["goal_rate"], got["goals"] / got["shots"])


def test_histogram_densities_integrate_to_one(spark, root):
    got = reports.shot_distance_histogram(spark, f"{root}/sf0.01").toPandas()
    starts = sorted(got["bin_start"].unique())
    width = starts[1] - starts[0]
    for _, group in got.groupby("is_goal"):
        assert (group["density"] * width).sum() == pytest.approx(1.0)


def test_walk_forward_summary_matches_fold_table(spark, root):
    base = f"{root}/sf0.01"
    from matchlab.plans import evaluation
    folds = evaluation.match_outcome_walk_forward(spark, base).toPandas()
    got = reports.walk_forward_summary(spark, base).toPandas().set_index("metric")
    for metric in ["rmse", "accuracy", "log_loss", "market_accuracy"]:
        values = folds[metric].dropna()
        assert got.loc[metric, "mean"] == pytest.approx(values.mean())
        assert got.loc[metric, "sd"] == pytest.approx(values.std(ddof=1))
        assert got.loc[metric, "folds"] == len(values)

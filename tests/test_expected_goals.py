"""Expected goals, forecasts and saved models against separate solvers and worked examples."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from matchlab.functions.poisson import goal_probabilities, result_probabilities
from matchlab.plans import expected_goals, features, models, xg_variants
from matchlab.plans.models import FULL_SHOT_FEATURES, HOME_GOALS_FEATURES, ODDS
from matchlab.sources.tables import load_current_matches


def softmax_fit(x, labels, classes, ridge=1.0, free=True):
    """Coefficients and intercepts that minimise summed log loss plus half the squared coefficients, by Newton steps."""
    design = np.hstack([x, np.ones((len(x), 1))])
    size = design.shape[1]
    target = np.eye(classes)[labels]
    penalty = np.tile(np.append(np.full(size - 1, ridge), 1e-9 if free else ridge), classes)
    w = np.zeros(classes * size)
    for _ in range(200):
        p = probabilities(design, w.reshape(classes, size))
        slope = ((p - target).T @ design).ravel() + penalty * w
        curve = np.diag(penalty)
        for a in range(classes):
            for b in range(classes):
                weight = p[:, a] * ((a == b) - p[:, b])
                curve[a * size:(a + 1) * size, b * size:(b + 1) * size] += design.T @ (design * weight[:, None])
        step = np.linalg.solve(curve, slope)
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-10:
            break
    return w.reshape(classes, size)


def probabilities(design, w):
    z = design @ w.T
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def test_team_expected_goals_match_a_separate_fit(spark, root):
    base = f"{root}/sf0.01"
    shots = expected_goals.shot_model_table(spark, base).toPandas()
    x = shots[FULL_SHOT_FEATURES].astype(float)
    train = shots.split == "train"
    x = x.fillna(x[train].median())
    x = ((x - x[train].mean()) / x[train].std(ddof=0).replace(0, 1)).to_numpy()
    # With two classes the softmax penalty splits evenly, so it is doubled to match a single vector.
    w = softmax_fit(x[train], shots.is_goal[train].to_numpy(), 2, ridge=2.0)
    shots["p"] = probabilities(np.hstack([x, np.ones((len(x), 1))]), w)[:, 1]
    expected = shots[shots.team_name.notna()].groupby(["match_id", "team_name"]).agg(n=("p", "size"), xg=("p", "sum"), big=("big_chance", "sum"))
    found = {(r.match_id, r.team_name): r for r in expected_goals.team_match_xg(spark, base).collect()}
    assert found.keys() == set(expected.index)
    for key, row in expected.iterrows():
        assert (found[key].shots, found[key].big_chances) == (row.n, row.big)
        assert math.isclose(found[key].xg_for, row.xg, rel_tol=1e-4) and math.isclose(found[key].mean_xg_per_shot, row.xg / row.n, rel_tol=1e-4)


def test_timeline_ends_with_the_whole_match(spark, root):
    rows = expected_goals.xg_timeline(spark, f"{root}/sf0.01").orderBy("match_id", "minute").toPandas()
    for _, match in rows.groupby("match_id"):
        assert match.minute.is_unique and (match[["home_xg", "away_xg"]].diff().dropna() >= 0).all().all()
    sides = {i: m[["home_xg", "away_xg"]].iloc[-1].sum() for i, m in rows.groupby("match_id")}
    teams = expected_goals.team_match_xg(spark, f"{root}/sf0.01").toPandas().groupby("match_id").xg_for.sum()
    assert all(math.isclose(sides[i], teams[i], rel_tol=1e-6) for i in sides)


def test_result_probabilities_of_known_means(spark):
    means = spark.createDataFrame([(1.0, 1.0), (0.0, 2.0), (None, 1.0)], "h double, a double")
    goals = means.select(F.array(*goal_probabilities(F.col("h"))).alias("h"), F.array(*goal_probabilities(F.col("a"))).alias("a"))
    rows = [tuple(r) for r in goals.select(*result_probabilities("h", "a").values()).collect()]
    assert round(rows[0][1], 6) == 0.308508
    assert rows[1][0] == 0 and math.isclose(rows[1][1], math.exp(-2)) and rows[2] == (None, None, None)


def test_forecast_uses_only_earlier_matches(spark):
    matches = spark.createDataFrame([(i, "L", f"2024-01-0{i}", "A", "B", 0.5) for i in (1, 2, 3)], "match_id long, league string, d string, home_team string, "
                                    "away_team string, implied_prob_h double").withColumn("match_date", F.to_date("d"))
    goals = matches.select("*", *[F.lit(1).alias(c) for c in ("fthg", "ftag", "hs", "as_", "hst", "ast", "hc", "ac", "hr", "ar", "hy", "ay")])
    xg = spark.createDataFrame([(1, 1, 2.0), (2, 1, 1.0), (2, 0, 3.0), (3, 1, 9.0)], "match_id long, is_home int, xg double")
    found = {r.match_id: (r.home_xg_avg5, r.away_xg_avg5) for r in expected_goals.poisson_forecast(goals, xg).collect()}
    assert found == {1: (None, None), 2: (2.0, 0.0), 3: (1.5, 1.5)}


def test_saved_result_model_matches_a_separate_fit(spark, root):
    base = f"{root}/sf0.1"
    found = {r.match_id: (r.prob_h, r.prob_d, r.prob_a) for r in models.saved_result_model(spark, base).collect()}
    rows = load_current_matches(spark, base).select("match_id", "match_date", "ftr", "referee", *ODDS).toPandas()
    rows = rows.sort_values(["match_date", "match_id"], na_position="last").reset_index(drop=True)
    train = rows.index < int(0.8 * len(rows))
    referee = rows.referee.str.strip().replace("", None)
    counts = referee[train].dropna().value_counts()
    referee = referee.fillna(min(counts.index[counts == counts.max()]))
    x = rows[ODDS].astype(float)
    x = x.fillna(x[train].median())
    x = ((x - x[train].mean()) / x[train].std(ddof=0)).to_numpy()
    x = np.hstack([x, np.stack([(referee == level).astype(float) for level in sorted(counts.index)], axis=1)])
    w = softmax_fit(x[train], rows.ftr[train].map("HDA".index).to_numpy(), 3)
    expected = probabilities(np.hstack([x, np.ones((len(x), 1))]), w)
    assert found.keys() == set(rows.match_id[~train])
    assert all(np.allclose(found[i], p, atol=1e-4) for i, p, t in zip(rows.match_id, expected, train) if not t)


def test_core_models_match_separate_fits(spark, root):
    base = f"{root}/sf0.1"
    found = {r.model: (r.n, r.metric, r.score) for r in models.core_models_in_sample(spark, base).collect()}
    rows = load_current_matches(spark, base).toPandas()
    x = np.hstack([rows[HOME_GOALS_FEATURES].astype(float), np.ones((len(rows), 1))])
    rest = rows.fthg - x @ np.linalg.lstsq(x, rows.fthg.astype(float), rcond=None)[0]
    assert found["linear"][:2] == (len(rows), "mse") and math.isclose(found["linear"][2], (rest ** 2).mean(), rel_tol=1e-8)
    rows = rows.dropna(subset=ODDS)
    odds, actual = rows[ODDS].to_numpy(float), rows.ftr.map("HDA".index).to_numpy()
    w = softmax_fit(odds, actual, 3)
    hits = (probabilities(np.hstack([odds, np.ones((len(odds), 1))]), w).argmax(axis=1) == actual).mean()
    assert found["logistic"][0] == len(rows) and abs(found["logistic"][2] - hits) <= 1.01 / len(rows)
    assert math.isclose(found["market"][2], (odds.argmin(axis=1) == actual).mean())


def test_variant_winners_are_their_own_best_metrics(spark, root, tmp_path):
    rows = xg_variants.xg_variant_choice(spark, f"{root}/sf0.01", str(tmp_path / "out")).collect()
    assert [r.variant for r in rows] == xg_variants.VARIANTS
    for column, flag, best in (("auc_roc", "best_auc", max), ("log_loss", "best_log_loss", min), ("brier_score", "best_brier", min)):
        assert [r[flag] for r in rows].index(1) == [r[column] for r in rows].index(best(r[column] for r in rows)) and sum(r[flag] for r in rows) == 1
    test = expected_goals.shot_model_table(spark, f"{root}/sf0.01").where("split = 'test'")
    for row in rows:
        model = PipelineModel.load(str(tmp_path / "out" / row.variant / "model"))
        again = xg_variants.variant_row(row.variant, expected_goals.with_goal_probability(model, test))
        assert np.allclose(again[1:], tuple(row)[1:7])
        assert spark.read.parquet(str(tmp_path / "out" / row.variant / "calibration")).agg(F.sum("n")).first()[0] == test.count()


def test_winners_with_ties_and_missing_metrics():
    rows = [("a", None, 1.0, 0.2, 0.3, 0.1, 3.0), ("b", None, 1.0, 0.1, 0.1, 0.1, 1.0)]
    assert [r[7:] for r in xg_variants.with_winners(rows)] == [(0, 1, 0, 0), (0, 0, 1, 1)]


@pytest.fixture(scope="module")
def match_features(spark, root):
    return features.match_feature_table(spark, f"{root}/sf0.01").toPandas().set_index("match_id")


def test_match_features_average_the_five_matches_before(spark, root, match_features):
    """Recomputes each side's form from the matches and the event sums with plain loops."""
    base = f"{root}/sf0.01"
    aliases = features.read_table(spark, base, "team_aliases")
    xg = {(r.match_id, r.team_name): r for r in features.canonical_team(
        expected_goals.team_match_xg(spark, base), "team_name", aliases, "events").collect()}
    matches = features.canonical_matches(spark, base).toPandas().sort_values(["match_date", "match_id"], na_position="last")
    history = {}
    for m in matches.itertuples():
        row = match_features.loc[m.match_id]
        means = {}
        for side, team, scored, conceded, on_target in (("home", m.home_team, m.fthg, m.ftag, m.hst), ("away", m.away_team, m.ftag, m.fthg, m.ast)):
            past = history.setdefault((m.league, team), [])
            means[side] = np.mean(past[-5:], axis=0) if past else np.full(5, np.nan)
            names = ["goals_for", "goals_against", "sot_for", "xg_for", "big_chances"]
            assert np.allclose([row[f"{side}_{n}_avg5"] for n in names], means[side], rtol=1e-4, equal_nan=True)
            events = xg.get((m.match_id, team))
            past.append([scored, conceded, on_target, events.xg_for if events else 0, events.big_chances if events else 0])
        assert np.allclose([row.goals_form_diff, row.xg_form_diff], (means["home"] - means["away"])[[0, 3]], rtol=1e-3, equal_nan=True)
        assert row.total_goals == m.fthg + m.ftag

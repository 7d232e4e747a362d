"""Ratings, running score, passing, threat, feed comparison and CSV exchange on worked examples and plain versions."""

import datetime as dt
import itertools

import numpy as np
import pytest

from matchlab import schemas
from matchlab.operators import ratings, reconciliation, sequences
from matchlab.plans import identity, sql
from matchlab.sources import exchange
from matchlab.sources.tables import load_current_matches
from tests.compare import assert_same
from tests.conftest import duck_for


def test_csv_keeps_awkward_texts_and_null(spark, tmp_path):
    # Made-up texts of everything that CSV dialects disagree on.
    bits = ["", '"', "\\", ",", "\n", "\r", " ", "é", "\t", "#", "﻿", "\x00", "null"]
    texts = [None, *dict.fromkeys("".join(p) for p in itertools.product(bits, repeat=3))]
    rows = [(i, i, 1, 2, t, t, t, t, t, None, i / 3, 1e-300, -0.0, None, 1e22, 5.0, True, None, False, t, dt.datetime(2024, 3, 31, 1, 30, 0, i))
            for i, t in enumerate(texts)]
    events = spark.createDataFrame(rows, schemas.MATCH_EVENTS)
    exchange.export_csv(events.repartition(3), str(tmp_path / "out"), 300)
    assert len(list((tmp_path / "out").glob("part-*"))) >= 6
    assert sorted(exchange.import_csv(spark, str(tmp_path / "out"), "match_events").collect()) == sorted(events.collect())


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('canonical,extra,alias\n"Río, FC",1,""\nX,2,\n', encoding="utf-8")
    found = exchange.import_csv(spark, str(tmp_path / "a.csv"), "team_aliases").collect()
    assert sorted(map(tuple, found), key=str) == [("", "Río, FC", None), (None, "X", None)]
    (tmp_path / "b.csv").write_text("alias,canonical,extra\nA,B,3\n", encoding="utf-8")
    with pytest.raises(Exception, match="(?i)header"):
        exchange.import_csv(spark, str(tmp_path), "team_aliases").collect()


def test_elo_follows_a_plain_loop(spark, root):
    matches = load_current_matches(spark, f"{root}/sf0.01")
    rows = sorted(matches.collect(), key=lambda r: (r.league, r.match_date is None, r.match_date or dt.date.min, r.match_id))
    elo, expected = {}, {}
    for r in rows:
        home, away = (elo.get((r.league, t), 1500.0) for t in (r.home_team, r.away_team))
        p = 1 / (1 + 10 ** (-(home - away) / 400))
        expected[r.match_id] = (home, away, home - away, p)
        gain = 32 * ({"H": 1, "D": 0.5, "A": 0}[r.ftr] - p)
        elo[r.league, r.home_team], elo[r.league, r.away_team] = home + gain, away - gain
    found = {r.match_id: tuple(r)[1:] for r in ratings.elo_ratings(matches).collect()}
    assert found.keys() == expected.keys()
    assert np.allclose([found[i] for i in found], [expected[i] for i in found])


def test_elo_of_two_new_clubs(spark):
    rows = [("L", 2, dt.date(2024, 1, 2), "A", "B", "D"), ("L", 1, dt.date(2024, 1, 1), "A", "B", "H"), ("M", 3, None, "A", "B", "A")]
    matches = spark.createDataFrame(rows, "league string, match_id long, match_date date, home_team string, away_team string, ftr string")
    found = {r.match_id: (r.home_elo, r.away_elo) for r in ratings.elo_ratings(matches).collect()}
    assert found == {1: (1500, 1500), 2: (1516, 1484), 3: (1500, 1500)}


def test_goal_strengths_reach_the_optimum(spark, root):
    matches = load_current_matches(spark, f"{root}/sf0.01")
    found = {(r.league, r.team): r for r in ratings.goal_strengths(matches).collect()}
    # At the optimum each factor balances its goals: observed - expected = log(factor).
    slack = {}
    for m in matches.collect():
        home, away = found[m.league, m.home_team], found[m.league, m.away_team]
        over_home = m.fthg - home.attack * away.defence * home.home_advantage
        over_away = m.ftag - away.attack * home.defence
        for key, over in (((m.league, m.home_team, "attack"), over_home), ((m.league, m.away_team, "defence"), over_home), ((m.league, "advantage"), over_home),
                          ((m.league, m.away_team, "attack"), over_away), ((m.league, m.home_team, "defence"), over_away)):
            slack[key] = slack.get(key, 0) + over
    for (league, *what), over in slack.items():
        factor = getattr(found[league, what[0]], what[1]) if len(what) == 2 else next(r.home_advantage for k, r in found.items() if k[0] == league)
        assert abs(over - np.log(factor)) < 1e-8
    assert len(found) == matches.select("league", "home_team").union(matches.select("league", "away_team")).distinct().count()


def test_goal_strengths_of_a_club_that_never_scored(spark):
    rows = [("L", "A", "B", 3, 0), ("L", "B", "A", 0, 2)]
    found = {r.team: r for r in ratings.goal_strengths(spark.createDataFrame(rows, "league string, home_team string, away_team string, fthg int, ftag int")).collect()}
    assert 0 < found["B"].attack < 1 < found["A"].attack and found["A"].matches == 2


EVENT = "id long, match_id long, minute int, second int, team_name string, player_id long, event_type string, outcome string, is_shot boolean, is_goal boolean"


def test_game_state_counts_only_earlier_goals(spark):
    shots = [(4, 1, 9, 9, "A", 1, "x", None, True, False), (1, 1, 5, 0, "A", 1, "x", None, True, True), (2, 1, 5, 0, "B", 1, "x", None, True, False),
             (3, 1, 5, 1, "B", 1, "x", None, True, True), (5, 1, 9, 9, None, 1, "x", None, True, True)]
    found = {r.id: tuple(r)[2:] for r in sequences.shot_game_state(spark.createDataFrame(shots, EVENT)).collect()}
    assert found == {1: (0, 0, "drawing"), 2: (0, 1, "losing"), 3: (0, 1, "losing"), 4: (1, 1, "drawing"), 5: (None, None, None)}


def test_passes_are_received_across_empty_minutes(spark):
    def event(i, minute, team, player, kind="Pass", outcome="Successful"):
        return i, 1, minute, 0, team, player, kind, outcome, False, False

    events = [event(1, 0, "A", 10), event(2, 0, "A", 11), event(3, 7, "A", 11), event(4, 7, "B", 20, "Tackle"), event(5, 7, None, 9),
              event(6, 8, "B", 21), event(7, 30, "B", 20), event(8, 30, "B", 22, "Pass", "Unsuccessful"), event(9, 31, "B", 20)]
    found = sequences.pass_network(spark.createDataFrame(events, EVENT)).collect()
    assert sorted(map(tuple, found)) == [(1, "A", 10, 11, 1), (1, "B", 20, 22, 1), (1, "B", 21, 20, 1)]


def test_possessions_run_on_over_empty_minutes(spark):
    def event(i, minute, team, touch=True, period="FirstHalf"):
        return i, 1, minute, 0, team, i, "Pass", "Successful", False, None, touch, period

    events = [event(1, 0, "A"), event(2, 0, "B", False), event(3, 4, "A"), event(4, 4, "B"), event(5, 9, None), event(6, 9, "A"), event(7, 9, "A", True, "SecondHalf")]
    found = sequences.possessions(spark.createDataFrame(events, EVENT + ", is_touch boolean, period string")).collect()
    assert sorted((r.first_event_id, r.last_event_id, r.team_name, r.touches, r.seconds) for r in found) == [
        (1, 3, "A", 2, 240), (4, 4, "B", 1, 0), (6, 6, "A", 1, 0), (7, 7, "A", 1, 0)]


def test_a_name_that_fits_both_sides_counts_for_neither(spark):
    matches = spark.createDataFrame([(1, "United", "City", 2, 1, 5, 4), (2, "United", "City", 0, 0, 1, 1)],
                                    "match_id long, home_team string, away_team string, fthg int, ftag int, hs int, as_ int")
    aliases = spark.createDataFrame([("Utd", "United", "events"), ("MAN", "United", "code"), ("MAN", "City", "code")], "alias string, canonical string, source string")
    events = spark.createDataFrame([(1, 1, "Utd", True, True), (2, 1, "MAN", True, True), (3, 1, "City", None, True), (4, 1, None, True, True), (5, 1, "Rovers", True, True)],
                                   "id long, match_id long, team_name string, is_goal boolean, is_shot boolean")
    sides = reconciliation.team_sides(events, matches, aliases).collect()
    assert sorted(map(tuple, sides)) == [(1, "City", 0), (1, "Utd", 1)]
    found = {(r.match_id, r.is_home): (r.feed_goals, r.feed_shots, r.agrees) for r in reconciliation.feed_reconciliation(events, matches, aliases).collect()}
    assert found == {(1, 1): (1, 1, 0), (1, 0): (0, 1, 0), (2, 1): (None, None, 0), (2, 0): (None, None, 0)}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_linked_profiles_match_sql(spark, root, dataset):
    query = f"""
        WITH links AS (SELECT player_id, fpl_id FROM ({sql.load("player_identity_map")})),
        e AS (SELECT DISTINCT id, match_id, player_id, event_type, outcome, is_shot, is_goal FROM match_events),
        a AS (SELECT fpl_id, count(DISTINCT player_id) AS event_players, count(DISTINCT match_id) AS matches,
                count(*) FILTER (WHERE event_type = 'Pass' AND outcome = 'Successful') AS completed_passes,
                count(*) FILTER (WHERE is_shot) AS shots, count(*) FILTER (WHERE is_goal) AS goals,
                count(*) FILTER (WHERE event_type IN ('Tackle', 'Interception', 'BallRecovery', 'BlockedPass', 'Clearance')) AS defensive_actions
              FROM e JOIN links USING (player_id) GROUP BY fpl_id),
        h AS (SELECT player_id AS fpl_id, count(*) AS gameweeks, sum(minutes) AS minutes, sum(total_points) AS points
              FROM (SELECT DISTINCT * FROM player_history) GROUP BY player_id)
        SELECT a.*, COALESCE(gameweeks, 0) AS gameweeks, COALESCE(minutes, 0) AS minutes, COALESCE(points, 0) AS points FROM a LEFT JOIN h USING (fpl_id)"""
    base = f"{root}/{dataset}"
    assert_same(identity.linked_player_profile(spark, base), duck_for(base).execute(query).df())

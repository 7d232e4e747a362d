"""Repeated event deliveries count once; all events here are made up for the tests."""

import pytest

from matchlab import schemas
from matchlab.operators import events as ev
from matchlab.operators import shots as so
from matchlab.session import scratch_path
from matchlab.sources import exchange, landing


@pytest.fixture(scope="module")
def deliveries(spark):
    """A shot, a pass five seconds before it and an opponent's tackle beside it, each delivered twice."""
    base = {"match_id": 1, "minute": 3, "period": "FirstHalf", "x": 90.0, "y": 50.0, "is_touch": True, "is_shot": False, "qualifiers": "[]"}
    rows = [{**base, "id": 1, "second": 10, "event_type": "MissedShots", "team_name": "Reds", "player_id": 7, "is_shot": True},
            {**base, "id": 2, "second": 5, "event_type": "Pass", "outcome": "Successful", "team_name": "Reds", "player_id": 8,
             "qualifiers": '[{"type": {"displayName": "Cross"}}]'},
            {**base, "id": 3, "second": 9, "event_type": "Tackle", "team_name": "Blues", "player_id": 9}]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.MATCH_EVENTS.fields) for r in rows * 2], schemas.MATCH_EVENTS)


def test_action_flags_have_one_row_per_event(deliveries):
    assert sorted((r.id, r.cross, r.high_press) for r in ev.event_action_flags(deliveries).collect()) == [(1, 0, 0), (2, 1, 0), (3, 0, 1)]


def test_team_sums_count_each_event_once(deliveries):
    sums = {r.team_name: (r.passes, r.crosses, r.defensive) for r in ev.team_event_aggregates(deliveries).collect()}
    assert sums == {"Reds": (1, 1, 0), "Blues": (0, 0, 1)}


def test_shot_surroundings_count_each_event_once(deliveries):
    assert [tuple(r) for r in so.defensive_pressure(deliveries).collect()] == [(1, 1)]
    assert [tuple(r) for r in so.buildup_window(deliveries).collect()] == [(1, 1, 1, 0)]


def test_team_without_any_action_keeps_its_row(spark, deliveries):
    start = deliveries.where("id = 3").selectExpr("* except (id, event_type, team_name)", "9L as id", "'Start' as event_type", "'Greens' as team_name")
    sums = {r.team_name: (r.passes, r.defensive, r.pass_accuracy) for r in ev.team_event_aggregates(deliveries.unionByName(start)).collect()}
    assert sums == {"Reds": (1, 0, 1.0), "Blues": (0, 1, 0.0), "Greens": (0, 0, 0.0)}


def test_only_events_near_a_shot_are_moved(spark):
    events = spark.createDataFrame([(i, match, i // 10) for match in (1, 2, None) for i in range(900)], "id int, match_id int, minute int")
    shots = spark.createDataFrame([(1, 5), (1, 5), (1, 40), (2, 7), (None, 8), (3, 9)], "match_id int, minute int")
    kept = so.near_moments(events, shots, "minute").groupBy("match_id", "minute").count().collect()
    assert sorted(map(tuple, kept)) == [(1, 5, 10), (1, 40, 10), (2, 7, 10)]


def test_landed_table_holds_each_event_once(spark, deliveries):
    path = scratch_path(spark, "landed")
    landing.write_events_table(deliveries, path, files=2)
    assert sorted(r.id for r in landing.read_events_table(spark, path).collect()) == [1, 2, 3]


def test_csv_export_is_compressed_and_read_back_whole(spark, deliveries):
    path = scratch_path(spark, "csv")
    exchange.export_csv(landing.distinct_event_rows(deliveries), path)
    assert all(f.endswith(".csv.gz") for f in spark.read.text(path).inputFiles())
    assert sorted(exchange.import_csv(spark, path, "match_events").collect(), key=lambda r: r.id) == sorted(deliveries.distinct().collect(), key=lambda r: r.id)

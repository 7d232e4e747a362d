"""Landing jobs on rows made up for the tests."""

from pyspark.sql import functions as F

from matchlab.operators.identity import identity_map
from matchlab.plans import matches
from matchlab.session import scratch_path
from matchlab.sources import tables


def test_players_without_a_name_match_nobody(spark):
    seen = spark.createDataFrame([(1, "Ann Example", "Reds", "Reds"), (2, "", "Reds", "Reds")],
                                 "player_id long, name string, team_name string, club string")
    fantasy = spark.createDataFrame([(5, "", "", "", "Reds")], "fpl_id long, first_name string, second_name string, web_name string, club string")
    assert identity_map(seen, fantasy).count() == 0


def test_matches_are_stored_with_a_report_of_unparsed_dates(spark, root):
    path = scratch_path(spark, "stored-matches")
    stored = matches.load_matches(spark, f"{root}/odd", path)
    undated = {r.match_id for r in stored.where("match_date is null").collect()}
    report = spark.read.schema("match_id long, date string, reason string").json(f"{path}-unparsed-dates").collect()
    assert {r.match_id for r in report} == undated
    assert all(r.reason for r in report)


def test_tasks_of_a_large_table_stay_small_however_well_its_rows_compress(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10_000)
    rows = tables.clustered(spark.range(60_000), "id").distinct()
    tasks = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(tasks) == 60_000
    assert max(tasks) <= 10_000

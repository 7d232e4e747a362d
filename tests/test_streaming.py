"""The event stream on rows made up for the tests."""

import datetime

from matchlab import schemas
from matchlab.session import scratch_path
from matchlab.streaming.events import StreamLayout, read_event_table, run_event_stream


def _events(spark, ids):
    known = {"match_id": 1, "minute": 1, "second": 1, "period": "FirstHalf", "event_type": "Pass", "team_name": "Reds",
             "is_touch": True, "is_shot": False, "received_at": datetime.datetime(2024, 1, 1)}
    return spark.createDataFrame([tuple({**known, "id": i}.get(f.name) for f in schemas.MATCH_EVENTS.fields) for i in ids], schemas.MATCH_EVENTS)


def test_repeats_are_found_without_reading_the_stored_events_again(spark):
    work = scratch_path(spark, "stream-state")
    first = StreamLayout.under(f"{work}/first")
    _events(spark, [1, 2, 2]).coalesce(1).write.parquet(f"{work}/landing/a")
    run_event_stream(spark, f"{work}/landing/*", first)
    assert sorted(r.id for r in read_event_table(spark, first).collect()) == [1, 2]
    # The same progress with an empty event table: only the stream's state can know events 1 and 2.
    later = StreamLayout(f"{work}/later/events", f"{work}/later/counts", first.checkpoint_dir)
    _events(spark, [1, 2, 3]).coalesce(1).write.parquet(f"{work}/landing/b")
    run_event_stream(spark, f"{work}/landing/*", later)
    assert [r.id for r in read_event_table(spark, later).collect()] == [3]

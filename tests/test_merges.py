"""Lasting tables and streams: later calls go on, and a stop after any write does no harm."""

import glob
import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfcut.operators import snapshot, upsert
from shelfcut.schema import HISTORY_SCHEMA
from shelfcut.streaming import history as streaming
from tests.rows import history


def week(key, day, landed=None, **more):
    """A made-up row of a weekly snapshot; late ones land on another day."""
    return dict(key=key, run_date=date(2016, 5, day), loaded_at=datetime(2016, 5, landed or day, 6), **more)


#: Newer and late snapshots, repeats, ties, missing numbers, and an item with too many markdowns.
BATCHES = [
    [week("a", 1, on_hand=50.0), week("b", 1, on_hand=None), week("c", 8, on_hand=5.0), week("d", 1, md_count=7)],
    [week("a", 8, on_hand=40.0), week("c", 1, 9, on_hand=9.0), week("b", 1, on_hand=None), week("e", 8, store_grp="South")],
    [week("a", 8, on_hand=41.0), week("a", 1, 20, on_hand=99.0), week("b", 8, on_hand=0.0, org="kiteway"), week("d", 8, md_count=2)],
]


def by_key(frame):
    return sorted(map(str, frame.collect()))


@pytest.fixture
def arriving(spark):
    """A source folder and a function that lets the next batch arrive there."""
    source = tempfile.mkdtemp(prefix="arriving-")

    def arrive(number):
        history(spark, BATCHES[number]).coalesce(1).write.parquet(f"{source}/plan_history.parquet/part={number}")

    return source, arrive


def test_weekly_merges_leave_others_alone(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="weeks-"), "items")
    rows = [week("a", 1), week("a", 8, on_hand=1.0), week("a", 8, 9, on_hand=2.0), week("b", 8)]
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/merge=*/*.parquet")}
    read = lambda: {r.key: (r.run_date.day, r.on_hand, r.first_run_date.day, r.snapshots) for r in upsert.read_tracked(spark, path, HISTORY_SCHEMA).collect()}
    upsert.merge_weeks(spark, path, history(spark, rows))
    first = files()
    assert read() == {"a": (8, 2.0, 1, 2), "b": (8, 50.0, 8, 1)}
    upsert.merge_weeks(spark, path, history(spark, rows))
    assert files() == first
    rows += [week("b", 15, on_hand=3.0), week("b", 1, 16, on_hand=4.0)]  # a new week, and a late row of the first
    upsert.merge_weeks(spark, path, history(spark, rows))
    assert read() == {"a": (8, 2.0, 1, 2), "b": (15, 3.0, 1, 3)}
    assert {f for f in first if "05-08" in f} < files().keys()


def test_streams_go_on_where_they_stopped(spark, arriving):
    source, arrive = arriving
    folder = tempfile.mkdtemp(prefix="streams-")
    so_far = []
    for number in range(3):
        arrive(number)
        so_far += BATCHES[number]
        expected = upsert.newest(history(spark, so_far), "key")
        newest = streaming.stream_latest_snapshot(spark, streaming.history_stream(spark, source), f"{folder}/latest")
        assert by_key(newest) == by_key(expected)
        gate = streaming.stream_run_gate(spark, streaming.history_stream(spark, source), f"{folder}/gate")
        assert gate.agg(F.sum("rows"), F.sum("eligible_rows")).first()[:] == (len(so_far), sum(r.get("md_count", 2) < 6 for r in so_far))
        rejected = streaming.stream_quarantine(spark, streaming.history_stream(spark, source), f"{folder}/rejects")
        checked = snapshot.with_reject_reason(history(spark, so_far))
        assert by_key(rejected) == by_key(checked.where("reason is not null").select("key", "run_date", "loaded_at", "reason"))
        assert by_key(streaming.accepted_rows(spark, f"{folder}/rejects")) == by_key(checked.where("reason is null").select(*HISTORY_SCHEMA.names))

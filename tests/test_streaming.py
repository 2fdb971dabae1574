"""Streams: history ingestion is idempotent and lossless; capture and blocking streams equal batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fleetlens.operators import trace, xevents
from fleetlens.plans import trace as trace_jobs
from fleetlens.plans import xevents as xevent_jobs
from fleetlens.sources.readers import read_table, stream_table
from fleetlens.sources.schemas import TRACE_EVENTS
from fleetlens.streaming import capture, trace_history
from tests.compare import data_dir

UTC = dt.timezone.utc


def trace_rows(spark, rows):
    full = []
    for server, start, text in rows:
        full.append((server, 22, None, text, None, None, None, None, None, None, None, None, None, None, 1, None,
                     start, None, None, None, None))
    return spark.createDataFrame(full, TRACE_EVENTS)


def test_history_batches_add_only_new_events_and_replay_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="hist-"), "history")
    t = dt.datetime(2026, 11, 10, 12, tzinfo=UTC)
    first = trace_rows(spark, [("s", t, "a"), ("s", t, "a"), ("s", None, "undated")])
    trace_history.load_history(first, path)
    # A tied event (same start, other text) and an event older than everything stored.
    second = trace_rows(spark, [("s", t, "a"), ("s", t, "b"), ("s", t - dt.timedelta(days=3), "late")])
    trace_history.write_batch(second, path, 0)
    trace_history.write_batch(second, path, 0)  # the same batch replayed after a failure
    trace_history.write_batch(second, path, 1)  # the same files seen again in a later batch
    texts = sorted(r.text_data for r in trace_history.history_events(spark, path).collect())
    assert texts == ["a", "b", "late", "undated"]


def test_streamed_history_equals_distinct_events_and_restart_adds_nothing(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="hist-stream-")
    path, ckpt = f"{work}/history", f"{work}/ckpt"
    for _ in range(2):  # second run restarts from the checkpoint with nothing new
        q = trace_history.ingest_history(stream_table(spark, root, "trace_events"), path, ckpt)
        q.awaitTermination()
    trace_history.backfill(read_table(spark, root, "trace_events"), path)
    got = trace_history.history_events(spark, path).drop("event_date")
    expected = trace.distinct_events(read_table(spark, root, "trace_events"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_repeated_increments_add_new_files_and_survive_a_lost_commit(spark):
    """Three runs with new files; before the last, the stream's record of a finished batch is lost."""
    work = tempfile.mkdtemp(prefix="hist-runs-")
    root, history = f"{work}/export", f"{work}/history"
    at = lambda hour: dt.datetime(2026, 11, 10, hour, tzinfo=UTC)
    for run in range(3):
        rows = [("s", at(10 + run), f"new {run}"), ("s", at(10), "seen by every run"), ("s", at(1), f"late {run}")]
        trace_rows(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/trace_events.parquet")
        if run == 2:
            for name in os.listdir(f"{history}/_checkpoint/commits"):
                if name.strip(".").split(".")[0] == "1":
                    os.remove(f"{history}/_checkpoint/commits/{name}")
        stored = trace_jobs.trace_history_increment(spark, root, history=history)
        texts = sorted(r.text_data for r in stored.collect())
        assert texts == sorted([*(f"new {i}" for i in range(run + 1)), *(f"late {i}" for i in range(run + 1)), "seen by every run"])


def test_event_capture_stream_equals_batch_routing(spark):
    root = data_dir("sf0.001")
    streamed = xevent_jobs.event_capture(spark, root).drop("actions")
    type_map = xevents.wait_type_map(read_table(spark, root, "wait_stats"))
    batch = xevents.route_events(read_table(spark, root, "xevents"), type_map).drop("actions")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_blocking_analysis_stream_equals_batch(spark):
    root = data_dir("sf0.001")
    streamed = xevent_jobs.blocking_analysis(spark, root)
    batch = xevents.blocking_pairs(xevents.blocked_events(read_table(spark, root, "xevents")))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    assert streamed.filter(F.col("blocked_spid").isNull()).count() == 0


def test_capture_batch_replayed_at_any_point_is_there_once(spark, monkeypatch):
    root = data_dir("sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="capture-"), "routes")
    type_map = xevents.wait_type_map(read_table(spark, root, "wait_stats"))
    events = read_table(spark, root, "xevents")
    with monkeypatch.context() as stopped:  # a stop between the write and its marker
        stopped.setattr(capture, "mark_batch_committed", lambda *_: None)
        capture.write_routes(events, type_map, path, 7, 1_000_000)
    for batch_id in (7, 7, 71):  # the replay, one more after the marker, and another batch without events
        capture.write_routes(events if batch_id == 7 else events.limit(0), type_map, path, batch_id, 1_000_000)
    routed = xevents.route_events(events, type_map)
    assert spark.read.parquet(path).count() == 2 * routed.count()
    assert capture.captured_events(spark, path).count() == routed.count() > 0

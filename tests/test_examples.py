"""Worked examples of the query-history and wait reports on hand-built rows."""

from __future__ import annotations

import datetime as dt

from fleetlens.operators import waits, workload
from fleetlens.operators.workload import QueryStore
from fleetlens.sources.schemas import (
    QUERY_PLANS,
    QUERY_TEXTS,
    QUERY_WAITS,
    RUNTIME_INTERVALS,
    RUNTIME_STATS,
    STORE_QUERIES,
    WAIT_STATS,
)

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 12, 1, tzinfo=UTC)


def runtime(rs_id, plan, interval, count, duration, last, snap=AS_OF, first=None):
    measures = [duration] + [1.0] * 10
    return (rs_id, "s", "db", plan, interval, 0, first or last, last, count, *measures, snap)


def store(spark, runtime_rows, plans, intervals=(), waits_rows=()):
    return QueryStore(
        runtime_stats=spark.createDataFrame(runtime_rows, RUNTIME_STATS),
        query_plans=spark.createDataFrame(
            [("s", "db", p, q, None, False, AS_OF, None) for p, q in plans], QUERY_PLANS
        ),
        store_queries=spark.createDataFrame(
            [("s", "db", q, q, 0, b"\x00" * 8, False, 1, None) for q in {q for _, q in plans}], STORE_QUERIES
        ),
        query_texts=spark.createDataFrame([("s", "db", q, f"q{q}") for q in {q for _, q in plans}], QUERY_TEXTS),
        runtime_intervals=spark.createDataFrame(list(intervals), RUNTIME_INTERVALS),
        query_waits=spark.createDataFrame(list(waits_rows), QUERY_WAITS),
    )


def test_slowest_plans_weighted_mean(spark):
    last = AS_OF - dt.timedelta(minutes=5)
    qs = store(spark, [runtime(1, 10, 1, 1, 100.0, last), runtime(2, 10, 2, 9, 10.0, last)], [(10, 1)])
    row = workload.slowest_plans(qs, AS_OF).collect()[0]
    assert (row.avg_duration_us, row.execution_count) == (19.0, 10)


def test_newest_export_of_a_runtime_row_counts(spark):
    last = AS_OF - dt.timedelta(minutes=5)
    older = runtime(1, 10, 1, 3, 10.0, last, snap=AS_OF - dt.timedelta(hours=2))
    newer = runtime(1, 10, 1, 7, 10.0, last, snap=AS_OF - dt.timedelta(hours=1))
    qs = store(spark, [older, newer, newer], [(10, 1)])
    assert workload.execution_counts(qs, AS_OF).collect()[0].execution_count == 7


def test_plan_regressions_all_pairs(spark):
    base = AS_OF - dt.timedelta(hours=10)
    intervals = [("s", "db", i, base + dt.timedelta(hours=i), base + dt.timedelta(hours=i + 1)) for i in range(4)]
    rows = [
        runtime(1, 10, 0, 1, 100.0, AS_OF),  # plan A at 100
        runtime(2, 20, 1, 1, 200.0, AS_OF),  # later plan B at 200
        runtime(3, 20, 2, 1, 201.0, AS_OF),  # later plan B at 201
        runtime(4, 10, 3, 1, 300.0, AS_OF),  # later plan A at 300
    ]
    qs = store(spark, rows, [(10, 1), (20, 1)], intervals)
    pairs = [(r.runtime_stats_id_1, r.runtime_stats_id_2) for r in workload.plan_regressions(qs, AS_OF).collect()]
    assert pairs == [(1, 3)]


def test_pooled_waits_example(spark):
    intervals = [("s", "db", 1, AS_OF - dt.timedelta(days=2), AS_OF - dt.timedelta(days=2, hours=-1))]
    waits_rows = [
        (1, "s", "db", 10, 1, 0, 3, "Lock", 100, 10.0, 3.0, AS_OF),
        (2, "s", "db", 10, 1, 3, 3, "Lock", 200, 20.0, 4.0, AS_OF),
        (3, "s", "db", 10, 1, 0, 4, "Latch", 50, 0.0, 1.0, AS_OF),
    ]
    qs = store(spark, [], [(10, 1)], intervals, waits_rows)
    out = {r.wait_category: r for r in workload.pooled_waits(qs, AS_OF - dt.timedelta(days=30), AS_OF).collect()}
    assert (out[3].avg_wait_ms, out[3].stdev_wait_ms, out[3].wait_count) == (15.0, 3.54, 20)
    assert (out[4].avg_wait_ms, out[4].wait_count) == (None, None)


def test_wait_pareto_keeps_the_crossing_row(spark):
    snap = AS_OF - dt.timedelta(hours=1)
    rows = [("s", snap, f"W{i}", i, 1, ms, 0, ms) for i, ms in enumerate([60, 30, 5, 3, 2])]
    rows.append(("s", snap, "SLEEP_TASK", 99, 1, 10_000, 0, 1))
    rows.append(("s", snap, "W9", 9, 0, 50, 0, 1))
    out = waits.wait_pareto(spark.createDataFrame(rows, WAIT_STATS), AS_OF).collect()
    assert sorted((r.rank, r.wait_type) for r in out) == [(1, "W0"), (2, "W1"), (3, "W2")]


def test_wait_deltas_difference_and_reset(spark):
    t = [AS_OF - dt.timedelta(hours=h) for h in (3, 2, 1)]
    rows = [
        ("s", t[0], "W", 1, 10, 100, 5, 1),
        ("s", t[1], "W", 1, 15, 160, 9, 1),
        ("s", t[2], "W", 1, 2, 30, 1, 1),  # lower than before: the server restarted
    ]
    out = sorted(waits.wait_deltas(spark.createDataFrame(rows, WAIT_STATS)).collect(), key=lambda r: r.snapshot_ts)
    assert [(r.waiting_tasks_delta, r.wait_time_ms_delta, r.counters_reset) for r in out] == [(5, 60, False), (2, 30, True)]
    assert out[0].interval_s == 3600.0

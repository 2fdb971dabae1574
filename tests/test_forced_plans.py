"""Forced-plan status on a hand-built query store."""

from __future__ import annotations

from datetime import datetime

from fleetlens.operators import workload
from fleetlens.operators.workload import QueryStore
from fleetlens.sources.schemas import QUERY_PLANS, QUERY_TEXTS, QUERY_WAITS, RUNTIME_INTERVALS, RUNTIME_STATS, STORE_QUERIES

AS_OF = datetime(2026, 12, 1)


def _runtime(rid, plan, etype, count, last, export=datetime(2026, 11, 30, 12)):
    return (rid, "s", "db", plan, 1, etype, last, last, count, *[None] * 11, export)


def test_forced_plan_status(spark):
    plans = spark.createDataFrame(
        [
            ("s", "db", p, q, None, forced, datetime(2026, 11, 1), None)
            for p, q, forced in [(1, 10, True), (2, 10, False), (3, 20, True), (4, 30, True), (5, 40, True)]
        ],
        QUERY_PLANS,
    )
    recent, old = datetime(2026, 11, 29), datetime(2026, 11, 1)
    runtime = spark.createDataFrame(
        [
            _runtime(1, 1, 0, 5, recent),
            _runtime(2, 2, 0, 3, recent),  # query 10 also ran another plan: forcing not honored
            _runtime(3, 3, 0, 4, recent),
            _runtime(4, 3, 4, 1, recent),  # query 20: the forced plan failed once
            _runtime(5, 4, 0, 9, old),  # query 30: only ran before the window
            _runtime(5, 4, 0, 7, old, export=datetime(2026, 11, 2)),  # older export of the same row
            _runtime(6, 5, 0, 2, recent),  # query 40: healthy
        ],
        RUNTIME_STATS,
    )
    empty = [spark.createDataFrame([], s) for s in (STORE_QUERIES, QUERY_TEXTS, RUNTIME_INTERVALS, QUERY_WAITS)]
    qs = QueryStore(runtime, plans, empty[0], empty[1], empty[2], empty[3])
    out = {r.plan_id: r for r in workload.forced_plans(qs, AS_OF).collect()}
    assert set(out) == {1, 3, 4, 5}
    assert (out[1].status, out[1].executions, out[1].other_plan_executions) == ("NOT HONORED", 5, 3)
    assert (out[3].status, out[3].executions, out[3].failed_executions) == ("FAILING", 5, 1)
    assert (out[4].status, out[4].executions) == ("IDLE", 0)
    assert out[5].status == "OK"

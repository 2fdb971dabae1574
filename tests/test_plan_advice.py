"""Plans worth forcing, and the pairs of a busy query, on hand-built runtime rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from fleetlens.operators import advice, workload
from fleetlens.operators.workload import QueryStore
from fleetlens.plans.workload import tuning_recommendations
from fleetlens.sources.schemas import QUERY_PLANS, QUERY_TEXTS, QUERY_WAITS, RUNTIME_INTERVALS, RUNTIME_STATS, STORE_QUERIES
from tests.compare import data_dir


def test_exports_hold_plans_worth_forcing(spark):
    assert tuning_recommendations(spark, data_dir("sf0.01")).count() > 0


def _runtime(spark, rows):
    """Hand-built runtime rows: (id, plan, type, last execution hour, executions, mean CPU µs, export)."""
    full = []
    for rid, plan, etype, hour, count, cpu, export in rows:
        at = datetime(2026, 11, 2, hour)
        measures = [None] * 11
        measures[1] = cpu
        full.append((rid, "s", "db", plan, 1, etype, at, at, count, *measures, datetime(2026, 11, 2, export)))
    return spark.createDataFrame(full, RUNTIME_STATS)


def _store(spark, runtime):
    plans = spark.createDataFrame(
        [("s", "db", p, q, None, False, datetime(2026, 11, 1), None) for p, q in [(1, 10), (2, 10), (3, 20), (4, 20), (5, 30), (6, 30)]],
        QUERY_PLANS,
    )
    empty = {t: spark.createDataFrame([], s) for t, s in [("q", STORE_QUERIES), ("t", QUERY_TEXTS), ("i", RUNTIME_INTERVALS), ("w", QUERY_WAITS)]}
    return QueryStore(runtime, plans, empty["q"], empty["t"], empty["i"], empty["w"])


def test_recommendations_from_hand_built_history(spark):
    runtime = _runtime(
        spark,
        [
            # Query 10: plan 2 ran last at 3 s per execution; plan 1 took 1 s. Re-exported with more runs.
            (1, 1, 0, 1, 5, 1_000_000.0, 4),
            (2, 2, 0, 3, 4, 3_000_000.0, 4),
            (2, 2, 0, 3, 6, 3_000_000.0, 5),
            (2, 2, 0, 3, 6, 3_000_000.0, 5),
            # Query 20: newer plan 4 is slower but saves under 10 s; no errors, so no recommendation.
            (3, 3, 0, 1, 1, 1_000_000.0, 4),
            (4, 4, 0, 3, 1, 2_000_000.0, 4),
            # Query 30: newer plan 6 is cheaper but fails more often.
            (5, 5, 0, 1, 3, 900.0, 4),
            (6, 6, 4, 3, 2, 500.0, 4),
        ],
    )
    out = {r.query_id: r for r in advice.tuning_recommendations(_store(spark, runtime)).collect()}
    assert set(out) == {10, 30}
    q = out[10]
    assert (q.regressed_plan_id, q.recommended_plan_id) == (2, 1)
    assert (q.regressed_plan_execution_count, q.recommended_plan_execution_count) == (6, 5)
    assert q.estimated_gain == 22.0 and q.error_prone == "NO"
    assert q.reason == "Average query CPU time changed from 1000.00ms to 3000.00ms"
    assert q.script == "exec sp_query_store_force_plan @query_id = 10, @plan_id = 1" and q.score == 67
    e = out[30]
    assert (e.regressed_plan_id, e.recommended_plan_id, e.error_prone) == (6, 5, "YES")
    assert e.reason == "Number of errors changed from 0 to 2" and e.score == 100


def test_pairs_of_a_busy_query_equal_those_of_a_plain_comparison(spark):
    """Rows in all blocks of the lookback, at its edge and after its end; many are as slow as others."""
    as_of = datetime(2026, 11, 20)
    hours = [-49, -48, -47, -40, -39, -33, -32, -24, -20, -16, -9, -8, -7, -1, 0, 5]
    intervals = [("s", "db", i, as_of + timedelta(hours=h), as_of + timedelta(hours=h + 1)) for i, h in enumerate(hours)]
    rows = []
    for i in range(len(hours)):
        for plan in (1, 2, 3):  # the first two belong to one query
            measures = [None] * 11
            measures[0] = None if i == 5 else float(10 + (i * 23 + plan * 17) % 97)
            rows.append((i * 10 + plan, "s", "db", plan, i, 0, as_of, as_of, 1, *measures, as_of))
    store = _store(spark, spark.createDataFrame(rows, RUNTIME_STATS))
    store = replace(store, runtime_intervals=spark.createDataFrame(intervals, RUNTIME_INTERVALS))
    kept = [(r[0], r[3], hours[r[4]], r[9]) for r in rows if hours[r[4]] > -48 and r[9] is not None]
    expected = {
        (a[0], b[0]) for a in kept for b in kept if {a[1], b[1]} == {1, 2} and b[2] > a[2] and b[3] > 2 * a[3]
    }
    found = [(r.runtime_stats_id_1, r.runtime_stats_id_2) for r in workload.plan_regressions(store, as_of).collect()]
    assert len(expected) > 20 and len(found) == len(expected) and set(found) == expected

"""Restore sequences and blocking chains on hand-built rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from fleetlens.operators import activity, storage

T0 = dt.datetime(2026, 11, 20, tzinfo=dt.timezone.utc)
BACKUPS = "server_id string, database_name string, backup_set_id long, type string, backup_finish_date timestamp, physical_device_name string, is_copy_only boolean"
TASKS = "tasks array<struct<blocking_session_id: bigint, wait_duration_ms: bigint>>"
SESSIONS = f"server_id string, snapshot_ts timestamp, session_id long, program_name string, login_name string, {TASKS}"


def plain_heads(edges):
    """Head to (direct, total, longest) for edges {session: {blocker: ms}}."""
    found = {}
    for head in {b for waits in edges.values() for b in waits} - set(edges):
        behind, todo = set(), [head]
        while todo:
            at = todo.pop()
            new = {s for s, waits in edges.items() if at in waits} - behind
            behind |= new
            todo += new
        longest = [ms for s in behind for ms in edges[s].values() if ms is not None]
        found[head] = (sum(head in edges[s] for s in behind), len(behind), max(longest, default=None))
    return found


def test_blocking_heads_equal_plain_search(spark):
    rng = random.Random(1)
    graphs = {
        "example": [(3, 2, 5), (2, 1, 7), (4, 1, None)],
        "circle": [(1, 2, 1), (2, 3, 1), (3, 1, 1), (4, 1, 1)],
        "circle behind a head": [(1, 2, 1), (2, 1, 1), (2, 9, 4), (8, 8, 1), (8, None, 1)],
        "two heads": [(5, 1, 3), (5, 2, 9), (6, 5, 2), (6, 5, 11)],
        "long chain": [(i + 1, i, i) for i in range(70)],
        "random": [(rng.randrange(60), rng.randrange(60), rng.randrange(99)) for _ in range(50)],
    }
    rows, expected = [], {}
    for name, waits in graphs.items():
        edges, tasks = defaultdict(dict), defaultdict(list)
        for session, blocker, ms in waits:
            tasks[session].append((blocker, ms))
            if blocker not in (None, session):
                edges[session][blocker] = max((x for x in (edges[session].get(blocker), ms) if x is not None), default=None)
        rows += [(name, T0, session, f"p{session}", None, own) for session, own in tasks.items()] + [(name, T0, 1000, "idle", None, [])]
        expected |= {(name, head): figures for head, figures in plain_heads(edges).items()}
    sessions = spark.createDataFrame(rows, SESSIONS)
    found = activity.blocking_heads(sessions.union(sessions.where("session_id = 5"))).collect()
    assert {(r.server_id, r.session_id): tuple(r)[-3:] for r in found} == expected
    assert expected["example", 1] == (2, 3, 7) and not any(name == "circle" for name, _ in expected)
    names = {r.session_id: r.program_name for r in found if r.server_id == "two heads"}
    assert names == {1: None, 2: None}  # the heads have no row of their own
    assert activity.blocking_heads(sessions.limit(0)).collect() == []


def test_size_forecast(spark):
    schema = "server_id string, database_name string, database_id long, file_id long, snapshot_ts timestamp, size long"
    rows = [("s", "grows", 5, f, T0 + dt.timedelta(days=d), (100 + 10 * d) * 64) for d in range(3) for f in (1, 2)] + [("s", "new", 6, 1, T0, 128)]
    found = {r.database_name: tuple(r)[2:] for r in storage.size_forecast(spark.createDataFrame(rows + rows[:1], schema)).collect()}
    assert found["new"] == (1, 1.0, None, None)
    assert found["grows"][:3] == (3, 120.0, 10.0) and abs(found["grows"][3] - 1020) < 1e-6

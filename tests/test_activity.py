"""Live-activity operators on small hand-built snapshots (all names and texts are made up for the test)."""

from __future__ import annotations

import datetime as dt

from fleetlens.operators import activity
from fleetlens.sources.schemas import SESSIONS

T0 = dt.datetime(2026, 11, 20, 12, 0, 0, 500000, tzinfo=dt.timezone.utc)

SESSION = {"server_id": "s", "snapshot_ts": T0, "is_user_process": True, "tasks": [], "transactions": []}


def sessions(spark, *rows):
    """Session rows; columns that a row leaves out are null, as for a session without a request."""
    return spark.createDataFrame([tuple((SESSION | r).get(c) for c in SESSIONS.names) for r in rows], SESSIONS)


TEXT = "server_id string, handle binary, text string"


def test_statement_slice_utf16(spark):
    batch = "SELECT 1; SELECT 'é€'; SELECT 3"
    start = 2 * batch.index("SELECT 'é")
    end = 2 * batch.index("; SELECT 3") - 2
    df = spark.createDataFrame([(batch, start, end), (batch, start, -1), (batch, 0, 14)], "t string, s int, e int")
    got = [r[0] for r in df.select(activity.statement_text(df.t, df.s, df.e)).collect()]
    assert got == ["SELECT 'é€'", "SELECT 'é€'; SELECT 3", "SELECT 1"]


def test_waiting_tasks_joins_and_node_id(spark):
    rows = sessions(
        spark,
        {"session_id": 51, "program_name": "app", "database_id": 5, "cpu_time": 900, "status": "running", "text": "SELECT a FROM t",
         "query_plan": "<plan/>", "tasks": [(0, 100, "CXPACKET", None, "exchangeEvent id=Pipe1 nodeId=7")]},
        {"session_id": 52, "program_name": "etl", "database_id": 5, "cpu_time": 10, "status": "suspended", "tasks": [(0, 50, "LCK_M_X", 51, "keylock")]},
        {"session_id": 3, "program_name": "sys", "is_user_process": False, "status": "background", "tasks": [(0, 10, "CXPACKET", None, "x=1")]},
    )
    out = activity.waiting_tasks(rows).collect()
    assert [(r.session_id, r.node_id, r.text, r.query_plan, r.blocking_session_id) for r in out] == [
        (51, "7", "SELECT a FROM t", "<plan/>", None),
        (52, None, None, None, 51),
    ]


def test_allocation_contention(spark):
    waits = [("PAGELATCH_UP", "2:1:1"), ("pageiolatch_sh", "2:1:3"), ("PAGELATCH_UP", "2:1:4"), ("LCK_M_X", "2:1:2")]
    rows = sessions(spark, *[{"session_id": i, "tasks": [(0, 5, kind, None, page)]} for i, (kind, page) in enumerate(waits, 1)])
    assert sorted(r.session_id for r in activity.allocation_contention(rows).collect()) == [1, 2]


def test_temp_transactions_age_counts_boundaries(spark):
    begin = T0 - dt.timedelta(microseconds=600000)  # 11:59:59.9 to 12:00:00.5 crosses one second boundary
    touched = [(7, 2, begin, 1, 4, 12, 100, None, None, None, None), (7, 5, begin, 1, 4, 1, 1, None, None, None, None)]
    shared = sessions(spark, {"session_id": 60, "transactions": touched}, {"session_id": 61, "transactions": touched})
    out = activity.temp_transactions(shared).collect()
    assert [(r.transaction_id, r.age_seconds, r.transaction_type, r.state_description) for r in out] == [
        (7, 1, "Read/write", "The transaction has generated log records.")
    ]


def test_temp_statements_keeps_idle_sessions(spark):
    rows = sessions(
        spark,
        {"session_id": 60, "status": "running", "text": "SELECT 1; SELECT 2", "statement_start_offset": 0, "statement_end_offset": 16,
         "transaction_isolation_level": 7, "transactions": [(7, 2, T0, 1, 2, 1, 500, None, None, None, None)]},
        {"session_id": 61, "transactions": [(8, 2, T0, 1, 2, 1, 20, None, None, None, None)]},
    )
    out = {r.session_id: r for r in activity.temp_statements(rows).collect()}
    assert out[60].statement == "SELECT 1;" and out[60].isolation_level == "7"
    assert out[61].batch_text is None and out[61].log_bytes_reserved == 20


def test_top_cached_statements_integer_means(spark):
    stats = spark.createDataFrame(
        [
            ("s", T0, b"\x01", 0, -1, b"\x11", 3, 10_000, 20_000, 10),
            ("s", T0, b"\x02", 0, -1, b"\x12", 0, 5, 5, 5),
            ("s", T0, b"\x03", 0, -1, b"\x13", 1, 9_999, 9_999, 1),
        ],
        "server_id string, snapshot_ts timestamp, sql_handle binary, statement_start_offset int, statement_end_offset int, plan_handle binary, execution_count bigint, total_worker_time bigint, total_elapsed_time bigint, total_logical_reads bigint",
    )
    text = spark.createDataFrame([("s", b"\x01", "A"), ("s", b"\x02", "B"), ("s", b"\x03", "C")], TEXT)
    out = activity.top_cached_statements(stats, text, n=2).collect()
    assert [(r.batch_text, r.avg_cpu_time_ms, r.avg_logical_reads, r.total_cpu_time_ms, r.rank) for r in out] == [
        ("C", 9, 1, 9, 1),
        ("A", 3, 3, 10, 2),
    ]

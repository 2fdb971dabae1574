"""Extended-event filters and blocked-process parsing on small hand-built events."""

from __future__ import annotations

import datetime as dt

from fleetlens.operators import xevents
from fleetlens.sources.schemas import WAIT_STATS, XEVENTS

T0 = dt.datetime(2026, 11, 20, 12, 0, tzinfo=dt.timezone.utc)
ACT = {"session_id": "55", "client_app_name": "app", "username": "u"}


def events(spark, rows):
    return spark.createDataFrame(
        [("srv", name, T0, "db", dur, result, wait, "stmt", payload, ACT) for name, dur, result, wait, payload in rows],
        XEVENTS,
    )


def report(blocked: list[tuple[int, list[str]]], blocking: list[tuple[int, list[str]]]) -> str:
    def procs(items, extra):
        return "".join(
            f'<process spid="{spid}"{extra}>' + "".join(f"<inputbuf>{b}</inputbuf>" for b in bufs) + "</process>"
            for spid, bufs in items
        )

    parts = ["<blocked-process-report>"]
    if blocked:
        parts.append(f'<blocked-process>{procs(blocked, " waittime=\"7000\" xactid=\"99\"")}</blocked-process>')
    if blocking:
        parts.append(f"<blocking-process>{procs(blocking, '')}</blocking-process>")
    parts.append("</blocked-process-report>")
    return "".join(parts)


def test_blocking_pairs_one_blocked_two_blocking(spark):
    payload = report([(61, ["\n  UPDATE t  \n"])], [(70, ["SELECT 1"]), (71, ["SELECT 2"])])
    out = xevents.blocking_pairs(events(spark, [("blocked_process_report", 6_000_000, None, None, payload)])).collect()
    assert sorted((r.blocked_spid, r.blocking_spid, r.wait_time_ms, r.transaction_id) for r in out) == [
        (61, 70, 7000, 99),
        (61, 71, 7000, 99),
    ]
    assert out[0].blocked_inputbuf == "\n  UPDATE t  \n"


def test_blocking_pairs_missing_node_or_broken_payload_gives_nothing(spark):
    rows = [
        ("blocked_process_report", 6_000_000, None, None, report([(61, ["x"])], [])),
        ("blocked_process_report", 6_000_000, None, None, "<blocked-process-report><blocked"),
        ("blocked_process_report", 6_000_000, None, None, None),
    ]
    assert xevents.blocking_pairs(events(spark, rows)).count() == 0


def test_thresholds_and_nulls(spark):
    rows = [
        ("blocked_process_report", 5_000_000, None, None, "p"),
        ("blocked_process_report", 4_999_999, None, None, "p"),
        ("blocked_process_report", None, None, None, "p"),
        ("sql_statement_completed", 10_000_000, "OK", None, None),
        ("sql_statement_completed", 10_000_001, "OK", None, None),
        ("rpc_completed", 1, " abort ", None, None),
        ("rpc_completed", 1, None, None, None),
        ("sp_statement_completed", 1, "Error", None, None),
    ]
    df = events(spark, rows)
    assert xevents.blocked_events(df).count() == 1
    assert [r.duration for r in xevents.long_statements(df).collect()] == [10_000_001]
    slow = sorted((r.event_name, r.duration) for r in xevents.slow_or_failed(df).collect())
    assert slow == [("rpc_completed", 1), ("sql_statement_completed", 10_000_000), ("sql_statement_completed", 10_000_001)]


def test_significant_waits_by_ordinal(spark):
    names = ["LCK_M_S", "LCK_M_RX_X", "LATCH_NL", "LATCH_DT", "PAGELATCH_NL", "PAGELATCH_DT", "PAGEIOLATCH_NL",
             "PAGEIOLATCH_DT", "TRACEWRITE", "RESOURCE_SEMAPHORE", "SOS_WORKER", "CMEMTHREAD",
             "RESOURCE_SEMAPHORE_MUTEX", "IO_COMPLETION", "NETWORK_IO", "FCB_REPLICA_WRITE", "WRITELOG", "CXPACKET"]
    waits = spark.createDataFrame(
        [("srv", T0, n, i, 1, 1, 0, 1) for i, n in enumerate(names)], WAIT_STATS
    )
    rows = [
        ("wait_completed", 4001, None, "LATCH_NL", None),
        ("wait_completed", 4000, None, "LATCH_NL", None),
        ("wait_completed", 9000, None, "LCK_M_S", None),
        ("wait_completed", 15001, None, "LCK_M_S", None),
        ("wait_completed", 99999, None, "CXPACKET", None),
        ("wait_completed", 5000, None, "UNKNOWN_TYPE", None),
        ("wait_completed", 5000, None, "WRITELOG", None),
    ]
    out = xevents.significant_waits(events(spark, rows), xevents.wait_type_map(waits)).collect()
    assert sorted((r.wait_type, r.duration) for r in out) == [("LATCH_NL", 4001), ("LCK_M_S", 15001), ("WRITELOG", 5000)]


def test_routes_repeat_an_event_matching_two_rules(spark):
    waits = spark.createDataFrame([("srv", T0, "LATCH_NL", 1, 1, 1, 0, 1)], WAIT_STATS)
    rows = [("sql_statement_completed", 20_000_000, "OK", None, None), ("xml_deadlock_report", None, None, None, "g")]
    routed = xevents.route_events(events(spark, rows), xevents.wait_type_map(waits)).collect()
    assert sorted(r.route for r in routed) == ["deadlock", "long_statement", "slow_or_failed"]

"""Failed logins and schema changes on hand-built default-trace rows."""

from __future__ import annotations

from datetime import datetime

from fleetlens.operators import trace
from fleetlens.sources.schemas import TRACE_EVENTS

T0 = datetime(2026, 11, 20, 8, 0)
T1 = datetime(2026, 11, 20, 9, 0)


def _event(cls, sub, text=None, db="Sales", login="app", obj=None, obj_type=None, start=T0, spid=51):
    return ("s", cls, sub, text, 5, db, "ws-1", "Billing", login, 7 if obj else None, obj, obj_type, None, None,
            spid, None, start, start, None, False, None)


def test_failed_logins_group_by_failing_login_case_insensitively(spark):
    # Made-up login names and messages for the test.
    rows = [
        _event(20, 0, "Login failed for user 'Report_Reader'.", login="sa"),
        _event(20, 0, "Login failed for user 'report_reader'. Reason: bad password.", start=T1),
        _event(20, 0, "Login failed for user 'report_reader'. Reason: bad password.", start=T1),  # exact repeat
        _event(20, 0, None, login="CORP\\Svc"),
        _event(22, 0, "Login failed for user 'other'."),  # an error-log line, not a failed login
    ]
    out = {r.login: r for r in trace.failed_logins(spark.createDataFrame(rows, TRACE_EVENTS)).collect()}
    assert set(out) == {"report_reader", "corp\\svc"}
    r = out["report_reader"]
    assert (r.failures, r.first_failure, r.last_failure, str(r.day)) == (2, T0, T1, "2026-11-20")
    assert out["corp\\svc"].failures == 1


def test_schema_changes_keep_begin_rows_outside_tempdb_without_statistics(spark):
    rows = [
        _event(46, 0, obj="Orders", obj_type=8277, spid=60),
        _event(46, 1, obj="Orders", obj_type=8277, spid=60),  # commit of the same change
        _event(47, 0, obj="Orders", obj_type=8277, start=T1, spid=61),
        _event(47, 0, obj="Orders", obj_type=8277, start=T1, spid=61),  # exact repeat
        _event(164, 0, obj="#tmp", obj_type=8277, db="tempdb"),
        _event(46, 0, obj="_WA_Sys_1", obj_type=trace.STATISTICS_OBJECT_TYPE),
        _event(164, 0, obj="Prices", obj_type=None, db=None, start=None),
    ]
    out = trace.schema_changes(spark.createDataFrame(rows, TRACE_EVENTS)).collect()
    assert [(r.object_name, r.change) for r in out] == [("Orders", "Deleted"), ("Orders", "Created"), ("Prices", "Altered")]

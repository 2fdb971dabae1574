"""Default-trace analytics and the trace history table.

Trace events are exported by every server as append-only rows.  The
reports here are filters over them; the history table keeps every distinct
event once, organised by UTC start day.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import like_ci, utc_day
from fleetlens.sources.schemas import TRACE_EVENTS

TRACE_COLUMNS = [f.name for f in TRACE_EVENTS.fields]

# Columns every trace report returns before its own.
REPORT_COLUMNS = (
    "server_id",
    "event_class",
    "event_sub_class",
    "duration",
    "start_time",
    "end_time",
    "spid",
    "application_name",
    "login_name",
)


def trace_summary(trace: DataFrame) -> DataFrame:
    """Count of events per server, class, database, application and login (NULLs group)."""
    return trace.groupBy("server_id", "event_class", "database_name", "application_name", "login_name").agg(
        F.count(F.lit(1)).alias("event_count")
    )


@dataclass(frozen=True)
class TraceReport:
    """One preset of the trace filter: which events, and which extra columns."""

    classes: tuple[int, ...]
    columns: tuple[str, ...]
    sub_class: int | None = None
    text_like: str | None = None
    class_labels: tuple[tuple[int, str], ...] = ()

    def rule(self) -> Column:
        cond = F.col("event_class").isin(*self.classes)
        if self.sub_class is not None:
            cond = cond & (F.col("event_sub_class") == self.sub_class)
        if self.text_like is not None:
            cond = cond & F.coalesce(like_ci("text_data", self.text_like), F.lit(False))
        return cond

    def extra(self) -> list[Column]:
        if not self.class_labels:
            return []
        label = None
        for cls, text in self.class_labels:
            label = (F.when if label is None else label.when)(F.col("event_class") == cls, F.lit(text))
        return [label.alias("class_label")]


# The report presets: event classes of the default trace and what each shows.
TRACE_REPORTS: dict[str, TraceReport] = {
    "file_growth": TraceReport(
        (92, 93), ("database_name", "file_name"), class_labels=((92, "Data File Auto Grow"), (93, "Log File Auto Grow"))
    ),
    "shrink": TraceReport((116,), ("text_data",), text_like="DBCC%SHRINK%"),
    "integrity_check": TraceReport((116,), ("text_data",), text_like="DBCC%CHECK%"),
    "backup": TraceReport((115,), ("database_name", "text_data"), sub_class=1),
    "restore": TraceReport((115,), ("text_data",), sub_class=2),
    "hash_warning": TraceReport((55,), ("text_data",)),
    "missing_statistics": TraceReport((79,), ("database_name", "text_data")),
    "missing_join_predicate": TraceReport((80,), ("database_name", "text_data")),
    "sort_warning": TraceReport((69,), ("database_name", "text_data")),
    "error_log": TraceReport((22,), ("text_data",)),
    "auto_statistics": TraceReport((58,), ("text_data", "object_id", "object_name", "index_id")),
}


def trace_report(trace: DataFrame, kind: str) -> DataFrame:
    """Events of one preset kind, newest start first; repeated events repeat."""
    report = TRACE_REPORTS[kind]
    return (
        trace.filter(report.rule())
        .select(*REPORT_COLUMNS, *report.columns, *report.extra())
        .orderBy(F.col("start_time").desc_nulls_last())
    )


def with_event_date(trace: DataFrame) -> DataFrame:
    """Trace rows with ``event_date``, the UTC day of start (NULL when start is NULL)."""
    return trace.select(*TRACE_COLUMNS, utc_day("start_time").alias("event_date"))


def distinct_events(trace: DataFrame) -> DataFrame:
    """Each distinct event once: rows equal in every column are one event."""
    return trace.dropDuplicates(TRACE_COLUMNS)


def new_events(trace: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct events not yet in ``history``, whatever their start time.

    Compared on every column with NULL-safe equality, so tied and late
    events are added once and replays add nothing.
    """
    fresh = distinct_events(trace.select(*TRACE_COLUMNS))
    known = history.select(*TRACE_COLUMNS)
    cond = [fresh[c].eqNullSafe(known[c]) for c in TRACE_COLUMNS]
    return fresh.join(known, cond, "left_anti")


def retained(history: DataFrame, as_of: datetime, days: int = 15) -> DataFrame:
    """History rows inside the retention period, plus undated rows; repeats are kept."""
    cutoff = as_of - timedelta(days=days)
    return history.filter(F.col("start_time").isNull() | (F.col("start_time") >= F.lit(cutoff)))


def retention_cutoff_day(as_of: datetime, days: int = 15) -> datetime:
    return as_of - timedelta(days=days)


def file_growth_summary(trace: DataFrame) -> DataFrame:
    """Auto-growth events per server, database, file and UTC day: count, total and longest duration.

    Frequent growth of one file points at an undersized file or a too small
    growth increment.  Durations are reported in ms (the trace records µs);
    events without a start time are not assigned to a day and are left out.
    """
    report = TRACE_REPORTS["file_growth"]
    return (
        trace.filter(report.rule() & F.col("start_time").isNotNull())
        .select("server_id", "database_name", "file_name", *report.extra(), utc_day("start_time").alias("day"), "duration", "start_time")
        .groupBy("server_id", "database_name", "file_name", "class_label", "day")
        .agg(
            F.count(F.lit(1)).alias("growth_events"),
            (F.sum("duration") / 1000).alias("total_duration_ms"),
            (F.max("duration") / 1000).alias("max_duration_ms"),
            F.min("start_time").alias("first_growth"),
            F.max("start_time").alias("last_growth"),
        )
    )


# Default-trace class of a failed login, and the message naming the login that failed.
LOGIN_FAILED_CLASS = 20
FAILED_LOGIN_MESSAGE = r"(?i)login failed for user '([^']*)'"


def failed_logins(trace: DataFrame) -> DataFrame:
    """Failed logins per server, login, client host, application and UTC day.

    The failing login is read from the message (the trace's login column
    holds it only sometimes) and compared case-insensitively, as server login
    names are; exact repeats of an event count once.  Bursts from one host or
    application point at a wrong password in a deployment or at a password
    guessing attempt.
    """
    events = distinct_events(trace.filter(F.col("event_class") == LOGIN_FAILED_CLASS).select(*TRACE_COLUMNS))
    named = F.nullif(F.regexp_extract("text_data", FAILED_LOGIN_MESSAGE, 1), F.lit(""))
    return (
        events.select(
            "server_id",
            F.lower(F.coalesce(named, F.col("login_name"))).alias("login"),
            "host_name",
            "application_name",
            utc_day("start_time").alias("day"),
            "start_time",
        )
        .groupBy("server_id", "login", "host_name", "application_name", "day")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.min("start_time").alias("first_failure"),
            F.max("start_time").alias("last_failure"),
        )
    )


# Default-trace classes of object changes, and the change each records.
SCHEMA_CHANGE_CLASSES = ((46, "Created"), (47, "Deleted"), (164, "Altered"))
# Object type code of statistics: automatically created statistics are not schema changes.
STATISTICS_OBJECT_TYPE = 21587


def schema_changes(trace: DataFrame) -> DataFrame:
    """Objects created, deleted or altered, with who and from where, newest first.

    Each change is logged at its begin (sub class 0) and commit; the begin
    row stands for the change.  Temp-database objects and statistics churn
    constantly and are left out; exact repeats of an event count once.
    """
    classes = [c for c, _ in SCHEMA_CHANGE_CLASSES]
    change = None
    for cls, label in SCHEMA_CHANGE_CLASSES:
        change = (F.when if change is None else change.when)(F.col("event_class") == cls, F.lit(label))
    begins = trace.filter(
        F.col("event_class").isin(*classes)
        & (F.col("event_sub_class") == 0)
        & (F.coalesce(F.lower("database_name"), F.lit("")) != "tempdb")
        & (F.coalesce(F.col("object_type"), F.lit(0)) != STATISTICS_OBJECT_TYPE)
    )
    return (
        distinct_events(begins.select(*TRACE_COLUMNS))
        .select(
            "server_id",
            "database_name",
            "object_id",
            "object_name",
            "object_type",
            change.alias("change"),
            "login_name",
            "host_name",
            "application_name",
            "spid",
            "start_time",
        )
        .orderBy(F.col("start_time").desc_nulls_last())
    )

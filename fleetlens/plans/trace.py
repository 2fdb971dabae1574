"""Trace report and history jobs over a fleet export folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import trace
from fleetlens.plans.defaults import REPORT_AS_OF
from fleetlens.sources.readers import read_readable, read_table, shared_work_dir, stream_table, write_rejected_files
from fleetlens.streaming import trace_history


def _trace(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trace_events")


def trace_summary(spark: SparkSession, root: str) -> DataFrame:
    return trace.trace_summary(_trace(spark, root))


def trace_file_growth(spark: SparkSession, root: str) -> DataFrame:
    return trace.trace_report(_trace(spark, root), "file_growth")


def trace_shrinks(spark: SparkSession, root: str) -> DataFrame:
    return trace.trace_report(_trace(spark, root), "shrink")


def trace_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    return trace.trace_report(_trace(spark, root), "integrity_check")


def trace_backups(spark: SparkSession, root: str) -> DataFrame:
    return trace.trace_report(_trace(spark, root), "backup")


def trace_restores(spark: SparkSession, root: str) -> DataFrame:
    return trace.trace_report(_trace(spark, root), "restore")


def trace_hash_warnings(spark: SparkSession, root: str) -> DataFrame:
    return trace.trace_report(_trace(spark, root), "hash_warning")


def trace_missing_statistics(spark: SparkSession, root: str) -> DataFrame:
    return trace.trace_report(_trace(spark, root), "missing_statistics")


def trace_missing_join_predicates(spark: SparkSession, root: str) -> DataFrame:
    return trace.trace_report(_trace(spark, root), "missing_join_predicate")


def trace_sort_warnings(spark: SparkSession, root: str) -> DataFrame:
    return trace.trace_report(_trace(spark, root), "sort_warning")


def trace_error_log(spark: SparkSession, root: str) -> DataFrame:
    return trace.trace_report(_trace(spark, root), "error_log")


def trace_auto_statistics(spark: SparkSession, root: str) -> DataFrame:
    return trace.trace_report(_trace(spark, root), "auto_statistics")


def file_growth_summary(spark: SparkSession, root: str) -> DataFrame:
    return trace.file_growth_summary(_trace(spark, root))


def failed_logins(spark: SparkSession, root: str) -> DataFrame:
    return trace.failed_logins(_trace(spark, root))


def schema_changes(spark: SparkSession, root: str) -> DataFrame:
    return trace.schema_changes(_trace(spark, root))


def split_trace_rejects(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows fit for the history, and rejects (missing server or class) with source and payload."""
    tagged = events.withColumn("_source", F.input_file_name())
    fits = F.col("server_id").isNotNull() & F.col("event_class").isNotNull()
    good = tagged.filter(fits).drop("_source")
    rejects = tagged.filter(~fits).select(
        F.col("_source").alias("source"),
        F.to_json(F.struct(*[F.col(c) for c in trace.TRACE_COLUMNS])).alias("payload"),
        F.lit("missing server_id or event_class").alias("reason"),
    )
    return good, rejects


def trace_history_load(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """First load of the trace history: every distinct event, by start day, as batch -1.

    Rows that do not fit the history are written to the table ``<history>_rejects`` beside it, and export
    files that cannot be read are listed in ``<history>_rejected_files``.
    Returns the stored history with its event date.
    """
    path = (history or f"{shared_work_dir(spark, 'trace_history')}/history").rstrip("/")
    events, files = read_readable(spark, root, "trace_events")
    write_rejected_files(spark, files, f"{path}_rejected_files")
    good, rejects = split_trace_rejects(events)
    rejects.write.mode("append").parquet(f"{path}_rejects")
    trace_history.load_history(good, path)
    return trace_history.history_events(spark, path)


def trace_history_increment(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Stream newly exported trace events into the history, late ones included.

    Runs the stream with an available-now trigger from its checkpoint, which
    lies in the history's folder: a later call reads only files exported since
    and the stored days that their events belong to.  Returns the resulting history.
    """
    work = shared_work_dir(spark, "trace_history_increment")
    path = history or f"{work}/history"
    events = stream_table(spark, root, "trace_events")
    trace_history.ingest_history(events, path, trace_history.checkpoint_path(path)).awaitTermination()
    return trace_history.history_events(spark, path)


def trace_retention(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, days: int = 15) -> DataFrame:
    """Trace history rows inside the 15-day retention period, plus undated rows.

    The exported rows are stored as a day-partitioned history; retention then publishes a version without
    the old days, and only rewrites a day that the period's start cuts in two.
    """
    path = f"{shared_work_dir(spark, 'trace_retention')}/history"
    trace_history.write_history_table(_trace(spark, root), path)
    return trace_history.retain(spark, path, trace.retention_cutoff_day(as_of, days)).select(*trace.TRACE_COLUMNS)

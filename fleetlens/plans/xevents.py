"""Extended-event jobs over a fleet export folder: filters, blocking analysis, capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import utc_day
from fleetlens.operators import xevents
from fleetlens.sources.readers import read_table, shared_work_dir, stream_table
from fleetlens.sources.versions import write_version
from fleetlens.streaming import capture


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "xevents")


def _type_map(spark: SparkSession, root: str) -> DataFrame:
    return xevents.wait_type_map(read_table(spark, root, "wait_stats"))


def blocked_events(spark: SparkSession, root: str) -> DataFrame:
    return xevents.blocked_events(_events(spark, root))


def deadlock_events(spark: SparkSession, root: str) -> DataFrame:
    return xevents.deadlock_events(_events(spark, root))


def implicit_conversions(spark: SparkSession, root: str) -> DataFrame:
    return xevents.implicit_conversions(_events(spark, root))


def long_statements(spark: SparkSession, root: str) -> DataFrame:
    return xevents.long_statements(_events(spark, root))


def slow_or_failed(spark: SparkSession, root: str) -> DataFrame:
    return xevents.slow_or_failed(_events(spark, root))


def significant_waits(spark: SparkSession, root: str) -> DataFrame:
    return xevents.significant_waits(_events(spark, root), _type_map(spark, root))


def blocking_pairs(spark: SparkSession, root: str) -> DataFrame:
    return xevents.blocking_pairs(_events(spark, root)).orderBy(F.col("event_time").desc())


def blocking_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Stream blocked-process reports of at least 5 s into a table of blocking pairs.

    Drains the exported events with an available-now trigger and returns the
    written pairs, newest first.
    """
    work = shared_work_dir(spark, "blocking_analysis")
    query = capture.capture_blocking(
        stream_table(spark, root, "xevents"), f"{work}/pairs", f"{work}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return capture.captured_pairs(spark, f"{work}/pairs").drop("event_date").orderBy(F.col("event_time").desc())


def recurring_deadlocks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream deadlock graphs into a table, and return the sets of objects that deadlock, with their figures.

    Writes three tables to ``out``: ``graphs`` (every report), and the versioned tables ``sessions`` (the sessions
    of each deadlock with their statements) and ``rejects`` (payloads that are no deadlock graph).  Another run
    into the same place reads only newly exported files.
    """
    out = out or shared_work_dir(spark, "recurring_deadlocks")
    capture.capture_deadlocks(stream_table(spark, root, "xevents"), f"{out}/graphs", f"{out}/checkpoint", available_now=True).awaitTermination()
    graphs = capture.captured_graphs(spark, f"{out}/graphs")
    reports = graphs.dropDuplicates(["server_id", "event_time", "payload"])
    write_version(xevents.deadlock_sessions(reports).withColumn("event_date", utc_day("event_time")), f"{out}/sessions", "event_date")
    rejects = reports.where("objects IS NULL").select("server_id", F.lit("xevents").alias("source"), "event_time", "payload", "event_date")
    write_version(rejects, f"{out}/rejects", "event_date")
    return xevents.recurring_deadlocks(graphs)


def event_capture(spark: SparkSession, root: str) -> DataFrame:
    """Route the exported event stream into per-route tables and return what was written."""
    work = shared_work_dir(spark, "event_capture")
    type_map = _type_map(spark, root)
    query = capture.capture(
        stream_table(spark, root, "xevents"),
        type_map,
        f"{work}/routes",
        f"{work}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    type_map.unpersist()
    return capture.captured_events(spark, f"{work}/routes").select("route", *xevents.CAPTURE_COLUMNS)

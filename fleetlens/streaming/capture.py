"""Streaming capture of exported extended events into per-route event tables.

Each micro-batch is routed once (an event can feed several routes) and
appended by ``foreachBatch`` under ``route=/event_date=/attempt=``.  Every
attempt at a batch writes folders of its own, and a marker then names the one
that counts: :func:`captured_events` reads only those, so a batch cut short at
any point and replayed is there once.  Nothing is ever removed.  Adaptive execution sizes the writers of each day of a
batch, so a batch adds few files per route and day; files are also bounded
by ``max_records_per_file``.  Old days are dropped by retention, as with
the trace history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.columns import balance_by_day, spread_by_day, utc_day
from fleetlens.operators.xevents import CAPTURE_COLUMNS, blocked_events, blocking_pairs, deadlock_graphs, route_events
from fleetlens.sources.readers import any_path_matches, batch_marker, mark_batch_committed, path_exists
from fleetlens.sources.schemas import XEVENTS

CAPTURE_PARTITIONS = ("route", "event_date", "attempt")
# Tasks that write one day of a blocking micro-batch: the streaming file sink
# runs without adaptive execution, so the spread is fixed.
SPREAD = 4


def write_routes(batch: DataFrame, type_map: DataFrame, path: str, batch_id: int, max_records_per_file: int) -> None:
    spark = batch.sparkSession
    if any_path_matches(spark, batch_marker(path, f"{batch_id}-*")):
        return
    attempt = f"{batch_id}-{uuid.uuid4().hex}"
    routed = route_events(batch, type_map).withColumn("event_date", utc_day("event_time"))
    # Writers sized to each day's rows: a batch read by many tasks would
    # otherwise write one small file per task into every route and day.
    (
        balance_by_day(routed, "event_date")
        .withColumn("attempt", F.lit(attempt))
        .write.mode("append")
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy(*CAPTURE_PARTITIONS)
        .parquet(path)
    )
    mark_batch_committed(spark, path, attempt)


def captured_events(spark: SparkSession, path: str) -> DataFrame:
    """The routed events at ``path``, each batch once; attempts without a marker are left out."""
    events = {f.name: f for f in XEVENTS.fields}
    schema = T.StructType([events[c] for c in CAPTURE_COLUMNS]).add("route", "string").add("event_date", "date").add("attempt", "string")
    if not any_path_matches(spark, batch_marker(path, "*")):
        return spark.createDataFrame([], schema)
    markers = spark.read.format("binaryFile").load(batch_marker(path, "*")).select("path")
    finished = markers.select(F.regexp_extract("path", "batch_id=([^/]+)$", 1).alias("attempt"))
    return spark.read.schema(schema).parquet(path).join(finished, "attempt", "left_semi")


def capture(
    stream: DataFrame,
    type_map: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str = "30 seconds",
    available_now: bool = False,
    max_records_per_file: int = 1_000_000,
) -> StreamingQuery:
    """Start routing the event stream into per-route tables under ``path``.

    The default processing-time trigger writes each route within 30 seconds;
    ``available_now`` drains what has been exported and stops.  ``type_map``
    is cached for the life of the stream; the caller may unpersist it once
    the query has stopped.
    """
    type_map = type_map.cache()
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: write_routes(df, type_map, path, batch_id, max_records_per_file)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def _pairs(events: DataFrame, min_us: int = 5_000_000) -> DataFrame:
    pairs = blocking_pairs(blocked_events(events, min_us).withColumn("event_name", F.lit("blocked_process_report")))
    return pairs.withColumn("event_date", utc_day("event_time"))


def _graphs(events: DataFrame) -> DataFrame:
    return deadlock_graphs(events).withColumn("event_date", utc_day("event_time"))


def _captured(spark: SparkSession, path: str, rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table that a stream of ``rows`` has written to ``path``; empty if nothing has been captured yet."""
    schema = rows(spark.createDataFrame([], XEVENTS)).schema
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def captured_pairs(spark: SparkSession, path: str) -> DataFrame:
    """The blocking pairs written to ``path``; none if nothing has been captured yet."""
    return _captured(spark, path, _pairs)


def captured_graphs(spark: SparkSession, path: str) -> DataFrame:
    """The deadlock graphs written to ``path``; none if nothing has been captured yet."""
    return _captured(spark, path, _graphs)


def _to_files(rows: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write a stateless stream by the checkpointed Parquet file sink, partitioned by event day."""
    writer = (
        spread_by_day(rows, "event_date", SPREAD)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def capture_blocking(
    stream: DataFrame, path: str, checkpoint: str, min_us: int = 5_000_000, available_now: bool = False
) -> StreamingQuery:
    """Stateless stream: blocked-process reports of at least ``min_us`` turned into pairs."""
    return _to_files(_pairs(stream, min_us), path, checkpoint, available_now)


def capture_deadlocks(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Stateless stream: every deadlock report with the figures of its graph.

    A restart with the same ``checkpoint`` goes on where the last run stopped, with no report lost or written twice.
    """
    return _to_files(_graphs(stream), path, checkpoint, available_now)

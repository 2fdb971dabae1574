"""Incremental trace history, fed by a checkpointed stream.

The history table is a folder of Parquet files partitioned by
``event_date`` and ``batch_id``.  Each micro-batch is appended by
``foreachBatch`` into its own ``batch_id`` partitions and then marked as
committed, so a batch replayed after a failure is skipped instead of adding
rows twice; nothing is ever removed.  The checkpoint records the files taken in,
and comparing a batch with the stored days its events belong to makes tied,
repeated and late events safe.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.columns import balance_by_day, utc_day
from fleetlens.operators.trace import TRACE_COLUMNS, distinct_events, new_events, with_event_date
from fleetlens.sources.readers import batch_marker, mark_batch_committed, path_exists
from fleetlens.sources.schemas import TRACE_EVENTS
from fleetlens.sources.versions import drop_days, read_version, write_version

HISTORY_PARTITIONS = ("event_date", "batch_id")


def _history_schema() -> str:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TRACE_EVENTS.fields)
    return f"{cols}, event_date date, batch_id bigint"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history (empty when nothing has been written yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], _history_schema())
    return spark.read.schema(_history_schema()).parquet(path)


def write_batch(events: DataFrame, path: str, batch_id: int) -> None:
    """Store events that are new to the history as partition ``batch_id``.

    A batch whose commit marker exists was written by an earlier attempt and
    is skipped.  Writers are sized to the data per day
    (:func:`balance_by_day`); adaptive execution also runs inside stream
    micro-batches written here.
    """
    spark = events.sparkSession
    if path_exists(spark, batch_marker(path, batch_id)):
        return
    dates = [r[0] for r in events.select(utc_day("start_time")).distinct().collect()]
    fresh = distinct_events(events.select(*TRACE_COLUMNS))
    # The batch's own partition is compared too: after a commit cut short,
    # a replay adds only the rows still missing.
    days = [d for d in dates if d is not None]
    history = read_history(spark, path).filter(F.col("event_date").isin(*days) | F.col("event_date").isNull())
    rows = new_events(fresh, history)
    (
        balance_by_day(with_event_date(rows).withColumn("batch_id", F.lit(batch_id).cast("bigint")), "event_date")
        .sortWithinPartitions("server_id", "start_time")
        .write.mode("append")
        .partitionBy(*HISTORY_PARTITIONS)
        .parquet(path)
    )
    mark_batch_committed(spark, path, batch_id)


def load_history(trace: DataFrame, path: str) -> None:
    """First load: every distinct event of the exported trace, as batch -1."""
    write_batch(trace, path, -1)


def ingest_history(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    trigger_interval: str = "1 hour",
) -> StreamingQuery:
    """Start the incremental append of newly exported trace events into the history.

    The checkpoint records the files taken in, so a run reads only new ones.  Each micro-batch is compared
    with the stored days that its events belong to, whatever their age: late events are added, and events
    exported before are not added again.
    """
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: write_batch(df, path, batch_id)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def backfill(trace: DataFrame, path: str) -> None:
    """Batch pass adding every exported event the history still lacks (late arrivals).

    Backfills have negative batch ids, taken from the clock, which the stream never uses.
    """
    write_batch(trace, path, -time.time_ns() // 1000)


def checkpoint_path(path: str) -> str:
    """Where the stream that feeds the history at ``path`` keeps its progress; readers skip the folder."""
    return f"{path.rstrip('/')}/_checkpoint"


def history_events(spark: SparkSession, path: str) -> DataFrame:
    """The history's events with their event date, without the batch bookkeeping."""
    return read_history(spark, path).drop("batch_id")


def write_history_table(trace: DataFrame, path: str) -> None:
    """Store trace rows as they are (repeats kept) as a versioned table partitioned by start day."""
    write_version(
        balance_by_day(with_event_date(trace.select(*TRACE_COLUMNS)), "event_date").sortWithinPartitions("server_id", "start_time"),
        path,
        "event_date",
    )


def retain(spark: SparkSession, path: str, cutoff: datetime) -> DataFrame:
    """Drop rows that started before ``cutoff`` from the versioned table at ``path``; undated rows stay.

    Older days leave the table without being read.  Only the cutoff's own day is rewritten, and only if the
    cutoff isn't its UTC midnight.  Returns the new version.
    """
    cutoff = cutoff.astimezone(timezone.utc)
    whole = cutoff == cutoff.replace(hour=0, minute=0, second=0, microsecond=0)
    rest = None if whole else lambda rows: rows.where(F.col("start_time") >= F.lit(cutoff))
    drop_days(spark, path, "event_date", cutoff.date().isoformat(), rest)
    return read_version(spark, path)

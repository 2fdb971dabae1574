"""Server wait statistics: the Pareto of non-benign waits, and counter deltas between snapshots."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import round_half_away

# Wait types that are almost never a problem (idle, sleep, queue, broker,
# trace-flush, event-timer, mirroring, availability-group housekeeping and
# similar background waits).  They are excluded before ranking; 78 names,
# matched exactly and case-sensitively.
BENIGN_WAITS = (
    "BROKER_EVENTHANDLER",
    "BROKER_RECEIVE_WAITFOR",
    "BROKER_TASK_STOP",
    "BROKER_TO_FLUSH",
    "BROKER_TRANSMITTER",
    "CHECKPOINT_QUEUE",
    "CHKPT",
    "CLR_AUTO_EVENT",
    "CLR_MANUAL_EVENT",
    "CLR_SEMAPHORE",
    "CXCONSUMER",
    "DBMIRROR_DBM_EVENT",
    "DBMIRROR_EVENTS_QUEUE",
    "DBMIRROR_WORKER_QUEUE",
    "DBMIRRORING_CMD",
    "DIRTY_PAGE_POLL",
    "DISPATCHER_QUEUE_SEMAPHORE",
    "EXECSYNC",
    "FSAGENT",
    "FT_IFTS_SCHEDULER_IDLE_WAIT",
    "FT_IFTSHC_MUTEX",
    "HADR_CLUSAPI_CALL",
    "HADR_FILESTREAM_IOMGR_IOCOMPLETION",
    "HADR_LOGCAPTURE_WAIT",
    "HADR_NOTIFICATION_DEQUEUE",
    "HADR_TIMER_TASK",
    "HADR_WORK_QUEUE",
    "KSOURCE_WAKEUP",
    "LAZYWRITER_SLEEP",
    "LOGMGR_QUEUE",
    "MEMORY_ALLOCATION_EXT",
    "ONDEMAND_TASK_QUEUE",
    "PARALLEL_REDO_DRAIN_WORKER",
    "PARALLEL_REDO_LOG_CACHE",
    "PARALLEL_REDO_TRAN_LIST",
    "PARALLEL_REDO_WORKER_SYNC",
    "PARALLEL_REDO_WORKER_WAIT_WORK",
    "PREEMPTIVE_OS_FLUSHFILEBUFFERS",
    "PREEMPTIVE_XE_GETTARGETSTATE",
    "PVS_PREALLOCATE",
    "PWAIT_ALL_COMPONENTS_INITIALIZED",
    "PWAIT_DIRECTLOGCONSUMER_GETNEXT",
    "PWAIT_EXTENSIBILITY_CLEANUP_TASK",
    "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP",
    "QDS_ASYNC_QUEUE",
    "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP",
    "QDS_SHUTDOWN_QUEUE",
    "REDO_THREAD_PENDING_WORK",
    "REQUEST_FOR_DEADLOCK_SEARCH",
    "RESOURCE_QUEUE",
    "SERVER_IDLE_CHECK",
    "SLEEP_BPOOL_FLUSH",
    "SLEEP_DBSTARTUP",
    "SLEEP_DCOMSTARTUP",
    "SLEEP_MASTERDBREADY",
    "SLEEP_MASTERMDREADY",
    "SLEEP_MASTERUPGRADED",
    "SLEEP_MSDBSTARTUP",
    "SLEEP_SYSTEMTASK",
    "SLEEP_TASK",
    "SLEEP_TEMPDBSTARTUP",
    "SNI_HTTP_ACCEPT",
    "SOS_WORK_DISPATCHER",
    "SP_SERVER_DIAGNOSTICS_SLEEP",
    "SQLTRACE_BUFFER_FLUSH",
    "SQLTRACE_INCREMENTAL_FLUSH_SLEEP",
    "SQLTRACE_WAIT_ENTRIES",
    "VDI_CLIENT_OTHER",
    "WAIT_FOR_RESULTS",
    "WAITFOR",
    "WAITFOR_TASKSHUTDOWN",
    "WAIT_XTP_RECOVERY",
    "WAIT_XTP_HOST_WAIT",
    "WAIT_XTP_OFFLINE_CKPT_NEW_LOG",
    "WAIT_XTP_CKPT_CLOSE",
    "XE_DISPATCHER_JOIN",
    "XE_DISPATCHER_WAIT",
    "XE_TIMER_EVENT",
)


def latest_wait_snapshot(wait_stats: DataFrame, as_of: datetime) -> DataFrame:
    """Each server's wait counters from its newest snapshot at or before ``as_of``."""
    in_time = wait_stats.filter(F.col("snapshot_ts") <= F.lit(as_of))
    newest = in_time.groupBy("server_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return in_time.join(newest, ["server_id", "snapshot_ts"], "left_semi")


def wait_pareto(
    wait_stats: DataFrame,
    as_of: datetime,
    threshold: int = 95,
    ignore: Iterable[str] = BENIGN_WAITS,
) -> DataFrame:
    """Per server, the wait types that together make up ``threshold`` % of non-benign wait time.

    A row is kept while the share of the rows ranked before it is below the
    threshold, so the row that crosses it is kept.  The comparison runs on
    exact integer milliseconds.  Windows are per server over one snapshot,
    so each holds at most the host's list of wait types.
    """
    waits = latest_wait_snapshot(wait_stats, as_of).filter(
        ~F.col("wait_type").isin(*list(ignore)) & (F.col("waiting_tasks_count") > 0)
    )
    order = Window.partitionBy("server_id").orderBy(F.col("wait_time_ms").desc(), F.col("wait_type"))
    ranked = waits.select(
        "*",
        F.row_number().over(order).alias("rank"),
        F.sum("wait_time_ms").over(Window.partitionBy("server_id")).alias("_total"),
        F.coalesce(
            F.sum("wait_time_ms").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_prior"),
    ).filter(F.col("_prior").cast("decimal(38,0)") * 100 < F.col("_total").cast("decimal(38,0)") * threshold)

    wait, signal, count = F.col("wait_time_ms"), F.col("signal_wait_time_ms"), F.col("waiting_tasks_count")
    parts = {"wait_s": wait, "resource_s": wait - signal, "signal_s": signal}
    totals = [round_half_away(ms, F.lit(1000)).cast("decimal(16,2)").alias(name) for name, ms in parts.items()]
    means = [round_half_away(ms, count * 1000, 4).cast("decimal(16,4)").alias(f"avg_{name}") for name, ms in parts.items()]
    return ranked.select(
        "server_id",
        "wait_type",
        *totals,
        count.alias("wait_count"),
        round_half_away(wait * 100, F.col("_total")).cast("decimal(5,2)").alias("percentage"),
        *means,
        F.col("rank").cast("int").alias("rank"),
    )


def wait_deltas(wait_stats: DataFrame) -> DataFrame:
    """Wait time accrued between consecutive counter snapshots of each server and wait type.

    Counters are cumulative since the server started, so the difference of two
    readings is the activity in between.  When a counter went down the server
    restarted in between, and the newer reading itself is the accrued amount.
    The first snapshot of each series has no predecessor and gives no row.
    """
    w = Window.partitionBy("server_id", "wait_type").orderBy("snapshot_ts")
    counters = ("waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms")
    prev = wait_stats.select(
        "server_id",
        "wait_type",
        "snapshot_ts",
        *counters,
        F.lag("snapshot_ts").over(w).alias("previous_snapshot_ts"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in counters],
    ).filter(F.col("previous_snapshot_ts").isNotNull())
    reset = F.lit(False)
    for c in counters:
        reset = reset | (F.col(c) < F.col(f"_prev_{c}"))

    def delta(c: str):
        return F.when(reset, F.col(c)).otherwise(F.col(c) - F.col(f"_prev_{c}"))

    return prev.select(
        "server_id",
        "wait_type",
        "previous_snapshot_ts",
        "snapshot_ts",
        (F.unix_micros("snapshot_ts") - F.unix_micros("previous_snapshot_ts")).alias("_us"),
        delta("waiting_tasks_count").alias("waiting_tasks_delta"),
        delta("wait_time_ms").alias("wait_time_ms_delta"),
        delta("signal_wait_time_ms").alias("signal_wait_time_ms_delta"),
        reset.alias("counters_reset"),
    ).select(
        "server_id",
        "wait_type",
        "previous_snapshot_ts",
        "snapshot_ts",
        (F.col("_us") / 1e6).alias("interval_s"),
        "waiting_tasks_delta",
        "wait_time_ms_delta",
        "signal_wait_time_ms_delta",
        "counters_reset",
    )

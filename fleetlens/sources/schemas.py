"""Declared schemas of the exported fleet telemetry tables.

Every table is read with one of these schemas; nothing is inferred from the
files, so a drifting export cannot silently change a column type.  All
timestamps are UTC instants with microsecond precision.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B, TS, BIN = (
    StringType(),
    LongType(),
    IntegerType(),
    DoubleType(),
    BooleanType(),
    TimestampType(),
    BinaryType(),
)

DATABASE_CATALOG = _schema(
    ("server_id", S),
    ("database_name", S),
    ("database_id", L),
    ("snapshot_ts", TS),
    ("state", I),
    ("state_desc", S),
    ("recovery_model_desc", S),
    ("log_reuse_wait_desc", S),
    ("compatibility_level", I),
    ("is_query_store_on", B),
    ("is_read_only", B),
    ("is_hadr_enabled", B),
    ("is_primary_replica", B),
    ("last_good_check", TS),
    ("log_size_bytes", L),
    ("log_used_bytes", L),
    ("log_used_percent", D),
)

QUERY_TEXTS = _schema(
    ("server_id", S),
    ("database_name", S),
    ("query_text_id", L),
    ("query_sql_text", S),
)

STORE_QUERIES = _schema(
    ("server_id", S),
    ("database_name", S),
    ("query_id", L),
    ("query_text_id", L),
    ("object_id", L),
    ("query_hash", BIN),
    ("is_internal_query", B),
    ("count_compiles", L),
    ("last_execution_time", TS),
)

QUERY_PLANS = _schema(
    ("server_id", S),
    ("database_name", S),
    ("plan_id", L),
    ("query_id", L),
    ("query_plan", S),
    ("is_forced_plan", B),
    ("last_compile_start_time", TS),
    ("last_execution_time", TS),
)

RUNTIME_INTERVALS = _schema(
    ("server_id", S),
    ("database_name", S),
    ("runtime_stats_interval_id", L),
    ("start_time", TS),
    ("end_time", TS),
)

# The eleven per-execution averages of a runtime row, in the order they are
# reported.  Totals are always average times execution count.
RUNTIME_MEASURES = (
    "avg_duration",
    "avg_cpu_time",
    "avg_clr_time",
    "avg_logical_io_reads",
    "avg_logical_io_writes",
    "avg_physical_io_reads",
    "avg_dop",
    "avg_query_max_used_memory",
    "avg_rowcount",
    "avg_log_bytes_used",
    "avg_tempdb_space_used",
)

RUNTIME_STATS = _schema(
    ("runtime_stats_id", L),
    ("server_id", S),
    ("database_name", S),
    ("plan_id", L),
    ("runtime_stats_interval_id", L),
    ("execution_type", I),
    ("first_execution_time", TS),
    ("last_execution_time", TS),
    ("count_executions", L),
    *[(m, D) for m in RUNTIME_MEASURES],
    ("snapshot_ts", TS),
)

QUERY_WAITS = _schema(
    ("wait_stats_id", L),
    ("server_id", S),
    ("database_name", S),
    ("plan_id", L),
    ("runtime_stats_interval_id", L),
    ("execution_type", I),
    ("wait_category", I),
    ("wait_category_desc", S),
    ("total_query_wait_time_ms", L),
    ("avg_query_wait_time_ms", D),
    ("stdev_query_wait_time_ms", D),
    ("snapshot_ts", TS),
)

WAIT_STATS = _schema(
    ("server_id", S),
    ("snapshot_ts", TS),
    ("wait_type", S),
    ("wait_type_key", I),
    ("waiting_tasks_count", L),
    ("wait_time_ms", L),
    ("signal_wait_time_ms", L),
    ("max_wait_time_ms", L),
)

BACKUP_HISTORY = _schema(
    ("backup_set_id", L),
    ("server_id", S),
    ("database_name", S),
    ("media_set_id", L),
    ("type", S),
    ("backup_start_date", TS),
    ("backup_finish_date", TS),
    ("backup_size", L),
    ("compressed_backup_size", L),
    ("physical_device_name", S),
    ("is_copy_only", B),
    ("recovery_model", S),
)

TRACE_EVENTS = _schema(
    ("server_id", S),
    ("event_class", I),
    ("event_sub_class", I),
    ("text_data", S),
    ("database_id", L),
    ("database_name", S),
    ("host_name", S),
    ("application_name", S),
    ("login_name", S),
    ("object_id", L),
    ("object_name", S),
    ("object_type", I),
    ("index_id", L),
    ("file_name", S),
    ("spid", L),
    ("duration", L),
    ("start_time", TS),
    ("end_time", TS),
    ("row_counts", L),
    ("is_system", B),
    ("sql_handle", BIN),
)

XEVENTS = _schema(
    ("server_id", S),
    ("event_name", S),
    ("event_time", TS),
    ("database_name", S),
    ("duration", L),
    ("result", S),
    ("wait_type", S),
    ("statement", S),
    ("payload", S),
    ("actions", MapType(S, S, True)),
)

RING_BUFFERS = _schema(
    ("server_id", S),
    ("snapshot_ts", TS),
    ("ms_ticks", L),
    ("ring_buffer_type", S),
    ("tick", L),
    ("record", S),
)

MEMORY_COUNTERS = _schema(
    ("server_id", S),
    ("snapshot_ts", TS),
    ("object_name", S),
    ("counter_name", S),
    ("instance_name", S),
    ("cntr_value", L),
)

WAITING_TASK = _schema(
    ("exec_context_id", L),
    ("wait_duration_ms", L),
    ("wait_type", S),
    ("blocking_session_id", L),
    ("resource_description", S),
)

LSN = DecimalType(25, 0)
DATABASE_TRANSACTION = _schema(
    ("transaction_id", L),
    ("database_id", L),
    ("begin_time", TS),
    ("type", I),
    ("state", I),
    ("log_record_count", L),
    ("log_bytes_reserved", L),
    ("begin_lsn", LSN),
    ("last_lsn", LSN),
    ("most_recent_savepoint_lsn", LSN),
    ("commit_lsn", LSN),
)

SESSIONS = _schema(
    ("server_id", S),
    ("snapshot_ts", TS),
    ("session_id", L),
    ("program_name", S),
    ("login_name", S),
    ("is_user_process", B),
    ("status", S),
    ("database_id", L),
    ("cpu_time", L),
    ("text", S),
    ("query_plan", S),
    ("statement_start_offset", I),
    ("statement_end_offset", I),
    ("transaction_isolation_level", I),
    ("tasks", ArrayType(WAITING_TASK)),
    ("transactions", ArrayType(DATABASE_TRANSACTION)),
)

FILE_IO_STATS = _schema(
    ("server_id", S),
    ("snapshot_ts", TS),
    ("database_id", L),
    ("file_id", L),
    ("database_name", S),
    ("name", S),
    ("type", I),
    ("type_desc", S),
    ("physical_name", S),
    ("size", L),
    ("space_used", L),
    ("size_on_disk_bytes", L),
    ("num_of_reads", L),
    ("num_of_writes", L),
    ("num_of_bytes_read", L),
    ("num_of_bytes_written", L),
    ("io_stall_read_ms", L),
    ("io_stall_write_ms", L),
)

INDEX_PARTITIONS = _schema(
    ("server_id", S),
    ("database_name", S),
    ("object_id", L),
    ("index_id", L),
    ("partition_number", I),
    ("schema_name", S),
    ("object_name", S),
    ("object_type", S),
    ("is_ms_shipped", B),
    ("index_name", S),
    ("rows", L),
    ("total_pages", L),
    ("used_pages", L),
    ("page_count", L),
    ("avg_fragmentation_in_percent", D),
)

TABLES: dict[str, StructType] = {
    "database_catalog": DATABASE_CATALOG,
    "query_texts": QUERY_TEXTS,
    "store_queries": STORE_QUERIES,
    "query_plans": QUERY_PLANS,
    "runtime_intervals": RUNTIME_INTERVALS,
    "runtime_stats": RUNTIME_STATS,
    "query_waits": QUERY_WAITS,
    "wait_stats": WAIT_STATS,
    "backup_history": BACKUP_HISTORY,
    "trace_events": TRACE_EVENTS,
    "xevents": XEVENTS,
    "ring_buffers": RING_BUFFERS,
    "memory_counters": MEMORY_COUNTERS,
    "sessions": SESSIONS,
    "file_io_stats": FILE_IO_STATS,
    "index_partitions": INDEX_PARTITIONS,
}

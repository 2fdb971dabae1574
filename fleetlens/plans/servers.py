"""Server-level jobs over a fleet export folder: catalog findings, backups, waits, memory, storage and activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import activity, backups, catalog, memory, storage, waits
from fleetlens.plans.defaults import REPORT_AS_OF
from fleetlens.sources.readers import read_table, shared_work_dir


def _write(reports: dict[str, DataFrame], out: str) -> None:
    """Write each report as a table of its name into the new folder ``out``."""
    for name, rows in reports.items():
        rows.write.parquet(f"{out}/{name}")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "database_catalog")


def _backups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "backup_history")


def log_space(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return catalog.log_space(_catalog(spark, root), as_of)


def config_findings(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return catalog.config_findings(_catalog(spark, root), as_of)


def oversized_logs(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return catalog.oversized_logs(_catalog(spark, root), as_of)


def last_backups(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return backups.last_backups(_catalog(spark, root), _backups(spark, root), as_of)


def last_full_backup(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return backups.last_full_backup(_catalog(spark, root), _backups(spark, root), as_of)


def backup_durations(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return backups.backup_durations(_backups(spark, root), as_of)


def wait_pareto(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return waits.wait_pareto(read_table(spark, root, "wait_stats"), as_of)


def store_options(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The query-store switch of every online user database, from the latest catalog export."""
    catalog_df = _catalog(spark, root)
    options = catalog.latest_snapshot(catalog_df, as_of).select(
        "server_id", "database_name", *catalog.CATALOG_OPTIONS
    )
    return catalog.store_options(options, catalog_df, as_of)


def database_sizes(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return backups.database_sizes(_catalog(spark, root), _backups(spark, root), read_table(spark, root, "file_io_stats"), as_of)


def wait_deltas(spark: SparkSession, root: str) -> DataFrame:
    return waits.wait_deltas(read_table(spark, root, "wait_stats"))


def missing_log_backups(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return backups.missing_log_backups(_catalog(spark, root), _backups(spark, root), as_of)


def backup_gaps(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return backups.backup_gaps(_catalog(spark, root), _backups(spark, root), as_of)


def _memory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "memory_counters")


def normalize_memory_counters(spark: SparkSession, root: str) -> DataFrame:
    return memory.normalize_memory_counters(_memory(spark, root))


def memory_nodes(spark: SparkSession, root: str) -> DataFrame:
    return memory.memory_nodes(normalize_memory_counters(spark, root), _memory(spark, root))


def memory_tree(spark: SparkSession, root: str) -> DataFrame:
    return memory.memory_tree(memory_nodes(spark, root))


def page_life_health(spark: SparkSession, root: str) -> DataFrame:
    return memory.page_life_health(normalize_memory_counters(spark, root))


def memory_config(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return memory.memory_config(_memory(spark, root), as_of)


def file_io_latency(spark: SparkSession, root: str) -> DataFrame:
    return storage.file_io_latency(read_table(spark, root, "file_io_stats"))


def table_pages(spark: SparkSession, root: str) -> DataFrame:
    return storage.table_pages(read_table(spark, root, "index_partitions"))


def index_maintenance(spark: SparkSession, root: str) -> DataFrame:
    return storage.index_maintenance(read_table(spark, root, "index_partitions"))


def waiting_tasks(spark: SparkSession, root: str) -> DataFrame:
    return activity.waiting_tasks(read_table(spark, root, "sessions"))


def allocation_contention(spark: SparkSession, root: str) -> DataFrame:
    return activity.allocation_contention(read_table(spark, root, "sessions"))


def temp_transactions(spark: SparkSession, root: str) -> DataFrame:
    return activity.temp_transactions(read_table(spark, root, "sessions"))


def temp_statements(spark: SparkSession, root: str) -> DataFrame:
    return activity.temp_statements(read_table(spark, root, "sessions"))


def restore_sequence(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return backups.restore_sequence(_backups(spark, root), as_of)


def expired_backups(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Old files among those that the backup history names."""
    return backups.expired_backups(backups.backup_files(_backups(spark, root)), as_of)


def recovery_check(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, out: str | None = None) -> DataFrame:
    """Write the old backup files to a table in ``out``, and return how far databases could be restored without them."""
    _write({"expired_backups": expired_backups(spark, root, as_of)}, out or shared_work_dir(spark, "recovery_check"))
    return backups.recovery_check(_backups(spark, root), as_of)


def size_forecast(spark: SparkSession, root: str) -> DataFrame:
    return storage.size_forecast(read_table(spark, root, "file_io_stats"))


def waiting_tasks_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the four activity reports to tables in ``out``, and return the heads of all blocking chains."""
    reports = {
        "waiting_tasks": waiting_tasks(spark, root),
        "allocation_contention": allocation_contention(spark, root),
        "temp_transactions": temp_transactions(spark, root),
        "temp_statements": temp_statements(spark, root),
    }
    _write(reports, out or shared_work_dir(spark, "waiting_tasks_report"))
    return activity.blocking_heads(read_table(spark, root, "sessions"))


def memory_counters(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, out: str | None = None) -> DataFrame:
    """Write the memory reports to tables in ``out``, and return one summary row per server and snapshot.

    The normalized figures are written first; the other reports start from them.
    """
    out = out or shared_work_dir(spark, "memory_counters")
    counters = _memory(spark, root)
    _write({"normalized": memory.normalize_memory_counters(counters)}, out)
    normalized = spark.read.parquet(f"{out}/normalized")
    reports = {
        "memory_tree": memory.memory_tree(memory.memory_nodes(normalized, counters)),
        "page_life_health": memory.page_life_health(normalized),
        "memory_config": memory.memory_config(counters, as_of),
    }
    _write(reports, out)
    return memory.memory_summary(counters, normalized, spark.read.parquet(f"{out}/page_life_health"))


def file_latency(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the storage reports to tables in ``out``, and return each file's latency between snapshots."""
    reports = {
        "file_io_latency": file_io_latency(spark, root),
        "table_pages": table_pages(spark, root),
        "index_maintenance": index_maintenance(spark, root),
    }
    _write(reports, out or shared_work_dir(spark, "file_latency"))
    return storage.file_latency(read_table(spark, root, "file_io_stats"))

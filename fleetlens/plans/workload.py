"""Query-history report jobs: read a fleet export folder and run one report.

Each job takes ``(spark, root)`` where ``root`` holds the exported tables,
and returns a DataFrame; reporting parameters default to the monthly run
(:mod:`fleetlens.plans.defaults`).
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import balance_by_day, utc_day
from fleetlens.operators import advice, catalog, workload
from fleetlens.operators.workload import QueryStore
from fleetlens.plans.defaults import REPORT_AS_OF, REPORT_END, REPORT_START
from fleetlens.sources.readers import read_readable, read_table, shared_work_dir, write_rejected_files
from fleetlens.sources.schemas import RUNTIME_STATS
from fleetlens.sources.versions import read_version, write_version


STORE_TABLES = ("runtime_stats", "query_plans", "store_queries", "query_texts", "runtime_intervals", "query_waits")


def load_query_store(spark: SparkSession, root: str) -> QueryStore:
    return QueryStore(**{name: read_table(spark, root, name) for name in STORE_TABLES})


def load_ingested_store(spark: SparkSession, root: str, fact: str, since: datetime | None = None) -> QueryStore:
    """The query store with runtime rows read from an ingested fact table (see ``query_store_ingest``).

    The fact already holds one row per runtime row, so no report shuffles
    the history to de-duplicate it again.  With ``since``, only the day
    partitions of intervals starting on or after that day are read, which is
    exact for reports that keep runtime rows by interval start.
    """
    rows = read_version(spark, fact)
    if since is not None:
        rows = rows.filter(F.col("interval_day") >= F.lit(since.date()))
    runtime = rows.select(*RUNTIME_STATS.fieldNames())
    return replace(load_query_store(spark, root), runtime_stats=runtime, runtime_deduplicated=True)


def _store(spark: SparkSession, root: str, fact: str | None, since: datetime | None) -> QueryStore:
    """The raw exports, or with ``fact`` the ingested runtime fact (pruned to days from ``since``)."""
    return load_ingested_store(spark, root, fact, since) if fact else load_query_store(spark, root)


def latest_snapshot(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return catalog.latest_snapshot(read_table(spark, root, "database_catalog"), as_of)


def eligible_databases(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return catalog.eligible_databases(read_table(spark, root, "database_catalog"), as_of)


def recent_queries(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return workload.recent_queries(load_query_store(spark, root), as_of)


def forced_plans(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return workload.forced_plans(load_query_store(spark, root), as_of)


def execution_counts(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return workload.execution_counts(load_query_store(spark, root), as_of)


def slowest_plans(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return workload.slowest_plans(load_query_store(spark, root), as_of)


def top_physical_reads(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, fact: str | None = None) -> DataFrame:
    return workload.top_physical_reads(_store(spark, root, fact, as_of - timedelta(hours=24)), as_of)


def multi_plan_queries(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return workload.multi_plan_queries(load_query_store(spark, root), as_of)


def multi_plan_details(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return workload.multi_plan_details(load_query_store(spark, root), as_of)


def top_waiting_plans(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return workload.top_waiting_plans(load_query_store(spark, root), as_of)


def query_history(spark: SparkSession, root: str) -> DataFrame:
    return workload.query_history(load_query_store(spark, root))


def plan_regressions(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, fact: str | None = None) -> DataFrame:
    return workload.plan_regressions(_store(spark, root, fact, as_of - timedelta(hours=48)), as_of)


def regressed_queries(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, fact: str | None = None) -> DataFrame:
    return workload.regressed_queries(_store(spark, root, fact, None), as_of)


def fingerprint_stats(
    spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, days: int = 7, fact: str | None = None
) -> DataFrame:
    databases = catalog.eligible_databases(read_table(spark, root, "database_catalog"), as_of)
    qs = _store(spark, root, fact, as_of - timedelta(days=days))
    return workload.fingerprint_stats(qs, databases, as_of, days=days)


def top_fingerprints(
    spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, order_by: str = "MEMORY", n: int = 100
) -> DataFrame:
    return workload.top_fingerprints(fingerprint_stats(spark, root, as_of), order_by=order_by, n=n)


def workload_summary(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return workload.workload_summary(fingerprint_stats(spark, root, as_of))


def database_activity(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return workload.database_activity(fingerprint_stats(spark, root, as_of))


INSTANCE_TOP_COLUMNS = (
    "server_id",
    "query_hash_hex",
    "database_names",
    "query_id_count",
    "execution_count",
    "total_duration_ms",
    "avg_duration_ms",
    "total_cpu_ms",
    "avg_cpu_ms",
    "total_logical_reads",
    "avg_logical_reads",
    "total_memory",
    "avg_memory",
    "total_physical_reads",
    "query_type",
    "duration_label",
    "cpu_label",
    "sample_text",
    "first_start",
    "last_end",
)


def instance_top_queries(
    spark: SparkSession,
    root: str,
    as_of: datetime = REPORT_AS_OF,
    days: int = 7,
    order_by: str = "MEMORY",
    n: int = 100,
) -> DataFrame:
    """Per server, the top fingerprints across all eligible databases, plus two summaries.

    The per-database fingerprint statistics are written once to a table in
    the shared work folder; the ranking and both summaries read that table,
    so the runtime facts are scanned and shuffled once for all three.  The
    workload and per-database summaries are written beside it.  Export files
    that cannot be read are left out and listed in the table ``rejected_files``;
    the databases of all other files are reported.
    """
    work = shared_work_dir(spark, "instance_top_queries")
    tables, rejects = {}, []
    for name in (*STORE_TABLES[:-1], "database_catalog"):
        tables[name], faults = read_readable(spark, root, name)
        rejects += faults
    write_rejected_files(spark, rejects, f"{work}/rejected_files")
    databases = catalog.eligible_databases(tables.pop("database_catalog"), as_of)
    store = QueryStore(**tables, query_waits=read_table(spark, root, "query_waits"))
    workload.fingerprint_stats(store, databases, as_of, days).write.parquet(f"{work}/fingerprint_stats")
    stats = spark.read.parquet(f"{work}/fingerprint_stats")
    workload.workload_summary(stats).write.parquet(f"{work}/workload_summary")
    workload.database_activity(stats).write.parquet(f"{work}/database_activity")
    top = workload.top_fingerprints(stats, order_by=order_by, n=n).withColumnRenamed("query_sample", "sample_text")
    return top.select(
        *[F.col(c).cast("double").alias(c) if c.startswith("avg_") else F.col(c) for c in INSTANCE_TOP_COLUMNS]
    )


def unparameterized_queries(spark: SparkSession, root: str, fact: str | None = None) -> DataFrame:
    return workload.unparameterized_queries(_store(spark, root, fact, None))


def daily_consumption(
    spark: SparkSession,
    root: str,
    start: datetime = REPORT_START,
    end: datetime = REPORT_END,
    fact: str | None = None,
) -> DataFrame:
    return workload.daily_consumption(_store(spark, root, fact, None), start, end)


def pooled_waits(spark: SparkSession, root: str, start: datetime = REPORT_START, end: datetime = REPORT_END) -> DataFrame:
    return workload.pooled_waits(load_query_store(spark, root), start, end)


def top_consumers(
    spark: SparkSession,
    root: str,
    start: datetime = REPORT_START,
    end: datetime = REPORT_END,
    fact: str | None = None,
) -> DataFrame:
    return workload.top_consumers(_store(spark, root, fact, None), start, end)


def workload_share(spark: SparkSession, root: str, as_of: datetime = REPORT_AS_OF, fact: str | None = None) -> DataFrame:
    databases = catalog.eligible_databases(read_table(spark, root, "database_catalog"), as_of)
    return workload.workload_share(_store(spark, root, fact, as_of - timedelta(days=1)), databases, as_of)


def missing_indexes(spark: SparkSession, root: str) -> DataFrame:
    return advice.missing_indexes(read_table(spark, root, "runtime_stats"), read_table(spark, root, "query_plans"))


def tuning_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return advice.tuning_recommendations(load_query_store(spark, root))


def top_cached_statements(spark: SparkSession, root: str) -> DataFrame:
    return workload.top_cached_statements(load_query_store(spark, root))


def module_impact(spark: SparkSession, root: str) -> DataFrame:
    return advice.module_impact(*[read_table(spark, root, name) for name in ("index_partitions", "store_queries", "query_texts")])


def query_store_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the exported query-store tables into one de-duplicated runtime fact table.

    The fact is partitioned by the UTC day of interval start.  It lies at ``out`` (a fresh folder in the
    shared work area by default) as a versioned table: ingesting into the same place again publishes a new
    version that replaces the old rows, and readers see one or the other.  Returns the written table.
    """
    target = out or f"{shared_work_dir(spark, 'query_store_ingest')}/runtime_fact"
    fact = workload.runtime_fact(load_query_store(spark, root)).withColumn("interval_day", utc_day("interval_start"))
    rows = balance_by_day(fact, "interval_day").sortWithinPartitions("server_id", "database_name", "runtime_stats_id")
    write_version(rows, target, "interval_day")
    return read_version(spark, target).drop("interval_day")


__all__ = [
    "load_query_store",
    "latest_snapshot",
    "eligible_databases",
    "recent_queries",
    "execution_counts",
    "slowest_plans",
    "top_physical_reads",
    "multi_plan_queries",
    "multi_plan_details",
    "top_waiting_plans",
    "query_history",
    "plan_regressions",
    "fingerprint_stats",
    "top_fingerprints",
    "workload_summary",
    "database_activity",
    "instance_top_queries",
    "unparameterized_queries",
    "daily_consumption",
    "pooled_waits",
    "top_consumers",
    "workload_share",
    "missing_indexes",
    "tuning_recommendations",
    "top_cached_statements",
    "module_impact",
    "query_store_ingest",
]

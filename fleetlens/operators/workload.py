"""Query-history analytics over the fleet's exported query stores.

Inputs are the exported query-store tables of many servers.  Ids (query,
plan, interval, runtime row) are only unique inside one (server_id,
database_name), so every join and grouping here carries both keys.

Runtime rows are re-exported by later snapshots with more executions, so
every report first keeps the newest export of each runtime row
(:func:`runtime_rows`).  Runtime rows hold per-execution *averages*; a total
is always ``sum(avg * count_executions)``, never an average of averages.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    DATABASE,
    hex_binary,
    newest_per_key,
    round_half_away,
    top_k,
    utc_day,
    utc_midnight,
    weighted,
)
from fleetlens.operators.catalog import scope_to

K = list(DATABASE)


@dataclass(frozen=True)
class QueryStore:
    """The exported query-store tables of a fleet, as DataFrames."""

    runtime_stats: DataFrame
    query_plans: DataFrame
    store_queries: DataFrame
    query_texts: DataFrame
    runtime_intervals: DataFrame
    query_waits: DataFrame
    # True when runtime_stats already holds one row per runtime row (an ingested fact table).
    runtime_deduplicated: bool = False


def runtime_rows(qs: QueryStore, since: datetime | None = None) -> DataFrame:
    """The newest export of every runtime row; exact repeats count once.

    A report on executions or intervals from ``since`` on can pass it here: an
    export holds nothing later than itself, so exports before ``since`` are
    left out at the scan and not shuffled.  The rows that the report keeps
    are the same; it still has to apply its own time filter.
    """
    if qs.runtime_deduplicated:
        return qs.runtime_stats
    exports = qs.runtime_stats
    if since is not None:
        exports = exports.filter((F.col("snapshot_ts") >= F.lit(since)) | F.col("snapshot_ts").isNull())
    return newest_per_key(exports, [*K, "runtime_stats_id"])


def _plans(qs: QueryStore) -> DataFrame:
    return qs.query_plans.select(*K, "plan_id", "query_id")


def _queries(qs: QueryStore) -> DataFrame:
    return qs.store_queries.select(*K, "query_id", "query_text_id", "query_hash", "object_id", "is_internal_query")


def _texts(qs: QueryStore) -> DataFrame:
    return qs.query_texts.select(*K, "query_text_id", "query_sql_text")


def _intervals(qs: QueryStore) -> DataFrame:
    return qs.runtime_intervals.select(
        *K,
        "runtime_stats_interval_id",
        F.col("start_time").alias("interval_start"),
        F.col("end_time").alias("interval_end"),
    )


def runtime_fact(qs: QueryStore) -> DataFrame:
    """De-duplicated runtime rows carrying plan, query, fingerprint and interval bounds.

    Lookups are left joins: a runtime row whose plan, query or interval is
    missing stays, with NULLs in the looked-up columns.
    """
    rows = runtime_rows(qs)
    fact = (
        rows.join(_plans(qs), [*K, "plan_id"], "left")
        .join(_queries(qs).select(*K, "query_id", "query_text_id", "query_hash"), [*K, "query_id"], "left")
        .join(_intervals(qs), [*K, "runtime_stats_interval_id"], "left")
    )
    return fact.select(
        *K,
        "runtime_stats_id",
        "plan_id",
        "query_id",
        "query_text_id",
        "query_hash",
        "runtime_stats_interval_id",
        "interval_start",
        "interval_end",
        "execution_type",
        "count_executions",
        "first_execution_time",
        "last_execution_time",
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
        "snapshot_ts",
    )


def _plan_sums(rows: DataFrame, measures: list[str]) -> DataFrame:
    """Per (server, database, plan): executions and ``sum(avg * count)`` of each measure as ``sum_<measure>``.

    Reports that total runtime rows by query, fingerprint or statement sum per
    plan first: partial aggregation shrinks the rows before their shuffle, and
    the plan, query and text lookups then join one row per plan instead of
    every runtime row.
    """
    return rows.groupBy(*K, "plan_id").agg(
        F.sum("count_executions").alias("count_executions"),
        *[F.sum(weighted(m)).alias(f"sum_{m}") for m in measures],
    )


def _recent(qs: QueryStore, as_of: datetime, lookback: timedelta) -> DataFrame:
    return runtime_rows(qs, as_of - lookback).filter(F.col("last_execution_time") > F.lit(as_of - lookback))


def _plan_keys(qs: QueryStore) -> DataFrame:
    """Query and text ids of every plan whose query and text exist; one narrow row per plan.

    Top-n reports join runtime rows to this dimension, rank, and attach the
    text only to the rows kept: the text never rides through a shuffle of
    runtime rows, and as every key here has its text (text ids are unique),
    the late text join neither drops nor repeats a ranked row.
    """
    return (
        _plans(qs)
        .join(_queries(qs).select(*K, "query_id", "query_text_id"), [*K, "query_id"])
        .join(_texts(qs).select(*K, "query_text_id"), [*K, "query_text_id"], "left_semi")
    )


def recent_queries(qs: QueryStore, as_of: datetime, lookback: timedelta = timedelta(hours=1), n: int = 10) -> DataFrame:
    """Per database, the newest runtime rows of the lookback window with their text."""
    rows = _recent(qs, as_of, lookback).join(_plan_keys(qs), [*K, "plan_id"])
    ranked = top_k(rows, K, [F.col("last_execution_time").desc(), F.col("runtime_stats_id").desc()], n).join(
        _texts(qs), [*K, "query_text_id"]
    )
    return ranked.select(
        *K, "runtime_stats_id", "query_id", "query_text_id", "plan_id", "query_sql_text", "last_execution_time", "rank"
    )


def execution_counts(qs: QueryStore, as_of: datetime, lookback: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per database and query, executions summed over runtime rows of the window."""
    return (
        _plan_sums(_recent(qs, as_of, lookback), [])
        .join(_plans(qs), [*K, "plan_id"])
        .groupBy(*K, "query_id")
        .agg(F.sum("count_executions").alias("execution_count"))
        .orderBy(*K, F.col("execution_count").desc(), "query_id")
    )


def slowest_plans(qs: QueryStore, as_of: datetime, lookback: timedelta = timedelta(hours=1), n: int = 10) -> DataFrame:
    """Per database, the plans with the highest execution-weighted mean duration (µs)."""
    per_plan = (
        _recent(qs, as_of, lookback)
        .groupBy(*K, "plan_id")
        .agg(
            F.sum("count_executions").alias("execution_count"),
            F.sum(weighted("avg_duration")).alias("_w_duration"),
            F.max("last_execution_time").alias("last_execution_time"),
        )
        .join(_plans(qs), [*K, "plan_id"])
        .withColumn(
            "avg_duration_us",
            F.when(F.col("execution_count") != 0, F.round(F.col("_w_duration") / F.col("execution_count"), 2)),
        )
    )
    ranked = top_k(per_plan, K, [F.col("avg_duration_us").desc_nulls_last(), F.col("plan_id").asc()], n)
    return ranked.select(*K, "query_id", "plan_id", "avg_duration_us", "execution_count", "last_execution_time", "rank")


def top_cached_statements(qs: QueryStore, n: int = 10) -> DataFrame:
    """Per server, the ``n`` plans with the highest mean CPU over the whole history, each with its statement.

    Means are weighted by executions.  Plans without any CPU figure rank last, and ties go by database and plan.
    """
    totals = {"avg_cpu_time": "cpu_time_ms", "avg_duration": "elapsed_time_ms", "avg_logical_io_reads": "logical_reads"}
    count = F.nullif("count_executions", F.lit(0))
    plans = _plan_sums(runtime_rows(qs), list(totals)).join(_plan_keys(qs), [*K, "plan_id"])
    figures = plans.select(
        *K,
        "query_id",
        "plan_id",
        "query_text_id",
        F.col("count_executions").alias("execution_count"),
        *[F.round(F.col(f"sum_{m}") / count / (1000 if c.endswith("ms") else 1), 2).alias(f"avg_{c}") for m, c in totals.items()],
        *[F.round(F.col(f"sum_{m}") / 1000, 2).alias(f"total_{c}") for m, c in totals.items() if c.endswith("ms")],
    )
    ranked = top_k(figures, ["server_id"], [F.desc_nulls_last("avg_cpu_time_ms"), F.asc("database_name"), F.asc("plan_id")], n)
    text = _texts(qs).withColumnRenamed("query_sql_text", "statement_text")
    return ranked.join(text, [*K, "query_text_id"]).select(
        *K, "query_id", "plan_id", "statement_text", *[c for c in figures.columns if c.startswith(("exec", "avg", "total"))], "rank"
    )


def top_physical_reads(qs: QueryStore, as_of: datetime, lookback: timedelta = timedelta(hours=24), n: int = 10) -> DataFrame:
    """Per database, the runtime rows of recent intervals with the most physical reads."""
    intervals = _intervals(qs).filter(F.col("interval_start") >= F.lit(as_of - lookback))
    rows = (
        runtime_rows(qs, as_of - lookback)
        .join(intervals, [*K, "runtime_stats_interval_id"])
        .join(_plan_keys(qs), [*K, "plan_id"])
    )
    order = [F.col("avg_physical_io_reads").desc_nulls_last(), F.col("runtime_stats_id").asc()]
    ranked = top_k(rows, K, order, n).join(_texts(qs), [*K, "query_text_id"])
    return ranked.select(
        *K,
        "runtime_stats_id",
        "query_id",
        "plan_id",
        "query_sql_text",
        "interval_start",
        "interval_end",
        "avg_physical_io_reads",
        "avg_rowcount",
        "count_executions",
        "rank",
    )


# Execution types of a failed execution: aborted (3) and exception (4).
FAILED_EXECUTION_TYPES = (3, 4)


def forced_plans(qs: QueryStore, as_of: datetime, days: int = 7) -> DataFrame:
    """Forced plans with their use over the last ``days``, and whether forcing holds.

    Per forced plan: its executions and failed (aborted or exception)
    executions in runtime rows last executed in the window, and the
    executions of the same query under other plans.  Status, first match
    wins: NOT HONORED when other plans of the query ran, FAILING when the
    forced plan failed, IDLE when it did not run, else OK.
    """
    recent = _recent(qs, as_of, timedelta(days=days))
    count = F.col("count_executions")
    usage = recent.groupBy(*K, "plan_id").agg(
        F.sum(count).alias("executions"),
        F.sum(F.when(F.col("execution_type").isin(*FAILED_EXECUTION_TYPES), count).otherwise(0)).alias("failed"),
    )
    # Every plan with its usage, so the query's total is a window over its own
    # plans (a small group) and the usage is computed once for both figures.
    plans = qs.query_plans.select(
        *K,
        "query_id",
        "plan_id",
        "is_forced_plan",
        "last_compile_start_time",
        F.col("last_execution_time").alias("plan_last_execution_time"),
    )
    executions = F.coalesce(F.col("executions"), F.lit(0))
    by_query = Window.partitionBy(*K, "query_id")
    rows = (
        plans.join(usage, [*K, "plan_id"], "left")
        .withColumn("query_executions", F.sum(executions).over(by_query))
        .filter(F.col("is_forced_plan"))
    )
    failed = F.coalesce(F.col("failed"), F.lit(0))
    others = F.col("query_executions") - executions
    status = (
        F.when(others > 0, F.lit("NOT HONORED"))
        .when(failed > 0, F.lit("FAILING"))
        .when(executions == 0, F.lit("IDLE"))
        .otherwise(F.lit("OK"))
    )
    return rows.select(
        *K,
        "query_id",
        "plan_id",
        "last_compile_start_time",
        "plan_last_execution_time",
        executions.cast("bigint").alias("executions"),
        failed.cast("bigint").alias("failed_executions"),
        others.cast("bigint").alias("other_plan_executions"),
        status.alias("status"),
    )


def multi_plan_queries(qs: QueryStore, as_of: datetime, lookback: timedelta = timedelta(hours=1)) -> DataFrame:
    """Queries that ran with more than one distinct plan in the window, with their plan ids."""
    distinct_plans = (
        _recent(qs, as_of, lookback)
        .select(*K, "plan_id")
        .distinct()
        .join(_plans(qs), [*K, "plan_id"])
        .join(_queries(qs).select(*K, "query_id", "object_id"), [*K, "query_id"])
    )
    return (
        distinct_plans.groupBy(*K, "query_id", "object_id")
        .agg(
            F.count("plan_id").alias("plan_count"),
            F.array_join(F.array_sort(F.collect_list("plan_id")).cast("array<string>"), ",").alias("plan_ids"),
        )
        .filter(F.col("plan_count") > 1)
    )


def multi_plan_details(qs: QueryStore, as_of: datetime, lookback: timedelta = timedelta(hours=1)) -> DataFrame:
    """Plans that ran in the window, of queries that ever had more than one plan."""
    multi = (
        qs.query_plans.groupBy(*K, "query_id")
        .agg(F.countDistinct("plan_id").alias("_plans"))
        .filter(F.col("_plans") > 1)
        .select(*K, "query_id")
    )
    ran = _recent(qs, as_of, lookback).select(*K, "plan_id")
    return (
        qs.query_plans.join(multi, [*K, "query_id"], "left_semi")
        .join(ran, [*K, "plan_id"], "left_semi")
        .select(*K, "query_id", "plan_id", "query_plan", "last_compile_start_time", "last_execution_time")
        .dropDuplicates([*K, "plan_id"])
    )


def top_waiting_plans(qs: QueryStore, as_of: datetime, lookback: timedelta = timedelta(hours=1), n: int = 10) -> DataFrame:
    """Per database, the plans with the most wait time in intervals where they ran recently.

    Each wait row counts once, however many runtime rows share its plan and
    interval (a semi join, not an inner join).
    """
    ran = _recent(qs, as_of, lookback).select(*K, "plan_id", "runtime_stats_interval_id")
    waits = qs.query_waits.join(ran, [*K, "plan_id", "runtime_stats_interval_id"], "left_semi")
    per_plan = (
        waits.groupBy(*K, "plan_id")
        .agg(F.sum("total_query_wait_time_ms").alias("total_wait_ms"))
        .join(_plans(qs), [*K, "plan_id"])
    )
    ranked = top_k(per_plan, K, [F.col("total_wait_ms").desc_nulls_last(), F.col("plan_id").asc()], n)
    return ranked.select(*K, "query_id", "plan_id", "total_wait_ms", "rank")


def query_history(qs: QueryStore) -> DataFrame:
    """Every runtime row of every query, with the wait rows of the same plan and interval.

    Sorted by query, newest first.  The sort range-partitions on the whole
    sort key, so a query with very many rows is split by time across tasks
    rather than held by one.
    """
    waits = qs.query_waits.select(
        *K, "plan_id", "runtime_stats_interval_id", "wait_category", "wait_category_desc", "total_query_wait_time_ms"
    )
    return (
        runtime_rows(qs)
        .join(_plans(qs), [*K, "plan_id"])
        .join(waits, [*K, "plan_id", "runtime_stats_interval_id"], "left")
        .select(
            *K,
            "query_id",
            "plan_id",
            "runtime_stats_id",
            "runtime_stats_interval_id",
            "execution_type",
            "count_executions",
            "avg_duration",
            "last_execution_time",
            "wait_category",
            "wait_category_desc",
            "total_query_wait_time_ms",
        )
        .orderBy(*K, "query_id", F.col("last_execution_time").desc(), "runtime_stats_id", "wait_category")
    )


def plan_regressions(
    qs: QueryStore, as_of: datetime, lookback: timedelta = timedelta(hours=48), factor: float = 2.0, blocks: int = 6
) -> DataFrame:
    """All ordered pairs of a query's recent runtime rows where a later, different plan ran slower.

    The lookback is cut into ``blocks`` of time, and rows are joined by query and by the blocks of both
    rows, so the pairs of a busy query are spread over many tasks; each row is copied once per block that
    it can pair with.  Before pairing, each side keeps only rows that can be part of a pair: an earlier row
    needs some later row more than ``factor`` times as slow, a later row some earlier row less than
    ``1/factor`` as slow.  These extremes come from one row per query and interval, and ignore only the
    plan condition.  Text is attached after pairing.
    """
    intervals = _intervals(qs).filter(F.col("interval_start") > F.lit(as_of - lookback))
    rows = (
        runtime_rows(qs, as_of - lookback)
        .join(intervals, [*K, "runtime_stats_interval_id"])
        .join(_plans(qs), [*K, "plan_id"])
        .select(*K, "query_id", "runtime_stats_id", "plan_id", "interval_start", "avg_duration")
        .filter(F.col("avg_duration").isNotNull())
    )
    query = Window.partitionBy(*K, "query_id").rowsBetween(Window.unboundedPreceding, -1)
    extremes = (
        rows.groupBy(*K, "query_id", "interval_start")
        .agg(F.max("avg_duration").alias("slowest"), F.min("avg_duration").alias("fastest"))
        .select(
            *K,
            "query_id",
            "interval_start",
            F.max("slowest").over(query.orderBy(F.desc("interval_start"))).alias("slowest_later"),
            F.min("fastest").over(query.orderBy("interval_start")).alias("fastest_earlier"),
        )
    )
    passed = F.unix_micros("interval_start") - F.unix_micros(F.lit(as_of - lookback))
    block = F.least(F.floor(passed * blocks / (lookback / timedelta(microseconds=1))), F.lit(blocks - 1)).cast("int")
    rows = rows.join(extremes, [*K, "query_id", "interval_start"]).withColumn("block", block)

    def side(kept: DataFrame, n: int, other_blocks: Column) -> DataFrame:
        own = [F.col(c).alias(f"{c}_{n}") for c in ("runtime_stats_id", "plan_id", "interval_start", "avg_duration", "block")]
        return kept.select(*K, "query_id", *own, F.explode(other_blocks).alias(f"block_{3 - n}"))

    first = side(rows.filter(F.col("slowest_later") > F.lit(factor) * F.col("avg_duration")), 1, F.sequence("block", F.lit(blocks - 1)))
    second = side(rows.filter(F.col("avg_duration") > F.lit(factor) * F.col("fastest_earlier")), 2, F.sequence(F.lit(0), "block"))
    pairs = first.join(second, [*K, "query_id", "block_1", "block_2"]).filter(
        (F.col("interval_start_2") > F.col("interval_start_1"))
        & (F.col("plan_id_2") != F.col("plan_id_1"))
        & (F.col("avg_duration_2") > F.lit(factor) * F.col("avg_duration_1"))
    )
    text = _queries(qs).select(*K, "query_id", "query_text_id").join(_texts(qs), [*K, "query_text_id"])
    return pairs.join(text, [*K, "query_id"], "left").select(
        *K,
        "query_id",
        "query_sql_text",
        "runtime_stats_id_1",
        "plan_id_1",
        "interval_start_1",
        "avg_duration_1",
        "runtime_stats_id_2",
        "plan_id_2",
        "interval_start_2",
        "avg_duration_2",
    )


# ---------------------------------------------------------------------------
# Fingerprint (query hash) statistics across an instance


def regressed_queries(
    qs: QueryStore, as_of: datetime, recent: timedelta = timedelta(days=1), history: timedelta = timedelta(days=7)
) -> DataFrame:
    """Queries that ran slower on average in the ``recent`` period than in the ``history`` before it.

    Means are weighted by executions.  ``extra_ms`` is what the slowdown cost in the recent period, and
    ``has_new_plan`` tells whether a plan ran that the history doesn't know.  Rows without a duration or
    without their plan are left out.
    """
    end = F.lit(as_of - recent)
    rows = runtime_rows(qs, as_of - recent - history).where(
        (F.col("last_execution_time") > F.lit(as_of - recent - history))
        & (F.col("last_execution_time") <= F.lit(as_of))
        & F.col("avg_duration").isNotNull()
    )
    periods = {"recent": F.col("last_execution_time") > end, "history": F.col("last_execution_time") <= end}
    plans = rows.groupBy(*K, "plan_id").agg(
        *[F.sum(F.when(inside, F.col("count_executions"))).alias(f"{name}_executions") for name, inside in periods.items()],
        *[F.sum(F.when(inside, weighted("avg_duration"))).alias(f"{name}_total") for name, inside in periods.items()],
    )
    is_new = (F.col("recent_executions") > 0) & (F.coalesce("history_executions", F.lit(0)) == 0)
    queries = plans.join(_plans(qs).dropDuplicates([*K, "plan_id"]), [*K, "plan_id"]).groupBy(*K, "query_id").agg(
        *[F.sum(c).alias(c) for c in plans.columns[-4:]], F.bool_or(is_new).alias("has_new_plan")
    )
    mean = lambda name: (F.col(f"{name}_total") / F.col(f"{name}_executions") / 1000).alias(f"{name}_mean_ms")
    return (
        queries.where("recent_executions > 0 AND history_executions > 0")
        .select(*K, "query_id", "recent_executions", "history_executions", mean("recent"), mean("history"), "has_new_plan")
        .where("recent_mean_ms > history_mean_ms")
        .select(
            *K,
            "query_id",
            "recent_executions",
            "history_executions",
            "recent_mean_ms",
            "history_mean_ms",
            ((F.col("recent_mean_ms") - F.col("history_mean_ms")) * F.col("recent_executions")).alias("extra_ms"),
            "has_new_plan",
        )
    )


def _clean_text(text: Column) -> Column:
    return F.trim(F.translate(text, "\r\n\t", "   "))


def _shortest(text: Column) -> Column:
    """Aggregate: the shortest text, ties broken by the smallest."""
    return F.min(F.struct(F.length(text).alias("n"), text.alias("t"))).getField("t")


def fingerprint_stats(
    qs: QueryStore,
    databases: DataFrame,
    as_of: datetime,
    days: int = 7,
    min_executions: int = 1,
) -> DataFrame:
    """Per eligible database and query hash: execution, duration, CPU, read and memory figures.

    Each row's ``avg * count`` is truncated to an integer before summing; the
    duration and CPU totals are integer-divided to milliseconds.  The shortest
    text of the hash in the database (any time) is attached as a sample.
    """
    intervals = _intervals(qs).filter(F.col("interval_start") >= F.lit(as_of - timedelta(days=days)))
    queries = _queries(qs).filter(~F.col("is_internal_query")).select(*K, "query_id", "query_hash")
    rows = runtime_rows(qs, as_of - timedelta(days=days)).join(intervals, [*K, "runtime_stats_interval_id"])
    totals = {
        "_duration": "avg_duration",
        "_cpu": "avg_cpu_time",
        "total_logical_reads": "avg_logical_io_reads",
        "total_physical_reads": "avg_physical_io_reads",
        "total_memory": "avg_query_max_used_memory",
    }
    # Totals are first summed per plan (partial aggregation before the shuffle),
    # so the database scope and the plan and query lookups see one row per
    # plan instead of every runtime row; scoping on (server, database) alone
    # would otherwise shuffle a busy database's rows to one task.  Integer
    # sums, min and max compose, and the scope is a filter on a key prefix,
    # so this is exact.
    per_plan = rows.groupBy(*K, "plan_id").agg(
        F.sum("count_executions").alias("count_executions"),
        *[F.sum(weighted(measure).cast("bigint")).alias(name) for name, measure in totals.items()],
        F.min("interval_start").alias("interval_start"),
        F.max("interval_end").alias("interval_end"),
    )
    stats = (
        scope_to(per_plan, databases)
        .join(_plans(qs), [*K, "plan_id"])
        .join(queries, [*K, "query_id"])
        .groupBy(*K, "query_hash")
        .agg(
            F.countDistinct("query_id").alias("query_id_count"),
            F.sum("count_executions").alias("execution_count"),
            *[F.sum(name).alias(name) for name in totals],
            F.min("interval_start").alias("first_start"),
            F.max("interval_end").alias("last_end"),
        )
        .filter(F.col("execution_count") >= min_executions)
    )
    n = F.col("execution_count")
    # Lengths are ranked first, so that only the shortest texts of a hash are joined and compared.
    lengths = qs.query_texts.select(*K, "query_text_id", F.length("query_sql_text").alias("_length"))
    by_length = Window.partitionBy(*K, "query_hash").orderBy("_length")
    samples = (
        scope_to(qs.store_queries, databases)
        .select(*K, "query_hash", "query_text_id")
        .join(lengths, [*K, "query_text_id"])
        .withColumn("_rank", F.rank().over(by_length))
        .filter(F.col("_rank") == 1)
        .select(*K, "query_hash", "query_text_id")
        .distinct()
        .join(_texts(qs), [*K, "query_text_id"])
        .groupBy(*K, "query_hash")
        .agg(F.min("query_sql_text").alias("_text"))
    )
    return stats.join(samples, [*K, "query_hash"], "left").select(
        *K,
        "query_hash",
        "query_id_count",
        "execution_count",
        F.expr("_duration div 1000").alias("total_duration_ms"),
        F.try_divide(F.col("_duration"), n * 1000).alias("avg_duration_ms"),
        F.expr("_cpu div 1000").alias("total_cpu_ms"),
        F.try_divide(F.col("_cpu"), n * 1000).alias("avg_cpu_ms"),
        "total_logical_reads",
        F.try_divide(F.col("total_logical_reads"), n).alias("avg_logical_reads"),
        "total_physical_reads",
        "total_memory",
        F.try_divide(F.col("total_memory"), n).alias("avg_memory"),
        "first_start",
        "last_end",
        F.substring("_text", 1, 1000).alias("text_sample"),
        F.substring(_clean_text(F.col("_text")), 1, 1000).alias("text_clean"),
    )


ORDER_TOTALS = {
    "CPU": "total_cpu_ms",
    "DURATION": "total_duration_ms",
    "READS": "total_logical_reads",
    "MEMORY": "total_memory",
}


def top_fingerprints(stats: DataFrame, order_by: str = "MEMORY", n: int = 100) -> DataFrame:
    """Per server, fingerprint statistics merged across databases, labelled, top ``n``.

    ``order_by`` picks the total to rank by (CPU, DURATION, READS or MEMORY);
    any other value ranks by CPU.  Means are recomputed from the merged totals.
    """
    sample = F.coalesce(F.nullif(F.col("text_clean"), F.lit("")), F.col("text_sample"))
    merged = stats.groupBy("server_id", "query_hash").agg(
        F.array_join(F.array_sort(F.collect_set("database_name")), ", ").alias("database_names"),
        _shortest(sample).alias("_sample"),
        F.sum("query_id_count").alias("query_id_count"),
        F.sum("execution_count").alias("execution_count"),
        F.sum("total_duration_ms").alias("total_duration_ms"),
        F.sum("total_cpu_ms").alias("total_cpu_ms"),
        F.sum("total_logical_reads").alias("total_logical_reads"),
        F.sum("total_physical_reads").alias("total_physical_reads"),
        F.sum("total_memory").alias("total_memory"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
    )
    n_exec = F.col("execution_count")

    def mean(total: str) -> Column:
        return F.coalesce(round_half_away(F.col(total), n_exec, 2), F.lit(0)).cast("decimal(32,2)")

    labelled = merged.select(
        "server_id",
        hex_binary("query_hash").alias("query_hash_hex"),
        "database_names",
        F.when(F.length("_sample") > 200, F.concat(F.substring("_sample", 1, 200), F.lit("…")))
        .otherwise(F.col("_sample"))
        .alias("query_sample"),
        "query_id_count",
        "execution_count",
        "total_duration_ms",
        mean("total_duration_ms").alias("avg_duration_ms"),
        "total_cpu_ms",
        mean("total_cpu_ms").alias("avg_cpu_ms"),
        "total_logical_reads",
        mean("total_logical_reads").alias("avg_logical_reads"),
        "total_physical_reads",
        "total_memory",
        mean("total_memory").alias("avg_memory"),
        "first_start",
        "last_end",
    )
    labelled = labelled.select(
        "*",
        F.when(F.col("query_id_count") > 1, F.lit("AD-HOC PATTERN")).otherwise(F.lit("PARAMETERIZED")).alias("query_type"),
        F.when(F.col("avg_duration_ms") >= 5000, F.lit("SLOW"))
        .when(F.col("avg_duration_ms") >= 1000, F.lit("MODERATE"))
        .otherwise(F.lit("FAST"))
        .alias("duration_label"),
        F.when(F.col("avg_cpu_ms") >= 2000, F.lit("HIGH CPU"))
        .when(F.col("avg_cpu_ms") >= 500, F.lit("MODERATE CPU"))
        .otherwise(F.lit("LOW CPU"))
        .alias("cpu_label"),
    )
    total = ORDER_TOTALS.get(order_by.upper(), "total_cpu_ms")
    ranked = top_k(labelled, ["server_id"], [F.col(total).desc_nulls_last(), F.col("query_hash_hex").asc()], n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def workload_summary(stats: DataFrame) -> DataFrame:
    """One summary row per server over its per-database fingerprint statistics."""
    return stats.groupBy("server_id").agg(
        F.countDistinct("query_hash").alias("unique_query_hashes"),
        F.sum("query_id_count").alias("total_query_ids"),
        F.sum("execution_count").alias("total_executions"),
        F.sum("total_duration_ms").alias("total_duration_ms"),
        F.sum("total_cpu_ms").alias("total_cpu_ms"),
        F.sum("total_logical_reads").alias("total_logical_reads"),
        F.count_if(F.col("query_id_count") > 1).alias("adhoc_patterns"),
        F.count_if(F.col("query_id_count") == 1).alias("parameterized_queries"),
    )


def database_activity(stats: DataFrame) -> DataFrame:
    """Per database: fingerprint count and total ids, executions, CPU, duration and memory."""
    return (
        stats.groupBy(*K)
        .agg(
            F.countDistinct("query_hash").alias("unique_query_hashes"),
            F.sum("query_id_count").alias("total_query_ids"),
            F.sum("execution_count").alias("total_executions"),
            F.sum("total_cpu_ms").alias("total_cpu_ms"),
            F.sum("total_duration_ms").alias("total_duration_ms"),
            F.sum("total_memory").alias("total_memory"),
        )
        .orderBy("server_id", F.col("total_cpu_ms").desc(), "database_name")
    )


def unparameterized_queries(qs: QueryStore) -> DataFrame:
    """All-time totals of hashes with more than one query id in a database.

    Query ids without runtime rows still count towards the id count; the
    totals are 0 for a hash whose queries never ran.
    """
    queries = qs.store_queries.select(*K, "query_id", "query_hash")
    hashes = (
        queries.groupBy(*K, "query_hash")
        .agg(F.countDistinct("query_id").alias("query_id_count"))
        .filter(F.col("query_id_count") > 1)
    )
    member_queries = queries.join(hashes.select(*K, "query_hash"), [*K, "query_hash"], "left_semi")
    totals = (
        _plan_sums(runtime_rows(qs), ["avg_cpu_time", "avg_duration"])
        .join(_plans(qs), [*K, "plan_id"])
        .join(member_queries, [*K, "query_id"])
        .groupBy(*K, "query_hash")
        .agg(
            F.sum("count_executions").alias("execution_count"),
            F.sum("sum_avg_cpu_time").alias("total_cpu"),
            F.sum("sum_avg_duration").alias("total_duration"),
        )
    )
    return (
        hashes.join(totals, [*K, "query_hash"], "left")
        .select(
            *K,
            "query_hash",
            "query_id_count",
            F.coalesce("execution_count", F.lit(0)).alias("execution_count"),
            F.coalesce("total_cpu", F.lit(0.0)).alias("total_cpu"),
            F.coalesce("total_duration", F.lit(0.0)).alias("total_duration"),
        )
        .orderBy(F.col("total_cpu").desc(), *K, "query_hash")
    )


# ---------------------------------------------------------------------------
# Interval reports: daily consumption, pooled waits, top consumers

# (output name, average column, scale, decimal places) of the eleven resource totals.
RESOURCE_TOTALS = (
    ("total_duration_ms", "avg_duration", 0.001, 2),
    ("total_cpu_ms", "avg_cpu_time", 0.001, 2),
    ("total_clr_ms", "avg_clr_time", 0.001, 2),
    ("total_logical_reads_kb", "avg_logical_io_reads", 8, 2),
    ("total_logical_writes_kb", "avg_logical_io_writes", 8, 2),
    ("total_physical_reads_kb", "avg_physical_io_reads", 8, 2),
    ("total_memory_kb", "avg_query_max_used_memory", 8, 2),
    ("total_tempdb_kb", "avg_tempdb_space_used", 8, 2),
    ("total_log_kb", "avg_log_bytes_used", 1 / 1024, 2),
    ("total_dop", "avg_dop", 1, 0),
    ("total_rowcount", "avg_rowcount", 1, 0),
)


def _resource_totals(pre_summed: bool = False) -> list[Column]:
    """The eleven rounded totals; from runtime rows, or from :func:`_plan_sums` rows."""
    out = []
    for name, measure, scale, places in RESOURCE_TOTALS:
        w = F.sum(f"sum_{measure}") if pre_summed else F.sum(weighted(measure))
        scaled = w / 1024 if measure == "avg_log_bytes_used" else w * F.lit(scale)
        out.append(F.round(scaled, places).cast("double").alias(name))
    return out


def _overlapping(qs: QueryStore, start: datetime, end: datetime) -> DataFrame:
    return runtime_rows(qs, start).filter(
        (F.col("first_execution_time") <= F.lit(end)) & (F.col("last_execution_time") >= F.lit(start))
    )


def daily_consumption(qs: QueryStore, start: datetime, end: datetime, offset_minutes: int = 0) -> DataFrame:
    """Per database and UTC day of last execution: executions, the 11 resource totals and wait time.

    Waits are bucketed by the day their interval ends.  The offset shifts the
    displayed bucket bounds only.
    """
    usage = (
        _overlapping(qs, start, end)
        .withColumn("day", utc_day("last_execution_time"))
        .groupBy(*K, "day")
        .agg(F.sum("count_executions").alias("execution_count"), *_resource_totals())
    )
    intervals = qs.runtime_intervals.filter(
        (F.col("start_time") <= F.lit(end)) & (F.col("end_time") >= F.lit(start))
    ).select(*K, "runtime_stats_interval_id", "end_time")
    # Wait rows are summed per interval before the interval lookup, which then
    # joins one row per interval instead of one per plan and wait category.
    waits = (
        qs.query_waits.groupBy(*K, "runtime_stats_interval_id")
        .agg(F.sum("total_query_wait_time_ms").alias("interval_wait_ms"))
        .join(intervals, [*K, "runtime_stats_interval_id"])
        .withColumn("day", utc_day("end_time"))
        .groupBy(*K, "day")
        .agg(F.sum("interval_wait_ms").alias("total_wait_ms"))
    )
    shift = F.make_interval(mins=F.lit(offset_minutes))
    bucket_start = utc_midnight("day")
    return (
        usage.join(waits, [*K, "day"], "left")
        .select(
            *K,
            "day",
            (bucket_start + shift).alias("bucket_start"),
            (bucket_start + F.expr("INTERVAL 1 DAY") + shift).alias("bucket_end"),
            "execution_count",
            *[name for name, *_ in RESOURCE_TOTALS],
            F.coalesce("total_wait_ms", F.lit(0)).cast("bigint").alias("total_wait_ms"),
        )
        .orderBy(*K, "day")
    )


def pooled_waits(qs: QueryStore, start: datetime, end: datetime) -> DataFrame:
    """Per plan, overlapping interval and wait category: pooled mean, deviation and count.

    Each wait row stands for ``n = total / avg`` waits; rows with a zero or
    missing average add nothing to the counts.
    """
    intervals = _intervals(qs).filter(
        (F.col("interval_start") <= F.lit(end)) & (F.col("interval_end") >= F.lit(start))
    )
    rows = qs.query_waits.withColumn(
        "_n",
        F.when(F.col("avg_query_wait_time_ms") != 0, F.col("total_query_wait_time_ms") / F.col("avg_query_wait_time_ms")),
    )
    # Pooled per (plan, interval, category) first; the interval lookup then
    # filters and labels the pooled rows rather than every wait row.
    grouped = (
        rows.groupBy(*K, "plan_id", "runtime_stats_interval_id", "wait_category")
        .agg(
            F.sum("total_query_wait_time_ms").alias("_total"),
            F.sum("_n").alias("_n"),
            F.sum(F.pow(F.col("stdev_query_wait_time_ms"), 2) * F.col("_n")).alias("_var_n"),
        )
        .join(intervals, [*K, "runtime_stats_interval_id"])
    )
    has_n = F.col("_n").isNotNull() & (F.col("_n") != 0)

    def settled(c: Column) -> Column:
        # The last binary digits of a sum depend on the order of addition; without them, a half-way value
        # always rounds the same way.
        return F.round(c, 9)

    return grouped.select(
        *K,
        "plan_id",
        "runtime_stats_interval_id",
        "wait_category",
        "interval_start",
        "interval_end",
        F.when(has_n, F.round(settled(F.col("_total") / F.col("_n")), 2)).alias("avg_wait_ms"),
        F.when(has_n, F.round(settled(F.sqrt(F.col("_var_n") / F.col("_n"))), 2)).alias("stdev_wait_ms"),
        F.when(has_n, F.round(settled(F.col("_n"))).cast("bigint")).alias("wait_count"),
    )


def top_consumers(qs: QueryStore, start: datetime, end: datetime, n: int = 25) -> DataFrame:
    """Per database, the queries with the greatest total duration, with totals and pooled waits."""
    usage = (
        _plan_sums(_overlapping(qs, start, end), [m for _, m, *_ in RESOURCE_TOTALS])
        .join(_plans(qs), [*K, "plan_id"])
        .groupBy(*K, "query_id")
        .agg(
            F.sum("count_executions").alias("execution_count"),
            F.countDistinct("plan_id").alias("plan_count"),
            *_resource_totals(pre_summed=True),
        )
    )
    waits = (
        pooled_waits(qs, start, end)
        .join(_plans(qs), [*K, "plan_id"])
        .groupBy(*K, "query_id")
        .agg(F.sum(F.col("avg_wait_ms") * F.col("wait_count")).alias("_wait"))
    )
    objects = qs.store_queries.select(*K, "query_id", "object_id")
    rows = usage.join(objects, [*K, "query_id"], "left").join(waits, [*K, "query_id"], "left")
    rows = rows.withColumn("total_wait_ms", F.coalesce(F.col("_wait"), F.lit(0.0)).cast("double"))
    ranked = top_k(rows, K, [F.col("total_duration_ms").desc_nulls_last(), F.col("query_id").asc()], n)
    return ranked.select(
        *K,
        "query_id",
        "object_id",
        "execution_count",
        "plan_count",
        *[name for name, *_ in RESOURCE_TOTALS],
        "total_wait_ms",
        "rank",
    )


SHARE_ORDER = {
    "CPU": "cpu_s",
    "DURATION": "duration_s",
    "EXECUTIONS": "execution_count",
    "READS": "logical_reads",
}


def workload_share(
    qs: QueryStore,
    databases: DataFrame,
    as_of: datetime,
    days: int = 1,
    n: int = 20,
    order_by: str = "CPU",
) -> DataFrame:
    """Per server, the heaviest statements of the window with their share of server totals.

    Shares are taken against the server's total over all statements before
    the top-``n`` cut.
    """
    intervals = _intervals(qs).filter(F.col("interval_start") > F.lit(as_of - timedelta(days=days)))
    per_plan = _plan_sums(
        runtime_rows(qs, as_of - timedelta(days=days)).join(intervals, [*K, "runtime_stats_interval_id"]),
        ["avg_duration", "avg_cpu_time", "avg_logical_io_reads"],
    )
    rows = (
        scope_to(per_plan, databases)
        .join(_plans(qs), [*K, "plan_id"])
        .join(_queries(qs).select(*K, "query_id", "query_text_id", "object_id"), [*K, "query_id"])
        .join(_texts(qs), [*K, "query_text_id"])
    )
    grouped = rows.groupBy(*K, "object_id", F.substring("query_sql_text", 1, 1000).alias("query_text")).agg(
        F.sum("count_executions").alias("execution_count"),
        F.sum("sum_avg_duration").alias("_duration"),
        F.sum("sum_avg_cpu_time").alias("_cpu"),
        F.sum("sum_avg_logical_io_reads").alias("_reads"),
    )
    grouped = grouped.select(
        "*",
        (F.col("_duration") / 1e6).alias("duration_s"),
        (F.col("_cpu") / 1e6).alias("cpu_s"),
        F.col("_reads").cast("bigint").alias("logical_reads"),
    )
    totals = grouped.groupBy("server_id").agg(
        F.sum("execution_count").alias("_t_exec"),
        F.sum("duration_s").alias("_t_duration"),
        F.sum("cpu_s").alias("_t_cpu"),
        F.sum("logical_reads").alias("_t_reads"),
    )

    def pct(value: str, total: str) -> Column:
        return F.when(F.col(total) != 0, F.round(100 * F.col(value) / F.col(total), 2)).otherwise(F.lit(0.0)).cast("double")

    shared = grouped.join(totals, "server_id").select(
        *K,
        "object_id",
        "query_text",
        "execution_count",
        pct("execution_count", "_t_exec").alias("execution_pct"),
        "duration_s",
        pct("duration_s", "_t_duration").alias("duration_pct"),
        "cpu_s",
        pct("cpu_s", "_t_cpu").alias("cpu_pct"),
        "logical_reads",
        pct("logical_reads", "_t_reads").alias("reads_pct"),
        F.try_divide(F.col("_duration"), F.col("execution_count") * 1000).alias("avg_duration_ms"),
        F.when(F.col("execution_count") != 0, F.expr("logical_reads div execution_count")).alias("avg_logical_reads"),
    )
    order_col = SHARE_ORDER.get(order_by.upper(), "cpu_s")
    ranked = top_k(
        shared,
        ["server_id"],
        [F.col(order_col).desc_nulls_last(), F.col("database_name"), F.col("object_id"), F.col("query_text")],
        n,
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))

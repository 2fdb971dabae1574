"""Live-activity snapshots: waiting tasks, temp-database contention and transactions, cached statements.

``sessions`` holds periodic snapshots of a server's sessions (server_id, snapshot_ts, session_id), each with
its running request, if any, and the lists of its waiting ``tasks`` and of its ``transactions``, one entry
per transaction and database.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import like_ci, top_k

SNAP = ["server_id", "snapshot_ts"]
TEMP_DATABASE_ID = 2

# Transaction type codes of the live transaction view, and their labels.
TRANSACTION_TYPES = {1: "Read/write", 2: "Read-only", 3: "System"}

# Transaction state codes of the live transaction view, and their documented meanings.
TRANSACTION_STATES = {
    1: "The transaction has not been initialized.",
    2: "The transaction is active.",
    3: "The transaction has been initialized but has not generated any log records.",
    4: "The transaction has generated log records.",
    5: "The transaction has been prepared.",
    10: "The transaction has been committed.",
    11: "The transaction has been rolled back.",
    12: "The transaction is being committed. In this state the log record is being generated, "
    "but it has not been materialized or persisted.",
}

# Transaction isolation level codes of a request, and their names.
ISOLATION_LEVELS = {
    0: "UNSPECIFIED",
    1: "READUNCOMITTED",
    2: "READCOMMITTED",
    3: "REPEATABLE",
    4: "SERIALIZABLE",
    5: "SNAPSHOT",
}

# Pages of the temp database's first data file that every allocation touches.
ALLOCATION_PAGES = ("2:1:1", "2:1:2", "2:1:3")


def _decode(codes: dict[int, str], col: str) -> Column:
    expr = None
    for code, label in codes.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == code, F.lit(label))
    return expr


def statement_text(text: Column, start_offset: Column, end_offset: Column) -> Column:
    """The statement cut from its batch by byte offsets into the UTF-16 text.

    Offsets count UTF-16 bytes; an end offset of -1 means the end of the
    batch.  The slice starts at ``start / 2 + 1`` characters and spans
    ``(end - start) / 2 + 1`` characters, both by integer division.
    """
    utf16 = F.encode(text, "UTF-16LE")
    end = F.when(end_offset == -1, F.octet_length(utf16)).otherwise(end_offset)
    chars = F.floor((end - start_offset) / 2) + 1
    return F.decode(F.substring(utf16, (start_offset + 1).cast("int"), (chars * 2).cast("int")), "UTF-16LE")


def _tasks(sessions: DataFrame, *more: Column | str) -> DataFrame:
    return sessions.select(*SNAP, "session_id", *more, F.inline("tasks"))


def _temp_transactions(sessions: DataFrame, *more: Column | str) -> DataFrame:
    return sessions.select(*SNAP, *more, F.inline(F.filter("transactions", lambda t: t.database_id == TEMP_DATABASE_ID)))


def waiting_tasks(sessions: DataFrame) -> DataFrame:
    """Waiting tasks of user sessions' requests with blocker, program, CPU, and text and plan when known.

    For parallelism waits the node id is the text after the last ``=`` of the
    resource description.
    """
    has_request = F.col("status").isNotNull() | F.col("database_id").isNotNull() | F.col("cpu_time").isNotNull()
    rd = F.col("resource_description")
    node = F.when(
        (F.col("wait_type") == "CXPACKET") & (F.instr(rd, "=") > 0), F.substring_index(rd, "=", -1)
    )
    return (
        _tasks(sessions.where(F.col("is_user_process") & has_request), "program_name", "text", "database_id", "query_plan", "cpu_time")
        .select(
            *SNAP,
            "session_id",
            "exec_context_id",
            "wait_duration_ms",
            "wait_type",
            "blocking_session_id",
            "resource_description",
            node.alias("node_id"),
            "program_name",
            "text",
            "database_id",
            "query_plan",
            "cpu_time",
        )
        .orderBy(*SNAP, "session_id", "exec_context_id")
    )


def allocation_contention(sessions: DataFrame) -> DataFrame:
    """Tasks waiting with a page latch on the temp database's first allocation pages."""
    return _tasks(sessions).where(
        F.col("resource_description").isin(*ALLOCATION_PAGES)
        & F.coalesce(like_ci("wait_type", "PAGE%LATCH_%"), F.lit(False))
    )


def temp_transactions(sessions: DataFrame) -> DataFrame:
    """Temp-database transactions: age at the snapshot, decoded type and state, log figures.

    The age counts second boundaries crossed between the begin time and the
    snapshot time.  A transaction that several sessions share has one row.
    """
    age = F.floor(F.unix_micros("snapshot_ts") / 1_000_000) - F.floor(F.unix_micros("begin_time") / 1_000_000)
    return _temp_transactions(sessions).select(
        *SNAP,
        "transaction_id",
        "begin_time",
        age.cast("bigint").alias("age_seconds"),
        _decode(TRANSACTION_TYPES, "type").alias("transaction_type"),
        _decode(TRANSACTION_STATES, "state").alias("state_description"),
        "log_record_count",
        "begin_lsn",
        "last_lsn",
        "most_recent_savepoint_lsn",
        "commit_lsn",
    ).distinct()


def temp_statements(sessions: DataFrame) -> DataFrame:
    """Sessions holding temp-database transactions, with batch, current statement and plan.

    Sessions without a running request stay.  The statement is the batch when
    the slice is empty.
    """
    stmt = statement_text(F.col("text"), F.col("statement_start_offset"), F.col("statement_end_offset"))
    isolation = F.coalesce(
        _decode(ISOLATION_LEVELS, "transaction_isolation_level"), F.col("transaction_isolation_level").cast("string")
    )
    request = ["text", "statement_start_offset", "statement_end_offset", "status", "transaction_isolation_level", "query_plan"]
    return _temp_transactions(sessions, "session_id", *request).select(
        *SNAP,
        "session_id",
        "transaction_id",
        F.col("text").alias("batch_text"),
        F.coalesce(F.nullif(stmt, F.lit("")), F.col("text")).alias("statement"),
        "log_bytes_reserved",
        "status",
        isolation.alias("isolation_level"),
        "query_plan",
    )


def blocking_heads(sessions: DataFrame) -> DataFrame:
    """Sessions that head blocking chains, with how many sessions wait behind them and for how long.

    A session waits for another if one of its tasks names it as blocker; a head is waited for and waits for
    none.  ``blocked_total`` counts the sessions behind a head through any number of others; one that waits
    for two heads counts for both, and sessions that only wait in a circle have none.  Each round doubles the
    length of the chains that are followed, so even a long chain takes few rounds.
    """
    other = F.col("blocking_session_id").isNotNull() & (F.col("blocking_session_id") != F.col("session_id"))
    waits = _tasks(sessions.select(*SNAP, "session_id", "tasks")).where(other).groupBy(
        *SNAP, "session_id", F.col("blocking_session_id").alias("blocker")
    )
    waits = waits.agg(F.max("wait_duration_ms").alias("wait_ms")).checkpoint()
    steps = waits.drop("wait_ms")  # a session and one that it reaches in exactly 1, 2, 4, ... steps
    waiting = steps.select(*SNAP, F.col("session_id").alias("blocker")).distinct()
    found = steps.join(waiting, [*SNAP, "blocker"], "left_anti").withColumnRenamed("blocker", "head")
    behind, count = found.checkpoint(), -1
    while (now := behind.count()) > count:
        count = now
        further = steps.join(behind.withColumnRenamed("session_id", "blocker"), [*SNAP, "blocker"]).drop("blocker")
        behind = behind.unionByName(further).distinct().checkpoint()
        next_ = steps.select(*SNAP, F.col("session_id").alias("blocker"), F.col("blocker").alias("beyond"))
        steps = steps.join(next_, [*SNAP, "blocker"]).select(*SNAP, "session_id", F.col("beyond").alias("blocker")).distinct().checkpoint()
    direct = waits.select(*SNAP, "session_id", F.col("blocker").alias("head"), F.lit(True).alias("direct"))
    longest = waits.groupBy(*SNAP, "session_id").agg(F.max("wait_ms").alias("wait_ms"))
    names = sessions.groupBy(*SNAP, F.col("session_id").alias("head")).agg(
        F.max("program_name").alias("program_name"), F.max("login_name").alias("login_name")
    )
    return (
        behind.join(longest, [*SNAP, "session_id"])
        .join(direct, [*SNAP, "session_id", "head"], "left")
        .groupBy(*SNAP, "head")
        .agg(
            F.count("direct").alias("blocked_directly"),
            F.count("*").alias("blocked_total"),
            F.max("wait_ms").alias("longest_wait_ms"),
        )
        .join(names, [*SNAP, "head"], "left")
        .select(
            *SNAP, F.col("head").alias("session_id"), "program_name", "login_name", "blocked_directly", "blocked_total", "longest_wait_ms"
        )
    )


def top_cached_statements(query_stats: DataFrame, sql_text: DataFrame, n: int = 10) -> DataFrame:
    """Per server and snapshot, the cached statements with the highest mean CPU.

    ``query_stats`` holds one row per cached plan and statement (``plan_handle``,
    ``sql_handle`` and the statement's offsets), ``sql_text`` each server's texts by handle.  Means and millisecond totals
    use integer division, as the counters are whole microseconds and counts.
    Statements never executed have no mean and rank last; ties are broken by
    handle and offset, so the ranking is deterministic.
    """
    text = sql_text.select("server_id", F.col("handle").alias("sql_handle"), F.col("text").alias("batch_text"))
    rows = query_stats.join(text, ["server_id", "sql_handle"])
    count = F.col("execution_count")

    def per_exec(total: Column) -> Column:
        return F.when(count != 0, F.floor(total / count).cast("bigint"))

    ranked = rows.select(
        *SNAP,
        "sql_handle",
        "statement_start_offset",
        "plan_handle",
        "batch_text",
        statement_text(F.col("batch_text"), F.col("statement_start_offset"), F.col("statement_end_offset")).alias(
            "statement_text"
        ),
        per_exec(F.floor(F.col("total_worker_time") / 1000)).alias("avg_cpu_time_ms"),
        per_exec(F.floor(F.col("total_elapsed_time") / 1000)).alias("avg_elapsed_time_ms"),
        per_exec(F.col("total_logical_reads")).alias("avg_logical_reads"),
        F.floor(F.col("total_worker_time") / 1000).cast("bigint").alias("total_cpu_time_ms"),
        F.floor(F.col("total_elapsed_time") / 1000).cast("bigint").alias("total_elapsed_time_ms"),
        per_exec(F.col("total_worker_time")).alias("_order"),
    )
    top = top_k(
        ranked,
        SNAP,
        [F.col("_order").desc_nulls_last(), F.col("sql_handle"), F.col("statement_start_offset"), F.col("plan_handle")],
        n,
    )
    return top.drop("_order", "sql_handle", "statement_start_offset", "plan_handle").withColumn("rank", F.col("rank").cast("int"))

"""Extended-event capture filters and the blocked-process report parser.

Every filter here is stateless and works unchanged on a batch DataFrame or
a stream of exported events, so one rule serves both the history reports
and the live capture job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import action, enclosed_xml, is_document

CONTEXT_ACTIONS = ("session_id", "client_app_name", "client_hostname", "username")
EVENT_COLUMNS = ("server_id", "event_name", "event_time", "database_name", "duration")


def _with_context(events: DataFrame, *extra: str) -> DataFrame:
    return events.select(*EVENT_COLUMNS, *[action(a).alias(a) for a in CONTEXT_ACTIONS], *extra)


def _name(*names: str) -> Column:
    return F.col("event_name").isin(*names)


def _at_least(min_us: int) -> Column:
    return F.coalesce(F.col("duration") >= min_us, F.lit(False))


def _longer_than(min_us: int) -> Column:
    return F.coalesce(F.col("duration") > min_us, F.lit(False))


def _not_ok() -> Column:
    return F.coalesce(F.upper(F.trim(F.col("result"))) != "OK", F.lit(False))


def blocked_rule(min_us: int = 5_000_000) -> Column:
    return _name("blocked_process_report") & _at_least(min_us)


def deadlock_rule() -> Column:
    return _name("xml_deadlock_report")


def convert_rule() -> Column:
    return _name("plan_affecting_convert")


def long_statement_rule(min_us: int = 10_000_000) -> Column:
    return _name("sql_statement_completed") & _longer_than(min_us)


def slow_or_failed_rule(min_us: int = 4_000_000) -> Column:
    completions = _name("rpc_completed", "sql_batch_completed") & (_at_least(min_us) | _not_ok())
    statements = _name("sp_statement_completed", "sql_statement_completed") & _at_least(min_us)
    return completions | statements


def blocked_events(events: DataFrame, min_us: int = 5_000_000) -> DataFrame:
    """Blocked-process reports lasting at least ``min_us`` microseconds."""
    return _with_context(events.filter(blocked_rule(min_us)), "statement", "payload")


def deadlock_events(events: DataFrame) -> DataFrame:
    """Every deadlock report; the graph payload passes through unparsed."""
    return _with_context(events.filter(deadlock_rule()), "statement", "payload")


def implicit_conversions(events: DataFrame) -> DataFrame:
    """Every plan-affecting implicit conversion."""
    return _with_context(events.filter(convert_rule()), "statement", "payload")


def long_statements(events: DataFrame, min_us: int = 10_000_000) -> DataFrame:
    """Completed statements strictly longer than ``min_us``."""
    return _with_context(events.filter(long_statement_rule(min_us)), "statement")


def slow_or_failed(events: DataFrame, min_us: int = 4_000_000) -> DataFrame:
    """Slow or failed RPC and batch completions, and slow procedure and SQL statements."""
    return _with_context(events.filter(slow_or_failed_rule(min_us)), "result", "statement")


# Wait types whose ordinals bound the significant-wait rule, as the host names them.
WAIT_BOUNDS = (
    "LATCH_NL",
    "LATCH_DT",
    "PAGELATCH_NL",
    "PAGELATCH_DT",
    "PAGEIOLATCH_NL",
    "PAGEIOLATCH_DT",
    "IO_COMPLETION",
    "NETWORK_IO",
    "FCB_REPLICA_WRITE",
    "WRITELOG",
    "LCK_M_RX_X",
)
# Single wait types that are significant on their own.
WAIT_SINGLES = ("RESOURCE_SEMAPHORE", "SOS_WORKER", "CMEMTHREAD", "TRACEWRITE", "RESOURCE_SEMAPHORE_MUTEX")


def wait_type_map(wait_stats: DataFrame) -> DataFrame:
    """The host's wait-type ordinals: one key per wait type, from any server's counters."""
    return wait_stats.groupBy("wait_type").agg(F.min("wait_type_key").alias("wait_type_key"))


def wait_bounds(type_map: DataFrame) -> dict[str, int]:
    """Ordinals of the named bound types (a fixed list of at most 16 values)."""
    names = [*WAIT_BOUNDS, *WAIT_SINGLES]
    rows = type_map.filter(F.col("wait_type").isin(*names)).collect()
    return {r["wait_type"]: r["wait_type_key"] for r in rows}


def significant_wait_rule(bounds: dict[str, int], min_duration: int = 4000, lock_duration: int = 15000) -> Column:
    key = F.col("wait_type_key")

    def between(lo: str, hi: str) -> Column:
        if lo not in bounds or hi not in bounds:
            return F.lit(False)
        return key.between(bounds[lo], bounds[hi])

    singles = [bounds[s] for s in WAIT_SINGLES if s in bounds]
    kinds = (
        between("LATCH_NL", "LATCH_DT")
        | between("PAGELATCH_NL", "PAGELATCH_DT")
        | between("PAGEIOLATCH_NL", "PAGEIOLATCH_DT")
        | between("IO_COMPLETION", "NETWORK_IO")
        | between("FCB_REPLICA_WRITE", "WRITELOG")
        | (key.isin(*singles) if singles else F.lit(False))
    )
    locks = key <= bounds["LCK_M_RX_X"] if "LCK_M_RX_X" in bounds else F.lit(False)
    duration = F.col("duration")
    return _name("wait_completed") & F.coalesce(
        ((duration > min_duration) & kinds) | ((duration > lock_duration) & locks), F.lit(False)
    )


def with_wait_keys(events: DataFrame, type_map: DataFrame) -> DataFrame:
    """Wait events with the host's ordinal of their wait type; unknown types drop out.

    The map is bounded by the host's fixed list of wait types, so it is
    broadcast to the event scan (also to a stream).
    """
    return events.join(F.broadcast(type_map), "wait_type")


def significant_waits(
    events: DataFrame, type_map: DataFrame, min_duration: int = 4000, lock_duration: int = 15000
) -> DataFrame:
    """Completed waits of latch, page, I/O, log, semaphore and worker kinds, and long lock waits."""
    bounds = wait_bounds(type_map)
    waits = with_wait_keys(events.filter(_name("wait_completed")), type_map)
    return _with_context(
        waits.filter(significant_wait_rule(bounds, min_duration, lock_duration)), "wait_type", "wait_type_key"
    )


# ---------------------------------------------------------------------------
# Blocked-process reports


def _process(*attrs: str) -> T.StructType:
    fields = [T.StructField(f"_{a}", T.LongType()) for a in attrs]
    fields.append(T.StructField("inputbuf", T.ArrayType(T.StringType())))
    return T.StructType(fields)


BLOCKED_REPORT_SCHEMA = T.StructType(
    [
        T.StructField(
            "blocked-process",
            T.ArrayType(T.StructType([T.StructField("process", T.ArrayType(_process("spid", "waittime", "xactid")))])),
        ),
        T.StructField(
            "blocking-process",
            T.ArrayType(T.StructType([T.StructField("process", T.ArrayType(_process("spid")))])),
        ),
    ]
)

XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}


def blocking_pairs(reports: DataFrame) -> DataFrame:
    """One row per blocked process x blocking process x their input buffers.

    The report XML is parsed once per event; missing nodes and unparseable
    payloads yield no rows.
    """
    keys = ("server_id", "database_name", "event_time")
    whole = is_document("payload", "blocked-process-report")
    parsed = reports.filter(_name("blocked_process_report") & whole).select(
        *keys, F.from_xml("payload", BLOCKED_REPORT_SCHEMA, XML_OPTIONS).alias("r")
    )
    blocked = parsed.select(
        *keys,
        F.col("r").getField("blocking-process").alias("blocking"),
        F.explode(F.col("r").getField("blocked-process")).alias("bp"),
    )
    blocked = blocked.select(*keys, "blocking", F.explode("bp.process").alias("proc"))
    blocked = blocked.select(
        *keys,
        "blocking",
        F.col("proc._xactid").alias("transaction_id"),
        F.col("proc._waittime").alias("wait_time_ms"),
        F.col("proc._spid").alias("blocked_spid"),
        F.explode("proc.inputbuf").alias("blocked_inputbuf"),
    )
    blocked_cols = (*keys, "transaction_id", "wait_time_ms", "blocked_spid", "blocked_inputbuf")
    pairs = blocked.select(*blocked_cols, F.explode("blocking").alias("kp"))
    pairs = pairs.select(*blocked_cols, F.explode("kp.process").alias("kproc"))
    return pairs.select(
        *blocked_cols,
        F.col("kproc._spid").alias("blocking_spid"),
        F.explode("kproc.inputbuf").alias("blocking_inputbuf"),
    )


# ---------------------------------------------------------------------------
# Deadlock graphs


def deadlock_graphs(events: DataFrame) -> DataFrame:
    """Every deadlock report with the figures of its graph; works on a batch and on a stream.

    ``objects`` lists the distinct objects fought over, in order; it is '' if the graph names none, and NULL if
    the payload is missing or no XML document with the root ``deadlock``.  Waits that aren't whole numbers don't count.
    """
    graphs = events.filter(deadlock_rule()).withColumn("_graph", enclosed_xml("payload"))
    within = lambda path: F.xpath("_graph", F.lit(f"/_in/deadlock/{path}"))
    names = F.array_sort(F.array_distinct(F.filter(within("resource-list/*/@objectname"), lambda name: name != "")))
    waits = F.filter(within("process-list/process/@waittime"), lambda wait: wait.rlike(r"^[+-]?\d+$"))
    return graphs.select(
        "server_id",
        "event_time",
        "payload",
        F.when(F.xpath_boolean("_graph", F.lit("/_in/deadlock")), F.array_join(names, ", ")).alias("objects"),
        F.xpath_long("_graph", F.lit("count(/_in/deadlock/victim-list/victimProcess)")).alias("victims"),
        F.array_max(F.transform(waits, lambda wait: wait.try_cast("bigint"))).alias("longest_wait_ms"),
    )


DEADLOCK_SESSIONS = """
    `victim-list` array<struct<victimProcess: array<struct<_id: string>>>>,
    `process-list` array<struct<process: array<struct<_id: string, _spid: string, _waittime: string, inputbuf: array<string>>>>>
"""


def deadlock_sessions(graphs: DataFrame) -> DataFrame:
    """One row per session of each graph of :func:`deadlock_graphs`, with its statement and whether it was a victim."""
    parsed = graphs.where("objects IS NOT NULL").select(
        "server_id", "event_time", "objects", F.from_xml("payload", DEADLOCK_SESSIONS, XML_OPTIONS).alias("graph")
    )
    return parsed.selectExpr(
        "server_id",
        "event_time",
        "objects",
        "flatten(transform(graph.`victim-list`, v -> coalesce(v.victimProcess._id, array()))) AS victims",
        "explode(flatten(transform(graph.`process-list`, p -> coalesce(p.process, array())))) AS process",
    ).selectExpr(
        "server_id",
        "event_time",
        "objects",
        "try_cast(process._spid AS int) AS session_id",
        "coalesce(array_contains(victims, process._id), false) AS is_victim",
        "try_cast(process._waittime AS bigint) AS wait_ms",
        "get(process.inputbuf, 0) AS statement",
    )


def recurring_deadlocks(graphs: DataFrame) -> DataFrame:
    """Per server and set of objects: how often they deadlocked, the victims, the longest wait and the time span.

    Takes the rows of :func:`deadlock_graphs`; a report exported several times counts once.
    """
    return (
        graphs.where("objects IS NOT NULL")
        .dropDuplicates(["server_id", "event_time", "payload"])
        .groupBy("server_id", "objects")
        .agg(
            F.count(F.lit(1)).alias("deadlocks"),
            F.sum("victims").alias("victims"),
            F.max("longest_wait_ms").alias("longest_wait_ms"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


# ---------------------------------------------------------------------------
# Capture routes


def capture_routes(bounds: dict[str, int]) -> dict[str, Column]:
    """The named capture filters; an event may match several."""
    return {
        "blocked": blocked_rule(),
        "deadlock": deadlock_rule(),
        "convert": convert_rule(),
        "long_statement": long_statement_rule(),
        "slow_or_failed": slow_or_failed_rule(),
        "significant_wait": significant_wait_rule(bounds),
    }


CAPTURE_COLUMNS = (
    "server_id",
    "event_name",
    "event_time",
    "database_name",
    "duration",
    "result",
    "wait_type",
    "statement",
    "payload",
    "actions",
)


def route_events(events: DataFrame, type_map: DataFrame) -> DataFrame:
    """One row per (event, matching route); events matching no route drop out.

    Wait ordinals are attached with a left join, so events of other kinds
    keep flowing.
    """
    bounds = wait_bounds(type_map)
    keyed = events.join(F.broadcast(type_map), "wait_type", "left")
    routes = capture_routes(bounds)
    matches = F.array(*[F.when(rule, F.lit(name)) for name, rule in routes.items()])
    return keyed.select(F.explode(matches).alias("route"), *CAPTURE_COLUMNS).filter(F.col("route").isNotNull())

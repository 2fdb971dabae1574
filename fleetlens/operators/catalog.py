"""Database catalog snapshots: latest state, eligibility and configuration findings.

Catalogs are exported several times per server.  Reports read each
server's latest snapshot at or before a reporting point ``as_of``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import like_ci, text_is

BYTES_PER_MB = 1_048_576


def latest_snapshot(catalog: DataFrame, as_of: datetime, snapshot_col: str = "snapshot_ts") -> DataFrame:
    """Rows of each server's newest catalog export at or before ``as_of``.

    A database missing from that export is absent, even if older exports
    have it.  The per-server newest timestamp is a tiny aggregate; joining it
    back is a broadcast-sized semi join on (server_id, snapshot_ts).
    """
    in_time = catalog.filter(F.col(snapshot_col) <= F.lit(as_of))
    newest = in_time.groupBy("server_id").agg(F.max(snapshot_col).alias(snapshot_col))
    return in_time.join(newest, ["server_id", snapshot_col], "left_semi").select(*catalog.columns)


def user_databases(latest: DataFrame) -> DataFrame:
    """User databases: ids 1-4 are the system databases."""
    return latest.filter(F.col("database_id") > 4)


def online(latest: DataFrame) -> DataFrame:
    return latest.filter(text_is("state_desc", "ONLINE"))


def eligible_databases(catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Online user databases with the query store on, from the latest snapshot."""
    latest = latest_snapshot(catalog, as_of)
    return (
        online(user_databases(latest))
        .filter(F.col("is_query_store_on"))
        .select("server_id", "database_name", "database_id")
        .dropDuplicates(["server_id", "database_name"])
    )


def scope_to(df: DataFrame, databases: DataFrame) -> DataFrame:
    """Keep rows of ``df`` that belong to one of ``databases`` (a semi join)."""
    return df.join(databases.select("server_id", "database_name"), ["server_id", "database_name"], "left_semi")


def log_space(catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Log size, used MB and percent of online databases not in SIMPLE recovery."""
    latest = latest_snapshot(catalog, as_of)
    return (
        online(latest)
        .filter(~text_is("recovery_model_desc", "SIMPLE"))
        .select(
            "server_id",
            "database_name",
            (F.col("log_size_bytes") / BYTES_PER_MB).alias("log_size_mb"),
            (F.col("log_used_bytes") / BYTES_PER_MB).alias("log_used_mb"),
            "log_used_percent",
        )
        .orderBy("server_id", F.col("log_used_percent").desc_nulls_last(), "database_name")
    )


def config_findings(
    catalog: DataFrame, as_of: datetime, name_patterns: Sequence[str] = ("%",)
) -> DataFrame:
    """Findings on user databases: FULL recovery, and store off for name-matched ones.

    Each rule yields at most one finding per database; a database can carry
    both.  Rules are evaluated as an array and exploded, so one scan serves all.
    """
    latest = user_databases(latest_snapshot(catalog, as_of))
    matches = F.lit(False)
    for pattern in name_patterns:
        matches = matches | F.coalesce(like_ci("database_name", pattern), F.lit(False))
    rules = F.array(
        F.when(text_is("recovery_model_desc", "FULL"), F.lit("FULL_RECOVERY")),
        F.when(matches & (F.col("is_query_store_on") == F.lit(False)), F.lit("QUERY_STORE_OFF")),
    )
    return (
        latest.select("server_id", "database_name", F.explode(rules).alias("finding"))
        .filter(F.col("finding").isNotNull())
        .dropDuplicates(["server_id", "database_name", "finding"])
    )


def oversized_logs(catalog: DataFrame, as_of: datetime, min_mb: int = 5120) -> DataFrame:
    """Classify each online user database's log; the first matching class wins."""
    latest = online(user_databases(latest_snapshot(catalog, as_of)))
    log_mb = F.col("log_size_bytes") / BYTES_PER_MB
    finding = (
        F.when(
            F.coalesce(F.col("is_hadr_enabled"), F.lit(False))
            & (F.col("is_primary_replica") == F.lit(False)),
            F.lit("SECONDARY_REPLICA"),
        )
        .when(F.col("log_size_bytes").isNull(), F.lit("UNKNOWN_SIZE"))
        .when(log_mb < min_mb, F.lit("BELOW_THRESHOLD"))
        .otherwise(F.lit("OVERSIZED"))
    )
    not_simple = F.coalesce(~text_is("recovery_model_desc", "SIMPLE"), F.lit(True))
    return latest.select(
        "server_id",
        "database_name",
        finding.alias("finding"),
        log_mb.alias("log_mb"),
        F.when(finding == "OVERSIZED", not_simple).alias("needs_log_backup"),
    )


# Option columns of the catalog export, reported by ``store_options``.
CATALOG_OPTIONS = (
    "state_desc",
    "recovery_model_desc",
    "log_reuse_wait_desc",
    "compatibility_level",
    "is_query_store_on",
    "is_read_only",
    "is_hadr_enabled",
    "is_primary_replica",
)


def store_options(
    options: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    option: str | None = "is_query_store_on",
) -> DataFrame:
    """Option values of online user databases as (database, option, value) rows.

    ``options`` has one row per (server_id, database_name) and one column per
    option; every column becomes a row, NULL values are omitted, and only the
    named option is kept (all when ``option`` is None).
    """
    databases = online(user_databases(latest_snapshot(catalog, as_of)))
    scoped = scope_to(options, databases)
    columns = [c for c in scoped.columns if c not in ("server_id", "database_name")]
    rows = scoped.select(
        "server_id", "database_name", *[F.col(c).cast("string").alias(c) for c in columns]
    ).unpivot(["server_id", "database_name"], columns, "option_name", "option_value")
    rows = rows.filter(F.col("option_value").isNotNull())
    if option is not None:
        rows = rows.filter(F.col("option_name") == option)
    return rows.orderBy("server_id", "database_name", "option_name")

"""Availability-group replication findings across the fleet.

Inputs are exports of replica states, groups, group databases, replicas and
automatic-seeding states.  Group and replica ids are unique identifiers;
replica server names are matched to ``server_id`` case-insensitively, since
exports spell host names in mixed case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import like_ci, text_is

# Automatic-seeding states that still occupy a seeding slot (initializing to complete).
ACTIVE_SEEDING_STATES = (0, 1, 2, 3, 4)
# Login types that are copied between replicas: SQL logins, Windows groups and users.
SYNCED_LOGIN_TYPES = ("S", "G", "U")


def unprotected_databases(databases: DataFrame, replica_states: DataFrame) -> DataFrame:
    """User databases with no local replica health, and remote replicas that are not HEALTHY.

    A local replica without any remote row is not reported.  ``databases``
    holds one row per (server, database) with ``database_id``.
    """
    states = replica_states.select(
        "server_id", "database_id", "is_local", "synchronization_health", "synchronization_health_desc"
    )
    local = states.filter(F.col("is_local")).select(
        "server_id",
        F.col("database_id").alias("_local_db"),
        F.col("synchronization_health").alias("_local_health_code"),
        F.col("synchronization_health_desc").alias("local_health"),
    )
    remote = states.filter(~F.col("is_local")).select(
        "server_id", F.col("database_id").alias("_local_db"), F.col("synchronization_health_desc").alias("remote_health")
    )
    d = databases.filter(F.col("database_id") > 4).select("server_id", "database_name", "database_id")
    joined = d.join(local, (d.server_id == local.server_id) & (d.database_id == local._local_db), "left").drop(
        local.server_id
    )
    joined = joined.join(remote, ["server_id", "_local_db"], "left")
    unhealthy = F.coalesce(F.col("remote_health") != "HEALTHY", F.lit(False)) | F.col("_local_health_code").isNull()
    return joined.filter(unhealthy).select("server_id", "database_name", "local_health", "remote_health").orderBy(
        "server_id", "database_name"
    )


def _named_states(replica_states: DataFrame, groups: DataFrame, group_databases: DataFrame, replicas: DataFrame) -> DataFrame:
    g = groups.select("server_id", "group_id", F.col("name").alias("group_name")).dropDuplicates(["server_id", "group_id"])
    gd = group_databases.select("server_id", "group_database_id", "database_name").dropDuplicates(
        ["server_id", "group_database_id"]
    )
    r = replicas.select("server_id", "group_id", "replica_id", "replica_server_name").dropDuplicates(
        ["server_id", "group_id", "replica_id"]
    )
    return (
        replica_states.join(g, ["server_id", "group_id"], "left")
        .join(gd, ["server_id", "group_database_id"], "left")
        .join(r, ["server_id", "group_id", "replica_id"], "left")
    )


def replica_sync(replica_states: DataFrame, groups: DataFrame, group_databases: DataFrame, replicas: DataFrame) -> DataFrame:
    """Each primary replica of a group database paired with each of its secondaries.

    Pairs are formed within one server's export (a primary sees all replicas
    of its groups), by group name and database name.
    """
    named = _named_states(replica_states, groups, group_databases, replicas)

    def side(is_primary: bool, prefix: str) -> DataFrame:
        return named.filter(F.col("is_primary_replica") == is_primary).select(
            "server_id",
            "group_name",
            "database_name",
            F.col("replica_server_name").alias(f"{prefix}_server"),
            F.col("synchronization_health_desc").alias(f"{prefix}_synchronization_health"),
            F.col("synchronization_state_desc").alias(f"{prefix}_synchronization_state"),
        )

    return side(True, "primary").join(side(False, "secondary"), ["server_id", "group_name", "database_name"])


def seeding_admission(
    databases: DataFrame,
    groups: DataFrame,
    group_databases: DataFrame,
    seeding: DataFrame,
    group: str,
    max_concurrent: int = 5,
) -> DataFrame:
    """Findings: per server, the next online user databases outside ``group`` that may start seeding.

    Free slots are ``max_concurrent`` minus the server's seedings still in an
    active state; that many candidates are taken by name.  Nothing is added
    to the group.
    """
    busy = (
        seeding.filter(F.col("ag_db_name").isNotNull() & F.col("current_state").isin(*ACTIVE_SEEDING_STATES))
        .groupBy("server_id")
        .agg(F.count(F.lit(1)).alias("_busy"))
    )
    group_ids = groups.filter(F.col("name") == group).select("server_id", "group_id").distinct()
    members = (
        group_databases.join(group_ids, ["server_id", "group_id"])
        .filter(F.col("database_name").isNotNull())
        .select("server_id", "database_name")
    )
    candidates = (
        databases.filter((F.col("database_id") > 4) & text_is("state_desc", "ONLINE"))
        .select("server_id", "database_name")
        .join(members, ["server_id", "database_name"], "left_anti")
        .join(busy, "server_id", "left")
        .withColumn("free_slots", F.lit(max_concurrent) - F.coalesce(F.col("_busy"), F.lit(0)))
    )
    w = Window.partitionBy("server_id").orderBy("database_name")
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= F.col("free_slots"))
        .select("server_id", "database_name", "free_slots", F.col("rank").cast("int").alias("rank"))
    )


def login_drift(logins: DataFrame, groups: DataFrame, replicas: DataFrame) -> DataFrame:
    """Per group, each primary login as CREATE on a secondary lacking it, else ALTER.

    Primary logins are SQL logins, Windows groups and users, other than
    ``sa``, names containing ``#`` and ``NT SERVICE%`` accounts.  Logins that
    exist only on a secondary are ignored.  The comparison crosses servers:
    the primary's logins are matched by name against each secondary's.
    """
    g = groups.select("group_id", F.col("name").alias("group_name"), F.lower("primary_replica").alias("_primary")).dropDuplicates(
        ["group_id"]
    )
    secondaries = (
        replicas.select("group_id", F.lower("replica_server_name").alias("_secondary"))
        .distinct()
        .join(g, "group_id")
        .filter(F.col("_secondary") != F.col("_primary"))
    )
    keep = (
        F.col("type").isin(*SYNCED_LOGIN_TYPES)
        & (F.col("name") != "sa")
        & ~F.col("name").contains("#")
        & ~F.coalesce(like_ci("name", "NT SERVICE%"), F.lit(False))
    )
    primary_logins = logins.filter(keep).select(
        F.lower("server_id").alias("_primary"), F.col("name").alias("login_name"), F.col("type").alias("login_type")
    )
    secondary_logins = logins.select(F.lower("server_id").alias("_secondary"), F.col("name").alias("login_name")).distinct()
    pairs = secondaries.join(primary_logins, "_primary")
    return (
        pairs.join(secondary_logins.withColumn("_present", F.lit(True)), ["_secondary", "login_name"], "left")
        .select(
            "group_name",
            F.col("_primary").alias("primary_server"),
            F.col("_secondary").alias("secondary_server"),
            "login_name",
            "login_type",
            F.when(F.col("_present"), F.lit("ALTER")).otherwise(F.lit("CREATE")).alias("action"),
        )
        .orderBy("group_name", "secondary_server", "login_name")
    )

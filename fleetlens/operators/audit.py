"""Catalog and security audits: logins, linked servers, stored code, tagged tables,
tuning recommendations and cloud service tiers.

Inputs are exports of server logins, linked servers, modules, objects,
schemas, extended properties, tuning recommendations and cloud service
objectives and operations.  Nothing here changes a server: where an
administration script would act, these operators report what it would touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import hex_binary, like_ci, text_is

DB = ["server_id", "database_name"]

# Login types audited: SQL logins, Windows groups and Windows users.
LOGIN_TYPES = ("S", "G", "U")
# Fixed server roles, in the order they are listed for a login.
SERVER_ROLES = ("sysadmin", "securityadmin", "serveradmin", "setupadmin", "processadmin", "diskadmin", "dbcreator", "bulkadmin")
# Object types of stored code that a rename rewrites: procedures, views and functions.
MODULE_TYPES = ("P", "V", "FN", "IF", "TF")


def _on_off(c: str) -> Column:
    return F.when(F.col(c), F.lit("ON")).when(~F.col(c), F.lit("OFF"))


def login_inventory(logins: DataFrame, name: str | None = None) -> DataFrame:
    """Audit table of server logins; password hashes are never read.

    Without ``name`` every SQL login, Windows group and user except ``sa``;
    with it, that login only.  Access is DENY when login is denied, else
    REVOKE when access was removed, else GRANT.  Policy flags apply to SQL
    logins only.
    """
    rows = logins.filter(F.col("type").isin(*LOGIN_TYPES))
    rows = rows.filter(F.col("name") == name) if name is not None else rows.filter(F.col("name") != "sa")
    is_sql = F.col("type") == "S"
    roles = F.concat_ws(",", *[F.when(F.col(r), F.lit(r)) for r in SERVER_ROLES])
    return rows.select(
        "server_id",
        F.col("name").alias("login_name"),
        F.col("type").alias("login_type"),
        hex_binary("sid").alias("sid_hex"),
        F.col("default_database_name").alias("default_database"),
        F.col("default_language_name").alias("default_language"),
        F.when(is_sql, _on_off("is_policy_checked")).alias("check_policy"),
        F.when(is_sql, _on_off("is_expiration_checked")).alias("check_expiration"),
        F.when(F.col("denylogin"), F.lit("DENY")).when(~F.col("hasaccess"), F.lit("REVOKE")).otherwise(F.lit("GRANT")).alias("access"),
        "is_disabled",
        F.nullif(roles, F.lit("")).alias("server_roles"),
    ).orderBy("server_id", "login_name")


def linked_servers(links: DataFrame, pattern: str) -> DataFrame:
    """Linked servers whose name or data source matches ``pattern`` (LIKE, case-insensitive)."""
    match = F.coalesce(like_ci("name", pattern), F.lit(False)) | F.coalesce(like_ci("data_source", pattern), F.lit(False))
    return (
        links.filter(F.col("is_linked") & match)
        .select("server_id", F.col("name").alias("linked_server_name"), "data_source", "provider", "product")
        .orderBy("server_id", "linked_server_name")
    )


def _online_user(databases: DataFrame, writable: bool = False) -> DataFrame:
    d = databases.filter((F.col("database_id") > 4) & text_is("state_desc", "ONLINE"))
    if writable:
        d = d.filter(~F.coalesce(F.col("is_read_only"), F.lit(False)))
    return d.select(*DB).distinct()


def _code(modules: DataFrame, objects: DataFrame, schemas: DataFrame) -> DataFrame:
    return (
        modules.select(*DB, "object_id", "definition")
        .join(objects.select(*DB, "object_id", "schema_id", F.col("name").alias("object_name"), "type", "type_desc", "is_ms_shipped"),
              [*DB, "object_id"])
        .join(schemas.select(*DB, "schema_id", F.col("name").alias("schema_name")), [*DB, "schema_id"])
    )


def module_references(modules: DataFrame, objects: DataFrame, schemas: DataFrame, databases: DataFrame, pattern: str) -> DataFrame:
    """Stored code in online user databases whose definition matches ``pattern``, first 4,000 chars."""
    code = _code(modules, objects, schemas).join(_online_user(databases), DB, "left_semi")
    return (
        code.filter(F.coalesce(like_ci("definition", pattern), F.lit(False)))
        .select(*DB, "schema_name", "object_name", F.col("type_desc").alias("object_type"),
                F.substring("definition", 1, 4000).alias("definition_snippet"))
        .orderBy(*DB, "schema_name", "object_name")
    )


def renamed_modules(modules: DataFrame, objects: DataFrame, schemas: DataFrame, pattern: str, suffix: str) -> DataFrame:
    """For matching user procedures, views and functions, the definition with the object renamed.

    Every occurrence of the object's own name (case-insensitive, as literal
    text) is suffixed with ``suffix``, giving the text that would create a
    renamed copy.  Nothing is executed.
    """
    code = _code(modules, objects, schemas).filter(
        F.col("type").isin(*MODULE_TYPES)
        & ~F.coalesce(F.col("is_ms_shipped"), F.lit(False))
        & F.coalesce(like_ci("definition", pattern), F.lit(False))
    )
    new_name = F.concat(F.col("object_name"), F.lit(suffix))
    literal = F.concat(F.lit("(?i)\\Q"), F.col("object_name"), F.lit("\\E"))
    replacement = F.regexp_replace(F.regexp_replace(new_name, r"\\", r"\\\\"), r"\$", r"\\\$")
    return code.select(
        *DB,
        "schema_name",
        "object_name",
        "type_desc",
        new_name.alias("new_name"),
        F.regexp_replace(F.col("definition"), literal, replacement).alias("renamed_definition"),
    )


def tagged_tables(
    properties: DataFrame, objects: DataFrame, schemas: DataFrame, databases: DataFrame, name: str = "Restriction"
) -> DataFrame:
    """Tables carrying the table-level extended property ``name``, in online writable user databases."""
    props = properties.filter((F.col("class") == 1) & (F.col("minor_id") == 0) & (F.col("name") == name)).select(
        *DB, F.col("major_id").alias("object_id"), F.col("name").alias("property_name"), F.col("value").alias("property_value")
    )
    tables = objects.filter(F.col("type") == "U").select(*DB, "object_id", "schema_id", F.col("name").alias("table_name"))
    return (
        tables.join(props, [*DB, "object_id"])
        .join(schemas.select(*DB, "schema_id", F.col("name").alias("schema_name")), [*DB, "schema_id"])
        .join(_online_user(databases, writable=True), DB, "left_semi")
        .select(*DB, "schema_name", "table_name", "property_name", "property_value")
    )


# Plan-forcing details of a recommendation; ids and counts are read as 64-bit, as in the query store.
PLAN_FORCE = T.StructType(
    [
        T.StructField("queryId", T.LongType()),
        T.StructField("regressedPlanId", T.LongType()),
        T.StructField("recommendedPlanId", T.LongType()),
        T.StructField("regressedPlanErrorCount", T.LongType()),
        T.StructField("recommendedPlanErrorCount", T.LongType()),
        T.StructField("regressedPlanExecutionCount", T.LongType()),
        T.StructField("regressedPlanCpuTimeAverage", T.DoubleType()),
        T.StructField("recommendedPlanExecutionCount", T.LongType()),
        T.StructField("recommendedPlanCpuTimeAverage", T.DoubleType()),
    ]
)
DETAILS = T.StructType(
    [
        T.StructField("implementationDetails", T.StructType([T.StructField("script", T.StringType())])),
        T.StructField("planForceDetails", PLAN_FORCE),
    ]
)


def tuning_recommendations(recs: DataFrame) -> DataFrame:
    """Typed plan-forcing recommendations with estimated gain and error-proneness.

    The JSON details are parsed with their own (case-sensitive) key names;
    recommendations without plan-forcing details are dropped.  Gain is both
    plans' executions times the CPU saved per execution, in seconds.
    """
    parsed = recs.select(*DB, "reason", "score", F.from_json("details", DETAILS).alias("d")).filter(
        F.col("d.planForceDetails").isNotNull()
    )
    p = F.col("d.planForceDetails")
    gain = (p["regressedPlanExecutionCount"] + p["recommendedPlanExecutionCount"]) * (
        p["regressedPlanCpuTimeAverage"] - p["recommendedPlanCpuTimeAverage"]
    ) / 1e6
    error_prone = F.when(p["regressedPlanErrorCount"] > p["recommendedPlanErrorCount"], F.lit("YES")).otherwise(F.lit("NO"))
    return parsed.select(
        *DB,
        "reason",
        "score",
        F.col("d.implementationDetails.script").alias("script"),
        p["queryId"].alias("query_id"),
        p["regressedPlanId"].alias("regressed_plan_id"),
        p["recommendedPlanId"].alias("recommended_plan_id"),
        p["regressedPlanErrorCount"].alias("regressed_plan_error_count"),
        p["recommendedPlanErrorCount"].alias("recommended_plan_error_count"),
        p["regressedPlanExecutionCount"].alias("regressed_plan_execution_count"),
        p["regressedPlanCpuTimeAverage"].alias("regressed_plan_cpu_time_average"),
        p["recommendedPlanExecutionCount"].alias("recommended_plan_execution_count"),
        p["recommendedPlanCpuTimeAverage"].alias("recommended_plan_cpu_time_average"),
        gain.alias("estimated_gain"),
        error_prone.alias("error_prone"),
    )


def service_tiers(objectives: DataFrame) -> DataFrame:
    """Current edition and service objective of each cloud database."""
    return objectives.select(*DB, "edition", "service_objective")


def tier_changes(operations: DataFrame, resource: str) -> DataFrame:
    """One cloud resource's operation history, newest first."""
    return operations.filter(F.col("major_resource_id") == resource).orderBy(F.col("start_time").desc())

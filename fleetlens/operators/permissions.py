"""Database permission audit: direct, role-inherited and public permissions, fleet-wide.

Inputs are per-database exports of principals, permissions, role members,
objects, schemas and columns, and per-server logins.  Every row lists one
permission (GRANT and DENY rows are listed, not resolved against each
other) with ten columns: user type, database user, login, role, permission,
state, object type, schema, object and column.

Objects and columns are attached only to object-class permissions, schemas
to schema-class and principals to impersonation permissions, so an id that
happens to match in another class never attaches an unrelated name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.catalog import online, user_databases

DB = ["server_id", "database_name"]

OBJECT_CLASS, SCHEMA_CLASS, PRINCIPAL_CLASS = 1, 3, 4
# Database principal types audited, with their labels.
USER_TYPES = {"S": "SQL User", "U": "Windows User", "G": "Windows Group"}
SYSTEM_USERS = ("sys", "INFORMATION_SCHEMA")
ALL_USERS = "{All Users}"

AUDIT_COLUMNS = (
    "user_type",
    "database_user_name",
    "login_name",
    "role",
    "permission_type",
    "permission_state",
    "object_type",
    "schema_name",
    "object_name",
    "column_name",
)


@dataclass(frozen=True)
class PermissionCatalog:
    principals: DataFrame  # server_id, database_name, principal_id, name, type, sid
    permissions: DataFrame  # server_id, database_name, grantee_principal_id, class, class_desc, major_id, minor_id, permission_name, state_desc
    role_members: DataFrame  # server_id, database_name, role_principal_id, member_principal_id
    objects: DataFrame  # server_id, database_name, object_id, schema_id, name, type_desc, is_ms_shipped
    schemas: DataFrame  # server_id, database_name, schema_id, name
    columns: DataFrame  # server_id, database_name, object_id, column_id, name
    logins: DataFrame  # server_id, sid, name


def _user_type(col: str) -> Column:
    expr = None
    for code, label in USER_TYPES.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == code, F.lit(label))
    return expr


def _resolved(cat: PermissionCatalog) -> DataFrame:
    """Permissions with their securable's type, schema, name and column."""
    cls = F.col("class")
    perms = cat.permissions.select(
        *DB,
        "grantee_principal_id",
        "class",
        "class_desc",
        "major_id",
        "minor_id",
        F.col("permission_name").alias("permission_type"),
        F.col("state_desc").alias("permission_state"),
        F.when(cls == OBJECT_CLASS, F.col("major_id")).alias("_object_id"),
        F.when(cls == SCHEMA_CLASS, F.col("major_id")).alias("_schema_id"),
        F.when(cls == PRINCIPAL_CLASS, F.col("major_id")).alias("_principal_id"),
    )
    objects = cat.objects.select(
        *DB, F.col("object_id").alias("_object_id"), F.col("schema_id").alias("_obj_schema_id"),
        F.col("name").alias("_object_name"), F.col("type_desc").alias("_object_type"), F.col("is_ms_shipped").alias("_shipped"),
    )
    obj_schemas = cat.schemas.select(*DB, F.col("schema_id").alias("_obj_schema_id"), F.col("name").alias("schema_name"))
    perm_schemas = cat.schemas.select(*DB, F.col("schema_id").alias("_schema_id"), F.col("name").alias("_perm_schema"))
    columns = cat.columns.select(*DB, F.col("object_id").alias("_object_id"), F.col("column_id").alias("minor_id"),
                                 F.col("name").alias("column_name"))
    imp = cat.principals.select(*DB, F.col("principal_id").alias("_principal_id"), F.col("name").alias("_imp_name"))
    joined = (
        perms.join(objects, [*DB, "_object_id"], "left")
        .join(obj_schemas, [*DB, "_obj_schema_id"], "left")
        .join(perm_schemas, [*DB, "_schema_id"], "left")
        .join(columns, [*DB, "_object_id", "minor_id"], "left")
        .join(imp, [*DB, "_principal_id"], "left")
    )
    return joined.select(
        *DB,
        "grantee_principal_id",
        "permission_type",
        "permission_state",
        F.when(cls == OBJECT_CLASS, F.col("_object_type")).otherwise(F.col("class_desc")).alias("object_type"),
        "schema_name",
        F.when(cls == SCHEMA_CLASS, F.col("_perm_schema"))
        .when(cls == PRINCIPAL_CLASS, F.col("_imp_name"))
        .otherwise(F.col("_object_name"))
        .alias("object_name"),
        "column_name",
        "_shipped",
    )


def _users(cat: PermissionCatalog) -> DataFrame:
    logins = cat.logins.select("server_id", "sid", F.col("name").alias("login_name")).dropDuplicates(["server_id", "sid"])
    return (
        cat.principals.filter(F.col("type").isin(*USER_TYPES) & ~F.col("name").isin(*SYSTEM_USERS))
        .select(*DB, "principal_id", "sid", _user_type("type").alias("user_type"), F.col("name").alias("database_user_name"))
        .join(logins, ["server_id", "sid"], "left")
        .drop("sid")
    )


def direct_permissions(cat: PermissionCatalog) -> DataFrame:
    """Permissions granted or denied directly to SQL users, Windows users and groups.

    Users without any permission, or without a login, stay with NULLs.
    """
    perms = _resolved(cat).withColumnRenamed("grantee_principal_id", "principal_id")
    return (
        _users(cat)
        .join(perms, [*DB, "principal_id"], "left")
        .withColumn("role", F.lit(None).cast("string"))
        .select(*DB, *AUDIT_COLUMNS)
    )


def role_permissions(cat: PermissionCatalog) -> DataFrame:
    """Permissions users hold through one level of database or application role membership.

    Roles without explicit permissions still list their members.
    """
    roles = cat.principals.select(*DB, F.col("principal_id").alias("role_principal_id"), F.col("name").alias("role"))
    members = (
        cat.role_members.select(*DB, "role_principal_id", F.col("member_principal_id").alias("principal_id"))
        .join(roles, [*DB, "role_principal_id"])
        .join(_users(cat), [*DB, "principal_id"])
    )
    perms = _resolved(cat).withColumnRenamed("grantee_principal_id", "role_principal_id")
    return members.join(perms, [*DB, "role_principal_id"], "left").select(*DB, *AUDIT_COLUMNS)


def public_permissions(cat: PermissionCatalog) -> DataFrame:
    """Permissions of the ``public`` role on user objects, which every user inherits."""
    public = cat.principals.filter((F.col("type") == "R") & (F.col("name") == "public")).select(
        *DB, F.col("principal_id").alias("grantee_principal_id"), F.col("name").alias("role")
    )
    perms = _resolved(cat).filter(F.col("_shipped") == F.lit(False))
    return public.join(perms, [*DB, "grantee_principal_id"]).select(
        *DB,
        F.lit(ALL_USERS).alias("user_type"),
        F.lit(ALL_USERS).alias("database_user_name"),
        F.lit(ALL_USERS).alias("login_name"),
        "role",
        *AUDIT_COLUMNS[4:],
    )


def permission_audit(cat: PermissionCatalog) -> DataFrame:
    """Direct, role-inherited and public permissions as one distinct, sorted audit."""
    return (
        direct_permissions(cat)
        .unionByName(role_permissions(cat))
        .unionByName(public_permissions(cat))
        .distinct()
        .orderBy(*DB, *[F.col(c).asc_nulls_first() for c in AUDIT_COLUMNS])
    )


def fleet_permissions(cat: PermissionCatalog, databases: DataFrame, group_members: DataFrame) -> DataFrame:
    """The permission audit of every online user database, with Windows groups expanded to members.

    ``databases`` is the catalog to scope by (e.g. the latest snapshot);
    ``group_members`` (server_id, member_name, permission_path) lists the
    members of each Windows group login.  Groups that could not be resolved
    stay with a NULL member.
    """
    scoped = online(user_databases(databases)).select(*DB).distinct()
    audit = permission_audit(cat).join(scoped, DB, "left_semi")
    members = group_members.select("server_id", F.col("permission_path").alias("login_name"), "member_name").distinct()
    return audit.join(members, ["server_id", "login_name"], "left").select(*DB, *AUDIT_COLUMNS, "member_name")

"""Permission audit on a small hand-built database (principals and logins are made up for the test)."""

from __future__ import annotations

from fleetlens.operators import permissions as P


def catalog(spark):
    principals = spark.createDataFrame(
        [
            ("s", "App", 5, "alice", "S", b"\x01"),
            ("s", "App", 6, "CORP\\team", "G", b"\x02"),
            ("s", "App", 7, "reader", "R", None),
            ("s", "App", 0, "public", "R", None),
            ("s", "App", 3, "sys", "S", None),
            ("s", "App", 8, "nologin", "S", b"\x09"),
        ],
        "server_id string, database_name string, principal_id bigint, name string, type string, sid binary",
    )
    permissions = spark.createDataFrame(
        [
            ("s", "App", 5, 1, "OBJECT_OR_COLUMN", 100, 0, "SELECT", "GRANT"),
            ("s", "App", 5, 1, "OBJECT_OR_COLUMN", 100, 2, "UPDATE", "DENY"),
            ("s", "App", 5, 3, "SCHEMA", 1, 0, "EXECUTE", "GRANT"),
            ("s", "App", 5, 4, "DATABASE_PRINCIPAL", 6, 0, "IMPERSONATE", "GRANT"),
            ("s", "App", 7, 1, "OBJECT_OR_COLUMN", 100, 0, "SELECT", "GRANT"),
            ("s", "App", 0, 1, "OBJECT_OR_COLUMN", 100, 0, "SELECT", "GRANT"),
            ("s", "App", 0, 1, "OBJECT_OR_COLUMN", 900, 0, "EXECUTE", "GRANT"),
            ("s", "App", 5, 0, "DATABASE", 0, 0, "CONNECT", "GRANT"),
        ],
        "server_id string, database_name string, grantee_principal_id bigint, class int, class_desc string, major_id bigint, minor_id bigint, permission_name string, state_desc string",
    )
    members = spark.createDataFrame([("s", "App", 7, 6)], "server_id string, database_name string, role_principal_id bigint, member_principal_id bigint")
    objects = spark.createDataFrame(
        [("s", "App", 100, 1, "Orders", "USER_TABLE", False), ("s", "App", 900, 4, "sp_sys", "SQL_STORED_PROCEDURE", True),
         ("s", "App", 6, 1, "collides_with_principal_6", "VIEW", False)],
        "server_id string, database_name string, object_id bigint, schema_id bigint, name string, type_desc string, is_ms_shipped boolean",
    )
    schemas = spark.createDataFrame([("s", "App", 1, "dbo"), ("s", "App", 4, "sys")], "server_id string, database_name string, schema_id bigint, name string")
    columns = spark.createDataFrame([("s", "App", 100, 2, "Status")], "server_id string, database_name string, object_id bigint, column_id bigint, name string")
    logins = spark.createDataFrame([("s", b"\x01", "alice"), ("s", b"\x02", "CORP\\team")], "server_id string, sid binary, name string")
    return P.PermissionCatalog(principals, permissions, members, objects, schemas, columns, logins)


def test_direct_permissions_resolve_by_class(spark):
    rows = {(r.database_user_name, r.permission_type): r for r in P.direct_permissions(catalog(spark)).collect()}
    assert rows[("alice", "UPDATE")].column_name == "Status" and rows[("alice", "UPDATE")].permission_state == "DENY"
    assert (rows[("alice", "EXECUTE")].object_type, rows[("alice", "EXECUTE")].object_name) == ("SCHEMA", "dbo")
    imp = rows[("alice", "IMPERSONATE")]
    assert (imp.object_name, imp.schema_name, imp.object_type) == ("CORP\\team", None, "DATABASE_PRINCIPAL")
    assert rows[("alice", "CONNECT")].object_name is None
    assert rows[("nologin", None)].login_name is None
    assert ("sys", None) not in rows


def test_role_and_public_permissions(spark):
    cat = catalog(spark)
    role = [(r.database_user_name, r.role, r.permission_type, r.object_name) for r in P.role_permissions(cat).collect()]
    assert role == [("CORP\\team", "reader", "SELECT", "Orders")]
    public = [(r.user_type, r.role, r.object_name) for r in P.public_permissions(cat).collect()]
    assert public == [("{All Users}", "public", "Orders")]


def test_audit_and_fleet_expansion(spark):
    cat = catalog(spark)
    audit = P.permission_audit(cat).collect()
    assert len(audit) == len({tuple(r) for r in audit}) == 9
    dbs = spark.createDataFrame(
        [("s", "App", 5, "ONLINE")], "server_id string, database_name string, database_id bigint, state_desc string"
    )
    group = spark.createDataFrame([("s", "CORP\\bob", "CORP\\team"), ("s", "CORP\\eve", "CORP\\team")],
                                  "server_id string, member_name string, permission_path string")
    fleet = P.fleet_permissions(cat, dbs, group).collect()
    team = sorted(r.member_name for r in fleet if r.login_name == "CORP\\team")
    assert team == ["CORP\\bob", "CORP\\bob", "CORP\\eve", "CORP\\eve"]
    assert len(fleet) == 11  # the group has a direct row and a role row, each expanded to two members

"""Audit operators on small hand-built exports (logins, servers, code and JSON are made up for the test)."""

from __future__ import annotations

import json

from fleetlens.operators import audit

LOGINS = ("server_id string, sid binary, name string, type string, default_database_name string, default_language_name string, "
          "is_disabled boolean, hasaccess boolean, denylogin boolean, is_policy_checked boolean, is_expiration_checked boolean, "
          "sysadmin boolean, securityadmin boolean, serveradmin boolean, setupadmin boolean, processadmin boolean, diskadmin boolean, "
          "dbcreator boolean, bulkadmin boolean")


def login(name, type_, deny=False, access=True, policy=True, roles=()):
    flags = [r in roles for r in audit.SERVER_ROLES]
    return ("s", b"\x01\xab", name, type_, "master", "us_english", False, access, deny, policy, False, *flags)


def test_login_inventory(spark):
    df = spark.createDataFrame(
        [login("app", "S", roles=("sysadmin", "dbcreator")), login("CORP\\ops", "G", access=False), login("blocked", "U", deny=True),
         login("sa", "S"), login("##cert##", "C")],
        LOGINS,
    )
    out = {r.login_name: r for r in audit.login_inventory(df).collect()}
    assert set(out) == {"app", "CORP\\ops", "blocked"}
    assert (out["app"].sid_hex, out["app"].check_policy, out["app"].server_roles, out["app"].access) == ("0x01AB", "ON", "sysadmin,dbcreator", "GRANT")
    assert (out["CORP\\ops"].access, out["CORP\\ops"].check_policy) == ("REVOKE", None)
    assert out["blocked"].access == "DENY"
    assert [r.login_name for r in audit.login_inventory(df, name="sa").collect()] == ["sa"]


def test_linked_servers(spark):
    links = spark.createDataFrame(
        [("s", "LEGACY_DB", "10.0.0.1", "SQLNCLI", "SQL", True), ("s", "other", "legacy-host", "MSOLEDB", "", True),
         ("s", "LEGACY2", "x", "p", "", False), ("s", "none", "y", "p", "", True)],
        "server_id string, name string, data_source string, provider string, product string, is_linked boolean",
    )
    assert [r.linked_server_name for r in audit.linked_servers(links, "%legacy%").collect()] == ["LEGACY_DB", "other"]


def catalog(spark):
    dbs = spark.createDataFrame(
        [("s", "App", 5, "ONLINE", False), ("s", "Ro", 6, "ONLINE", True), ("s", "master", 1, "ONLINE", False)],
        "server_id string, database_name string, database_id bigint, state_desc string, is_read_only boolean",
    )
    objects = spark.createDataFrame(
        [("s", "App", 10, 1, "GetOrders", "P", "SQL_STORED_PROCEDURE", False), ("s", "App", 11, 1, "Orders", "U", "USER_TABLE", False),
         ("s", "Ro", 11, 1, "Orders", "U", "USER_TABLE", False), ("s", "master", 10, 1, "sp_x", "P", "SQL_STORED_PROCEDURE", True)],
        "server_id string, database_name string, object_id bigint, schema_id bigint, name string, type string, type_desc string, is_ms_shipped boolean",
    )
    schemas = spark.createDataFrame([("s", "App", 1, "dbo"), ("s", "Ro", 1, "dbo"), ("s", "master", 1, "sys")],
                                    "server_id string, database_name string, schema_id bigint, name string")
    modules = spark.createDataFrame(
        [("s", "App", 10, "CREATE PROCEDURE dbo.GetOrders AS SELECT * FROM LEGACY.db.dbo.t -- getorders"),
         ("s", "master", 10, "CREATE PROCEDURE sp_x AS SELECT 1 FROM legacy")],
        "server_id string, database_name string, object_id bigint, definition string",
    )
    return dbs, objects, schemas, modules


def test_module_references_and_rename(spark):
    dbs, objects, schemas, modules = catalog(spark)
    refs = audit.module_references(modules, objects, schemas, dbs, "%legacy%").collect()
    assert [(r.database_name, r.object_name, r.object_type) for r in refs] == [("App", "GetOrders", "SQL_STORED_PROCEDURE")]
    renamed = audit.renamed_modules(modules, objects, schemas, "%legacy%", "_OLD").collect()
    assert len(renamed) == 1
    assert renamed[0].renamed_definition == "CREATE PROCEDURE dbo.GetOrders_OLD AS SELECT * FROM LEGACY.db.dbo.t -- GetOrders_OLD"


def test_tagged_tables_skip_read_only(spark):
    dbs, objects, schemas, _ = catalog(spark)
    props = spark.createDataFrame(
        [("s", "App", 1, 11, 0, "Restriction", "PII"), ("s", "Ro", 1, 11, 0, "Restriction", "PII"), ("s", "App", 1, 11, 2, "Restriction", "col")],
        "server_id string, database_name string, class int, major_id bigint, minor_id bigint, name string, value string",
    )
    out = [(r.database_name, r.table_name, r.property_value) for r in audit.tagged_tables(props, objects, schemas, dbs).collect()]
    assert out == [("App", "Orders", "PII")]


def test_tuning_recommendations(spark):
    details = {
        "implementationDetails": {"script": "exec sp_query_store_force_plan @query_id = 7, @plan_id = 2"},
        "planForceDetails": {"queryId": 7, "regressedPlanId": 3, "recommendedPlanId": 2, "regressedPlanErrorCount": 4,
                             "recommendedPlanErrorCount": 0, "regressedPlanExecutionCount": 10, "regressedPlanCpuTimeAverage": 3e6,
                             "recommendedPlanExecutionCount": 30, "recommendedPlanCpuTimeAverage": 1e6},
    }
    recs = spark.createDataFrame(
        [("s", "App", "Average query CPU time changed", 80, json.dumps(details)), ("s", "App", "other", 1, json.dumps({"x": 1}))],
        "server_id string, database_name string, reason string, score int, details string",
    )
    out = audit.tuning_recommendations(recs).collect()
    assert [(r.query_id, r.estimated_gain, r.error_prone, r.script[:4]) for r in out] == [(7, 80.0, "YES", "exec")]

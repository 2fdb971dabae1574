"""Replication findings on small hand-built exports (server and login names are made up for the test)."""

from __future__ import annotations

from fleetlens.operators import replication

STATES = "server_id string, database_id bigint, group_id string, replica_id string, group_database_id string, synchronization_state_desc string, synchronization_health_desc string, synchronization_health int, is_local boolean, is_primary_replica boolean"
DBS = "server_id string, database_name string, database_id bigint, state_desc string"


def test_unprotected_databases(spark):
    dbs = spark.createDataFrame(
        [("a", "ok", 5, "ONLINE"), ("a", "bad", 6, "ONLINE"), ("a", "none", 7, "ONLINE"), ("a", "alone", 8, "ONLINE"), ("a", "master", 1, "ONLINE")], DBS
    )
    states = spark.createDataFrame(
        [
            ("a", 5, "g", "r1", "x5", "SYNCHRONIZED", "HEALTHY", 2, True, True),
            ("a", 5, "g", "r2", "x5", "SYNCHRONIZED", "HEALTHY", 2, False, False),
            ("a", 6, "g", "r1", "x6", "SYNCHRONIZED", "HEALTHY", 2, True, True),
            ("a", 6, "g", "r2", "x6", "NOT SYNCHRONIZING", "NOT_HEALTHY", 0, False, False),
            ("a", 8, "g", "r1", "x8", "SYNCHRONIZED", "HEALTHY", 2, True, True),
        ],
        STATES,
    )
    out = [(r.database_name, r.local_health, r.remote_health) for r in replication.unprotected_databases(dbs, states).collect()]
    assert out == [("bad", "HEALTHY", "NOT_HEALTHY"), ("none", None, None)]


def test_replica_sync_pairs_primary_with_each_secondary(spark):
    states = spark.createDataFrame(
        [
            ("a", 5, "g", "r1", "x", "SYNCHRONIZED", "HEALTHY", 2, True, True),
            ("a", 5, "g", "r2", "x", "SYNCHRONIZING", "HEALTHY", 2, False, False),
            ("a", 5, "g", "r3", "x", "NOT SYNCHRONIZING", "NOT_HEALTHY", 0, False, False),
        ],
        STATES,
    )
    groups = spark.createDataFrame([("a", "g", "AG1", "node1")], "server_id string, group_id string, name string, primary_replica string")
    gdbs = spark.createDataFrame([("a", "g", "x", "Sales")], "server_id string, group_id string, group_database_id string, database_name string")
    reps = spark.createDataFrame([("a", "g", "r1", "node1"), ("a", "g", "r2", "node2"), ("a", "g", "r3", "node3")],
                                 "server_id string, group_id string, replica_id string, replica_server_name string")
    out = sorted((r.primary_server, r.secondary_server, r.secondary_synchronization_state) for r in replication.replica_sync(states, groups, gdbs, reps).collect())
    assert out == [("node1", "node2", "SYNCHRONIZING"), ("node1", "node3", "NOT SYNCHRONIZING")]


def test_seeding_admission_takes_free_slots_by_name(spark):
    dbs = spark.createDataFrame(
        [("a", n, i, "ONLINE") for i, n in enumerate(["d1", "d2", "d3", "d4", "in_group"], start=5)] + [("a", "off", 20, "OFFLINE"), ("b", "z", 5, "online")], DBS
    )
    groups = spark.createDataFrame([("a", "g", "AG1", "a")], "server_id string, group_id string, name string, primary_replica string")
    gdbs = spark.createDataFrame([("a", "g", "x", "in_group"), ("a", "g", "y", None)], "server_id string, group_id string, group_database_id string, database_name string")
    seeding = spark.createDataFrame([("a", "s1", 3), ("a", "s2", 1), ("a", "s3", 6), ("a", None, 1)], "server_id string, ag_db_name string, current_state int")
    out = sorted((r.server_id, r.database_name, r.free_slots) for r in replication.seeding_admission(dbs, groups, gdbs, seeding, "AG1", 5).collect())
    assert out == [("a", "d1", 3), ("a", "d2", 3), ("a", "d3", 3), ("b", "z", 5)]


def test_login_drift(spark):
    logins = spark.createDataFrame(
        [("NODE1", "app", "S"), ("NODE1", "CORP\\ops", "G"), ("NODE1", "sa", "S"), ("NODE1", "##cert##", "C"), ("NODE1", "NT SERVICE\\agent", "U"),
         ("node2", "app", "S"), ("node2", "only_here", "S")],
        "server_id string, name string, type string",
    )
    groups = spark.createDataFrame([("g", "AG1", "node1")], "group_id string, name string, primary_replica string")
    reps = spark.createDataFrame([("g", "node1"), ("g", "Node2")], "group_id string, replica_server_name string")
    out = [(r.secondary_server, r.login_name, r.action) for r in replication.login_drift(logins, groups, reps).collect()]
    assert out == [("node2", "CORP\\ops", "CREATE"), ("node2", "app", "ALTER")]

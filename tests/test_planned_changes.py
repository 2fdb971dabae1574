"""Deadlocks, missing indexes, references and recovery on hand-built rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

from fleetlens.functions.columns import enclosed_xml
from fleetlens.operators import advice
from fleetlens.plans import xevents
from fleetlens.sources.schemas import XEVENTS

T0 = dt.datetime(2026, 11, 20, tzinfo=dt.timezone.utc)


def test_enclosed_xml_knows_malformed_text(spark):
    good = ["<a/>", "<a x='1'>t<b/></a>\n", '<?xml version="1.0" encoding="utf-16"?><!-- - --><a/><!-- end -->', "<p:a/>"]
    bad = [None, "", " ", "text", "<a>", "<a/>x", "<a/><a/>", "<a/><b", "<a></a></a>", "<a/><!-- x --> y <!-- z -->", "<a>&none;</a>", "<a x='1' x='2'/>"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    found = rows.select("text", enclosed_xml("text").alias("xml")).selectExpr("text", "xpath_int(xml, 'count(/_in/*)') AS n").collect()
    assert {r.text for r in found if r.n == 1} == set(good) and all(r.n is None for r in found if r.text not in good)


def graph(names, victims=1, waits=("5",)):
    locks = "".join(f'<keylock objectname="{n}"/>' if i % 2 else f'<pagelock id="1" objectname="{n}"/>' for i, n in enumerate(names))
    killed = "".join(f'<victimProcess id="p{i}"/>' for i in range(victims))
    processes = "".join(f'<process id="p{i}" spid="{50 + i}" waittime="{w}"><inputbuf>\nselect {i} &lt; 9</inputbuf></process>' for i, w in enumerate(waits))
    return f"<deadlock><victim-list>{killed}</victim-list><process-list>{processes}</process-list><resource-list>{locks}<exchangeEvent/></resource-list></deadlock>"


def export(spark, root, hours_and_payloads):
    rows = [{"server_id": "s", "event_name": "xml_deadlock_report", "event_time": T0 + dt.timedelta(hours=h), "payload": p} for h, p in hours_and_payloads]
    spark.createDataFrame([tuple(r.get(f.name) for f in XEVENTS) for r in rows], XEVENTS).write.mode("append").parquet(f"{root}/xevents.parquet")


def test_no_deadlocks(spark, tmp_path):
    export(spark, str(tmp_path), [])
    assert xevents.recurring_deadlocks(spark, str(tmp_path), str(tmp_path / "out")).collect() == []


def test_missing_indexes(spark):
    xml = lambda *impacts: "<p:Plan xmlns:p='x'><a>" + "".join(f"<p:MissingIndexGroup Impact='{i}'/>" for i in impacts) + "</a></p:Plan>"
    plans = [(1, 1, xml(20, 50, "none")), (2, 1, xml("10.5")), (3, 2, xml()), (4, 3, xml(5)[:-3]), (5, 4, None), (6, 5, xml("NaN")), (7, 6, "<!-- <MissingIndexGroup Impact='9'/> --><a/>")]
    runs = [(1, 1, 1, 9, 9.0), (1, 1, 2, 9, 1.0), (1, 1, 2, 10, 2000.0), (1, 1, 2, 10, 2000.0), (2, 2, 1, 4, None)] + [(i, i, 1, 1, 1.0) for i in range(3, 8)]
    found = advice.missing_indexes(
        spark.createDataFrame([("s", "d", i, p, T0 + dt.timedelta(hours=h), n, cpu) for i, p, h, n, cpu in runs],
                              "server_id string, database_name string, runtime_stats_id long, plan_id long, snapshot_ts timestamp, count_executions long, avg_cpu_time double"),
        spark.createDataFrame([("s", "d", *p) for p in plans + plans[:1]], "server_id string, database_name string, plan_id long, query_id long, query_plan string"),
    )
    assert [tuple(r) for r in found.collect()] == [("s", "d", 1, 2, 14, 20.0, 10.0, 50.0)]


def test_module_impact(spark):
    names = [(1, "dbo", "Customer"), (2, "archive", "Customer"), (3, "dbo", "Customer_3"), (4, "dbo", "Order Details"), (5, "dbo", "--"), (6, "dbo", ""), (7, "dbo", "É.t$(1"), (8, "dbo", "unused"), (9, "dbo", "-x")]
    texts = ["select * from [DBO].[customer]", "Customers, xcustomer, customer#", "from [order details] o", "order  details", "a -- b", "é.T$(1)", "éé.t$(1", None, "", "a-x -x1 order", "(-X)"]
    queries = [(10 + i, i, 0 if i % 2 else 5, T0 + dt.timedelta(hours=i)) for i in range(len(texts))] + [(99, 0, None, None), (99, 0, None, None)]
    key = "server_id string, database_name string"
    partitions = spark.createDataFrame([("s", "d", i, schema, name, "U") for i, schema, name in names + names[:2]], f"{key}, object_id long, schema_name string, object_name string, object_type string")
    store = spark.createDataFrame([("s", "d", *q) for q in queries], f"{key}, query_id long, query_text_id long, object_id long, last_execution_time timestamp")
    found = advice.module_impact(partitions, store, spark.createDataFrame([("s", "d", i, t) for i, t in enumerate(texts)] + [("s", "other", 0, "unused")], f"{key}, query_text_id long, query_sql_text string"))
    hour = lambda h: (T0 + dt.timedelta(hours=h)).replace(tzinfo=None)
    assert {r.object_id: tuple(r)[6:] for r in found.collect()} == {
        1: (2, 1, hour(0)), 2: (2, 1, hour(0)), 4: (1, 1, hour(2)), 5: (1, 1, hour(4)), 7: (1, 0, hour(5)), 9: (1, 1, hour(10))
    }


def test_module_impact_copies_no_table_to_every_task(spark):
    ids = spark.range(50).selectExpr("'s' AS server_id", "'d' AS database_name", "id")
    partitions = ids.selectExpr("*", "id AS object_id", "'dbo' AS schema_name", "concat('t', id) AS object_name", "'U' AS object_type")
    texts = ids.selectExpr("*", "id AS query_text_id", "concat('select * from t', id, ' join t', id + 1) AS query_sql_text")
    store = ids.selectExpr("*", "id AS query_text_id", "id AS query_id", "id AS object_id", "timestamp'2026-11-01' AS last_execution_time")
    found = advice.module_impact(partitions, store, texts)
    assert {r.object_id: r.queries for r in found.collect()} == {0: 1} | {i: 2 for i in range(1, 50)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def plain_recovery(rows, as_of, limit):
    """(recoverable until, last backup, broken sets) from rows of (set, type, finish, file, copy only)."""
    newest = {}
    for _, _, finish, file, _ in rows:
        if file:
            newest[file.lower()] = max(filter(None, [newest.get(file.lower()), finish]), default=None)
    old = {f for f, at in newest.items() if f.endswith((".bak", ".trn")) and (at is None or at < limit)}
    sets = []
    for i in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == i]
        finish = max((r[2] for r in own if r[2]), default=None)
        if finish and finish <= as_of and not any(r[4] for r in own):
            sets.append((finish, i, own[0][1], all(r[3] and r[3].lower() not in old for r in own)))
    sets.sort()
    at = max((n for n, s in enumerate(sets) if s[2] == "D" and s[3]), default=None)
    until = None
    if at is not None:
        following = next((n for n in range(at + 1, len(sets)) if sets[n][2] == "D"), len(sets))
        at = max([n for n in range(at, following) if sets[n][2] == "I" and sets[n][3]], default=at)
        until = sets[at][0]
        for finish, _, kind, whole in sets[at + 1 :]:
            if kind == "L":
                if not whole:
                    break
                until = finish
    return (until, sets[-1][0], sum(not s[3] for s in sets)) if sets else None

"""Writing jobs on quiet exports, broken files and other time zones; versions of tables.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import trace, workload
from fleetlens.sources.readers import read_readable, read_table
from fleetlens.sources.schemas import TABLES
from tests.compare import data_dir

UTC = dt.timezone.utc


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_days_are_utc_days(spark, zone, tmp_path):
    at = [dt.datetime(2026, 11, 10, 2, 30, 5, 7, tzinfo=UTC), dt.datetime(2026, 11, 9, 23, tzinfo=UTC), None]
    events = spark.createDataFrame([("s", 20, t) for t in at], "server_id string, event_class int, start_time timestamp")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in TABLES["trace_events"].fields if f.name not in events.columns]
    events.select("*", *missing).write.parquet(f"{tmp_path}/trace_events.parquet")
    days = sorted(str(r.event_date) for r in trace.trace_history_load(spark, str(tmp_path)).collect())
    assert days == ["2026-11-09", "2026-11-10", "None"]
    retained = trace.trace_retention(spark, str(tmp_path), as_of=dt.datetime(2026, 11, 11, tzinfo=UTC), days=1)
    assert retained.where("start_time IS NOT NULL").count() == 1 and retained.count() == 2


def exported(spark, folder, bad):
    """The small export with runtime rows in many files, some of them spoilt on purpose."""
    for name in workload.STORE_TABLES + ("database_catalog",):
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", f"{folder}/{name}.parquet") if name != "runtime_stats" else None
    rows = read_table(spark, data_dir("sf0.001"), "runtime_stats")
    rows.repartition(9, "server_id").write.parquet(f"{folder}/runtime_stats.parquet")
    files = sorted(f for f in os.listdir(f"{folder}/runtime_stats.parquet") if f.endswith(".parquet"))
    if bad:
        whole = open(f"{folder}/runtime_stats.parquet/{files[1]}", "rb").read()
        with open(f"{folder}/runtime_stats.parquet/a cut file.parquet", "wb") as out:
            out.write(whole[: len(whole) // 2])
        spoilt = rows.limit(5).withColumn("plan_id", F.col("plan_id").cast("string")).toPandas()
        spoilt.to_parquet(f"{folder}/runtime_stats.parquet/mistyped.parquet", coerce_timestamps="us")


def test_unreadable_files_are_listed_and_the_rest_reported(spark, tmp_path):
    for name in ("clean", "spoilt"):
        os.mkdir(tmp_path / name)
        exported(spark, tmp_path / name, name == "spoilt")
    rows, rejects = read_readable(spark, str(tmp_path / "spoilt"), "runtime_stats")
    assert [os.path.basename(path) for _, path, _ in rejects] == ["a cut file.parquet", "mistyped.parquet"]
    assert "plan_id is string, not bigint" in rejects[1][2]
    assert rows.count() == read_table(spark, str(tmp_path / "clean"), "runtime_stats").count()
    found, expected = (workload.instance_top_queries(spark, str(tmp_path / name)) for name in ("spoilt", "clean"))
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).isEmpty()

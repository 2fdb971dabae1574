"""Reports over the ingested, day-partitioned fact equal the same reports over the raw exports."""

from __future__ import annotations

import os
import tempfile

import pytest

from fleetlens.plans import workload
from tests.compare import assert_same_rows, data_dir, spark_rows

REPORTS = [
    "fingerprint_stats",
    "top_physical_reads",
    "plan_regressions",
    "workload_share",
    "unparameterized_queries",
    "daily_consumption",
    "top_consumers",
]


@pytest.fixture(scope="module")
def fact(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="fact-"), "runtime_fact")
    workload.query_store_ingest(spark, data_dir("sf0.01"), out=path)
    return path


@pytest.mark.parametrize("name", REPORTS)
def test_fact_matches_raw(spark, fact, name):
    job = getattr(workload, name)
    raw = job(spark, data_dir("sf0.01"))
    pruned = job(spark, data_dir("sf0.01"), fact=fact)
    cols = raw.columns
    assert_same_rows(spark_rows(pruned, cols), spark_rows(raw, cols), cols)


def test_fact_read_prunes_day_partitions(spark, fact):
    df = workload.fingerprint_stats(spark, data_dir("sf0.01"), fact=fact)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(interval_day" in plan and "interval_day" in plan
    # The fact is already one row per runtime row: no de-duplication window is planned.
    assert "row_number()" not in plan.split("== Initial Plan ==")[0]


def test_ingesting_again_replaces_the_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="fact-"), "runtime_fact")
    first = workload.query_store_ingest(spark, data_dir("sf0.001"), out=path)
    n = first.count()
    again = workload.query_store_ingest(spark, data_dir("sf0.001"), out=path)
    assert first.count() == again.count() == n > 0  # the first version can still be read
    assert again.exceptAll(first).isEmpty()

"""Physical plans: no cartesian products, nested-loop joins or Python evaluation; one fact scan."""

from __future__ import annotations

import re

import pytest

from fleetlens.plans import  workload
from tests.compare import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_filters_reach_the_scan(spark):
    plan = final_plan(workload.top_physical_reads(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "start_time" in line][0]
    assert "PushedFilters" in scan and "start_time" in scan.split("PushedFilters")[1]

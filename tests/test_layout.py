"""Row layout before day-partitioned writes keeps every row, whatever the column types."""

from __future__ import annotations

from datetime import date

from fleetlens.functions.columns import balance_by_day, spread_by_day

ROWS = [(date(2026, 11, d % 3 + 1), {"session_id": str(d)}, [d], d) for d in range(40)]
SCHEMA = "day date, actions map<string,string>, ids array<int>, n int"


def _ids(df):
    return sorted(r.n for r in df.collect())


def test_spread_hashes_around_map_columns(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = spread_by_day(df, "day", spread=4)
    assert _ids(out) == list(range(40))


def test_balance_falls_back_without_adaptive_execution(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert _ids(balance_by_day(df, "day")) == list(range(40))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = balance_by_day(df, "day")._jdf.queryExecution().optimizedPlan().toString()
        assert "xxhash64" in plan and _ids(balance_by_day(df, "day")) == list(range(40))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")

"""Storage findings on small hand-built catalogs (names are made up for the test)."""

from __future__ import annotations

import datetime as dt

from fleetlens.operators import storage
from fleetlens.sources.schemas import FILE_IO_STATS, INDEX_PARTITIONS

T0 = dt.datetime(2026, 11, 20, tzinfo=dt.timezone.utc)
GIB = 1024**3


def test_file_io_latency(spark):
    files = [
        (5, 1, "App", "app", 0, "ROWS", "d:\\data\\app.mdf", 2 * GIB, 10, 5, GIB // 2, GIB, 99, 20),
        (5, 2, "App", "app_log", 1, "LOG", "l:\\log\\app.ldf", GIB, 4, 4, 0, 100, 10, 3),
        (2, 1, "tempdb", "tempdev", 0, "ROWS", "t:\\tempdb.mdf", GIB, 3, 3, 10, 10, 9, 9),
        (6, 1, "Idle", "idle", 0, "ROWS", "d:\\idle.mdf", GIB, 0, 3, 0, 10, 0, 9),
    ]
    io = spark.createDataFrame([("s", T0, *f[:7], 1, 1, *f[7:]) for f in files], FILE_IO_STATS)
    out = {r.logical_file_name: r for r in storage.file_io_latency(io).collect()}
    assert set(out) == {"app [ROWS]", "app_log [LOG]", "tempdev [ROWS]"}
    app = out["app [ROWS]"]
    assert (app.drive, float(app.size_gb), float(app.gb_read), app.avg_read_stall_ms, app.avg_write_stall_ms) == ("D:", 2.0, 0.5, 9, 4)
    assert (app.max_recommended_read_stall_ms, app.read_related_wait, app.write_related_wait) == (30, "PAGEIOLATCH*", "ASYNC_IO_COMPLETION")
    log = out["app_log [LOG]"]
    assert (float(log.gb_read), log.max_recommended_write_stall_ms, log.write_related_wait, log.read_related_wait) == (0.0, 2, "WRITELOG", None)
    assert out["tempdev [ROWS]"].read_related_wait is None and out["tempdev [ROWS]"].write_related_wait is None


def partitions(spark, *rows):
    """Rows of (object_id, name, type, index_id, index_name, rows, total_pages, used_pages, page_count, fragmentation)."""
    return spark.createDataFrame([("s", "d", o, i, 1, "dbo", name, kind, False, *rest) for o, name, kind, i, *rest in rows], INDEX_PARTITIONS)


def test_table_pages(spark):
    rows = partitions(
        spark,
        (300, "Orders", "U", 1, "PK", 50, 10, 8, 8, 0.0),
        (300, "Orders", "U", 2, "IX", 50, 6, 6, 6, 0.0),
        (301, "dtproperties", "U", 1, "PK", 5, 1, 1, 1, 0.0),
        (100, "sysx", "U", 1, "PK", 5, 1, 1, 1, 0.0),
        (302, "v", "V", 1, "IX", 5, 1, 1, 1, 0.0),
    )
    out = storage.table_pages(rows).collect()
    assert [(r.table_name, r.row_count, r.total_pages, r.used_pages, r.unused_pages) for r in out] == [("Orders", 50, 16, 14, 2)]


def test_index_maintenance(spark):
    indexes = [(0, None, 900, 50.0), (1, "PK", 900, 29.6), (2, "IX", 501, 30.0), (3, "IX2", 500, 90.0), (4, "IX3", 501, 4.9)]
    rows = partitions(spark, *[(300, "Orders", "U", i, name, 1, pages, pages, pages, percent) for i, name, pages, percent in indexes])
    out = sorted((r.index_name, r.fragmentation_pct, r.action) for r in storage.index_maintenance(rows).collect())
    assert out == [("IX", 30.0, "REBUILD"), ("PK", 30.0, "REORGANIZE")]

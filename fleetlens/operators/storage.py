"""Storage findings: per-file I/O latency, table page counts and index maintenance.

``file_io_stats`` holds snapshots of every database file with its counters since the server's start;
``index_partitions`` the newest state of every index partition.  Object and index ids are only unique
inside one server and database.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import like_ci

DB = ["server_id", "database_name"]
GIB = 1024.0 * 1024.0 * 1024.0
DATA_FILE, LOG_FILE = 0, 1

# Recommended average stall limits in ms, by file type: (read, write).
STALL_LIMITS = {DATA_FILE: (30, 30), LOG_FILE: (5, 2)}

USER_TABLE = "U"
REORGANIZE_BELOW = 30.0


def _gib(col: str, scale: int, precision: int) -> Column:
    return (F.col(col).cast("decimal(38,6)") / F.lit(GIB)).cast(f"decimal({precision},{scale})")


def file_io_latency(file_io_stats: DataFrame) -> DataFrame:
    """Per database file with both reads and writes: size, traffic, mean stalls and limits.

    Mean stalls are truncated to whole ms.  The related-wait labels name the
    wait type that slow reads or writes of that file show up as (NULL where
    none applies); the temp database is recognised by database name.
    """
    rows = file_io_stats.where((F.col("num_of_reads") > 0) & (F.col("num_of_writes") > 0))
    ftype = F.col("type")
    is_temp = F.lower(F.col("database_name")) == "tempdb"

    def limit(i: int) -> Column:
        return (
            F.when(ftype == DATA_FILE, F.lit(STALL_LIMITS[DATA_FILE][i]))
            .when(ftype == LOG_FILE, F.lit(STALL_LIMITS[LOG_FILE][i]))
            .otherwise(F.lit(0))
        )

    avg_read = F.floor(F.col("io_stall_read_ms") / F.col("num_of_reads")).cast("int")
    avg_write = F.floor(F.col("io_stall_write_ms") / F.col("num_of_writes")).cast("int")
    return rows.select(
        "server_id",
        "snapshot_ts",
        "database_name",
        F.concat(F.col("name"), F.lit(" ["), F.col("type_desc"), F.lit("]")).alias("logical_file_name"),
        F.upper(F.substring("physical_name", 1, 2)).alias("drive"),
        _gib("size_on_disk_bytes", 2, 9).alias("size_gb"),
        "io_stall_read_ms",
        "num_of_reads",
        F.when(F.col("num_of_bytes_read") > 0, _gib("num_of_bytes_read", 1, 23)).otherwise(F.lit(0).cast("decimal(23,1)")).alias("gb_read"),
        avg_read.alias("avg_read_stall_ms"),
        limit(0).alias("max_recommended_read_stall_ms"),
        "io_stall_write_ms",
        "num_of_writes",
        F.when(F.col("num_of_bytes_written") > 0, _gib("num_of_bytes_written", 1, 23)).otherwise(F.lit(0).cast("decimal(23,1)")).alias("gb_written"),
        avg_write.alias("avg_write_stall_ms"),
        limit(1).alias("max_recommended_write_stall_ms"),
        "physical_name",
        F.when(is_temp | (ftype == LOG_FILE), F.lit(None).cast("string")).otherwise(F.lit("PAGEIOLATCH*")).alias("read_related_wait"),
        F.when(ftype == LOG_FILE, F.lit("WRITELOG"))
        .when(is_temp, F.lit(None).cast("string"))
        .when(ftype == DATA_FILE, F.lit("ASYNC_IO_COMPLETION"))
        .alias("write_related_wait"),
        "type_desc",
    ).orderBy(F.col("avg_read_stall_ms").desc(), "server_id", "database_name", "logical_file_name")


def _tables(index_partitions: DataFrame) -> DataFrame:
    return index_partitions.where(
        (F.col("object_type") == USER_TABLE) & ~F.coalesce(F.col("is_ms_shipped"), F.lit(False))
    ).withColumnRenamed("object_name", "table_name")


def table_pages(index_partitions: DataFrame) -> DataFrame:
    """Total, used and unused pages per table name and partition row count, over all its indexes.

    Tables named like ``dt%``, shipped tables and ids up to 255 are skipped.
    Grouping by (name, row count) merges same-named tables of different
    schemas and splits a table whose partitions hold different row counts.
    """
    tables = _tables(index_partitions).where(
        ~F.coalesce(like_ci("table_name", "dt%"), F.lit(False)) & (F.col("object_id") > 255)
    )
    return (
        tables
        .groupBy(*DB, "table_name", F.col("rows").alias("row_count"))
        .agg(F.sum("total_pages").alias("total_pages"), F.sum("used_pages").alias("used_pages"))
        .withColumn("unused_pages", F.col("total_pages") - F.col("used_pages"))
        .orderBy(*DB, "table_name", "row_count")
    )


def index_maintenance(
    index_partitions: DataFrame, min_pages: int = 500, min_fragmentation: float = 5.0
) -> DataFrame:
    """Findings: partitions of named indexes over ``min_pages`` pages at least ``min_fragmentation`` % fragmented.

    The action is REORGANIZE below 30 % (judged on the unrounded value) and
    REBUILD otherwise; the percentage is reported rounded to whole percent.
    Nothing is rebuilt.
    """
    frag = F.col("avg_fragmentation_in_percent")
    return (
        _tables(index_partitions)
        .where((F.col("page_count") > min_pages) & (frag >= min_fragmentation) & F.col("index_name").isNotNull())
        .select(
            *DB,
            "schema_name",
            "table_name",
            "index_name",
            "partition_number",
            "page_count",
            F.round(frag, 0).alias("fragmentation_pct"),
            F.when(frag < REORGANIZE_BELOW, F.lit("REORGANIZE")).otherwise(F.lit("REBUILD")).alias("action"),
        )
    )


def file_latency(file_io_stats: DataFrame) -> DataFrame:
    """Each database file's reads, writes and stalls between consecutive snapshots, with mean stalls in ms.

    The counters run from the server's start.  If one of them is lower than before, the server restarted in
    between and the snapshot's own values are the increases.  A file's first snapshot has no row; repeated
    rows change nothing.
    """
    counters = {"reads": "num_of_reads", "writes": "num_of_writes", "read_stall_ms": "io_stall_read_ms", "write_stall_ms": "io_stall_write_ms"}
    file = Window.partitionBy("server_id", "database_id", "file_id").orderBy("snapshot_ts")
    restarted = " OR ".join(f"{now} < before.{now}" for now in counters.values())
    mean = lambda stall, count: (F.col(stall) / F.nullif(F.col(count), F.lit(0))).cast("double")
    return (
        file_io_stats.withColumn("before", F.lag(F.struct("snapshot_ts", *counters.values())).over(file))
        .where("before.snapshot_ts < snapshot_ts")  # a copy follows a row of the same time
        .withColumn("restarted", F.expr(restarted))
        .withColumns({name: F.expr(f"{now} - IF(restarted, 0, before.{now})") for name, now in counters.items()})
        .select(
            "server_id",
            "database_id",
            "file_id",
            "snapshot_ts",
            F.col("before.snapshot_ts").alias("previous_ts"),
            "database_name",
            "physical_name",
            *counters,
            mean("read_stall_ms", "reads").alias("avg_read_stall_ms"),
            mean("write_stall_ms", "writes").alias("avg_write_stall_ms"),
            "restarted",
        )
    )


def size_forecast(file_io_stats: DataFrame, days: int = 90) -> DataFrame:
    """Per database its size in MB, growth a day and expected size ``days`` after its newest snapshot.

    A straight line is fitted to the summed size of all files by least squares, each snapshot counting
    once.  A single snapshot gives neither growth nor forecast.
    """
    at = F.unix_micros("snapshot_ts") / 86_400e6
    sizes = (
        file_io_stats.groupBy(*DB, "snapshot_ts", "database_id", "file_id")
        .agg(F.max("size").alias("size"))
        .groupBy(*DB, "snapshot_ts")
        .agg((F.sum("size") / 128).alias("mb"))
        .withColumn("day", at)
    )
    return (
        sizes.groupBy(*DB)
        .agg(
            F.count("*").alias("snapshots"),
            F.max_by("mb", "snapshot_ts").alias("current_mb"),
            F.when(F.count("*") > 1, F.regr_slope("mb", "day")).alias("slope"),
            (F.max("day") + days - F.avg("day")).alias("ahead"),
            F.avg("mb").alias("mean_mb"),
        )
        .select(
            *DB,
            "snapshots",
            "current_mb",
            F.round("slope", 6).alias("growth_mb_per_day"),
            (F.col("mean_mb") + F.col("slope") * F.col("ahead")).alias("forecast_mb"),
        )
    )

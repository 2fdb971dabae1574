"""Column expressions shared by the operators.

Everything here builds JVM-side Catalyst expressions; nothing runs Python
per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scope keys: ids are only unique inside one server, or inside one database.
SERVER = ("server_id",)
DATABASE = ("server_id", "database_name")


def keys(*extra: str, scope: Sequence[str] = DATABASE) -> list[str]:
    return [*scope, *extra]


def norm_text(c: Column | str) -> Column:
    """Upper-cased text with trailing spaces removed, for case-insensitive equality."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.rtrim(col))


def text_is(c: Column | str, value: str) -> Column:
    """Case-insensitive equality that ignores trailing spaces (NULL stays NULL)."""
    return norm_text(c) == value.upper().rstrip()


def like_ci(c: Column | str, pattern: str) -> Column:
    """Case-insensitive LIKE with only ``%`` and ``_`` as wildcards.

    Backslashes in the pattern are literal, as in the source dialect.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.ilike(pattern.replace("\\", "\\\\"))


def weighted(measure: str, count: str = "count_executions") -> Column:
    """Total of a pre-averaged measure: average times execution count."""
    return F.col(measure) * F.col(count)


def round_half_away(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Exact decimal ``numerator / denominator`` rounded half away from zero.

    Uses integer arithmetic on decimals so no binary rounding error can
    flip a half-way case.  NULL when the denominator is 0 or NULL.
    """
    scale = 10**places
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    sign = F.when(num < 0, F.lit(-1)).otherwise(F.lit(1))
    halves = F.abs(num) * (2 * scale) + den
    rounded = F.call_function("div", halves, F.lit(2) * den).cast("decimal(38,0)") * sign
    return F.when(den != 0, (rounded / F.lit(scale)).cast(f"decimal(38,{places})"))


def hex_binary(c: Column | str) -> Column:
    """Binary value rendered as ``0x`` plus upper-case hex digits."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("0x"), F.upper(F.hex(col)))


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int | Column,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each partition in the given order, numbered 1..n.

    The order must end with a unique tie-breaker.  Spark plans this as a
    partial window group limit before the shuffle, so only the candidates
    of each map task are exchanged.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    limit = n if isinstance(n, Column) else F.lit(n)
    return ranked.filter(F.col(rank_col) <= limit)


def newest_per_key(
    df: DataFrame, key: Sequence[str], version: str = "snapshot_ts"
) -> DataFrame:
    """One row per key: the one from the newest export.

    Rows re-exported by later snapshots, and exact repeats, collapse to a
    single row.  Planned as a window group limit of 1, which drops older
    versions inside each map task before the shuffle.
    """
    w = Window.partitionBy(*key).orderBy(F.col(version).desc())
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def ticks_to_time(snapshot_ts: str, ms_ticks: str, tick: str) -> Column:
    """Wall-clock time of a tick-stamped record: snapshot time minus the tick lag in ms."""
    lag_ms = F.col(ms_ticks) - F.col(tick)
    return F.timestamp_micros(F.unix_micros(F.col(snapshot_ts)) - lag_ms * 1000)


def utc_day(c: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(col) / 86_400_000_000).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """The instant at which a date begins in UTC."""
    return F.timestamp_seconds(F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long") * 86_400)


def action(name: str) -> Column:
    """Value of one attached action of an extended event, NULL when absent."""
    return F.col("actions").getItem(name)


def is_document(c: str, root: str) -> Column:
    """Whether a text is one XML document with the root element ``root``, judged by its outer parts.

    A declaration and comments may surround the element; other text, a second element or a missing end
    make it invalid.  What is inside the element is left to the parser.
    """
    comments = r"(?:\s*<!--.*?-->)*\s*"
    element = rf"<{root}(?:\s[^<>]*)?(?:/>|>.*</{root}\s*>)"
    whole = F.col(c).rlike(rf"(?s)^\s*(?:<\?xml.*?\?>)?{comments}{element}{comments}$")
    return whole & ~F.col(c).rlike(rf"(?s)</{root}\s*>.*</{root}\s*>")


def enclosed_xml(c: Column | str) -> Column:
    """An XML document inside an outer element ``_in``, for ``xpath``; NULL unless the text is one well-formed document.

    ``xpath`` stops the job on malformed text, which ``from_xml`` only marks.  ``from_xml`` ignores what follows
    the root element, so the document is checked inside the outer element, where such a rest shows.
    """
    text = F.col(c) if isinstance(c, str) else c
    outer = F.concat(F.lit("<_in>"), F.regexp_replace(text, r"(?s)^\s*<\?xml\s.*?\?>", ""), F.lit("</_in>"))
    sound = F.from_xml(outer, "_corrupt_record string, _other string").getField("_corrupt_record").isNull()
    alone = F.xpath_boolean(outer, F.lit("count(/_in/*) = 1 and not(/_in/text()[normalize-space()])"))
    return F.when(sound, F.when(alone, outer))


def spread_by_day(df: DataFrame, day: str, spread: int = 16) -> DataFrame:
    """Repartition rows for a day-partitioned write, spreading each day over ``spread`` tasks.

    Partitioning on the day alone would give one task all rows of a busy
    day; a hash of the row (its columns without maps) splits every day into
    ``spread`` parts, so each day still lands in a bounded number of files.
    """
    hashable = [f.name for f in df.schema.fields if _hashable(f.dataType)]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in hashable]), F.lit(spread))
    return df.repartition(F.col(day), salt)


def balance_by_day(df: DataFrame, day: str) -> DataFrame:
    """Lay rows out for a day-partitioned batch write, with writer tasks that follow the data.

    With adaptive execution (Spark's default) the rebalance hint partitions
    by ``day``, splits a busy day into partitions of the advisory size and
    merges quiet days, so a day of terabytes gets many writers and a day of
    megabytes one.  Without adaptive execution it falls back to a fixed
    spread per day (:func:`spread_by_day`).
    """
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true")
    if str(adaptive).lower() == "true":
        return df.hint("rebalance", day)
    return spread_by_day(df, day)


def _hashable(dtype: T.DataType) -> bool:
    """Whether Spark can hash the type: maps, at any depth, have no stable hash."""
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _hashable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_hashable(f.dataType) for f in dtype.fields)
    return True

"""Advice on changes: indexes that plans miss, plans worth forcing, and the code that refers to a table or view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import DATABASE, enclosed_xml, weighted
from fleetlens.operators.workload import FAILED_EXECUTION_TYPES, QueryStore, runtime_rows

K = list(DATABASE)
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
NAME_PART = r"\p{L}\p{Nd}_@#$"  # characters that can continue a name
FILTER_LONGS = 1 << 17  # 1 MB
# The number in the filter, and the bit in it, that stand for a word of a database.
WORD_PLACE = f"CAST(shiftright(xxhash64({', '.join(K)}, word), 6) & {FILTER_LONGS - 1} AS INT)"
WORD_BIT = f"shiftleft(1L, CAST(xxhash64({', '.join(K)}, word) & 63 AS INT))"


def missing_indexes(runtime_stats: DataFrame, query_plans: DataFrame) -> DataFrame:
    """Queries whose executed plans report a missing index, with their CPU time and the part it would save.

    A plan counts with the greatest impact, in percent, that it reports anywhere; plans that report none or are
    no well-formed XML are left out.  Of a runtime row exported several times the newest counts.
    """
    reported = F.xpath(enclosed_xml("query_plan"), F.lit("//*[local-name() = 'MissingIndexGroup']/@*[local-name() = 'Impact']"))
    numbers = F.transform(F.filter(reported, lambda text: text.rlike(NUMBER)), lambda text: F.trim(text).try_cast("double"))
    impacts = (
        # Only plans that mention the element are parsed.
        query_plans.where(F.contains("query_plan", F.lit("MissingIndexGroup")))
        .groupBy(*K, "plan_id", "query_id")
        .agg(F.max(F.array_max(numbers)).alias("impact"))
        .where("impact IS NOT NULL")
    )
    newest = Window.partitionBy(*K, "runtime_stats_id").orderBy(F.desc("snapshot_ts"), F.desc("count_executions"))
    plans = (
        runtime_stats.select(*K, "runtime_stats_id", "plan_id", "snapshot_ts", "count_executions", "avg_cpu_time")
        .withColumn("export", F.row_number().over(newest))
        .where("export = 1")
        .groupBy(*K, "plan_id")
        .agg(
            F.sum("count_executions").alias("executions"),
            F.sum(F.coalesce("avg_cpu_time", F.lit(0.0)) * F.col("count_executions") / 1000).alias("cpu_ms"),
        )
    )
    return (
        plans.join(impacts, [*K, "plan_id"])
        .groupBy(*K, "query_id")
        .agg(
            F.count(F.lit(1)).alias("plan_count"),
            F.sum("executions").alias("executions"),
            F.sum("cpu_ms").alias("cpu_ms"),
            F.sum(F.col("cpu_ms") * F.col("impact") / 100).alias("saved_cpu_ms"),
            F.max("impact").alias("max_impact"),
        )
    )


def _name_filter(names: DataFrame) -> DataFrame:
    """One row with an array of ``FILTER_LONGS`` numbers, in which every word of ``names`` has set its ``WORD_BIT``."""
    held = names.groupBy(F.expr(WORD_PLACE).cast("long").alias("id")).agg(F.bit_or(F.expr(WORD_BIT)).alias("bits"))
    places = names.sparkSession.range(FILTER_LONGS).join(held.hint("merge"), "id", "left")
    return places.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).getField("bits"))


def module_impact(index_partitions: DataFrame, store_queries: DataFrame, query_texts: DataFrame) -> DataFrame:
    """Per table or view that recorded queries refer to: how many queries and stored modules, and when one last ran.

    A query refers to an object if its text contains the name, ignoring case, as a whole: with no letter, digit,
    ``_``, ``@``, ``#`` or ``$`` next to it.  Schemas don't matter, so objects of the same name share their figures.

    Names and texts are joined by word, not compared one by one.  A name that is more than one word meets the texts
    with its first word, and one without any word meets all texts of its database; both are then searched for.
    A filter of fixed size keeps nearly all words that are in no name out of the join.  All joins are merge joins:
    each side grows with the fleet, and is far larger in memory than its compressed files suggest.
    """
    objects = index_partitions.select(*K, "object_id", "schema_name", "object_name", "object_type").distinct()
    objects = objects.where("object_name != ''").withColumn("name", F.lower("object_name"))
    texts = query_texts.select(*K, "query_text_id", F.lower("query_sql_text").alias("text"))
    names = objects.select(*K, "name", F.regexp_extract("name", f"[{NAME_PART}]+", 0).alias("word")).distinct()
    # Every text has the empty word, for names without a word.
    words = F.array_union(F.split("text", f"[^{NAME_PART}]+"), F.array(F.lit("")))
    may_match = F.get(_name_filter(names).scalar(), F.expr(WORD_PLACE)).bitwiseAND(F.expr(WORD_BIT)) != 0
    met = texts.select(*K, "query_text_id", F.explode(words).alias("word")).where(may_match).join(names.hint("merge"), [*K, "word"])
    exact = F.concat(
        F.lit(f"(?<![{NAME_PART}])"), F.regexp_replace("name", r"([^\p{L}\p{Nd}_])", r"\\$1"), F.lit(f"(?![{NAME_PART}])")
    )
    references = met.join(texts.hint("merge"), [*K, "query_text_id"]).where((F.col("name") == F.col("word")) | F.regexp("text", exact))
    recorded = store_queries.select(*K, "query_text_id", "query_id", "object_id", "last_execution_time")
    figures = (
        references.select(*K, "query_text_id", "name")
        .join(recorded.hint("merge"), [*K, "query_text_id"])
        .groupBy(*K, "name")
        .agg(
            F.count_distinct("query_id").alias("queries"),
            F.count_distinct(F.when(F.col("object_id") != 0, F.col("object_id"))).alias("modules"),
            F.max("last_execution_time").alias("last_execution_time"),
        )
    )
    return objects.join(figures.hint("merge"), [*K, "name"]).drop("name")


def tuning_recommendations(qs: QueryStore, min_gain_seconds: float = 10.0) -> DataFrame:
    """Queries for which forcing an earlier plan would help, with the reason, a score of 0 to 100 and the script.

    The plan that ran last is compared with the cheapest other plan by mean CPU.  Forcing that one is recommended
    if it would have saved more than ``min_gain_seconds`` of CPU over all executions of both plans, or if the newer
    plan failed more often.  Queries with a single plan, or no other plan with a CPU figure, have no row.
    """
    count = F.col("count_executions")
    measured = F.sum(F.when(F.col("avg_cpu_time").isNotNull(), count))
    plans = (
        runtime_rows(qs)
        .groupBy(*K, "plan_id")
        .agg(
            F.sum(F.when(F.col("execution_type").isin(*FAILED_EXECUTION_TYPES), count).otherwise(0)).alias("error_count"),
            F.sum(count).alias("execution_count"),
            F.try_divide(F.sum(weighted("avg_cpu_time")), measured).alias("cpu_time_average"),
            F.max("last_execution_time").alias("last_run"),
        )
        .join(qs.query_plans.select(*K, "plan_id", "query_id"), [*K, "plan_id"])
    )
    query = [*K, "query_id"]
    is_last = F.row_number().over(Window.partitionBy(*query).orderBy(F.desc("last_run"), F.desc("plan_id"))) == 1
    plan = F.struct(F.col("plan_id").alias("id"), "error_count", "execution_count", "cpu_time_average")
    is_other = ~F.col("is_last") & F.col("cpu_time_average").isNotNull()
    both = (
        plans.withColumn("is_last", is_last)
        .groupBy(*query)
        .agg(
            F.max_by(plan, F.when(F.col("is_last"), 1)).alias("regressed"),
            F.min_by(plan, F.when(is_other, F.struct("cpu_time_average", "plan_id"))).alias("recommended"),
        )
        .where("recommended IS NOT NULL")
    )
    figures = [
        F.col(f"{side}.{figure}").alias(f"{side}_plan_{figure}")
        for figure in ("id", "error_count", "execution_count", "cpu_time_average")
        for side in ("regressed", "recommended")
    ]
    old_cpu, new_cpu = F.col("recommended_plan_cpu_time_average"), F.col("regressed_plan_cpu_time_average")
    old_errors, new_errors = F.col("recommended_plan_error_count"), F.col("regressed_plan_error_count")
    executions = F.col("regressed_plan_execution_count") + F.col("recommended_plan_execution_count")
    is_slower = F.coalesce(F.col("estimated_gain") > min_gain_seconds, F.lit(False))
    fails_more = new_errors > old_errors
    slower_by = F.when(is_slower, 100 * (new_cpu - old_cpu) / new_cpu).otherwise(0.0)
    fails_by = F.when(fails_more, 100 * (new_errors - old_errors) / new_errors).otherwise(0.0)
    cpu_reason = F.format_string("Average query CPU time changed from %.2fms to %.2fms", old_cpu / 1000, new_cpu / 1000)
    error_reason = F.format_string("Number of errors changed from %d to %d", old_errors, new_errors)
    script = F.format_string("exec sp_query_store_force_plan @query_id = %d, @plan_id = %d", "query_id", "recommended_plan_id")
    return (
        both.select(*query, *figures)
        .withColumn("estimated_gain", executions * (new_cpu - old_cpu) / 1e6)
        .where(is_slower | fails_more)
        .select(
            *K,
            F.when(is_slower, cpu_reason).otherwise(error_reason).alias("reason"),
            F.round(F.greatest(slower_by, fails_by)).cast("int").alias("score"),
            script.alias("script"),
            "query_id",
            *[f"{side}_plan_{f}" for f in ("id", "error_count") for side in ("regressed", "recommended")],
            *[f"{side}_plan_{f}" for side in ("regressed", "recommended") for f in ("execution_count", "cpu_time_average")],
            "estimated_gain",
            F.when(fails_more, "YES").otherwise("NO").alias("error_prone"),
        )
    )

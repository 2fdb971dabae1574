"""Personal data: exact formats, and looser candidates that a trained model judges.

E-mail addresses, IP addresses, card and phone numbers in full format are always reported.
High-recall generators also propose looser spans, which may overlap: addresses with the at sign spelled
out, and numbers without a leading plus.  Boosted trees score them by format and by the words around
them; a threshold calibrated on texts that the trees had not seen selects the ones to report.  The trees
learn from the texts themselves: full-format spans, loosened in the same ways, are the examples of
personal data, and ordinary numbers apart from such spans are the counter-examples.  All of them count,
for the trees and for the threshold.  Everything is DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import spans
from fleetlens.sources.readers import shared_work_dir

LOCAL = "A-Za-z0-9._%+-"
DIGITS = "regexp_replace(s.text, '[^0-9]', '')"
# Digits from the right; every second one is doubled, and 9 is taken from doubles above 9.  The leading
# zero changes no sum and keeps spans without digits valid.
LUHN = f"""aggregate(transform(split(reverse(concat('0', {DIGITS})), ''), (d, i) -> CASE WHEN i % 2 = 0 THEN CAST(d AS INT)
    ELSE CAST(d AS INT) * 2 - CASE WHEN d > '4' THEN 9 ELSE 0 END END), 0, (a, d) -> a + d) % 10 = 0"""
BASE = [
    ("email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    (
        "ip",
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(s.text, '[.]'), p -> length(ltrim('0', p)) <= 3 AND CAST(right(p, 3) AS INT) <= 255)",
    ),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", f"length({DIGITS}) BETWEEN 13 AND 19 AND {LUHN}"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({DIGITS}) BETWEEN 9 AND 15"),
]
SPELLED_AT, SPELLED_DOT = r"\x20?[\[(]at[\])]\x20?", r"\x20dot\x20"
DOMAIN = "[A-Za-z0-9-]++"
LOOSE = [
    (
        "email_like",
        rf"(?<![{LOCAL}])[{LOCAL}]++(?:{SPELLED_AT}{DOMAIN}(?:(?:\.|{SPELLED_DOT}){DOMAIN})++|\x20at\x20{DOMAIN}(?:{SPELLED_DOT}{DOMAIN})++)",
        "true",
    ),
    ("number", r"(?<![0-9+A-Za-z])[(0-9](?:[\x20().-]{0,2}+[0-9]){6,}+(?![0-9A-Za-z])", f"length({DIGITS}) BETWEEN 7 AND 19"),
]
# How a span in full format is loosened into an example: by kind, the kind of candidate it becomes and its text.
LOOSENED = [
    ("email", "email_like", "replace(replace(s.text, '@', ' at '), '.', ' dot ')"),
    ("email", "email_like", "replace(s.text, '@', ' [at] ')"),
    ("phone", "number", "substring(s.text, 2)"),
]
KINDS = [kind for kind, *_ in BASE + LOOSE]
CONTEXT = 40  # characters before a candidate that are searched for telling words
TELLING = r"(?i)\b(?:phone|tel|call|mobile|fax|card|account|contact|mail|ssn|id)\b"
FEATURES = ["n_digits", "n_chars", "n_groups", "n_separators", "luhn", "at", "parenthesis", "telling", "ends_line"]
FOLDS = 4
# Values of a feature that the trees tell apart.  Spark looks for them in all rows up to the square of this number.
MAX_BINS = 1024


def _in_context(spans_: str) -> str:
    """SQL for an array of spans, each with the text before it and the character behind it."""
    return f"""transform({spans_}, s -> struct(s, substring(text, greatest(1, s.start + 1 - {CONTEXT}), least(s.start, {CONTEXT})) AS before,
        substring(text, s.end + 1, 1) AS after))"""


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, base, loose, full): spans in full format, and looser and full ones in their context."""
    return (
        docs.selectExpr("doc_id", "coalesce(text, '') AS text")
        .selectExpr(
            "doc_id",
            "text",
            f"concat({', '.join(spans.find(*kind) for kind in BASE)}) AS base",
            f"concat({', '.join(spans.find(*kind) for kind in LOOSE)}) AS loose",
        )
        .selectExpr("doc_id", "sha2(text, 256) AS text_key", "base", f"{_in_context('loose')} AS loose", f"{_in_context('base')} AS full")
    )


def _features(rows: DataFrame) -> DataFrame:
    """Candidates (text_key, s, before, after, ...) with their features and a fold that equal texts share."""
    return rows.selectExpr(
        "*",
        f"pmod(xxhash64(text_key), {FOLDS}) AS fold",
        f"CAST(length({DIGITS}) AS DOUBLE) AS n_digits",
        "CAST(length(s.text) AS DOUBLE) AS n_chars",
        "CAST(size(split(s.text, '[^0-9]+')) AS DOUBLE) AS n_groups",
        "CAST(length(regexp_replace(s.text, '[A-Za-z0-9]', '')) AS DOUBLE) AS n_separators",
        f"CAST({LUHN} AS DOUBLE) AS luhn",
        "CAST(s.kind = 'email_like' AS DOUBLE) AS at",
        "CAST(contains(s.text, '(') AS DOUBLE) AS parenthesis",
        f"CAST(before RLIKE r'{TELLING}' AS DOUBLE) AS telling",
        r"CAST(after IN ('', '\n') AS DOUBLE) AS ends_line",
    )


def _apart(found: DataFrame) -> DataFrame:
    """Loose candidates that touch no span in full format."""
    rows = found.selectExpr("text_key", "base", "inline(loose)")
    return rows.where("NOT exists(base, b -> b.start < s.end AND s.start < b.end)").drop("base")


def _examples(found: DataFrame) -> DataFrame:
    """Labelled candidates: loosened full-format spans (1), and numbers apart from such spans (0)."""
    full = found.selectExpr("text_key", "inline(full)")
    loosened = " ".join(f"WHEN s.kind = '{kind}' AND way = {way} THEN struct('{into}', s.start, s.end, {text})" for way, (kind, into, text) in enumerate(LOOSENED))
    made = (
        full.selectExpr("*", f"explode(sequence(0, {len(LOOSENED) - 1})) AS way")
        .selectExpr("text_key", f"CAST(CASE {loosened} END AS {spans.SPAN}) AS s", "before", "after", "1D AS label")
        .where("s IS NOT NULL")
    )
    return made.union(_apart(found).where("s.kind = 'number'").selectExpr("text_key", "s", "before", "after", "0D AS label"))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _scored(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("score", vector_to_array("probability")[1])


def find_personal_data(docs: DataFrame, precision: float = 0.95, trees: int = 10) -> DataFrame:
    """Personal data of every text: (doc_id, base, judged), two arrays of spans.

    ``docs`` needs a ``doc_id`` and a ``text``; null texts are empty.  Every row gives one row, also with a
    null or repeated id, and equal texts get equal spans.  The trees learn from all examples.  For the
    threshold, each fold of the texts is scored by trees that learned from the other folds: it is the lowest
    score, in hundredths, from which on ``precision`` of all examples are personal data.  Candidates that
    reach it are reported.  Without both kinds of examples outside of every fold, or if no threshold is
    precise enough, only full formats are.
    """
    spark, work = docs.sparkSession, shared_work_dir(docs.sparkSession, "pii")
    candidates(docs).write.parquet(f"{work}/candidates")
    found = spark.read.parquet(f"{work}/candidates")
    none = found.selectExpr("doc_id", "base", f"{spans.NONE} AS judged")
    # Examples with equal features are one row that weighs as much as all of them.
    counted = _features(_examples(found)).groupBy("fold", "label", *FEATURES).agg(F.count("*").cast("double").alias("weight"))
    counted.write.parquet(f"{work}/examples")
    examples = _assembled(spark.read.parquet(f"{work}/examples"))
    labels = examples.select("fold", "label").distinct().collect()
    if any(len({r.label for r in labels if r.fold != fold}) < 2 for fold in range(FOLDS)):
        return none
    learner = GBTClassifier(maxIter=trees, maxDepth=4, maxBins=MAX_BINS, weightCol="weight", seed=7)
    unseen = [_scored(learner.fit(examples.where(F.col("fold") != fold)), examples.where(F.col("fold") == fold)) for fold in range(FOLDS)]
    scores = reduce(DataFrame.union, unseen).groupBy(F.floor(F.col("score") * 100).alias("score"))
    bins = sorted(scores.agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).collect(), reverse=True)
    threshold, right, n = None, 0, 0
    for score, hits, size in bins:
        right, n = right + hits, n + size
        if right >= precision * n:
            threshold = score / 100
    if threshold is None:
        return none
    judged = _scored(learner.fit(examples), _assembled(_features(_apart(found).distinct()))).where(F.col("score") >= threshold)
    judged = judged.groupBy("text_key").agg(F.collect_set("s").alias("judged"))
    return found.join(judged, "text_key", "left").selectExpr("doc_id", "base", f"coalesce(judged, {spans.NONE}) AS judged")

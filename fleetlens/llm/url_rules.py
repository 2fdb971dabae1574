"""URL filters: a list of host and path rules, and association rules mined from labelled URLs.

The longest listed rule that fits a URL decides.  For other URLs, FP-growth finds combinations of URL
tokens that labelled URLs to be blocked have in common.  Rules of enough support and confidence are
indexed by one of their tokens; a URL looks up its tokens there and is blocked if it has all tokens of a
rule.  Everything is DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BLOCKED = "label=block"


def parse_urls(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url) with host and path; both are empty for null URLs and those without ://."""
    part = lambda i: F.coalesce(F.regexp_extract("url", AUTHORITY, i), F.lit(""))
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.select("page_id", "url", host.alias("host"), part(2).alias("path"))


def _listed(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls."""
    rule = verdict = None
    for name, outcome in sorted(rules, key=lambda r: -len(r[0])):
        host, slash, path = name.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        rule = F.when(fits, name) if rule is None else rule.when(fits, name)
        verdict = F.when(fits, outcome) if verdict is None else verdict.when(fits, outcome)
    none = F.lit(None).cast("string")
    return (none if rule is None else rule), (none if verdict is None else verdict)


def _tokens() -> Column:
    """Distinct tokens of a URL: parts of the host's names, and words in the path with numbers left out."""
    names = F.transform(F.split("host", "[.-]"), lambda t: F.concat(F.lit("host="), t))
    words = F.transform(F.split(F.lower("path"), "[^a-z]+"), lambda t: F.concat(F.lit("path="), t))
    return F.filter(F.array_distinct(F.concat(names, words)), lambda t: ~t.endswith("="))


def mine_rules(
    labelled: DataFrame, min_support: float = 0.001, min_rows: int = 30, min_confidence: float = 0.95
) -> DataFrame:
    """Token combinations that mean "block": (rule, tokens, confidence, support).

    ``labelled`` has ``tokens`` and a boolean ``blocked``.  A rule needs a share of
    ``min_support`` of its rows, which bounds the number of rules at any size, and ``min_rows`` of them.  Rules that contain a shorter one are pruned.
    """
    baskets = labelled.select(
        F.when(F.col("blocked"), F.concat("tokens", F.array(F.lit(BLOCKED)))).otherwise(F.col("tokens")).alias("items")
    )
    support = min(1.0, max(min_support, min_rows / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0] == BLOCKED)
    found = found.select(F.sort_array("antecedent").alias("tokens"), "confidence", "support").withColumn(
        "rule", F.array_join("tokens", " ")
    )
    shorter = found.select(F.col("tokens").alias("part"), F.element_at("tokens", 1).alias("token"))
    wider = found.select("rule", "tokens", F.explode("tokens").alias("token")).join(shorter, "token")
    wider = wider.where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0))
    return found.join(wider.select("rule").distinct(), "rule", "left_anti")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None, **mining) -> DataFrame:
    """Judge every URL of ``pages`` (page_id, url): page_id, host, path, rule, verdict, mined_rule.

    ``rules`` are (host and path, "allow" or "block"): a rule fits its host and all subdomains if the
    path starts with the rule's.  ``labelled`` (url, blocked) teaches the mined rules; without it, the
    URLs that a listed rule decides do.  URLs that no rule fits are allowed, null ones included.
    """
    rule, verdict = _listed(rules)
    judged = parse_urls(pages).select("page_id", "host", "path", rule.alias("rule"), verdict.alias("listed"), _tokens().alias("tokens"))
    if labelled is None:
        examples = judged.where("listed IS NOT NULL").select("tokens", (F.col("listed") == "block").alias("blocked"))
    else:
        examples = parse_urls(labelled.withColumn("page_id", F.lit(0))).select("url", _tokens().alias("tokens"))
        examples = examples.join(labelled.where("blocked").select("url").distinct().withColumn("blocked", F.lit(True)), "url", "left")
        examples = examples.select("tokens", F.coalesce("blocked", F.lit(False)).alias("blocked"))
    index = mine_rules(examples, **mining).select(
        F.element_at("tokens", -1).alias("token"), F.struct("tokens", "rule").alias("mined")
    )
    index = index.groupBy("token").agg(F.collect_list("mined").alias("mined"))
    # URLs repeat their tokens a lot: each distinct set is looked up once.
    sets = judged.where("listed IS NULL").select("tokens").distinct()
    hits = (
        sets.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .select("tokens", F.explode("mined").alias("mined"))
        .where(F.size(F.array_except("mined.tokens", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.min("mined.rule").alias("mined_rule"))
    )
    return judged.join(hits, "tokens", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("listed", F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("listed").isNull(), F.col("mined_rule")).alias("mined_rule"),
    )

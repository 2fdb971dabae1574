"""Secret scans: fixed formats, and weak candidates that only count together.

Assignments to secret-like names, access identifiers and long hexadecimal strings are reported
wherever they stand.  Long mixed tokens, account names and service addresses say little by themselves;
an interval join reports them when complementary parts stand within the same scope, a stretch of text
of bounded length.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import spans
from fleetlens.sources.readers import shared_work_dir

NAMES = r"(?i:password|passwd|secret|token|api_?key)"
BASE = [
    (
        "assign",
        NAMES + r"""["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++""",
        r"length(regexp_extract(s.text, r'^[A-Za-z_]+[\x22\x27]?\x20*+[:=]\x20*+[\x22\x27]?([A-Za-z0-9+/_.=-]+)$', 1)) >= 6",
    ),
    ("access", "AKIA[A-Z0-9]++", "length(s.text) >= 20"),
    ("hex", "(?<![0-9a-f])[0-9a-f]{24,}+", "true"),
]
# Parts that need company: a long token of mixed characters, an account name, a service address.
WEAK = [
    (
        "key",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+={0,2}",
        "s.text RLIKE '[0-9]' AND s.text RLIKE '[a-z]' AND s.text RLIKE '[A-Z]'",
    ),
    ("account", r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9@._-]{3,}+""", "true"),
    ("endpoint", r"[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9.-]++(?::[0-9]++)?", "true"),
]
KINDS = [kind for kind, *_ in BASE + WEAK]


def scan(docs: DataFrame, scope: int = 300) -> DataFrame:
    """Secrets of every text: (doc_id, base, linked), two arrays of spans.

    ``docs`` needs a unique ``doc_id`` and a ``text``; null texts are empty.  ``linked`` holds the weak
    candidates: a long token within ``scope`` characters of an account name or access identifier, with
    the account names and service addresses that stand within ``scope`` of such a token.
    """
    path = f"{shared_work_dir(docs.sparkSession, 'credentials')}/candidates"
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    key, *company = (spans.find(*kind) for kind in WEAK)
    texts.selectExpr("*", f"concat({', '.join(spans.find(*kind) for kind in BASE)}) AS base", f"{key} AS keys").selectExpr(
        "doc_id", "base", f"CASE WHEN size(keys) > 0 THEN concat(keys, {', '.join(company)}) ELSE keys END AS weak"
    ).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)

    # Scopes as wide as the reach: a part's neighbours lie in its own or an adjacent one, and the first
    # and last of each adjacent scope decide, so no pairs are listed.
    parts = found.where("size(weak) > 0").selectExpr(
        "doc_id", "explode(concat(weak, filter(base, s -> s.kind = 'access'))) AS span"
    )
    parts = parts.selectExpr("doc_id", "span", f"span.start DIV {scope} AS scope")
    keys, names = parts.where("span.kind = 'key'"), parts.where("span.kind IN ('account', 'access')")
    linked_keys = _near(keys, names, scope)
    company = parts.where("span.kind IN ('account', 'endpoint')")
    linked = linked_keys.union(_near(company, linked_keys, scope)).groupBy("doc_id").agg(F.collect_list("span").alias("linked"))
    return found.join(linked, "doc_id", "left").selectExpr(
        "doc_id", "base", f"coalesce(linked, {spans.NONE}) AS linked"
    )


def _near(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """The rows of ``parts`` with one of ``others`` starting at most ``scope`` characters away."""
    held = others.groupBy("doc_id", "scope").agg(F.min("span.start").alias("first"), F.max("span.start").alias("last"))
    reached = held.select("doc_id", F.explode(F.array(*[F.col("scope") + k for k in (-1, 0, 1)])).alias("scope"), "first", "last")
    near = f"least(abs(span.start - first), abs(span.start - last)) <= {scope} OR span.start BETWEEN first AND last"
    return parts.join(reached, ["doc_id", "scope"]).where(near).select("doc_id", "span", "scope").distinct()


def redact(docs: DataFrame, scope: int = 300) -> DataFrame:
    """``docs`` with every secret found replaced by its kind in brackets; columns and rows stay the same.

    Only ``text`` is needed: texts are told apart by their digests, so ids may be null or repeated.
    """
    digest = F.sha2(F.col("text").cast("binary"), 256)
    found = scan(docs.select(digest.alias("doc_id"), "text"), scope)
    hits = found.selectExpr("doc_id AS secret_digest", "concat(base, linked) AS secret_spans").where("size(secret_spans) > 0")
    joined = docs.join(hits.dropDuplicates(["secret_digest"]), digest == F.col("secret_digest"), "left")
    cleaned = F.when(F.col("secret_spans").isNull(), F.col("text")).otherwise(F.expr(spans.redact("secret_spans")))
    return joined.select(*[cleaned.alias("text") if c == "text" else docs[c] for c in docs.columns])

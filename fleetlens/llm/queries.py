"""Ready-made jobs over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import (
    chat,
    collocations,
    credentials,
    decontaminate,
    jaccard_join,
    language_id,
    packing,
    periodic_runs,
    pii,
    quality,
    spans,
    token_files,
    url_rules,
    warc,
)
from fleetlens.llm.tokens import vocabulary_path
from fleetlens.sources.readers import shared_work_dir

URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of 0.8 or more."""
    return jaccard_join.near_duplicate_groups(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 token ids; one row per piece."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), vocabulary_path(), with_ids=False)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to files in id order, read them back and give each one's checksum."""
    path = shared_work_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, root, "documents"), path, vocabulary_path())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by length, repetition and distance from its language's usual text."""
    return quality.judge(_table(spark, root, "documents"))


def _span_report(found: DataFrame, base: str, kinds: list[str], all_kinds: list[str], more: str, by_start: bool) -> DataFrame:
    """Counts, digest and listing of two arrays of spans, in a fixed order."""
    return found.selectExpr(
        "doc_id",
        f"{spans.ordered(base, kinds, by_start)} AS base",
        f"{spans.ordered(f'concat({base}, {more})', all_kinds, by_start)} AS every",
    ).selectExpr(
        "doc_id",
        *[f"{spans.count('base', kind)} AS n_{kind}" for kind in kinds],
        f"sha2({spans.listing('base')}, 256) AS base_sha256",
        f"{spans.listing('every')} AS spans",
    )


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Find secrets in every document, with weak candidates that have complementary parts nearby."""
    found = credentials.scan(_table(spark, root, "documents"))
    return _span_report(found, "base", [k for k, *_ in credentials.BASE], credentials.KINDS, "linked", by_start=True)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in every document, in full format or as judged by boosted trees."""
    found = pii.find_personal_data(_table(spark, root, "documents"))
    return _span_report(found, "base", [k for k, *_ in pii.BASE], pii.KINDS, "judged", by_start=False)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and read every record back."""
    folder = shared_work_dir(spark, "archives")
    archives = warc.write_archives(_table(spark, root, "pages"), folder)
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Find the benchmark items that each document repeats, with their similarity."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL by listed rules, or else by rules mined from their verdicts."""
    return url_rules.judge_urls(_table(spark, root, "pages"), URL_RULES)


def conversation_windows(conversations: DataFrame) -> DataFrame:
    """Format conversations into windows of 2048 tokens, and describe each one as read back from them."""
    return chat.read_back(chat.format_conversations(conversations, vocabulary_path()))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Runs of words that each document repeats: their number and digest, the most repeated one, and what is left."""
    # Runs are sorted by start, then period, so of equally often repeated ones the first counts.
    best = """aggregate(runs, CAST(NULL AS struct<start: bigint, length: bigint, period: bigint>), (a, r) ->
        CASE WHEN a IS NULL OR r.length * a.period > a.length * r.period THEN r ELSE a END)"""
    listing = r"array_join(transform(runs, r -> concat(concat_ws(',', r.start, r.length, r.period), '\n')), '')"
    return (
        periodic_runs.find_runs(docs)
        .selectExpr("*", f"{best} AS best")
        .selectExpr(
            "doc_id",
            "CAST(size(runs) AS BIGINT) AS n_runs",
            "best.start",
            "best.length",
            "best.period",
            "1000 * best.length DIV best.period AS exponent_milli",
            f"sha2({listing}, 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2000 phrases of two to four words that hold together most firmly."""
    return collocations.collocations(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document from those labelled; a quarter of all, told by their id, teaches nothing."""
    documents = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4 = 2"
    model = language_id.train(documents.where(f"NOT {held_out}"))
    found = language_id.identify(documents, model)
    return found.selectExpr("doc_id", f"{held_out} AS held_out", "lang_pred", "score", "accepted")

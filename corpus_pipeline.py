"""Corpus preparation: five stages from raw documents to packed training sequences.

Each stage takes (spark, docs, root), with ``docs`` holding the columns of the documents table and
``root`` the folder of corpus tables, and returns the documents it keeps; the last returns packed pieces.
``run`` writes every stage's result to the shared work folder and reads it again, so that a stage
starts from stored rows and a failed run loses one stage at most.

Every stage takes rows with nulls in any column.  Rows without an id, or whose id other rows have too, are
told apart by their contents: repeated rows get one verdict, and rows that only share an id one each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import credentials, decontaminate, jaccard_join, packing, quality
from fleetlens.llm.tokens import vocabulary_path
from fleetlens.sources.readers import shared_work_dir


ROW = "_row_id"


def _identified(docs: DataFrame) -> tuple[DataFrame, bool]:
    """``docs`` with an integer that only equal rows share, and whether there may be such rows.

    That is the document's id, or a hash of id, text and language where the id is missing or repeated.
    """
    own = F.xxhash64(F.lit("row"), "doc_id", "text", "lang")
    repeated = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id")
    if repeated.isEmpty():
        return docs.withColumn(ROW, F.col("doc_id").cast("long")), False
    marked = repeated.where("doc_id IS NOT NULL").withColumn("_shared", F.lit(True))
    found = docs.join(marked, "doc_id", "left").withColumn(
        ROW, F.when(F.col("_shared") | F.col("doc_id").isNull(), own).otherwise(F.col("doc_id").cast("long"))
    )
    return found.select(*docs.columns, ROW), True


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of identified ``docs`` whose number isn't the ``doc_id`` of a row in ``dropped``."""
    return docs.join(dropped.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").drop(ROW)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules; repeated rows stay or go together."""
    rows, _ = _identified(docs)
    return _without(rows, quality.judge(rows.select(F.col(ROW).alias("doc_id"), "text", "lang")).where("NOT kept")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; of repeated rows, one."""
    rows, repeats = _identified(docs)
    rows = rows.dropDuplicates([ROW]) if repeats else rows
    groups = jaccard_join.near_duplicate_groups(rows.select(F.col(ROW).alias("doc_id"), "text"))
    return _without(rows, groups.where("doc_id <> component_id")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    rows, _ = _identified(docs)
    return _without(rows, decontaminate.find_leaks(rows.select(F.col(ROW).alias("doc_id"), "text"), benchmark)).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced and their lengths updated."""
    cleaned = credentials.redact(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*[length.alias(c) if c == "n_chars" else c for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 2048."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root``."""
    work = shared_work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{work}/{place}")
        docs = spark.read.parquet(f"{work}/{place}")
    return docs

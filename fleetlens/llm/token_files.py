"""Token-id files: documents' ids in ascending id order, Simple-8b coded.

A file set is a folder of Parquet part files.  Each row holds one document's coded ids with the word
offset of every block, so readers can decode any block alone; part files and the rows in them are in
``doc_id`` order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm import simple8b
from fleetlens.llm.tokens import encoder

ROWS_A_BATCH = 500


def _coded(vocabulary: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = encoder(vocabulary).encode, TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, len(whole), ROWS_A_BATCH):
                batch = whole.slice(at, ROWS_A_BATCH)
                texts = [np.append(ids, np.uint32(end_id)) for ids in encode(batch.column(1))]
                coded = simple8b.encode(texts)
                sizes = np.array([len(ids) for ids in texts], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(np.full(len(texts), part, dtype=np.int32)),
                        pa.array(before + np.cumsum(sizes) - sizes),
                        pa.array(sizes),
                        pa.array([c.words.astype("<u8").tobytes() for c in coded], pa.binary()),
                        pa.array([c.blocks.astype("<u4").tobytes() for c in coded], pa.binary()),
                        pa.array([c.escapes.astype("<u8").tobytes() for c in coded], pa.binary()),
                    ],
                    ["doc_id", "part", "before", "n_tokens", "words", "blocks", "escapes"],
                )
                before += int(sizes.sum())

    return run


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 2) -> None:
    """Write the ids of every text of ``docs``, each followed by ``end_id``, to a new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text has only
    the end id.  Documents that share an id stand next to each other, ordered by text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(
        _coded(vocabulary, end_id),
        "doc_id long, part int, before long, n_tokens long, words binary, blocks binary, escapes binary",
    ).write.parquet(path)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), ROWS_A_BATCH):
            batch = whole.slice(at, ROWS_A_BATCH)
            raw = zip(*(batch.column(c).to_pylist() for c in ("words", "blocks", "escapes")))
            coded = [simple8b.Coded(*(np.frombuffer(r, dtype=k) for r, k in zip(row, ("<u8", "<u4", "<u8")))) for row in raw]
            lists = simple8b.decode(coded, batch.column("n_tokens").to_pylist())
            ids = [values.astype("<u4").tobytes() for values in lists]
            crcs = pa.array([zlib.crc32(raw) for raw in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "part", "before", "n_tokens")), pa.array(ids, pa.binary()), crcs],
                ["doc_id", "part", "before", "n_tokens", "ids", "ids_crc32"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of token-id files: doc_id, start, n_tokens, ids, ids_crc32.

    ``start`` counts the ids of all earlier documents; ``ids`` are little-endian unsigned 32-bit.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part file
    firsts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    decoded = files.mapInArrow(
        _decoded, "doc_id long, part int, before long, n_tokens long, ids binary, ids_crc32 long"
    )
    return decoded.join(F.broadcast(firsts), "part").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids", "ids_crc32"
    )

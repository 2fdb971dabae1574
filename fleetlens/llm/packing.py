"""Packing of tokenised documents into fixed-length training sequences.

Texts are tokenised once and cut into pieces no longer than a sequence.  Only the histogram of piece
lengths, at most one count per length, comes to the driver.  Shortest-pack-first packing places the
lengths there, longest first, always into the packs with the most room, and tracks how many packs
share each pattern of lengths.  Every piece then finds its place from its rank among the pieces of its
length.  Ranks need no sort: a piece carries its number among those of its length in its task, and the
counts of earlier tasks are added.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tokens import encoder
from fleetlens.sources.readers import shared_work_dir

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, ids_crc32 long, task int, nth long"


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Pack ``histogram`` (count by length) into packs of ``capacity``.

    Returns (number of packs, [(length, pieces of this length in each pack)]) for each pattern.
    """
    by_room: dict[int, list] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs), default=0)
            if room < length:
                by_room[capacity].append((-(-left // (capacity // length)), []))
                room = capacity
            packs, pattern = by_room[room].pop()
            times = min(room // length, max(1, left // packs))
            used = min(packs, left // times)
            if used < packs:
                by_room[room].append((packs - used, pattern))
            by_room[room - times * length].append((used, [*pattern, (length, times)]))
            left -= used * times
    return [pack for packs in by_room.values() for pack in packs if pack[1]]


def _slots(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Rows of (length, first rank, pieces a pack, first sequence, offset), ordered by length and rank."""
    ranked: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for packs, pattern in patterns:
        offset = 0
        for length, times in pattern:
            rows.append((length, ranked[length], times, sequence, offset))
            ranked[length] += packs * times
            offset += length * times
        sequence += packs
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _cut(vocabulary: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(vocabulary).encode, TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        rows: list[tuple] = []
        held = 0
        names = [field.split()[0] for field in PIECES.split(", ")]

        def flush() -> pa.RecordBatch:
            kinds = [pa.int64()] * 4 + [pa.binary(), pa.int64(), pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity].tobytes()
                    n = len(piece) // 4
                    rows.append((doc_id, start, n, len(ids), piece, zlib.crc32(piece), task, seen[n]))
                    seen[n] += 1
                    held += n
                    if held > 1 << 21:
                        yield flush()
                        rows, held = [], 0
        if rows:
            yield flush()

    return run


def _place(slots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = slots[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            nth = rank - slot[:, 1]
            sequence, offset = slot[:, 3] + nth // slot[:, 2], slot[:, 4] + nth % slot[:, 2] * length
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    return run


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1, with_ids: bool = True
) -> DataFrame:
    """Pack the token ids of ``docs`` into sequences of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Every document ends with
    ``end_id``, so a null or empty text is that id alone.  Returns one row per piece: doc_id, start
    and length in the document's ids, doc_tokens, ids (little-endian unsigned 32-bit, left out unless
    ``with_ids``), ids_crc32, sequence_id and offset in that sequence.  Pieces fill each sequence from
    offset 0 without gaps.  Repeated rows are packed as separate documents.
    """
    spark = docs.sparkSession
    work = shared_work_dir(spark, "packing")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cut = texts.mapInArrow(_cut(vocabulary, capacity, end_id), PIECES)
    cut.write.option("compression", "zstd").parquet(f"{work}/pieces")
    pieces = spark.read.parquet(f"{work}/pieces")

    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(pack_histogram(histogram, capacity))

    kept = ["doc_id", "start", "length", "doc_tokens", *["ids"] * with_ids, "ids_crc32"]
    ranked = pieces.join(before, ["length", "task"]).select(*kept, (F.col("before") + F.col("nth")).alias("rank"))
    kinds = ", ".join(f"{c} {'binary' if c == 'ids' else 'long'}" for c in kept)
    return ranked.mapInArrow(_place(slots), f"{kinds}, sequence_id long, offset long")

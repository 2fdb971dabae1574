"""Exact n-gram Jaccard join with signature trees.

Two documents are linked when the Jaccard similarity of their distinct word shingles reaches a
threshold.  The join loses no link and emits no pair list:

1. Documents with equal shingle sets form one class, represented by its smallest id.
2. Each set is sorted by hash.  Two sets over the threshold share one of their smallest hashes (the
   prefix filter).  A few more of them are counted as well, which tells how many must be shared:
   documents that only have a common passage with others drop out here.
3. Each shared hash is filed under the smallest document that has it.  Documents filed together form
   a cell; linked documents always meet in one, and a group of near copies needs few cells.
4. Inside a cell a signature tree holds OR-combined token bitmaps and size ranges.  Traversing it
   against itself prunes pairs of nodes whose greatest possible overlap is too small, or whose
   documents are all linked already.  A cell reports a star per linked group, not its pairs.
5. The stars' connected components are the groups.

Cells above a size limit are dealt out as pairs of blocks, so a task's memory stays bounded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.hashing import shingle_sets
from fleetlens.sources.readers import shared_work_dir

LEAF = 16  # children of a tree node
MAX_BITS = 1 << 14  # bits of a token bitmap; more tokens than this share bits
PAIR_BYTES = 1 << 25  # bitmaps compared at a time


def _least_overlap(n, percent: int):
    """Fewest shingles that a set of n shares with any set it is linked to."""
    return -(-n * percent // 100)


class SignatureTree:
    """Token bitmaps of a cell's documents under nodes with OR-combined bitmaps and size ranges."""

    def __init__(self, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = counts[token] > 1
        overlap = np.bincount(owner[shared], minlength=len(sets))
        able = overlap >= _least_overlap(sizes, percent)
        # Near copies often have the same smallest hash, so this order puts them under one node.
        self.rows = np.flatnonzero(able)
        self.rows = self.rows[np.argsort([sets[i][0] for i in self.rows], kind="stable")]
        place = np.full(len(sets), -1)
        place[self.rows] = np.arange(len(self.rows))
        owner, token = place[owner[shared]], token[shared]
        owner, token = owner[owner >= 0], token[owner >= 0]
        kept, token = np.unique(token, return_inverse=True)
        words = max(1, -(-min(len(kept), MAX_BITS) // 64))
        self.exact = len(kept) <= words * 64
        self.sets = [sets[i] for i in self.rows]
        bit = token % (words * 64)
        bits = np.zeros((len(self.rows), words), dtype=np.uint64)
        cell, where = np.unique(owner * words + bit // 64, return_inverse=True)
        order = np.argsort(where, kind="stable")
        firsts = np.searchsorted(where[order], np.arange(len(cell)))
        if len(cell):
            flags = np.uint64(1) << (bit % 64).astype(np.uint64)
            bits.reshape(-1)[cell] = np.bitwise_or.reduceat(flags[order], firsts)
        low = sizes[self.rows].astype(np.int64)
        # Tokens beyond the distinct bits: what an overlap may hold besides the common bits.
        hidden = np.bincount(owner, minlength=len(self.rows)) - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, low, low, hidden)]
        while len(self.levels[-1][0]) > LEAF:
            bits, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(bits), LEAF)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bits, at),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(hidden, at),
                )
            )
        self.root = np.arange(len(self.rows))

    def _able(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of nodes may hold a linked pair of documents."""
        bits, low, high, hidden = self.levels[level]
        common = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64)
        most = np.minimum(common + np.minimum(hidden[a], hidden[b]), np.minimum(high[a], high[b]))
        # overlap >= t * union with union = sizes - overlap, and union >= the larger size
        fits = most * (100 + self.percent) >= self.percent * (low[a] + low[b])
        return fits & (most * 100 >= self.percent * np.maximum(low[a], low[b]))

    def _linked_already(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low = high = self.root
        for _ in range(level):
            at = np.arange(0, len(low), LEAF)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
        return (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])

    def _union(self, a: np.ndarray, b: np.ndarray) -> None:
        for x, y in set(zip(self.root[a].tolist(), self.root[b].tolist())):
            while self.root[x] != x:
                x = self.root[x]
            while self.root[y] != y:
                y = self.root[y]
            self.root[max(x, y)] = min(x, y)
        while True:
            ahead = self.root[self.root]
            if np.array_equal(ahead, self.root):
                return
            self.root = ahead

    def _verified(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link the pairs that hold exactly; bitmaps with shared bits only bound the overlap."""
        for i, j in zip(a.tolist(), b.tolist()):
            if self.root[i] != self.root[j]:
                x, y = self.sets[i], self.sets[j]
                both = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * both >= self.percent * (len(x) + len(y) - both):
                    self._union(np.array([i]), np.array([j]))

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Rows that are linked to others, each with the position of its group's first row."""
        if not len(self.rows):
            return self.rows, self.rows
        top = len(self.levels) - 1
        a, b = np.triu_indices(len(self.levels[top][0]))
        todo = [(top, a, b)]
        most = max(1, PAIR_BYTES // self.levels[0][0][0].nbytes)
        while todo:
            level, a, b = todo.pop()
            step = min(most, PAIR_BYTES // 8192) if level else most  # a pair of nodes has up to LEAF * LEAF pairs below
            if len(a) > step:
                todo.append((level, a[step:], b[step:]))
                a, b = a[:step], b[:step]
            open_ = ~self._linked_already(level, a, b)
            a, b = a[open_], b[open_]
            fits = self._able(level, a, b)
            a, b = a[fits], b[fits]
            if level == 0:
                apart = a != b
                (self._union if self.exact else self._verified)(a[apart], b[apart])
            elif len(a):
                below = len(self.levels[level - 1][0])
                k = np.arange(LEAF)
                x = np.repeat(a[:, None] * LEAF + k, LEAF, axis=1).ravel()
                y = np.tile(b[:, None] * LEAF + k, (1, LEAF)).ravel()
                real = (x < below) & (y < below) & (x <= y)
                todo.append((level - 1, x[real], y[real]))
        size = np.bincount(self.root, minlength=len(self.root))
        linked = size[self.root] > 1
        return self.rows[linked], self.rows[self.root[linked]]


def _signatures(percent: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for found in shingle_sets(batch.column(1), size):
                n = len(found)
                counts.append(n)
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                keys.append(found[: n - _least_overlap(n, percent) + 1 + n // 10].view(np.int64))
            ends = np.cumsum([0, *map(len, keys)])
            flat = np.concatenate(keys) if keys else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(flat)).cast(pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "keys"],
            )

    return run


def _stars(percent: int, size: int):
    def run(cell: pa.Table) -> pa.Table:
        ids = cell.column("doc_id").to_numpy()
        order = np.argsort(ids)
        ids = ids[order]
        found = [one for chunk in cell.column("text").chunks for one in shingle_sets(chunk, size)]
        sets = [found[i] for i in order]
        sizes = np.array([len(s) for s in sets])
        rows, heads = SignatureTree(sizes, sets, percent).groups()
        apart = rows != heads
        return pa.table({"a": pa.array(ids[rows[apart]], pa.int64()), "b": pa.array(ids[heads[apart]], pa.int64())})

    return run


def _frequent_keys(signatures: DataFrame) -> DataFrame:
    """(key, known_cell): hashes that very many documents have, and the cell to file them under.

    One document in 64 tells which hashes these are: those of at least a thousandth of the documents.
    So there are at most a thousand times as many as a document has on average, whatever the number of
    documents.  A hash that the sample misses is found by the shuffle like all others.
    """
    sample = signatures.where(F.pmod(F.xxhash64("doc_id"), F.lit(64)) == 0)
    least = max(20, sample.count() // 1000)
    keys = sample.select("doc_id", F.explode("keys").alias("key")).groupBy("key")
    return keys.agg(F.count("*").alias("n"), F.min("doc_id").alias("known_cell")).where(F.col("n") >= least).drop("n")


def near_duplicate_groups(
    docs: DataFrame, threshold_percent: int = 80, shingle_words: int = 5, cell_shingles: int = 4_000_000
) -> DataFrame:
    """Group documents linked by shingle similarity: (doc_id, n_shingles, component_id).

    ``docs`` needs an integer ``doc_id`` without nulls or repeats and a ``text``; other columns are
    ignored.  ``component_id`` is the smallest ``doc_id`` that links lead to, the document itself
    included.  Null, empty and blank texts have no shingles and stay alone.  A task holds the sets of
    at most about ``cell_shingles`` shingles at a time.
    """
    spark, percent = docs.sparkSession, threshold_percent
    work = shared_work_dir(spark, "jaccard_join")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(
        _signatures(percent, shingle_words), "doc_id long, n_shingles long, digest binary, keys array<long>"
    ).write.parquet(f"{work}/signatures")
    signatures = spark.read.parquet(f"{work}/signatures")

    classes = (
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("head"), F.min("n_shingles").alias("n_shingles"))
    )
    filed = signatures.select("doc_id", F.explode("keys").alias("key"))
    filed = filed.join(F.broadcast(_frequent_keys(signatures)), "key", "left")
    # Rows are shuffled once by key.  Those of frequent keys know their cell, so they are spread by document.
    holders = Window.partitionBy("key", F.when(F.col("known_cell").isNotNull(), F.col("doc_id")))
    shared = filed.select(
        "doc_id", "known_cell", F.count("*").over(holders).alias("holders"), F.min("doc_id").over(holders).alias("first")
    ).where("holders > 1 OR known_cell IS NOT NULL")
    # Partitioned by document from here on, also for the window and the join.
    counts = (
        shared.select("doc_id", F.coalesce("known_cell", "first").alias("cell"))
        .repartition("doc_id")
        .groupBy("doc_id", "cell")
        .agg(F.count("*").alias("n"))
    )
    # Linked documents have at least ``needed`` of these keys in common.  Each may leave its smallest
    # cells while they hold less than half of that; some common key is then left in a cell of both.
    needed = 1 + F.floor(F.ceil(F.col("n_shingles") * percent / 100) / 10)
    own = Window.partitionBy("doc_id")
    (
        counts.select("*", F.sum("n").over(own).alias("found"), F.sum("n").over(own.orderBy("n", "cell")).alias("upto"))
        .join(classes.select(F.col("head").alias("doc_id"), "n_shingles"), "doc_id")  # other copies go here
        .where((F.col("found") >= needed) & (2 * F.col("upto") >= needed))
        .select("doc_id", "n_shingles", "cell")
        .write.parquet(f"{work}/cells")
    )
    members = spark.read.parquet(f"{work}/cells")
    weights = members.groupBy("cell").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("size"))
    blocks = F.greatest(F.lit(1), F.ceil(2 * F.col("weight") / cell_shingles)).cast("int")
    blocks = F.when(F.col("weight") <= cell_shingles, 1).otherwise(blocks)
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.col("other")
    dealt = (
        members.join(weights.where("size > 1").select("cell", blocks.alias("blocks")), "cell")
        .select("doc_id", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("doc_id", "cell", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"))
    )
    # Texts travel, not their sets of hashes, which are larger and don't compress.
    # Both sides are sorted by document at every size, so that the join's needs grow with the texts alone.
    cells = texts.join(dealt.hint("merge"), "doc_id").groupBy("cell", "i", "j")
    stars = cells.applyInArrow(_stars(percent, shingle_words), "a long, b long")
    groups = connected_components(stars).withColumnRenamed("node", "head")
    classes = classes.join(groups, "head", "left").select("digest", F.coalesce("component", "head").alias("component_id"))
    return signatures.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )

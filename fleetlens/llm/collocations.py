"""Phrases whose words stand together more often than apart, mined from suffix subtrees.

Counting all phrases of up to four words takes the suffix tree of the corpus, cut off at that depth.  No
machine needs to hold it:

1. Vertical partitioning: word prefixes are dealt to groups, each with about a given amount of text.  A
   prefix that is too frequent for a group ("of the") is extended by its next word until its parts fit.
2. Every position's next four words, with equal ones counted together, go to the group of their prefix.
3. A group sorts them into the leaves of its subtree and reads the count of every phrase from the totals
   of the leaves below it.

The counts of the few prefixes that span groups are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.hashing import LOWER, mix, run_hashes, text_chunks, words
from fleetlens.sources.readers import shared_work_dir

DEPTH = 4
BREAKS = np.zeros(256, dtype=bool)  # characters that end a piece of text
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
OUTSIDE = BREAKS.copy()
OUTSIDE[[0x20, 0x09]] = True
BLOCK_WORDS = 500_000  # words whose suffixes a task sorts at a time


class _Block:
    """The words of some texts: languages, a dictionary of distinct words, and each word's entry in it."""

    def __init__(self, langs: list[str], parts: list[tuple]) -> None:
        lang, data, sizes, piece = (np.concatenate(column) for column in zip(*parts))
        parts.clear()  # they take as much memory as the block
        ends = np.concatenate(([0], np.cumsum(sizes)))
        found = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        self.langs, self.lang, self.words = langs, lang, found.dictionary
        code = found.indices.to_numpy() + 1  # 0 stands for the end of a piece
        self.leaves = np.zeros((DEPTH, len(code)), dtype=np.uint32)
        self.leaves[0] = code
        for k in range(1, DEPTH):
            follows = piece[k:] == piece[:-k]
            self.leaves[k, : len(code) - k][follows] = code[k:][follows]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """Blocks of about BLOCK_WORDS words from batches of (lang, text)."""
    langs, parts, held, pieces = {}, [], 0, 0
    for batch in batches:
        names = batch.column(0).to_pylist()
        for first, data, bounds in text_chunks(batch.column(1)):
            data = LOWER[data]
            starts, ends, firsts = words(data, bounds, OUTSIDE)
            if not len(starts):
                continue
            own = [langs.setdefault(name, len(langs)) for name in names[first : first + len(bounds) - 1]]
            text = np.repeat(np.arange(len(own)), np.diff(firsts))
            piece = np.cumsum(BREAKS[data])[starts] + text + pieces  # never the same for words of two pieces
            pieces = int(piece[-1]) + 1
            parts.append((np.array(own, dtype=np.int32)[text], data[~OUTSIDE[data]], ends - starts, piece))
            held += len(starts)
            if held >= BLOCK_WORDS:
                yield _Block(list(langs), parts)
                held = 0
    if parts:
        yield _Block(list(langs), parts)


def _word_hashes(dictionary: pa.Array) -> np.ndarray:
    """Hashes of the words of a large binary array, after a 0 for the end of a piece."""
    if not len(dictionary):
        return np.zeros(1, dtype=np.uint64)
    ends = np.frombuffer(dictionary.buffers()[1], dtype=np.int64)[dictionary.offset : dictionary.offset + len(dictionary) + 1]
    data = np.frombuffer(dictionary.buffers()[2], dtype=np.uint8)
    return np.concatenate((np.zeros(1, dtype=np.uint64), run_hashes(data, ends[:-1], ends[1:])))


def _lang_hash(lang: str) -> np.ndarray:
    """The hash that a language's prefixes start from, as an array of one."""
    name = f"lang {lang}".encode()
    return run_hashes(np.frombuffer(name, dtype=np.uint8), np.array([0]), np.array([len(name)]))


def _prefixes(salt: np.ndarray, hashes: np.ndarray, leaves: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the first word, the first two, and so on, of each leaf of a language."""
    prefix = salt
    for codes in leaves:
        prefix = mix(prefix * np.uint64(3) + hashes[codes])
        yield prefix


def _frequent(share: float):
    """Prefixes of fewer than DEPTH words that make up at least ``share`` of a block, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            salts = np.concatenate([_lang_hash(lang) for lang in block.langs])[block.lang]
            hashes, leaves, least = _word_hashes(block.words), block.leaves, share * len(block.lang)
            prefix = salts
            for k in range(DEPTH - 1):
                prefix = next(_prefixes(prefix, hashes, leaves[k : k + 1]))
                found, where, counts = np.unique(prefix, return_inverse=True, return_counts=True)
                often = counts >= least
                yield pa.RecordBatch.from_pydict({"prefix": found[often].view(np.int64), "n": counts[often]})
                kept = often[where]
                prefix, leaves = prefix[kept], leaves[:, kept]
            yield pa.RecordBatch.from_pydict({"prefix": pa.array([None], pa.int64()), "n": [len(block.lang)]})

    return run


def _sorted_leaves(leaves: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct leaves in order, each with the sum of its totals."""
    pair = lambda k: leaves[k].astype(np.uint64) << np.uint64(32) | leaves[k + 1]
    order = np.lexsort((pair(2), pair(0)))
    leaves = leaves[:, order]
    first = np.flatnonzero(np.concatenate(([True], (leaves[:, 1:] != leaves[:, :-1]).any(axis=0))))
    return leaves[:, first], np.add.reduceat(totals[order], first)


def _dealt(groups: int, split: np.ndarray):
    """Leaves of each block under the group of their prefix: its words, and the leaves as places in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            hashes = _word_hashes(block.words)
            for place, lang in enumerate(block.langs):
                own = block.leaves[:, block.lang == place]
                if not own.shape[1]:
                    continue
                leaves, totals = _sorted_leaves(own, np.ones(own.shape[1], dtype=np.int64))
                key, open_ = np.zeros(leaves.shape[1], dtype=np.uint64), np.ones(leaves.shape[1], dtype=bool)
                for prefix in _prefixes(_lang_hash(lang), hashes, leaves):
                    key[open_] = prefix[open_]
                    open_ &= np.isin(prefix, split)
                group = (key % np.uint64(groups)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                cuts = np.concatenate(([0], np.flatnonzero(np.diff(group[order])) + 1, [len(order)]))
                rows = []
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    part = leaves[:, order[a:b]]
                    used, codes = np.unique(np.append(part.ravel(), np.uint32(0)), return_inverse=True)
                    vocabulary = block.words.take(pa.array(used[1:].astype(np.int64) - 1))
                    codes = codes[:-1].astype(np.uint16 if len(used) <= 1 << 16 else np.uint32)
                    rows.append((int(group[order[a]]), lang, b"\n".join(vocabulary.to_pylist()), codes.tobytes(), totals[order[a:b]].astype("<u4").tobytes()))
                    if len(rows) == 64 or b == len(order):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.binary()])],
                            ["part", "lang", "words", "leaves", "totals"],
                        )
                        rows = []

    return run


def _subtree(min_count: int, split: np.ndarray):
    """Phrases of a group with their counts; phrases that span groups whatever their count here."""

    def run(group: pa.Table) -> pa.Table:
        lang = group.column("lang")[0].as_py()
        rows = group.select(["words", "leaves", "totals"])
        names = [name for own in rows.column("words") for name in own.as_py().split(b"\n")]
        found = pa.array(names, pa.large_binary()).dictionary_encode()
        place = found.indices.to_numpy().astype(np.uint32) + np.uint32(1)
        del names
        totals = np.concatenate([np.frombuffer(own.as_buffer(), dtype="<u4") for own in rows.column("totals")]).astype(np.int64)
        leaves, at, first = np.zeros((DEPTH, len(totals)), dtype=np.uint32), 0, 0
        for own, codes, counts in zip(*rows.columns):
            codes, size, n = codes.as_buffer(), own.as_py().count(b"\n") + 1, counts.as_buffer().size // 4
            codes = np.frombuffer(codes, dtype=np.uint16 if codes.size == 2 * DEPTH * n else np.uint32).reshape(DEPTH, n)
            leaves[:, at : at + n] = np.concatenate((np.zeros(1, dtype=np.uint32), place[first : first + size]))[codes]
            at, first = at + n, first + size
        leaves, totals = _sorted_leaves(leaves, totals)
        vocabulary = [None, *found.dictionary.to_pylist()]
        phrases, sizes, counts = [""], [0], [int(totals.sum())]
        spans = np.ones(leaves.shape[1], dtype=bool)
        changed = np.zeros(leaves.shape[1], dtype=bool)
        changed[0] = True
        for k, prefix in enumerate(_prefixes(_lang_hash(lang), _word_hashes(found.dictionary), leaves)):
            changed[1:] |= leaves[k, 1:] != leaves[k, :-1]
            nodes = np.flatnonzero(changed)
            below = np.add.reduceat(totals, nodes)
            spans &= np.isin(prefix, split)
            kept = (leaves[k, nodes] > 0) & ((below >= min_count) | spans[nodes])
            phrases += [b" ".join(vocabulary[c] for c in codes).decode() for codes in leaves[: k + 1, nodes[kept]].T.tolist()]
            sizes += [k + 1] * int(kept.sum())
            counts += below[kept].tolist()
        return pa.table({"lang": [lang] * len(phrases), "phrase": phrases, "size": pa.array(sizes, pa.int32()), "n": pa.array(counts, pa.int64())})

    return run


def phrase_counts(docs: DataFrame, min_count: int = 30, group_bytes: int = 12 << 20) -> DataFrame:
    """Every phrase of one to four words that a language has at least ``min_count`` times: (lang, phrase, size, n).

    ``docs`` needs a ``lang`` and a ``text``; other columns are ignored, repeated rows count each time.  A null
    language is ``und``, a null text is empty.  A-Z are read as lower case; words end at blanks and tabs, and
    no phrase crosses one of ``.,;:!?`` or a line break.  The row with an empty phrase and size 0 counts all
    words of the language.  A group gets the suffixes of about ``group_bytes`` of text.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    groups = max(1, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes))
    share = 1 / (8 * groups)  # a prefix may fill an eighth of a group
    prefixes = texts.mapInArrow(_frequent(share), "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    prefixes = prefixes.withColumn("all", F.sum(F.when(F.col("prefix").isNull(), F.col("n"))).over(Window.partitionBy()))
    # At most (DEPTH - 1) / share rows, 24 for each group.
    split = prefixes.where(F.col("prefix").isNotNull() & (F.col("n") >= share * F.col("all"))).select("prefix").collect()
    split = np.array([row.prefix for row in split], dtype=np.int64).view(np.uint64)
    dealt = texts.mapInArrow(_dealt(groups, split), "part long, lang string, words binary, leaves binary, totals binary")
    # One task for about one group, however large the input.
    found = dealt.repartition(groups, "part", "lang").groupBy("part", "lang").applyInArrow(_subtree(min_count, split), "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("size") == 0))


def collocations(docs: DataFrame, min_count: int = 30, swallowed_percent: int = 80, top: int = 2000, group_bytes: int = 12 << 20) -> DataFrame:
    """Each language's ``top`` phrases of two to four words by how firmly they hold together.

    A phrase of count a is cut after its first words into parts of counts l and r, and scores
    floor(2,000,000 a / (l + r)) at its weakest cut; of equal ones the first counts.  A phrase is left out if
    ``swallowed_percent`` or more of its occurrences could be those of one longer phrase that contains it.
    Returns (lang, rank, phrase, a, l, r, n, score), n being all words of the language; ties in score go to the
    more frequent phrase, then to the first in byte order.  See :func:`phrase_counts` for the texts.
    """
    spark, path = docs.sparkSession, f"{shared_work_dir(docs.sparkSession, 'collocations')}/counts"
    phrase_counts(docs, min_count, group_bytes).write.parquet(path)
    counts = spark.read.parquet(path)
    totals = counts.where("size = 0").select("lang", F.col("n").alias("all_words"))
    phrases = counts.where("size > 1").selectExpr("lang", "phrase", "n AS a", "size", "split(phrase, ' ') AS words")
    part = counts.where("size > 0").select("lang", "phrase", "n")
    cuts = (
        phrases.selectExpr("lang", "phrase", "a", "words", "size", "explode(sequence(1, size - 1)) AS k")
        .selectExpr("lang", "phrase", "a", "k", "array_join(slice(words, 1, k), ' ') AS first", "array_join(slice(words, k + 1, size - k), ' ') AS rest")
        .join(part.selectExpr("lang", "phrase AS first", "n AS l"), ["lang", "first"])
        .join(part.selectExpr("lang", "phrase AS rest", "n AS r"), ["lang", "rest"])
        # Counts times two million may pass 64 bits.
        .selectExpr("lang", "phrase", "a", "struct(CAST(2000000 * CAST(a AS DECIMAL(20, 0)) DIV (l + r) AS BIGINT) AS score, k, l, r) AS cut")
    )
    within = (
        phrases.where("size > 2")
        .selectExpr("lang", "a AS longer", "words", "size", "explode(sequence(2, size - 1)) AS m")
        .selectExpr("lang", "longer", "words", "m", "explode(sequence(1, size - m + 1)) AS at")
        .selectExpr("lang", "array_join(slice(words, at, m), ' ') AS phrase", "longer")
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut")).join(within, ["lang", "phrase"], "left")
    scored = scored.where(f"longer IS NULL OR 100 * longer < {swallowed_percent} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score")

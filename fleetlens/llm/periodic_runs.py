"""Periodic runs: stretches of words that repeat with a fixed period, found through Lyndon roots.

A run of period q holds a Lyndon word of length q that no longer Lyndon word starting there exceeds, under
the order of the words or under its reverse.  So it is enough to look at the longest Lyndon word at every
position under both orders:

1. Words that lie in a run of the wanted length also lie in a window of a few words that the text repeats.
   The windows are hashed for many texts at once; stretches without repeats need no further work.
2. The first phase of Baier's suffix sorting groups the positions of a stretch by their longest Lyndon
   word, in linear time and without sorting the suffixes.
3. Where the same Lyndon word follows itself, it is extended to both sides as far as words a period apart
   are equal (the longest common extension).  That gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.hashing import mix, run_hashes, text_chunks, words

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_groups(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the length of the longest Lyndon word starting there, and a number for that word.

    Groups of positions are taken from the greatest to the smallest.  Each position hands its group's word
    to the nearest position before it that is still waiting; those that get the same words form a new
    group just above their old one.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable") + 1  # position 0 stands before the text
    cuts = np.flatnonzero(np.diff(symbols[order - 1])) + 1
    members = [None, *(part.tolist() for part in np.split(order, cuts))]
    group = np.zeros(n + 2, dtype=np.int64)
    group[order] = np.repeat(np.arange(1, len(members)), [len(m) for m in members[1:]])
    group = group.tolist()
    length = [0] + [1] * (len(members) - 1)
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), 0]
    left, right = list(range(-1, n + 1)), list(range(1, n + 3))
    now = len(members) - 1
    while now:
        heirs, last, times = [], 0, 0
        for i in members[now]:
            if group[i] != now:
                continue  # it has moved to another group
            before, after = left[i], right[i]
            left[after], right[before] = before, after
            if before == last:
                times += 1
            else:
                if last:
                    heirs.append((last, times))
                last, times = before, 1
        if last:
            heirs.append((last, times))
        members[now] = None
        if len(heirs) > 1:
            heirs.sort(key=lambda h: -h[1])
        made = {}
        for i, times in heirs:
            old = group[i]
            new = made.get((old, times))
            if new is None:
                new = made[old, times] = len(members)
                members.append([])
                length.append(length[old] + times * length[now])
                above.append(above[old])
                below.append(old)
                below[above[old]] = above[old] = new
            members[new].append(i)
            group[i] = new
        now = below[now]
    group = np.array(group[1 : n + 1], dtype=np.int64)
    return np.array(length, dtype=np.int64)[group], group


def _extension(symbols: np.ndarray, a: int, b: int, step: int) -> int:
    """How many symbols from ``a`` and ``b`` on are equal, going right (step 1) or left (step -1)."""
    total, size = 0, 64
    while True:
        room = len(symbols) - max(a, b) if step > 0 else min(a, b) + 1
        take = min(size, room)
        if take <= 0:
            return total
        if step > 0:
            differs = symbols[a : a + take] != symbols[b : b + take]
        else:
            differs = symbols[a - take + 1 : a + 1][::-1] != symbols[b - take + 1 : b + 1][::-1]
        first = int(differs.argmax())
        if differs[first]:
            return total + first
        total, a, b, size = total + take, a + step * take, b + step * take, size * 2


def runs_of(symbols: np.ndarray, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``min_length`` symbols and ``min_repeats`` periods, sorted.

    With three periods or more, some Lyndon word of the run follows itself in it.
    """
    found = set()
    _, symbols = np.unique(symbols, return_inverse=True)
    for ordered in (symbols, -symbols):
        length, group = lyndon_groups(ordered)
        at = np.arange(len(symbols))
        follows = np.minimum(at + length, len(symbols) - 1)
        twice = (at + length < len(symbols)) & (group[follows] == group)
        before = np.maximum(at - length, 0)
        first = twice & ~((at >= length) & (group[before] == group))  # one look per row of equal words
        for i in np.flatnonzero(first).tolist():
            q = int(length[i])
            back = _extension(symbols, i - 1, i + q - 1, -1) if i else 0
            size = back + q + _extension(symbols, i, i + q, 1)
            if size >= max(min_length, min_repeats * q):
                found.add((i - back, size, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeated_stretches(hashes: np.ndarray, firsts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the stretches of words that lie in windows which their text has more than once."""
    n = max(len(hashes) - window + 1, 0)
    rolled = np.zeros(n, dtype=np.uint64)
    for k, weight in enumerate(mix(np.arange(1, window + 1, dtype=np.uint64)) | np.uint64(1)):
        rolled += hashes[k : k + n] * weight
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    inside = np.flatnonzero(text[:n] == text[window - 1 : window - 1 + n])
    rolled = mix(rolled[inside] + mix(text[inside].astype(np.uint64)))
    order = np.argsort(rolled)
    same = rolled[order[1:]] == rolled[order[:-1]]
    repeated = inside[np.unique(np.concatenate([order[1:][same], order[:-1][same]]))]
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + window, -1)
    covered = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
    starts, ends = np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(covered[:-1] & ~covered[1:])
    # Stretches of two texts may touch.
    cuts = firsts[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(hashes))])
    cuts = cuts[covered[cuts] & covered[cuts + 1]]
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


def _finder(min_length: int, min_repeats: int):
    # A run is longer than its period by at least this much, so each of its words is in a window that recurs.
    window = max(1, min_length - min_length // min_repeats)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, collapsed = [], [], []
            for _, data, bounds in text_chunks(batch.column(1)):
                starts, ends, firsts = words(data, bounds)
                hashes = run_hashes(data, starts, ends)
                found = [[] for _ in bounds[1:]]
                kept = np.zeros(len(hashes) + 1, dtype=np.int64)
                for a, b in zip(*(edge.tolist() for edge in _repeated_stretches(hashes, firsts, window))):
                    text = int(np.searchsorted(firsts, a, side="right")) - 1
                    for start, length, period in runs_of(hashes[a:b], min_length, min_repeats):
                        found[text].append({"start": a + start - int(firsts[text]), "length": length, "period": period})
                        kept[a + start + period] += 1
                        kept[a + start + length] -= 1
                kept = np.cumsum(kept[:-1]) == 0
                raw = data.tobytes()
                for k, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
                    own = raw[bounds[k] : bounds[k + 1]].split()
                    if found[k]:
                        own = [own[i] for i in np.flatnonzero(kept[a:b]).tolist()]
                    counts.append(b - a)
                    collapsed.append(b" ".join(own))
                runs += found
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    return run


def find_runs(docs: DataFrame, min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """The periodic runs of every text: (doc_id, n_words, runs, collapsed).

    ``docs`` needs an integer ``doc_id`` and a ``text``; other columns are ignored.  Every row gives one row,
    also with a null or repeated id; a null or blank text has no words and no runs.  A run (start, length,
    period, counted in words from 0) is as long as it can be, has ``min_length`` words or more, and repeats its
    smallest period at least ``min_repeats`` times (three or more); runs are sorted by start, then period.  ``collapsed`` is the
    text with one space between words and only the first period of each run.  Case matters.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        _finder(min_length, min_repeats),
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )

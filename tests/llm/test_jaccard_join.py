"""Near-duplicate groups equal those of a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fleetlens.llm import jaccard_join

SCHEMA = "doc_id long, text string, component_id string, key string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(text) for i, text, *_ in rows}
    head = {i: i for i in sets}

    def find(i):
        while head[i] != i:
            i = head[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 80 * len(a | b):
                x, y = find(i), find(j)
                head[max(x, y)] = min(x, y)
    return {i: (len(a), find(i)) for i, a in sets.items()}


def corpus(seed):
    """Made-up texts: families of near copies, a passage that many share, exact copies and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage = [word() for _ in range(40)]
    texts = [None, "", "  \n\t ", "one two", "ONE  two", "one two three", "a b c d e", "a b c d e", "é x\x0by", "x " * 3000]
    for size in [1] * 40 + [2, 3, 5, 40]:
        base = [word() for _ in range(rng.choice([12, 60, 150, 400]))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.3:
                copy = passage + copy
            texts += [" ".join(copy)] * rng.choice([1, 1, 1, 3])
    rng.shuffle(texts)
    return [(i * 3, t, "x", None) for i, t in enumerate(texts)]


@pytest.mark.parametrize("cell_shingles", [4_000_000, 2000])
def test_groups_equal_brute_force(spark, cell_shingles):
    rows = corpus(cell_shingles)
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), cell_shingles=cell_shingles)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows)


def test_empty_table(spark):
    assert jaccard_join.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("max_bits", [64, 1 << 14])
def test_signature_tree_with_shared_bits(monkeypatch, max_bits):
    monkeypatch.setattr(jaccard_join, "MAX_BITS", max_bits)
    rng = np.random.default_rng(5)
    sets = []
    for _ in range(30):
        base = rng.integers(0, 1 << 40, 60).astype(np.uint64)
        for _ in range(9):
            copy = base.copy()
            copy[: rng.integers(0, 12)] += np.uint64(1)
            sets.append(np.unique(copy))
    rows, heads = jaccard_join.SignatureTree(np.array([len(s) for s in sets]), sets, 80).groups()
    found = dict(zip(rows.tolist(), heads.tolist()))
    together = lambda i, j: i in found and j in found and found[i] == found[j]
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(a, sets[j]))
            if 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                assert together(i, j)
    assert all(heads[i] // 9 == rows[i] // 9 for i in range(len(rows)))


def test_passage_in_very_many_documents(spark):
    """A passage that all of 4,000 documents have must link none, and hide no near copy."""
    passage = "this notice stands in every text of the collection"
    texts = [(i, " ".join(f"w{i % 3600}x{k}" for k in range(30)) + f" {passage}" + " more" * (i >= 3600)) for i in range(4000)]
    rows = jaccard_join.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i % 3600 for i in range(4000)}

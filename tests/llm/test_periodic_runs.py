"""Runs and Lyndon words equal those of brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetlens.llm import periodic_runs


def brute_force(words, min_length, min_repeats):
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(min_length, min_repeats * q):
                    found.setdefault((start, i - start), q)  # a multiple of the smallest period is no run of its own
                start = i - q + 1
    return sorted(((start, size, q) for (start, size), q in found.items()), key=lambda run: (run[0], run[2]))


def sequence(rng):
    """Random symbols with planted repeats, some inside others."""
    out = []
    for _ in range(rng.randrange(1, 6)):
        part = rng.choices("abcd"[: rng.randrange(1, 5)], k=rng.randrange(1, 9))
        part = part * rng.randrange(1, 7) + part[: rng.randrange(len(part))]
        out += part * rng.randrange(1, 4)
    return out


def test_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(300):
        text = sequence(rng)[:40]
        length, group = periodic_runs.lyndon_groups(np.array([ord(c) for c in text]))
        lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        longest = [next(text[i:j] for j in range(len(text), i, -1) if lyndon(text[i:j])) for i in range(len(text))]
        assert length.tolist() == [len(w) for w in longest]
        assert len(set(zip(group.tolist(), map(tuple, longest)))) == len(set(group.tolist())) == len(set(map(tuple, longest)))


@pytest.mark.parametrize(("min_length", "min_repeats"), [(24, 3), (3, 3), (9, 4)])
def test_runs_equal_brute_force(min_length, min_repeats):
    rng = random.Random(2)
    for _ in range(300):
        text = sequence(rng)
        found = periodic_runs.runs_of(np.array([ord(c) for c in text]), min_length, min_repeats)
        assert found == brute_force(text, min_length, min_repeats)


def test_runs_of_texts(spark):
    rng = random.Random(3)
    plain = lambda n: ["w" + str(rng.randrange(10**6)) for _ in range(n)]
    texts = [None, "", " \n\t", "one", "x " * 5000, "É é\x0b" * 30, "a b c " * 12]
    texts += [" ".join(plain(rng.randrange(40)) + sequence(rng) * 3 + plain(rng.randrange(40)) + sequence(rng)) for _ in range(60)]
    texts += ["lead " + "the same few words again " * 8 + "and more"] * 2
    rows = [(i if i != 7 else None, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)
    found = {r.doc_id: r for r in periodic_runs.find_runs(docs.union(docs.where("doc_id = 4"))).collect()}
    assert len(found) == len(texts)
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        runs = brute_force(words, 24, 3)
        dropped = {k for start, size, q in runs for k in range(start + q, start + size)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
        assert (found[i].n_words, [tuple(r) for r in found[i].runs], found[i].collapsed) == (len(words), runs, kept)


def test_empty_table(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []

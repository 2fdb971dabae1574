"""Phrase counts and collocations equal those of a plain count over all texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetlens.llm import collocations

SCHEMA = "lang string, text string, phrase string, n int"


def plain_counts(rows):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    return counts, totals


def plain_collocations(rows, min_count, top):
    out = []
    counts, totals = plain_counts(rows)
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if " " in p and a >= min_count}
        ranked = []
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                l, r = found[" ".join(words[:k])], found[" ".join(words[k:])]
                cuts.append((2_000_000 * a // (l + r), k, l, r))
            if not any(f" {phrase} " in f" {p} " and p != phrase and 100 * b >= 80 * a for p, b in candidates.items()):
                score, _, l, r = min(cuts)
                ranked.append((-score, -a, phrase.encode(), phrase, l, r))
        for rank, (score, a, _, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase, -a, l, r, totals[lang], -score))
    return sorted(out)


def corpus():
    rng = random.Random(9)
    common = ["The", "of", "river", "stone", "é", "\U0001f469x", "a-b", "x\x0by", "in"]
    rows = [(None, None), ("en", ""), ("en", " \t\n.,"), ("en", "one"), (None, "over and over " * 50), ("de", "x " * 4000)]
    for lang in ("en", "fr", None):
        for _ in range(60):
            words = [rng.choice(common) if rng.random() < 0.7 else f"w{rng.randrange(300)}" for _ in range(rng.randrange(200))]
            words = ["New York City" if rng.random() < 0.03 else w for w in words]
            rows.append((lang, "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for w in words)))
    return [(lang, text, "x", 1) for lang, text in rows + rows[-3:]]


@pytest.mark.parametrize("group_bytes", [1 << 30, 2000])
def test_collocations_equal_plain_counts(spark, group_bytes, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = collocations.collocations(docs, min_count=5, top=200, group_bytes=group_bytes).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(rows, 5, 200)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []

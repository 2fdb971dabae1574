"""Edited copies of benchmark items, made up for the test, against the similarity of the edited passages themselves."""

from __future__ import annotations

import random

import pytest

from fleetlens.llm import decontaminate


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def edited(rng, words, edit, count):
    words = list(words)
    for _ in range(count):
        at = rng.randrange(len(words))
        words[at : at + (edit != "insert")] = [] if edit == "delete" else [f"new{rng.randrange(10**6)}"]
    return words


@pytest.fixture(params=["10MB", "-1"])
def broadcast_threshold(spark, request):
    """Joins by broadcast, and all joins by shuffle."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_edited_items_are_found(spark, broadcast_threshold):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [rng.choices(vocabulary, k=rng.choice([30, 50, 90, 200])) for _ in range(60)]
    docs, expected = [], {}
    for item_id, item in enumerate(items):
        for edit in ("replace", "insert", "delete"):
            for count in (1, 2, 3, 4):
                passage = edited(rng, item, edit, count)
                own, other = shingles(passage), shingles(item)
                if len(own & other) >= 0.8 * len(own | other):
                    expected[len(docs), item_id] = edit
                docs.append((len(docs), " ".join(rng.choices(vocabulary, k=rng.randrange(60)) + passage + rng.choices(vocabulary, k=40))))
    found = decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"),
    ).collect()
    missed = [edit for pair, edit in expected.items() if pair not in {(r.doc_id, r.item_id) for r in found}]
    total = {edit: list(expected.values()).count(edit) for edit in ("replace", "insert", "delete")}
    # A word left out at the very edge of an item leaves a foreign word in the window: some of those fall below 0.8.
    assert min(total.values()) > 50 and len(missed) == missed.count("delete") <= 0.05 * total["delete"], (total, missed)
    assert all(r.doc_id // 12 == r.item_id for r in found)  # nothing is found in the words around

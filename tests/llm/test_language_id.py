"""Held-out accuracy of language identification on made-up languages, and odd rows."""

from __future__ import annotations

import random

from fleetlens.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ei", "ung", "lo", "ver"], "cc": ["лю", "да", "ми", "сте"], "dd": ["que", "ão", "lo", "mi", "re"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(n)) + str(rng.randrange(99))


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    made = [(i, text(rng, lang := rng.choice("abcd") * 2, rng.randrange(5, 60)), lang, "x") for i in range(1200)]
    docs = spark.createDataFrame(made, SCHEMA)
    model = language_id.train(docs.where("doc_id < 800"))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert len(found) == 1200 and all(0 < r.score <= 1 for r in found.values())
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in made[800:]) >= 0.98 * 400
    accepted = [(found[i].lang_pred, lang) for i, _, lang, _ in made[800:] if found[i].accepted]
    assert len(accepted) > 300 and sum(a == b for a, b in accepted) >= 0.98 * len(accepted)


def test_odd_rows(spark):
    rng = random.Random(5)
    odd = [None, "", " \n", "123 ... 45", "x", "é", "日本語", "1" * 100_000, text(rng, "bb", 30_000)]
    rows = [(None if i % 2 else i, t, None if i == 4 else "aa" if i % 3 else "bb", "x") for i, t in enumerate(odd + odd)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = language_id.identify(docs, language_id.train(docs)).collect()
    assert len(found) == len(rows)
    assert sorted(r.lang_pred == "und" and r.score == 0 for r in found) == [False] * 8 + [True] * 10
    nothing = language_id.train(docs.where("lang = 'zz'"))
    assert {tuple(r)[1:] for r in language_id.identify(docs, nothing).collect()} == {("und", 0.0, False)}
    assert language_id.identify(docs.limit(0), nothing).collect() == []

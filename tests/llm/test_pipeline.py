"""Each stage of the corpus pipeline on rows without ids, with repeated ids and rows, and on an empty table.

All texts, among them the credentials, are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A folder with one benchmark item."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(60)))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, None, len(text or "")) for i, text, lang in rows], DOCS)


def texts(docs):
    return sorted(((r.doc_id, r.text, r.lang) for r in docs.collect()), key=str)


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "river", "stone", "walks", "is", "in", "paper"]) + "ab"[rng.randrange(2)] * rng.randrange(3) for _ in range(n))


def test_quality_keeps_rows_without_an_id(spark, root):
    good = [(None, prose(1), "en"), (None, prose(2), None), (3, prose(3), "en"), (3, prose(4), "en"), (3, prose(4), "en")]
    bad = [(None, "short", "en"), (None, None, None), (3, "", "en"), (5, "word " * 300, "en")]
    kept = corpus_pipeline.drop_low_quality(spark, table(spark, good + bad), root)
    assert texts(kept) == sorted(good, key=str) and kept.columns == table(spark, good).columns


def test_one_of_each_group_stays(spark, root):
    base = prose(5).split()
    near = " ".join([*base[:-1], "changed"])
    rows = [(None, " ".join(base), "en"), (None, near, "en"), (7, " ".join(base), "en"), (9, prose(6), "en"), (9, prose(6), "en"), (9, prose(7), "en")]
    rows += [(None, None, None), (None, prose(8), None)]
    kept = texts(corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), root))
    assert sum(text in (near, " ".join(base)) for _, text, _ in kept) == 1
    assert [row for row in kept if row[1] not in (near, " ".join(base))] == sorted([rows[3], *rows[5:]], key=str)


def test_leaks_go_whatever_their_id(spark, root):
    leak = f"{prose(9)} {' '.join(f'item{i}' for i in range(60))} {prose(10)}"
    clean = [(None, prose(11), "en"), (4, prose(12), "en"), (4, prose(12), "en"), (None, None, None)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, table(spark, [*clean, (None, leak, "en"), (4, leak, "en"), (6, leak, None)]), root)
    assert texts(kept) == sorted(clean, key=str)


def test_secrets_and_packing(spark, root):
    docs = table(spark, [(None, "password = hunter2x", "en"), (None, "password = hunter2x", "en"), (1, "plain", None), (2, None, None)])
    cleaned = corpus_pipeline.redact_secrets(spark, docs, root)
    assert texts(cleaned) == sorted([(None, "[ASSIGN]", "en")] * 2 + [(1, "plain", None), (2, None, None)], key=str)
    assert {r.n_chars for r in cleaned.collect()} == {8, 5, None} and cleaned.schema.fieldNames() == docs.schema.fieldNames()
    pieces = corpus_pipeline.pack_sequences(spark, cleaned, root).collect()
    assert len(pieces) == 4 and len({p.sequence_id for p in pieces}) == 1


def test_empty_table(spark, root):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), root).collect() == []

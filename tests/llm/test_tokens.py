"""Token ids, Simple-8b coding, token files and packing are exact round trips."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import packing, simple8b, token_files
from fleetlens.llm.tokens import TextEncoder, vocabulary_path

# Made-up texts that a cut between words or symbols could change.
ODD = [
    None, "", "  \n", "it's 's ,'s x'll 'llama DON'T can't've ''s '''t x''re 'S 'RE",
    "áb ́x —, = ̸ K K İstanbul ΑΣ Σ, ẞ", "<|endoftext|> x<|endoftext|>y <|startoftext|",
    "1234 a1b2 x--y__ \x1c\x85  k\x00 \x00,b", "日本語、テスト abc日本1 \U0001f469‍\U0001f469 ok",
]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def texts():
    rng = random.Random(3)
    made = [" ".join("".join(rng.choices("abcdeéß.,'1", k=rng.randint(1, 9))) for _ in range(rng.choice([3, 50, 4000]))) for _ in range(40)]
    return ODD + made + made[:5]


def test_encoder_equals_tokenizer(reference):
    rows = texts()
    for text, ids in zip(rows, TextEncoder(vocabulary_path()).encode(pa.array(rows)), strict=True):
        assert ids.tolist() == reference(text)


@pytest.mark.parametrize("top", [1, 2, 60_000, 1 << 32, 1 << 64])
def test_simple8b_round_trip(top):
    rng = np.random.default_rng(1)
    lists = [(rng.random(n) ** 8 * (top - 1)).astype(np.uint64) for n in (0, 1, 59, 0, 512, 513, 5000, 0)]
    found = simple8b.decode(simple8b.encode(lists), [len(values) for values in lists])
    assert all(np.array_equal(a, b) for a, b in zip(found, lists, strict=True))


def test_token_files_round_trip(spark, tmp_path, reference):
    rows = [(i * 7 % 53, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    token_files.write_token_files(docs, f"{tmp_path}/ids", vocabulary_path())
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{tmp_path}/ids").collect()}
    start = 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*reference(text), 2], dtype="<u4").tobytes()
        row = found.pop(doc_id)
        assert (row.start, row.n_tokens, bytes(row.ids), row.ids_crc32) == (start, len(ids) // 4, ids, zlib.crc32(ids))
        start += row.n_tokens
    assert not found


def test_packing_keeps_every_id_once(spark, reference):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    pieces = packing.pack_documents(docs, vocabulary_path(), capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
    for doc_id, text, _ in rows:
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == [*reference(text), 1] and {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256
    assert sum(p.length for p in pieces) > 0.9 * 256 * len(by_sequence)


def test_histogram_packing_places_every_length():
    rng = random.Random(8)
    histogram = {length: rng.choice([1, 3, 500]) for length in range(1, 2049, 7)} | {2048: 9, 1: 100_000}
    placed = defaultdict(int)
    for packs, pattern in packing.pack_histogram(histogram, 2048):
        assert sum(length * times for length, times in pattern) <= 2048
        for length, times in pattern:
            placed[length] += packs * times
    assert placed == histogram


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, vocabulary_path()).collect() == []
    token_files.write_token_files(none, f"{tmp_path}/none", vocabulary_path())
    assert token_files.read_token_files(spark, f"{tmp_path}/none").collect() == []

"""Quality, secrets, personal data, leaks, URLs, archives and chat on made-up rows, odd ones included.

All credentials, personal data and conversations here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from fleetlens.llm import chat, credentials, decontaminate, pii, quality, url_rules, warc
from fleetlens.llm.tokens import vocabulary_path

ODD = [None, "", " \n\t", "x", "word " * 5000]
DOCS = "doc_id long, text string, lang string, n int, start string"


def docs(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang if i % 7 else None, 1, "x") for i, t in enumerate(texts)], DOCS)


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "and", "river", "stone", "walks", "is", "in", "Green", "paper"]) + str(rng.randrange(9)) * (rng.random() < 0.5) for _ in range(n))


def test_quality_figures_equal_brute_force(spark):
    rng = random.Random(2)
    texts = ODD + [prose(rng, 300) for _ in range(10)] + ["a b c d e f g h " * 2 + "\nz\nz\nz", "<%%%> " * 200, "#### $$$$ &&&& " * 90]
    for row in quality.judge(docs(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
        assert tuple(row[1:6]) == expected
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert row.kept == (5 <= row.doc_id < 15)


def test_secrets_and_linked_parts(spark):
    key = "Ab1" * 12
    texts = ODD + [
        'api_key: "s3cretvalue" and token=abc', f"user = maria {key} at https://db.example.com", f"alone {key} here",
        f"user = maria {'far ' * 200} {key}", "id AKIA" + "Q7" * 8, "0af3" * 6, "é password = hunter2x", "1 " * 20_000 + "secret:abcdef",
    ]
    frame = docs(spark, texts)
    found = {r.doc_id: r for r in credentials.scan(frame).collect()}
    kinds = lambda spans: sorted(s.kind for s in spans)
    assert [kinds(found[i].base) for i in range(5, 13)] == [["assign"], [], [], [], ["access"], ["hex"], ["assign"], ["assign"]]
    assert [kinds(found[i].linked) for i in range(5, 9)] == [[], ["account", "endpoint", "key"], [], []]
    assert all(texts[i][s.start : s.end] == s.text for i, r in found.items() for s in [*r.base, *r.linked])
    cleaned = {r.doc_id: r for r in credentials.redact(frame).collect()}
    assert len(cleaned) == len(texts) and cleaned[11].text == "é [ASSIGN]" and cleaned[7].text == texts[7]
    assert [cleaned[i].text for i in range(5)] == ODD
    repeated = frame.selectExpr("CAST(NULL AS BIGINT) AS doc_id", "text", "lang").where("text LIKE 'é%'")
    assert [r.text for r in credentials.redact(repeated.union(repeated)).collect()] == ["é [ASSIGN]"] * 2


def test_personal_data(spark):
    full = ["mail a.b@mail.example.com now", "from 10.0.0.255 or 10.0.0.256", "card 4736 9625 7309 9581", "call +1 (017) 555-7713."]
    plain = [f"order {i * 7919} of {i} pieces" for i in range(30)]
    texts = ODD + full + plain + ["a" * 50_000, "1 2 " * 20_000, "a@" * 5000]
    found = {r.doc_id: r for r in pii.find_personal_data(docs(spark, texts)).collect()}
    luhn = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed("4736962573099581")))) % 10 == 0
    assert [[s.kind for s in found[i].base] for i in range(5, 9)] == [["email"], ["ip"], ["card"] * luhn, ["phone"]]
    assert not any(found[i].base or found[i].judged for i in [*range(5), *range(9, 39)])


def test_loosened_personal_data_in_held_out_texts(spark):
    """Made-up contacts: most texts hold full formats to learn from, some only loosened ones."""
    rng = random.Random(11)
    number = lambda k: "".join(rng.choices("0123456789", k=k))
    lead = lambda: rng.choice(["call", "see", "id", "from", "or"])  # the words around tell little here, the formats more
    learn = [f"{prose(rng, 20)} {lead()} +{rng.randrange(1, 99)} {number(3)} {number(7)} {prose(rng, 9)} {lead()} a{i}.b@box{i}.example.org now" for i in range(300)]
    learn += [f"{prose(rng, 20)} {lead()} {number(4)}-{number(4)} of {number(8)} pieces made on 2026-10-{rng.randrange(10, 28)}" for i in range(300)]
    spelled = [f"{prose(rng, 20)} write to john{i} at example{i} dot com please" for i in range(20)]
    bare = [f"{prose(rng, 20)} call {rng.randrange(10, 99)} {number(3)} {number(7)} or write" for i in range(20)]
    plain = [f"{prose(rng, 20)} part {number(4)}-{number(4)} of {number(8)} pieces" for i in range(40)]
    texts = learn + spelled + bare + plain
    rows = docs(spark, texts)
    found = {r.doc_id: r for r in pii.find_personal_data(rows.union(rows.where("doc_id = 600"))).collect()}
    judged = [len(found[i].judged) for i in range(600, 680)]
    assert not any(found[i].base for i in range(600, 680))
    assert sum(map(bool, judged[:20])) >= 18 and sum(map(bool, judged[20:40])) >= 18 and sum(judged[40:]) <= 4
    assert all(texts[i][s.start : s.end] == s.text for i, r in found.items() for s in r.judged)


def test_rare_personal_data_among_many_numbers(spark):
    """Made-up phone numbers: 25 examples among 300,000 ordinary numbers are enough to find another one."""
    numbers = [" of ".join(str(10_000_000 + 7919 * (1000 * i + k)) for k in range(1000)) for i in range(300)]
    phones = [f"call +{i} 017 {5550000 + 13 * i} now" for i in range(20, 45)]
    found = {r.doc_id: r for r in pii.find_personal_data(docs(spark, ["call 49 018 5557713 now", *phones, *numbers])).collect()}
    assert [s.text for i in range(326) for s in found[i].judged] == ["49 018 5557713"]


def test_leaks_are_found_and_clean_texts_left(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    passage = lambda n: " ".join(rng.choices(words, k=n))
    items = [passage(40) for _ in range(20)]
    edited = items[1].split()
    edited[0] = "changed"
    texts = ODD + [f"{passage(100)} {items[0].upper()}! {passage(50)}", items[2], " ".join(edited), passage(200), items[3][:120] + passage(90)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "two words")], "item_id long, text string")
    found = decontaminate.find_leaks(docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(5, 0), (6, 2), (7, 1)}
    assert decontaminate.find_leaks(docs(spark, texts), benchmark.limit(0)).collect() == []


def test_near_copies_of_items_that_share_a_passage(spark):
    words = [f"w{i}" for i in range(400)]
    shared = words[:100]
    items = [" ".join(shared + words[100 + 15 * i : 115 + 15 * i]) for i in range(10)]
    edited = items[3].split()
    edited[30] = edited[60] = "changed"
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_leaks(docs(spark, [" ".join(edited), items[5]]), benchmark).collect()}
    assert abs(found[0, 3] - 101 / 121) < 1e-9 and found[1, 5] == 1


def test_repeated_benchmark_rows(spark):
    words = [f"w{i}" for i in range(400)]
    cut = lambda a, b: " ".join(words[a:b])
    rows = [(1, cut(0, 40)), (1, cut(0, 40)), (2, cut(50, 90)), (2, cut(100, 140)), (3, cut(100, 140))]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    texts = [f"{cut(200, 300)} {cut(a, a + 40)} {cut(300, 400)}" for a in (0, 50, 100)]
    found = {(r.doc_id, r.item_id, r.similarity) for r in decontaminate.find_leaks(docs(spark, texts), benchmark).collect()}
    assert found == {(0, 1, 1.0), (1, 2, 1.0), (2, 2, 1.0), (2, 3, 1.0)}


def test_url_verdicts(spark):
    urls = [None, "", "no scheme", "https://A.Example.ORG/es/1?x=/y", "http://example.org/en/12#t", "http://x.com/de/1", "http://x.com", "http://badorg/es/"]
    urls += [f"http://casino-{i}.net/win/{i}" for i in range(5)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]
    examples = [(f"http://casino-{i}.com/a", True) for i in range(50)] + [(f"http://news-{i}.com/a", False) for i in range(50)]
    labelled = spark.createDataFrame(examples, "url string, blocked boolean")
    found = {r.page_id: r for r in url_rules.judge_urls(pages, rules, labelled).collect()}
    assert [found[i].rule for i in range(8)] == [None, None, None, "example.org/es/", "org/", "com/de/", None, None]
    assert (found[3].host, found[3].path, found[6].path) == ("a.example.org", "/es/1", "")
    assert [found[i].verdict for i in range(13)] == ["allow"] * 3 + ["block", "allow", "block", "allow", "allow"] + ["block"] * 5


def test_rules_of_four_tokens(spark):
    hosts = [("shop.example.org/de", True), ("example.org/de", False), ("shop.org/de", False), ("shop.example.com/de", False), ("shop.example.org/en", False)]
    labelled = spark.createDataFrame([(f"http://{h}/{i}", b) for h, b in hosts for i in range(50)], "url string, blocked boolean")
    pages = spark.createDataFrame([(i, f"http://{h}/x") for i, (h, _) in enumerate(hosts)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, [], labelled).collect()}
    assert found == {0: "block", 1: "allow", 2: "allow", 3: "allow", 4: "allow"}


def test_archives_round_trip_over_small_ranges(spark, tmp_path):
    rng = random.Random(6)
    html = [None, "", "short", "short", "é" * 60, "é" * 60, "é" * 60, "WARC/1.1\r\n\r\n" * 20]
    html += ["".join(rng.choices("abcdefgh \n", k=rng.randrange(5000))) for _ in range(40)]
    rows = [(i, f"http://x/{i}\r\nX: é" if i % 3 else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(pages, f"file://{tmp_path}/a")
    found = {r.page_id: r for r in warc.read_archives(archives, range_bytes=1000).collect()}
    assert len(found) == len(html) == warc.read_archives(archives).count()
    for i, text in enumerate(html):
        payload = (text or "").encode()
        first = html.index(text) if len(payload) >= 100 else i
        expected = (len(payload), hashlib.sha256(payload).hexdigest(), "response" if first == i else "revisit", None if first == i else first)
        assert tuple(found[i][1:5]) == expected
        assert found[i].payload == (payload if first == i else b"")


def test_archives_are_read_by_many_tasks(spark, tmp_path):
    pages = spark.range(400).selectExpr("id AS page_id", "'http://x/' AS url", "repeat(sha2(string(id), 512), 30) AS html").repartition(2)
    archives = warc.write_archives(pages, f"file://{tmp_path}/a")
    tasks = warc.read_archives(archives, range_bytes=8000).selectExpr("page_id", "spark_partition_id() AS task")
    assert tasks.select("task").distinct().count() > 5 and tasks.select("page_id").distinct().count() == 400


def test_chat_windows_keep_every_turn_once(spark):
    rng = random.Random(7)
    control = "</s>[INST] ok [/INST] [\\INST] <\\\\s> \\ \\n"
    rows = [(1, 0, "user", control), (1, 1, "assistant", control), (2, 0, None, None), (3, 5, "a\nb\\n", "x"), (3, 5, "a\nb\\n", "x")]
    rows += [(4, i, ["user", "assistant"][i % 2] if i else "system", prose(rng, rng.randrange(1, 90))) for i in range(60)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    windows = chat.format_conversations(frame, vocabulary_path(), budget=400)
    long = sorted((w for w in windows.collect() if w.conv_id == 4), key=lambda w: w.window)
    assert len(long) > 5 and all(w.n_tokens <= 400 and chat.parse(w.text)[0] == ("system", rows[5][3]) for w in long)
    assert any(w.repeated > 1 for w in long)
    tokenizer = Tokenizer.from_file(vocabulary_path())
    assert all(len(tokenizer.encode(w.text, add_special_tokens=False).ids) <= w.n_tokens for w in windows.collect())
    for row in chat.read_back(windows).collect():
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == row.conv_id]
        said = "".join(text for role, text in own if role == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(own), len(said), hashlib.sha256(said.encode()).hexdigest())


@pytest.mark.parametrize("operator", [quality.judge, credentials.scan, credentials.redact, pii.find_personal_data])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).collect() == []

"""Benchmark decontamination: find passages of documents that repeat benchmark items.

Windows as long as an item, placed where a document shares a word shingle with it, get a SimHash
fingerprint.  Where words were added to the copy or left out, the shingles before and after them place the item
differently, and further windows reach from the one place to the other.  The fingerprints are split into one block more than the Hamming radius; a window within
the radius of its item agrees with it in at least one block, so comparing blocks loses none of them.
Each candidate is then checked exactly: the weight of the shingles that the window and the item
have in common, against the weight of all.  Items that share shingles are also compared with all weights
alike: next to shingles that weigh little, a few changed words would outweigh a long match.  Everything is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.readers import shared_work_dir

BITS = 64
RADIUS = 20  # expected distance at similarity 0.8 is about 10 of 64 bits, with a deviation of 3
SHINGLE = 5
FILTER_LONGS = 1 << 17  # 1 MB


def _shingled(texts: DataFrame, *keys: str) -> DataFrame:
    """(keys, shingles): hashes of the text's runs of five words, in order; shorter texts have no row."""
    joined = "zip_with({0}, slice({1}, {2}, size({1})), (a, b) -> xxhash64(a, b))"
    return (
        texts.selectExpr(*keys, r"array_remove(split(lower(coalesce(text, '')), r'[^\p{L}\p{N}]+'), '') AS words")
        .where(f"size(words) >= {SHINGLE}")
        .selectExpr(*keys, "transform(words, w -> xxhash64(w)) AS one")
        .selectExpr(*keys, "one", f"{joined.format('one', 'one', 2)} AS two")
        .selectExpr(*keys, "one", f"{joined.format('two', 'two', 3)} AS four")
        # The last four entries have run past the end.
        .selectExpr(*keys, f"slice({joined.format('four', 'one', 5)}, 1, size(one) - {SHINGLE - 1}) AS shingles")
    )


def _fingerprint(shingles: str) -> str:
    """SQL for the SimHash of an array of weighted shingles (hash, weight): one bit per position's sign."""
    return f"""aggregate(sequence(0, {BITS - 1}), 0L, (f, b) -> f | shiftleft(CAST(aggregate({shingles}, 0D,
        (a, s) -> a + CASE WHEN shiftright(s.hash, b) & 1 = 1 THEN s.weight ELSE -s.weight END) > 0 AS BIGINT), b))"""


def _blocks(fingerprint: str) -> str:
    """SQL for the blocks of a fingerprint, each with its number."""
    edges = [BITS * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    cut = [f"{k} * 256 + (shiftrightunsigned({fingerprint}, {a}) & {(1 << b - a) - 1})" for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    return f"array({', '.join(cut)})"


def _filter(hashes: DataFrame) -> DataFrame:
    """One row with a bit array of fixed size, in which the last bits of each of ``hashes`` (hash) name a bit that is set.

    It holds ``FILTER_LONGS`` numbers of 64 bits however many hashes there are; more of them only let more others pass.
    """
    bits = hashes.groupBy((F.shiftright("hash", 6).bitwiseAND(FILTER_LONGS - 1)).alias("id")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(hash & 63 AS INT)))").alias("bits")
    )
    every = hashes.sparkSession.range(FILTER_LONGS).join(bits, "id", "left").selectExpr("struct(id, coalesce(bits, 0L) AS bits) AS part")
    return every.agg(F.sort_array(F.collect_list("part")).getField("bits").alias("bits"))


def _between(starts: DataFrame, similarity: float) -> DataFrame:
    """``starts`` (hit_doc, item_key, length, start), and the windows between any two of the same document and item.

    Two starts lie apart by the words that the passage has more or less than the item.  They are paired up to the
    number that ``similarity`` allows, each by its distance, so the pairs of an item grow with its length only.
    """
    most = f"CAST(length * {1 / similarity - 1} AS INT)"
    later = starts.selectExpr("hit_doc", "item_key", "start AS later")
    pairs = (
        starts.where(f"{most} > 0")
        .selectExpr("*", f"explode(sequence(1, {most})) AS apart")
        .withColumn("later", F.col("start") + F.col("apart"))
        .join(later, ["hit_doc", "item_key", "later"])
    )
    longer = pairs.selectExpr("hit_doc", "item_key", "length + apart AS length", "start")
    shorter = pairs.selectExpr("hit_doc", "item_key", "length - apart AS length", "later AS start")
    return starts.unionByName(longer).unionByName(shorter)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that repeat items of ``benchmark`` (item_id, text).

    Returns (doc_id, item_id, similarity), one row for each document and item whose best window reaches
    ``similarity``: the weight of common 5-word shingles over that of all in the window and the item.
    A shingle weighs less the more items have it; the share of common shingles by mere number counts if it
    is higher.  Case and punctuation don't matter.  Items and documents of fewer than five words, null ones
    included, never match.  A repeated item counts once, and one with several texts matches by any of them.
    A bit array of fixed size keeps nearly all shingles that no item has out of the join with the benchmark.
    """
    spark, work = docs.sparkSession, shared_work_dir(docs.sparkSession, "decontaminate")
    # Items are told apart by text, so that repeated rows count once and an id may have several texts.
    named = benchmark.selectExpr("sha2(text, 256) AS item_key", "item_id", "text")
    items = _shingled(named.select("item_key", "text").distinct(), "item_key").selectExpr("item_key", "posexplode_outer(shingles) AS (place, hash)")
    held = items.groupBy("hash").agg((1 / F.count_distinct("item_key")).alias("weight"))
    items.join(held, "hash").groupBy("item_key").agg(
        F.sort_array(F.collect_list(F.struct("place", "hash", "weight"))).alias("item")
    ).write.parquet(f"{work}/items")
    weighted = spark.read.parquet(f"{work}/items")
    placed = weighted.selectExpr("item_key", "size(item) AS length", "inline(item)").drop("weight")

    # No row is empty; the outer form only keeps the optimizer from hashing again to filter out empty ones.
    shingled = _shingled(docs, "doc_id")
    bits = _filter(placed.select("hash").distinct()).scalar()
    may_match = F.get(bits, F.shiftright("hash", 6).bitwiseAND(FILTER_LONGS - 1).cast("int")).bitwiseAND(F.expr("shiftleft(1L, CAST(hash & 63 AS INT))")) != 0
    hits = shingled.selectExpr("doc_id", "posexplode_outer(shingles) AS (at, hash)").where(may_match).join(placed, "hash")
    # A window starts where the item would if the shared shingle stood at the same place in both.
    starts = hits.selectExpr("doc_id AS hit_doc", "item_key", "length", "at - place AS start").distinct()
    starts.write.parquet(f"{work}/starts")
    windows = _between(spark.read.parquet(f"{work}/starts"), similarity).groupBy("hit_doc").agg(
        F.collect_list(F.struct("item_key", "start", "length")).alias("windows")
    )
    texts = docs.select("doc_id", "text").join(windows, F.col("doc_id") == F.col("hit_doc"))
    cut = (
        _shingled(texts, "doc_id", "windows")
        .selectExpr("doc_id", "shingles", "explode_outer(windows) AS w")
        .selectExpr("doc_id", "w.item_key", "slice(shingles, greatest(w.start, 0) + 1, w.length + least(w.start, 0)) AS passage")
    )
    # Both steps are written out, so that the arrays and fingerprints are worked out once per window.
    cut.join(weighted, "item_key").selectExpr(
        "doc_id",
        "item_key",
        "item",
        """transform(passage, h -> struct(h AS hash,
            coalesce(get(filter(item, s -> s.hash = h), 0).weight, 1D) AS weight)) AS passage""",
    ).write.parquet(f"{work}/passages")
    pairs = spark.read.parquet(f"{work}/passages")
    unweighted = pairs.where("exists(item, s -> s.weight < 1)").selectExpr(
        "doc_id",
        "item_key",
        "transform(item, s -> struct(s.place AS place, s.hash AS hash, 1D AS weight)) AS item",
        "transform(passage, s -> struct(s.hash AS hash, 1D AS weight)) AS passage",
    )
    pairs.unionByName(unweighted).selectExpr(
        "*", f"{_fingerprint('passage')} AS window_print", f"{_fingerprint('item')} AS item_print"
    ).write.parquet(f"{work}/fingerprints")
    near = spark.read.parquet(f"{work}/fingerprints").where(f"arrays_overlap({_blocks('window_print')}, {_blocks('item_print')})").where(
        f"bit_count(window_print ^ item_print) <= {RADIUS}"
    )
    total = "aggregate({0}, 0D, (a, s) -> a + s.weight)"
    common = "filter(passage, p -> exists(item, s -> s.hash = p.hash))"
    return (
        near.selectExpr("doc_id", "item_key", f"{total.format(common)} AS common", f"{total.format('passage')} + {total.format('item')} AS both")
        .selectExpr("doc_id", "item_key", "common / (both - common) AS similarity")
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_key")
        .agg(F.max("similarity").alias("similarity"))
        .join(named.select("item_key", "item_id").distinct(), "item_key")
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )

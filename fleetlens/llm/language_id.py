"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its subwords, the runs of two to four bytes inside a word or at
its edge, hashed to a fixed number of buckets.  A linear layer with softmax turns the mean into a
probability for each language.  Embeddings and layer are trained together by stochastic gradient descent
on a sample of labelled texts.  Texts kept out of the training calibrate the probabilities and set the
least one at which a language is accepted.

After training, embeddings and layer collapse into one table of a score per bucket and language, so
reading a text takes one look-up per distinct subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.hashing import LOWER, text_chunks

BITS = 15  # log2 of the number of buckets
SIZES = (2, 3, 4)  # bytes of a subword
PICKED = 256  # subwords, spread evenly over the text, that training sees of a text
PLAIN = LOWER.copy()
PLAIN[[c for c in range(128) if not chr(c).isalpha()]] = 0x20


@dataclass(frozen=True)
class LanguageModel:
    """Scores per subword bucket and language, their offsets, and the least accepted probability."""

    languages: list[str]
    table: np.ndarray
    offsets: np.ndarray
    threshold: float


def _subwords(texts: pa.Array) -> Iterator[np.ndarray]:
    """The buckets of each text's subwords, one size after the other."""
    for _, data, bounds in text_chunks(texts):
        data = PLAIN[data].astype(np.uint32)
        gap = data == 0x20
        found = []
        for size in SIZES:
            n = max(len(data) - size + 1, 0)
            value, open_ = np.zeros(n, dtype=np.uint32), ~(gap[:n] & gap[size - 1 : size - 1 + n])
            for k in range(size):
                value |= data[k : k + n] << np.uint32(8 * k)
                if 0 < k < size - 1:
                    open_ &= ~gap[k : k + n]
            value = (value + np.uint32(size)) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
            found.append(((value * np.uint32(0x85EBCA77)) >> np.uint32(32 - BITS), open_))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            parts = [(value[a : max(a, b - size + 1)], open_[a : max(a, b - size + 1)]) for size, (value, open_) in zip(SIZES, found)]
            yield np.concatenate([value[kept] for value, kept in parts])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, picked = [], []
        for lang, found in zip(batch.column(0).to_pylist(), _subwords(batch.column(1))):
            if len(found):
                langs.append(lang)
                picked.append(found[np.linspace(0, len(found) - 1, PICKED).astype(np.int64)].astype("<u2").tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(picked, pa.binary())], ["lang", "subwords"])


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _descend(subwords: np.ndarray, labels: np.ndarray, n_labels: int, epochs: int, width: int, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and softmax layer; returns their product and the layer's offsets."""
    rng = np.random.default_rng(13)
    embeddings = rng.normal(0, 0.1, (1 << BITS, width)).astype(np.float32)
    layer, offsets = np.zeros((n_labels, width), dtype=np.float32), np.zeros(n_labels, dtype=np.float32)
    batch = 32
    steps, step = epochs * -(-len(labels) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            own = order[at : at + batch]
            ids = subwords[own]
            mean = embeddings[ids].mean(axis=1)
            error = _softmax(mean @ layer.T + offsets)
            error[np.arange(len(own)), labels[own]] -= 1
            speed = rate * (1 - step / steps)
            back = error @ layer * (speed / ids.shape[1])
            layer -= speed / len(own) * error.T @ mean
            offsets -= speed / len(own) * error.sum(axis=0)
            np.subtract.at(embeddings, ids.ravel(), np.repeat(back, ids.shape[1], axis=0))
            step += 1
    return embeddings @ layer.T, offsets


def train(labelled: DataFrame, texts_per_language: int = 1500, precision: float = 0.99, epochs: int = 12) -> LanguageModel:
    """Learn the languages of ``labelled`` (doc_id, text, lang) from about ``texts_per_language`` texts of each.

    Rows without a text, a language or any subword teach nothing.  The number of different languages must be
    small.  A quarter of the sample is kept out of the training: it scales the scores so that probabilities
    are as likely as they say, and sets the threshold, the least probability from which on ``precision`` of the
    texts are recognised.  With no usable row the model knows no language.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    shares = {row.lang: min(1.0, texts_per_language / row["count"]) for row in usable.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModel([], np.zeros((1 << BITS, 0), dtype=np.float32), np.zeros(0, dtype=np.float32), 1.0)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = usable.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")
    rows = sorted((row.lang, bytes(row.subwords)) for row in sample.mapInArrow(_examples, "lang string, subwords binary").collect())
    if not rows:
        return LanguageModel([], np.zeros((1 << BITS, 0), dtype=np.float32), np.zeros(0, dtype=np.float32), 1.0)
    languages, labels = np.unique([lang for lang, _ in rows], return_inverse=True)
    subwords = np.frombuffer(b"".join(picked for _, picked in rows), dtype="<u2").reshape(len(rows), PICKED).astype(np.int64)
    kept_out = np.arange(len(rows)) % 4 == 3
    table, offsets = _descend(subwords[~kept_out], labels[~kept_out], len(languages), epochs, width=16, rate=2.0)
    threshold = 0.0
    if kept_out.any():
        scores, right = table[subwords[kept_out]].mean(axis=1) + offsets, labels[kept_out]
        loss = lambda scale: -np.log(_softmax(scores * scale)[np.arange(len(right)), right] + 1e-9).mean()
        scale = min(np.geomspace(0.1, 10, 41), key=loss)
        table, offsets, scores = table * scale, offsets * scale, _softmax(scores * scale)
        order = np.argsort(-scores.max(axis=1))
        hits = np.cumsum(scores.argmax(axis=1)[order] == right[order]) >= precision * np.arange(1, len(order) + 1)
        threshold = float(scores.max(axis=1)[order][np.flatnonzero(hits)[-1]]) if hits.any() else 1.0
    return LanguageModel(languages.tolist(), table.astype(np.float32), offsets.astype(np.float32), threshold)


def _identifier(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for found in _subwords(batch.column(1)):
                total = np.bincount(found, minlength=1 << BITS).astype(np.float32) @ model.table
                chances = _softmax((total / max(1, len(found)) + model.offsets)[None])[0]
                best = int(chances.argmax())
                names.append(model.languages[best])
                scores.append(float(chances[best]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "readable", "lang", "score"])

    return run


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: (doc_id, lang_pred, score, accepted).

    ``docs`` needs an integer ``doc_id`` and a ``text``; other columns are ignored.  Every row gives one row, also
    with a null or repeated id.  ``score`` is the probability of the predicted language, ``accepted`` whether it
    reaches the model's threshold.  Null texts and texts without a letter are ``und`` with score 0, as are all
    texts if the model knows no language.
    """
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"), readable.alias("readable"))
    if not model.languages:
        return texts.selectExpr("doc_id", "'und' AS lang_pred", "0D AS score", "false AS accepted")
    found = texts.mapInArrow(_identifier(model), "doc_id long, readable boolean, lang string, score double")
    return found.select(
        "doc_id",
        F.when(F.col("readable"), F.col("lang")).otherwise("und").alias("lang_pred"),
        F.when(F.col("readable"), F.col("score")).otherwise(0.0).alias("score"),
        (F.col("readable") & (F.col("score") >= model.threshold)).alias("accepted"),
    )

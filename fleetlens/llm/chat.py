"""Chat formatting: conversations as training texts within a token budget, with a loss mask.

A long conversation is cut into windows at turns.  Every window starts with the conversation's system
turn and repeats the last few turns before it as history; the loss mask covers only assistant texts that
no earlier window has covered.  Rows are streamed in order, so memory holds one window, however long a
conversation is.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tokens import encoder

# Control strings of the template.  Inside texts each gets a backslash after its first character, and
# one more if it has some there already, so removing one backslash restores the text.
CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
TURN = re.compile(r"\[INST\](.*?)\n(.*?)\[/INST\]|<s>(.*?)</s>", re.DOTALL)
WINDOW = "conv_id long, window long, text string, repeated int, loss array<struct<start: int, end: int>>, n_tokens long"


class Turn(NamedTuple):
    role: str
    text: str
    n_tokens: int


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def marked(role: str, text: str) -> str:
    """One turn in the template's marks."""
    if role == "assistant":
        return f"<s>{escape(text)}</s>"
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"[INST]{name}\n{escape(text)}[/INST]"


def render(turns: list[Turn], repeated: int) -> tuple[str, list[dict]]:
    """The text of a window, and the spans of its assistant texts after the first ``repeated`` turns."""
    parts, loss, at = [], [], 0
    for i, turn in enumerate(turns):
        part = marked(turn.role, turn.text)
        if turn.role == "assistant" and i >= repeated:
            loss.append({"start": at + len("<s>"), "end": at + len(part) - len("</s>")})
        parts.append(part)
        at += len(part)
    return "".join(parts), loss


def parse(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a window's turns."""
    turns = []
    for match in TURN.finditer(text):
        if match[3] is not None:
            turns.append(("assistant", unescape(match[3])))
        else:
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(match[1]))
            turns.append((role, unescape(match[2])))
    return turns


def _windows(turns: Iterator[Turn], budget: int, history_turns: int, history_share: float) -> Iterator[tuple[list[Turn], int]]:
    """Cut one conversation: each window's turns, and how many of them are repeated."""
    system: list[Turn] = []
    window: list[Turn] = []
    repeated = total = 0  # total: prefix sum of the window's tokens
    for i, turn in enumerate(turns):
        if total + turn.n_tokens > budget and len(window) > repeated:
            yield window, repeated
            room = min(budget * history_share, budget - turn.n_tokens - sum(t.n_tokens for t in system))
            history: list[Turn] = []
            for past in reversed(window[len(system) :][-history_turns:] if history_turns else []):
                room -= past.n_tokens
                if room < 0:
                    break
                history.insert(0, past)
            window = system + history
            repeated, total = len(window), sum(t.n_tokens for t in window)
        window.append(turn)
        total += turn.n_tokens
        if i == 0 and turn.role == "system":
            system = [turn]
    if len(window) > repeated:
        yield window, repeated


def _format(vocabulary: str, budget: int, history_turns: int, history_share: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Turn]]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            turns = list(zip(*(c.to_pylist() for c in batch.columns)))
            # Counted with its marks.  Turns meet at two symbols, which take two tokens at most, so counts add up.
            counts = map(len, encode(pa.array([marked(role, text) for _, role, text in turns], pa.string())))
            for (conv_id, role, text), n in zip(turns, counts):
                yield conv_id, Turn(role, text, n)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, own in itertools.groupby(rows(batches), key=lambda row: row[0]):
            cut = _windows((turn for _, turn in own), budget, history_turns, history_share)
            for i, (turns, repeated) in enumerate(cut):
                text, loss = render(turns, repeated)
                n_tokens = sum(t.n_tokens for t in turns)
                yield {"conv_id": conv_id, "window": i, "text": text, "repeated": repeated, "loss": loss, "n_tokens": n_tokens}

    kinds = pa.schema(
        [
            ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int32()),
            ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("n_tokens", pa.int64()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = windows(batches)
        while some := list(itertools.islice(found, 500)):
            yield pa.RecordBatch.from_pylist(some, kinds)

    return run


def format_conversations(
    conversations: DataFrame, vocabulary: str, budget: int = 2048, history_turns: int = 2, history_share: float = 0.25
) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) into windows of at most ``budget`` tokens.

    Turns are ordered by ``turn``, ties by role and text; null roles and texts are empty, and repeated
    rows are turns of their own.  A turn is never cut: one above the budget makes its window longer.
    Returns (conv_id, window, text, repeated, loss, n_tokens): ``repeated`` is how many of the window's
    turns earlier windows hold, ``loss`` the spans of the texts to learn, in code points.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.col("turn").alias("place"),
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "role", "text").drop("place")
    return ordered.mapInArrow(_format(vocabulary, budget, history_turns, history_share), WINDOW)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())

    def conversations() -> Iterator[dict]:
        for conv_id, windows in itertools.groupby(rows, key=lambda row: row["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for window in windows:
                text = window["text"]
                chars += len(text)
                for role, said in parse(text)[window["repeated"] :]:
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in window["loss"]:
                    target = unescape(text[span["start"] : span["end"]])
                    loss.update(target.encode())
                    loss_chars += len(target)
            yield {
                "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": chars,
            }

    found = conversations()
    while some := list(itertools.islice(found, 1000)):
        yield pa.RecordBatch.from_pylist(some)


def read_back(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and describe each conversation: its turns and the text under the mask."""
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(
        _digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )

"""Positions of pattern matches in texts, as DataFrame expressions.

A span is a struct (kind, start, end, text) in code points, end exclusive.  Patterns are Java regular
expressions that read each character a bounded number of times; repeated groups are possessive, so
that long texts need no deep recursion.
"""

from __future__ import annotations

SPAN = "struct<kind: string, start: int, end: int, text: string>"
NONE = f"CAST(array() AS array<{SPAN}>)"


def find(kind: str, pattern: str, keep: str = "true", column: str = "text") -> str:
    """SQL for the array of leftmost non-overlapping matches of ``pattern`` in ``column``.

    Matches for which ``keep``, a condition on the span ``s``, doesn't hold are left out; the
    search goes on behind them.  The text between matches gives their positions.
    """
    regex = "r'" + pattern.replace("'", r"\x27") + "'"
    return f"""CASE WHEN {column} RLIKE {regex} THEN filter(aggregate(
        zip_with(split({column}, {regex}, -1), regexp_extract_all({column}, {regex}, 0),
            (gap, m) -> struct(length(gap) AS gap, m)),
        struct(0 AS at, {NONE} AS found),
        (a, x) -> CASE WHEN x.m IS NULL THEN a ELSE struct(a.at + x.gap + length(x.m) AS at, concat(a.found,
            array(struct('{kind}' AS kind, a.at + x.gap AS start, a.at + x.gap + length(x.m) AS end, x.m AS text))) AS found) END,
        a -> a.found), s -> {keep}) ELSE {NONE} END"""


def listing(spans: str) -> str:
    """SQL for ``kind:start:end`` of the spans in an array, comma-joined in its order."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def count(spans: str, kind: str) -> str:
    """SQL for the number of spans of ``kind``."""
    return f"CAST(size(filter({spans}, s -> s.kind = '{kind}')) AS BIGINT)"


def ordered(spans: str, kinds: list[str], by_start: bool) -> str:
    """SQL that sorts spans by start and then by kind as listed, or by kind first."""
    order = f"array_position(array({', '.join(repr(k) for k in kinds)}), s.kind)"
    keys = f"s.start AS a, {order} AS b" if by_start else f"{order} AS a, s.start AS b"
    return f"transform(sort_array(transform({spans}, s -> struct({keys}, s.end AS c, s))), x -> x.s)"


def redact(spans: str, column: str = "text") -> str:
    """SQL for ``column`` with every span replaced by its kind in brackets; of overlapping ones the first counts."""
    return f"""CASE WHEN size({spans}) = 0 THEN {column} ELSE aggregate(
        sort_array(transform({spans}, s -> struct(s.start, s.end, s.kind))),
        struct(0 AS at, '' AS out),
        (a, s) -> CASE WHEN s.start < a.at THEN struct(greatest(a.at, s.end) AS at, a.out) ELSE struct(s.end AS at,
            concat(a.out, substring({column}, a.at + 1, s.start - a.at), '[', upper(s.kind), ']') AS out) END,
        a -> concat(a.out, substring({column}, a.at + 1))) END"""

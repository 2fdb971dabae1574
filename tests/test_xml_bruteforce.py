"""XML reports against a plain-Python recomputation over the exported tables (clean and odd)."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from fleetlens.plans import xevents
from tests.compare import data_dir

DATASETS = ["sf0.01", "odd"]


def _rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def _parse(record: str):
    if record is None or not record.lstrip().startswith("<Record"):
        return None
    try:
        doc = ET.fromstring(record)
    except ET.ParseError:
        return None
    rid = doc.get("id")
    return (doc, int(rid)) if rid is not None and rid.strip().isdigit() else None


def _newest(rows: list[dict], kind: str, predicate=lambda r: True) -> dict:
    best: dict = {}
    for r in rows:
        if r["ring_buffer_type"] != kind or not predicate(r):
            continue
        parsed = _parse(r["record"])
        if parsed is None:
            continue
        key = (r["server_id"], parsed[1])
        if key not in best or r["snapshot_ts"] > best[key][0]["snapshot_ts"]:
            best[key] = (r, parsed[0])
    return best


def _int(text):
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _child_text(parent, name):
    """Text of the first direct child ``name``; NULL when absent or empty."""
    if parent is None:
        return None
    node = parent.find(name)
    return node.text if node is not None and node.text else None


def _event_time(r):
    return _utc(r["snapshot_ts"]) - dt.timedelta(milliseconds=r["ms_ticks"] - r["tick"])


@pytest.mark.parametrize("dataset", DATASETS)
def test_blocking_pairs_bruteforce(spark, dataset):
    root = data_dir(dataset)
    expected = []
    for e in _rows(root, "xevents"):
        if e["event_name"] != "blocked_process_report" or e["payload"] is None:
            continue
        try:
            doc = ET.fromstring(e["payload"])
        except ET.ParseError:
            continue
        for bproc in doc.findall("blocked-process/process"):
            for bbuf in bproc.findall("inputbuf"):
                for kproc in doc.findall("blocking-process/process"):
                    for kbuf in kproc.findall("inputbuf"):
                        expected.append((e["server_id"], _utc(e["event_time"]), _int(bproc.get("spid")), _int(bproc.get("waittime")),
                                         _int(bproc.get("xactid")), bbuf.text or None, _int(kproc.get("spid")), kbuf.text or None))
    got = [
        (r.server_id, r.event_time, r.blocked_spid, r.wait_time_ms, r.transaction_id, r.blocked_inputbuf, r.blocking_spid, r.blocking_inputbuf)
        for r in xevents.blocking_pairs(spark, root).collect()
    ]
    assert sorted(got, key=str) == sorted(expected, key=str) and len(expected) > 0

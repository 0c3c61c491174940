"""Firehose lines parsed into typed events, checked against plain Python."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from keylog.plans import firehose
from tests import brute_force as bf
from tests.compare import rows_of, table_rows

ISO_MILLIS = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z")


def expected_event(line: str):
    doc = bf.decode(line)
    if not isinstance(doc, dict):
        return (False,) + (None,) * 8

    def text(v):
        return v if isinstance(v, str) else None

    occurred = text(doc.get("occurred_at"))
    ts = None
    if occurred is not None and ISO_MILLIS.fullmatch(occurred):
        try:
            ts = datetime.strptime(occurred, "%Y-%m-%dT%H:%M:%S.%fZ")
        except ValueError:
            ts = None
    device = doc.get("device")
    kind = text(device.get("kind")) if isinstance(device, dict) else None
    depth = doc.get("scroll_depth")
    depth = float(depth) if isinstance(depth, (int, float)) and not isinstance(depth, bool) else None
    return (
        True,
        text(doc.get("event_id")),
        text(doc.get("type")),
        ts,
        text(doc.get("site")),
        text(doc.get("user")),
        text(doc.get("article")),
        kind,
        depth,
    )


@pytest.fixture(scope="module")
def lines(sf_small):
    return table_rows(sf_small, "firehose_lines")


def test_events_match_python(spark, sf_small, lines):
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows_of(firehose.firehose_events(spark, sf_small))}
    expected = {(x["file_name"], x["line_no"]): expected_event(x["line"]) for x in lines}
    assert got == expected


def test_quality_metrics_add_up(spark, sf_small, lines):
    rows = rows_of(firehose.firehose_quality_metrics(spark, sf_small))
    totals = {r[1]: r[2] for r in rows if r[0] == "*"}
    assert totals["lines"] == len(lines)
    assert totals["empty_lines"] == sum(x["line"] == "" for x in lines)
    assert totals["undecodable_lines"] == sum(not isinstance(bf.decode(x["line"]), dict) for x in lines)
    per_file = {}
    for x in lines:
        per_file.setdefault(x["file_name"], []).append(x)
    repeats = 0
    for xs in per_file.values():
        by_no = {x["line_no"]: x["line"] for x in xs}
        repeats += sum(1 for n, line in by_no.items() if by_no.get(n - 1) == line)
    assert totals["repeated_lines"] == repeats
    for metric, value in totals.items():
        assert value == sum(r[2] for r in rows if r[1] == metric and r[0] != "*")

"""Plain-Python statements of what the jobs compute, for checking Spark results.

Everything here walks rows one by one with dictionaries; it is slow and only
meant for small tables.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict

_DECODER = json.JSONDecoder(parse_constant=lambda s: (_ for _ in ()).throw(ValueError(s)))
_MISSING = object()
FAIL = object()


def decode(value):
    """The first JSON document of ``value``; FAIL when it has none; None for NULL."""
    if value is None:
        return None
    text = value.lstrip(" \t\r\n")
    try:
        doc, _ = _DECODER.raw_decode(text)
    except ValueError:
        return FAIL
    return doc


def decodes(value) -> bool:
    return value is not None and decode(value) is not FAIL


def field_text(value, name):
    doc = decode(value)
    if value is None or doc is FAIL or not isinstance(doc, dict) or name not in doc:
        return None
    v = doc[name]
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return ""
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def json_type(doc):
    if doc is FAIL:
        return None
    if doc is None:
        return "null"
    if isinstance(doc, bool):
        return "boolean"
    if isinstance(doc, dict):
        return "object"
    if isinstance(doc, list):
        return "array"
    if isinstance(doc, str):
        return "string"
    return "number"


def latest(rows):
    """{key: row} of the highest log_offset per non-null key (rows are dicts)."""
    out = {}
    for r in rows:
        k = r["record_key"]
        if k is None:
            continue
        if k not in out or r["log_offset"] > out[k]["log_offset"]:
            out[k] = r
    return out


def present(rows):
    return {k: r for k, r in latest(rows).items() if decodes(r["record_value"])}


def counted_reads(reads):
    return [r for r in reads if r["record_key"] is not None and r["record_value"] is not None]


def reads_by_site_and_country(reads, users, articles):
    u, a = present(users), present(articles)
    out = Counter()
    for r in counted_reads(reads):
        if r["record_key"] in u and r["record_value"] in a:
            c = field_text(u[r["record_key"]]["record_value"], "country")
            s = field_text(a[r["record_value"]]["record_value"], "site")
            if c is not None and s is not None:
                out[f"{s}-{c}"] += 1
    return dict(out)


def reads_by_country(reads, users):
    u = present(users)
    out = Counter()
    for r in counted_reads(reads):
        if r["record_key"] in u:
            c = field_text(u[r["record_key"]]["record_value"], "country")
            if c is not None:
                out[c] += 1
    return dict(out)


def as_of(reads, table, read_key):
    """{(partition, offset): table row or None} for each counted read, by walking time order."""
    events = [((t["record_ts"], 0, t["topic_partition"], t["log_offset"]), "t", t) for t in table if t["record_key"] is not None]
    events += [((r["record_ts"], 1, r["topic_partition"], r["log_offset"]), "r", r) for r in counted_reads(reads)]
    events.sort(key=lambda e: e[0])
    state, out = {}, {}
    for _, side, row in events:
        if side == "t":
            state[row["record_key"]] = row if decodes(row["record_value"]) else None
        else:
            out[(row["topic_partition"], row["log_offset"])] = state.get(row[read_key])
    return out


def reads_by_country_as_of(reads, users):
    cur = as_of(reads, users, "record_key")
    out = Counter()
    for u in cur.values():
        if u is not None:
            c = field_text(u["record_value"], "country")
            if c is not None:
                out[c] += 1
    return dict(out)


def reads_by_site_and_country_as_of(reads, users, articles):
    cu = as_of(reads, users, "record_key")
    ca = as_of(reads, articles, "record_value")
    out = Counter()
    for k, u in cu.items():
        a = ca[k]
        if u is None or a is None:
            continue
        c = field_text(u["record_value"], "country")
        s = field_text(a["record_value"], "site")
        if c is not None and s is not None:
            out[f"{s}-{c}"] += 1
    return dict(out)


def running_totals(rows, key_of, order_of):
    """{row id: running total of its key} over rows in ``order_of`` order."""
    seen = defaultdict(int)
    out = {}
    for r in sorted(rows, key=order_of):
        k = key_of(r)
        seen[k] += 1
        out[(r["topic_partition"], r["log_offset"])] = (k, seen[k])
    return out

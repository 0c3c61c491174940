"""Operators on small built inputs: lookup joins, as-of joins, running counts."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from keylog.operators.counts import interval_totals, running_totals
from keylog.operators.skew import hot_keys
from keylog.operators.tables import latest_table
from keylog.session import ensure_settings
from tests.compare import rows_of, same_bag

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_hot_keys(spark):
    stream = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}") for i in range(300)] + [(1000, None)], "id INT, k STRING")
    assert [r[0] for r in hot_keys(stream, "k", min_share=0.05, splits=8).collect()] == ["hot"]


def _brute_as_of(stream, versions):
    out = {}
    for sid, skey, sts, sp, so in stream:
        best = None
        for vkey, vts, vp, vo, live, val in versions:
            if vkey == skey and (vts, 0, vp, vo) <= (sts, 1, sp, so):
                if best is None or (vts, vp, vo) > best[0]:
                    best = ((vts, vp, vo), live, val)
        out[sid] = None if best is None or not best[1] else best[2]
    return out


event = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), st.integers(0, 1))


def test_table_latest_applies_deletes_after_picking_latest(spark):
    ensure_settings(spark)
    log = spark.createDataFrame(
        [("a", '{"x":1}', 0), ("a", None, 1), ("b", '{"x":2}', 0), ("b", "{bad", 5), ("c", "[]", 3),
         ("c", '{"x":3}', 2), (None, '{"x":4}', 9)],
        "record_key STRING, record_value STRING, log_offset BIGINT",
    )
    assert {r[0]: r[1] for r in latest_table(log).collect()} == {"c": "[]"}


def test_running_totals_cross_buckets(spark):
    rows = [(i % 3, f"k{i % 2}", T0 + timedelta(seconds=(i * 7) % 50), i) for i in range(60)]
    df = spark.createDataFrame(rows, "topic_partition INT, key STRING, record_ts TIMESTAMP, log_offset BIGINT")
    got = {(r["topic_partition"], r["log_offset"]): r["total"] for r in running_totals(df, "key", bucket_seconds=3).collect()}
    seen: dict[str, int] = {}
    expected = {}
    for p, k, ts, o in sorted(rows, key=lambda r: (r[2], r[0], r[3])):
        seen[k] = seen.get(k, 0) + 1
        expected[(p, o)] = seen[k]
    assert got == expected


def test_running_totals_keep_an_hour_of_a_key_together(spark, capsys):
    df = spark.createDataFrame([(0, "k", T0, 0)], "topic_partition INT, key STRING, record_ts TIMESTAMP, log_offset BIGINT")
    running_totals(df, "key").explain()
    widths = re.findall(r"unix_micros\(record_ts#\d+\) as double\) / ([\d.E]+)", capsys.readouterr().out)
    assert {float(w) for w in widths} == {3600e6}


def test_interval_totals(spark):
    rows = [("a", T0 + timedelta(seconds=s)) for s in (0, 1, 4, 5, 12, 3)] + [("b", T0 + timedelta(seconds=7))]
    df = spark.createDataFrame(rows, "key STRING, record_ts TIMESTAMP")
    got = sorted((r[0], r[1].second, r[2]) for r in interval_totals(df, "key").collect())
    assert got == [("a", 0, 4), ("a", 5, 5), ("a", 10, 6), ("b", 5, 1)]


def test_lookup_join_leaves_the_join_method_to_spark(spark):
    from keylog.operators.joins import lookup_join

    stream = spark.createDataFrame([(1, "1"), (2, "x"), (3, None)], "id INT, k STRING")
    # Has no input files, and is far too large to broadcast.
    table = spark.range(50_000_000).select(F.col("id").cast("string").alias("tk"), F.lit("v").alias("v"))
    plan = lookup_join(stream, table, "k", "tk", how="left")._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" not in plan
    small = table.filter("tk < '2'").limit(5)
    assert {r[0]: r[1] for r in rows_of(lookup_join(stream, small, "k", "tk", how="left").select("id", "v"))} == {1: "v", 2: None, 3: None}


def test_running_max_before_across_chunks(spark):
    from keylog.plans.quality import running_max_before

    rows = [(g, o, (o * 37) % 101) for g in ("p0", "p1") for o in range(0, 400, 3)]
    df = spark.createDataFrame(rows, "g STRING, o BIGINT, v BIGINT")
    got = {(r["g"], r["o"]): r["m"] for r in running_max_before(df, "g", "o", "v", "m", chunk=25).collect()}
    expected = {}
    for g in ("p0", "p1"):
        best = None
        for _, o, v in sorted(r for r in rows if r[0] == g):
            expected[(g, o)] = best
            best = v if best is None else max(best, v)
    assert got == expected


keyed_record = st.tuples(
    st.sampled_from(["a", "b", "c", None]),
    st.sampled_from(['{"x":1}', '{"x":2}', None, "{broken", "[]", '{"x":1} tail']),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(keyed_record, max_size=20))
def test_latest_table_matches_a_dictionary(spark, records):
    from tests.brute_force import decodes

    ensure_settings(spark)
    rows = [(k, v, i) for i, (k, v) in enumerate(records)]
    log = spark.createDataFrame(rows, "record_key STRING, record_value STRING, log_offset BIGINT")
    model: dict = {}
    for k, v, _ in rows:
        if k is not None:
            model[k] = v
    expected = {k: v for k, v in model.items() if decodes(v)}
    assert {r[0]: r[1] for r in latest_table(log).collect()} == expected


counted_row = st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 30), st.integers(0, 2))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(counted_row, max_size=30))
def test_running_and_interval_totals_match_a_model(spark, rows):
    data = [(p, k, T0 + timedelta(seconds=t), i) for i, (k, t, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "topic_partition INT, key STRING, record_ts TIMESTAMP, log_offset BIGINT")
    seen: dict[str, int] = {}
    expected = {}
    for p, k, ts, o in sorted(data, key=lambda r: (r[2], r[0], r[3])):
        seen[k] = seen.get(k, 0) + 1
        expected[(p, o)] = seen[k]
    for hot in (None, spark.createDataFrame([("x", 2)], "_jk STRING, _splits INT")):
        got = {
            (r["topic_partition"], r["log_offset"]): r["total"]
            for r in running_totals(df, "key", bucket_seconds=4, hot=hot).collect()
        }
        assert got == expected
    per_interval: dict[tuple, int] = {}
    for _, k, ts, _ in data:
        start = (ts - T0).total_seconds() // 5 * 5
        per_interval[(k, start)] = sum(1 for _, k2, t2, _ in data if k2 == k and (t2 - T0).total_seconds() < start + 5)
    got_iv = {
        (r["key"], (r["interval_start"].replace(tzinfo=timezone.utc) - T0).total_seconds()): r["total"]
        for r in interval_totals(df, "key").collect()
    }
    assert got_iv == per_interval


def test_heavy_hitters_with_a_small_sketch(spark):
    import random
    from collections import Counter

    from keylog.operators.sketches import heavy_hitters

    rng = random.Random(9)
    items = [f"hot{i}" for i in range(12) for _ in range(300 + 40 * i)] + [f"rare{rng.random()}" for _ in range(40_000)] + [None] * 50
    rng.shuffle(items)
    exact, total = Counter(items), len(items) - 50
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(5)
    found = {r["item"]: (r["count"], r["share"]) for r in heavy_hitters(df, "item", 0.01, tracked=4096).collect()}
    error = 3.5 * total / 4096
    assert {i for i, n in exact.items() if i and n >= 0.01 * total} <= set(found)
    assert all(exact[i] <= n <= exact[i] + error and share == n / total for i, (n, share) in found.items())
    assert heavy_hitters(df.limit(0), "item", 0.01).count() == 0

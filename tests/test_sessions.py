"""Visits against a plain loop over each reader's sorted reads."""

from datetime import datetime, timedelta, timezone

import pytest

from keylog.plans.sessions import reader_sessions
from keylog.sources.logs import LOG_SCHEMA
from tests.compare import rows_of, same_bag, table_rows


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
def test_sessions(spark, request, folder):
    path = request.getfixturevalue(folder)
    by_reader = {}
    for r in table_rows(path, "read_log"):
        if r["record_key"] is not None and r["record_value"] is not None:
            by_reader.setdefault(r["record_key"], []).append((r["record_ts"], r["record_value"]))
    expected = []
    for reader, reads in by_reader.items():
        visit = []
        for at, article in sorted(reads):
            if visit and at - visit[-1][0] >= timedelta(minutes=30):
                expected.append((reader, visit))
                visit = []
            visit.append((at, article))
        expected.append((reader, visit))
    plain = lambda t: t.replace(tzinfo=None)
    expected = [(r, plain(v[0][0]), plain(v[-1][0]), len(v), len({a for _, a in v})) for r, v in expected]
    got = [(r[0], plain(r[1]), plain(r[2]), r[3], r[4]) for r in rows_of(reader_sessions(spark, path))]
    assert same_bag(got, expected)


def test_reads_are_shuffled_for_visits_but_not_joined_again(spark, sf_small, capsys):
    reader_sessions(spark, sf_small).explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan
    assert "Join" not in plan


def test_visit_over_several_midnights_counts_each_article_once(spark, tmp_path):
    at = lambda minute: datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(minutes=minute)
    # Reader a reads every 20 minutes for three days, and again half an hour after that; b reads on both sides of a midnight.
    rows = [("a", str(i % 3), i, at(20 * i)) for i in range(216)] + [("a", "0", 216, at(20 * 215 + 30))]
    rows += [("b", "0", 300, at(1425)), ("b", "1", 301, at(1455))]
    log = spark.createDataFrame([(k, v, 0, n, t) for k, v, n, t in rows], LOG_SCHEMA)
    log.write.parquet(str(tmp_path / "read_log.parquet"))
    found = reader_sessions(spark, str(tmp_path)).select("user_id", "reads", "articles").collect()
    assert sorted(map(tuple, found)) == [("a", 1, 1), ("a", 216, 3), ("b", 1, 1), ("b", 1, 1)]

"""Streaming jobs equal their batch forms, including across stops and restarts.

The odd logs are cut in time into two parts. The first run sees only the first
part; the second part arrives as new files before the second run, which must
resume from the saved position and state.
"""

from __future__ import annotations

import os
from datetime import timedelta

import pytest

from keylog.plans import articles, streams
from keylog.sources.logs import LOG_SCHEMA
from tests.compare import rows_of, same_bag
from tests.fixtures import T0, odd_logs

CUT = T0 + timedelta(seconds=150)
NAMES = ("article_log", "user_log", "read_log")


@pytest.fixture(scope="module")
def growing(spark, tmp_path_factory):
    """A data folder whose logs get a second file between runs."""
    root = str(tmp_path_factory.mktemp("growing"))
    logs = dict(zip(NAMES, odd_logs()))

    def deliver(part: int) -> None:
        for name, log in logs.items():
            rows = [r for r in log.rows if (r[4] < CUT) == (part == 1)]
            spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
                os.path.join(root, f"{name}.parquet")
            )

    return root, deliver


@pytest.fixture(scope="module")
def runs(spark, growing, odd_dir, tmp_path_factory):
    """Each stream job run over part one, then resumed over part two."""
    root, deliver = growing
    run_root = str(tmp_path_factory.mktemp("runs"))
    jobs = {
        "count_resumable": streams.reads_per_reader_run,
        "articles_by_site_stream": streams.articles_by_site_run,
        "site_titles_resumable": streams.site_titles_run,
        "route_articles_stream": streams.route_articles_run,
        "fan_out_sinks": streams.fan_out_titles_run,
        "table_latest_stream": streams.table_latest_run,
        "reads_by_country_stream": streams.reads_by_country_run,
        "reads_by_site_and_country_stream": streams.reads_by_site_and_country_run,
        "reads_enriched_stream": streams.reads_enriched_run,
    }
    deliver(1)
    first = {name: rows_of(job(spark, root, f"{run_root}/{name}")) for name, job in jobs.items()}
    deliver(2)
    second = {name: rows_of(job(spark, root, f"{run_root}/{name}")) for name, job in jobs.items()}
    return first, second


def test_first_run_sees_only_first_part(runs):
    first, second = runs
    assert sum(r[1] for r in first["count_resumable"]) < sum(r[1] for r in second["count_resumable"])


def test_outputs_written_once(spark, runs, odd_dir):
    _, second = runs
    assert same_bag(second["site_titles_resumable"], rows_of(articles.bbc_titles(spark.read.parquet(f"{odd_dir}/article_log.parquet"))))
    assert same_bag(second["route_articles_stream"], rows_of(articles.routed_articles(spark.read.parquet(f"{odd_dir}/article_log.parquet"))))
    fan = second["fan_out_sinks"]
    titles = rows_of(articles.bbc_titles(spark.read.parquet(f"{odd_dir}/article_log.parquet")))
    assert same_bag([r[1:] for r in fan if r[0] == "text"], titles)
    assert same_bag([r[1:] for r in fan if r[0] == "console"], titles)


def test_latest_table_keeps_state(spark, runs, odd_dir):
    _, second = runs
    from keylog.operators.tables import latest_table
    from keylog.session import ensure_settings

    ensure_settings(spark)
    log = spark.read.parquet(f"{odd_dir}/article_log.parquet")
    expected = latest_table(log.select("record_key", "record_value", "topic_partition", "log_offset"))
    assert same_bag(second["table_latest_stream"], rows_of(expected))


def test_scan_streams_keep_every_record(spark, odd_dir):
    got = rows_of(streams.scan_articles_stream(spark, odd_dir))
    expected = rows_of(spark.read.parquet(f"{odd_dir}/article_log.parquet").select(
        "record_key", "record_value", "topic_partition", "log_offset", "record_ts"))
    assert same_bag(got, expected)


def test_empty_logs(spark, tmp_path):
    from keylog.plans import articles as article_jobs

    empty = str(tmp_path / "empty")
    for name in NAMES:
        spark.createDataFrame([], LOG_SCHEMA).write.parquet(os.path.join(empty, f"{name}.parquet"))
    assert rows_of(streams.reads_per_reader_run(spark, empty, str(tmp_path / "run"))) == []
    assert rows_of(article_jobs.route_articles(spark, empty)) == []


def test_titles_are_written_by_a_job_of_their_own(spark, odd_dir):
    assert same_bag(rows_of(streams.site_titles(spark, odd_dir)), rows_of(articles.site_titles(spark, odd_dir, echo=False)))


def test_latest_counts_resume_and_follow_a_user_who_moves(spark, demo_dir, tmp_path):
    from keylog.plans import enrich

    run, root = str(tmp_path / "run"), str(tmp_path / "logs")
    for name in NAMES:
        spark.read.parquet(f"{demo_dir}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    first = rows_of(streams.latest_site_and_country_counts_run(spark, root, run))
    assert same_bag(first, rows_of(enrich.site_and_country_counts(spark, root, echo=False)))
    (reader,) = spark.read.parquet(f"{root}/read_log.parquet").select("record_key").first()
    later = T0 + timedelta(days=1)
    for name, value in (("user_log", '{"country":"Fiji"}'), ("read_log", "1")):
        spark.createDataFrame([(reader, value, 0, 10**6, later)], LOG_SCHEMA).write.mode("append").parquet(f"{root}/{name}.parquet")
    second = rows_of(streams.latest_site_and_country_counts_run(spark, root, run))
    assert same_bag(second, rows_of(enrich.site_and_country_counts(spark, root, echo=False)))
    assert "Fiji" in {r[1] for r in second}


def test_every_route_has_an_output(spark, tmp_path):
    root = str(tmp_path)
    rows = [("1", '{"site":"bbc"}', 0, 0, T0)]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{root}/article_log.parquet")
    assert len(rows_of(streams.route_articles_run(spark, root, f"{root}/run"))) == 1
    assert len([d for d in os.listdir(f"{root}/run/out") if d.startswith("route=")]) == 4
    assert len(rows_of(streams.route_articles_run(spark, root, f"{root}/run"))) == 1

"""Physical plans: no Python in batch jobs, no shuffle in record-at-a-time jobs, pruned scans."""

from __future__ import annotations

import pytest

from keylog.plans import articles, enrich, quality, sessions


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [enrich.join_users_then_articles, enrich.reads_by_site_and_country_changelog],
)
def test_batch_jobs_stay_in_the_jvm(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("job", [articles.filter_cnn, articles.title_values, articles.branch_articles])
def test_record_jobs_do_not_shuffle(spark, sf_small, job):
    assert "Exchange" not in plan_of(job(spark, sf_small))


@pytest.mark.parametrize("derive", [articles.bbc_titles, articles.routed_articles])
def test_titles_and_routing_do_not_shuffle(spark, sf_small, derive):
    from keylog.plans.common import logs

    assert "Exchange" not in plan_of(derive(logs(spark, sf_small, "article_log")))


@pytest.mark.parametrize(
    "job",
    [
        enrich.reads_by_country_changelog,
        enrich.reads_by_site_and_country_changelog,
        articles.count_changelog,
        quality.late_records_by_topic,
        sessions.reader_sessions,
    ],
)
def test_running_values_shuffle_their_input_once(spark, sf_small, job):
    df = job(spark, sf_small)
    df.collect()
    assert "ReusedExchange" in plan_of(df).split("== Initial Plan ==")[0]

"""Golden results on the demo logs, and the rules on the odd ones."""

from __future__ import annotations

import pytest
from keylog.plans import articles, enrich, users
from tests.compare import rows_of


def as_dict(df):
    return {r[0]: r[1] for r in rows_of(df)}


def test_articles_by_site(spark, demo_dir):
    assert as_dict(articles.articles_by_site(spark, demo_dir, echo=False)) == {"bbc": 3, "cnn": 3, "foxnews": 1}


def test_reads_by_country(spark, demo_dir):
    got = as_dict(enrich.reads_by_country(spark, demo_dir, echo=False))
    assert got == {"Portugal": 5, "Norway": 3, "Chile": 3, "Japan": 1}


def test_reads_by_site_and_country(spark, demo_dir):
    got = as_dict(enrich.reads_by_site_and_country(spark, demo_dir, echo=False))
    expected = {
        "bbc-Portugal": 3, "cnn-Portugal": 2, "bbc-Norway": 2, "cnn-Norway": 1,
        "foxnews-Japan": 1, "cnn-Chile": 2, "foxnews-Chile": 1,
    }
    assert got == expected
    assert sum(got.values()) == 12


def test_site_titles(spark, demo_dir):
    from tests.fixtures import TITLES

    got = {r[2]: r[3] for r in rows_of(articles.site_titles(spark, demo_dir, echo=False))}
    assert got == {k: TITLES[k] for k in ("2", "4", "7")}


def test_route_articles(spark, demo_dir):
    got = {}
    for route, _, _, key, value in rows_of(articles.route_articles(spark, demo_dir)):
        got.setdefault(route, set()).add(key)
        assert value is not None
    assert got == {"BBC-Articles": {"2", "4", "7"}, "CNN-Articles": {"1", "5", "6"}, "FoxNews-Articles": {"3"}}


def test_strict_jobs_pass_on_clean_logs(spark, demo_dir):
    assert len(rows_of(articles.site_titles_strict(spark, demo_dir))) == 3
    got = rows_of(enrich.site_and_country_counts(spark, demo_dir, echo=False))
    assert ("articles_by_site", "bbc", 3) in got and ("reads_by_country", "Norway", 3) in got


def test_odd_table_rules(spark, odd_dir):
    table = {r[0]: r[1] for r in rows_of(users.latest_users(spark, odd_dir))}
    assert "14" not in table  # deleted
    assert "15" not in table  # latest value does not decode, older valid one must not show through
    assert '"Sweden"' in table["11"]
    by_site = as_dict(articles.articles_by_site(spark, odd_dir, echo=False))
    # Republished article counts again; 'BBC' and 'bbc' differ; escapes are resolved; JSON null is 'null'.
    # bbc: demo three, republished 2, lead-blank 12, the null-key record, escaped 16.
    assert by_site["bbc"] == 3 + 1 + 1 + 1 + 1
    # cnn: demo three and 11, whose repeated name keeps its last value.
    assert by_site["cnn"] == 3 + 1
    assert by_site["BBC"] == 1 and by_site["null"] == 1 and by_site[""] == 1


def test_unknown_readers_count_as_unknown(spark, odd_dir):
    got = as_dict(enrich.reads_by_country_with_unknown(spark, odd_dir))
    # Reads of 14 (deleted: three demo reads, one later), 15 (damaged: three demo reads, one later),
    # 17 (no country) and 999 (unknown user).
    assert got["unknown"] == 4 + 4 + 1 + 1
    assert got["null"] == 1
    # 19 signed up after its first read, but the snapshot join sees the final table.
    assert got["Denmark"] == 2


def test_feed_and_country_changelog(spark, demo_dir):
    feed = rows_of(articles.article_feed(spark, demo_dir, echo=False))
    assert sorted(r[2] for r in feed) == [str(i) for i in range(1, 8)]
    assert all(r[3] is not None for r in feed)
    changelog = rows_of(enrich.reads_by_country_changelog(spark, demo_dir))
    assert len(changelog) == 12
    totals: dict[str, list[int]] = {}
    for _, _, country, total in sorted(changelog, key=lambda r: r[3]):
        totals.setdefault(country, []).append(total)
    assert {c: sorted(t) for c, t in totals.items()} == {
        "Portugal": [1, 2, 3, 4, 5], "Norway": [1, 2, 3], "Chile": [1, 2, 3], "Japan": [1],
    }


def test_case_and_blanks_in_sites_route_to_unknown(spark, odd_dir):
    routes = {(r[3], r[4] is None): r[0] for r in rows_of(articles.route_articles(spark, odd_dir))}
    by_key = {}
    for (key, _), route in routes.items():
        by_key.setdefault(key, set()).add(route)
    assert by_key["10"] == {"Unknown-Articles"}  # site 'BBC'
    assert by_key["9"] == {"Unknown-Articles"}  # damaged payload
    assert by_key["11"] == {"CNN-Articles"}  # repeated name keeps the last value
    assert by_key["16"] == {"BBC-Articles"}  # escaped 'bbc'
    titles = {r[2] for r in rows_of(articles.site_titles(spark, odd_dir, echo=False))}
    assert "10" not in titles and "16" in titles and "12" in titles

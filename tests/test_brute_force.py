"""Jobs against the brute-force model, on the odd logs and on the smallest shipped tables."""

from __future__ import annotations

from collections import Counter

import pytest

from keylog.plans import articles, enrich, users
from tests import brute_force as bf
from tests.compare import rows_of, same_bag, table_rows


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, odd_dir, sf_small):
    path = odd_dir if request.param == "odd" else sf_small
    return path, table_rows(path, "read_log"), table_rows(path, "user_log"), table_rows(path, "article_log")


def by_id(rows, value_index):
    return {(r[0], r[1]): r[value_index] for r in rows}


def test_flagship(spark, case):
    path, R, U, A = case
    got = {r[0]: r[1] for r in rows_of(enrich.reads_by_site_and_country(spark, path, echo=False))}
    assert got == bf.reads_by_site_and_country(R, U, A)


def test_reads_by_country(spark, case):
    path, R, U, A = case
    got = {r[0]: r[1] for r in rows_of(enrich.reads_by_country(spark, path, echo=False))}
    assert got == bf.reads_by_country(R, U)


def test_flagship_changelog(spark, case):
    path, R, U, A = case
    u, a = bf.present(U), bf.present(A)

    def key(r):
        if r["record_key"] not in u or r["record_value"] not in a:
            return None
        c = bf.field_text(u[r["record_key"]]["record_value"], "country")
        s = bf.field_text(a[r["record_value"]]["record_value"], "site")
        return None if c is None or s is None else f"{s}-{c}"

    counted = [r for r in bf.counted_reads(R) if key(r) is not None]
    expected = bf.running_totals(counted, key, lambda r: (r["record_ts"], r["topic_partition"], r["log_offset"]))
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows_of(enrich.reads_by_site_and_country_changelog(spark, path))}
    assert got == expected


def test_articles_by_site_and_changelog(spark, case):
    path, R, U, A = case
    expected = Counter(bf.field_text(x["record_value"], "site") for x in A)
    expected.pop(None, None)
    got = {r[0]: r[1] for r in rows_of(articles.articles_by_site(spark, path, echo=False))}
    assert got == dict(expected)
    counted = [x for x in A if bf.field_text(x["record_value"], "site") is not None]
    exp = bf.running_totals(
        counted,
        lambda x: bf.field_text(x["record_value"], "site"),
        lambda x: (x["record_ts"], x["topic_partition"], x["log_offset"]),
    )
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows_of(articles.count_changelog(spark, path))} == exp


def test_field_texts_and_types(spark, case):
    path, R, U, A = case
    assert by_id(rows_of(users.country_text(spark, path)), 3) == {
        (x["topic_partition"], x["log_offset"]): bf.field_text(x["record_value"], "country") for x in U
    }
    assert by_id(rows_of(users.decode_users(spark, path)), 4) == {
        (x["topic_partition"], x["log_offset"]): (
            None if x["record_value"] is None else bf.json_type(bf.decode(x["record_value"]))
        )
        for x in U
    }
    assert by_id(rows_of(articles.title_values(spark, path)), 3) == {
        (x["topic_partition"], x["log_offset"]): bf.field_text(x["record_value"], "title") for x in A
    }


def test_latest_tables(spark, case):
    path, R, U, A = case
    got = {r[0]: r[1] for r in rows_of(users.latest_users(spark, path))}
    assert got == {k: r["record_value"] for k, r in bf.present(U).items()}
    flat = {r[0]: (r[1], r[2], r[3]) for r in rows_of(articles.articles_flat(spark, path))}
    assert flat == {
        k: tuple(bf.field_text(r["record_value"], n) for n in ("site", "title", "url")) for k, r in bf.present(A).items()
    }


def test_snapshot_joins(spark, case):
    path, R, U, A = case
    u, a = bf.present(U), bf.present(A)
    reads = bf.counted_reads(R)
    left = {
        (r["topic_partition"], r["log_offset"]): (
            bf.field_text(u[r["record_key"]]["record_value"], "country") if r["record_key"] in u else None
        )
        for r in reads
    }
    assert by_id(rows_of(enrich.join_users_left(spark, path)), 5) == left
    inner = {k: v for k, v in left.items() if any(True for _ in [0])}
    inner = {
        (r["topic_partition"], r["log_offset"]): bf.field_text(u[r["record_key"]]["record_value"], "country")
        for r in reads
        if r["record_key"] in u
    }
    assert by_id(rows_of(enrich.join_users_inner(spark, path)), 5) == inner
    chained = {
        (r["topic_partition"], r["log_offset"]): bf.field_text(a[r["record_value"]]["record_value"], "site")
        for r in reads
        if r["record_key"] in u and r["record_value"] in a
    }
    assert by_id(rows_of(enrich.join_users_then_articles(spark, path)), 5) == chained
    missing = {
        (r["topic_partition"], r["log_offset"]): (
            "both" if r["record_key"] not in u and r["record_value"] not in a
            else "user" if r["record_key"] not in u else "article"
        )
        for r in reads
        if r["record_key"] not in u or r["record_value"] not in a
    }
    assert by_id(rows_of(enrich.unresolved_reads(spark, path)), 4) == missing


def test_log_profiles(spark, case):
    from keylog.plans import quality

    path, R, U, A = case
    logs = {"articles": A, "users": U, "reads": R}
    retries = {}
    late = {}
    profile = {}
    for topic, rows in logs.items():
        copies = Counter((r["topic_partition"], r["record_key"], r["record_value"], r["record_ts"]) for r in rows)
        retries[topic] = (len(rows), sum(n - 1 for n in copies.values()), sum(1 for n in copies.values() if n > 1))
        for p in {r["topic_partition"] for r in rows}:
            newest, count, worst = None, 0, 0.0
            for r in sorted((r for r in rows if r["topic_partition"] == p), key=lambda r: r["log_offset"]):
                if newest is not None and r["record_ts"] < newest:
                    count += 1
                    worst = max(worst, (newest - r["record_ts"]).total_seconds())
                newest = r["record_ts"] if newest is None else max(newest, r["record_ts"])
            late[(topic, p)] = (sum(1 for r in rows if r["topic_partition"] == p), count, round(worst, 6))
        values = [r["record_value"] for r in rows]
        profile[topic] = (
            len(rows),
            sum(r["record_key"] is None for r in rows),
            sum(v is None for v in values),
            None if topic == "reads" else sum(v is not None and not bf.decodes(v) for v in values),
            len({r["record_key"] for r in rows if r["record_key"] is not None}),
        )
    got = {r[0]: (r[1], r[2], r[3]) for r in rows_of(quality.producer_retries_by_topic(spark, path))}
    assert got == retries
    got = {(r[0], r[1]): (r[2], r[3], round(r[4], 6)) for r in rows_of(quality.late_records_by_topic(spark, path))}
    assert got == late
    got = {r[0]: tuple(r[1:]) for r in rows_of(quality.payload_quality_by_topic(spark, path))}
    assert got == profile


def test_shuffle_joins_give_the_same_results(spark, case):
    """With broadcasting disabled, the jobs shuffle both sides and still scan the read log once."""
    path, R, U, A = case
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagship = enrich.reads_by_site_and_country(spark, path, echo=False)
        got = {r[0]: r[1] for r in rows_of(flagship)}
        joined = enrich.join_users_then_articles(spark, path)
        joined_plan = joined._jdf.queryExecution().executedPlan().toString()
        got_site = {r[0]: r[1] for r in rows_of(enrich.reads_by_site(spark, path))}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == bf.reads_by_site_and_country(R, U, A)
    assert "SortMergeJoin" in joined_plan and joined_plan.count("read_log.parquet") == 1
    a = bf.present(A)
    expected_site = Counter(
        bf.field_text(a[r["record_value"]]["record_value"], "site")
        for r in R
        if r["record_value"] is not None and r["record_value"] in a
    )
    expected_site.pop(None, None)
    assert got_site == dict(expected_site)


def test_top_articles_and_distinct_readers(spark, case):
    path, R, U, A = case
    a = bf.present(A)
    per = Counter()
    for r in R:
        if r["record_value"] is not None and r["record_value"] in a:
            site = bf.field_text(a[r["record_value"]]["record_value"], "site")
            if site is not None:
                per[(site, r["record_value"])] += 1
    expected = {}
    for site in {s for s, _ in per}:
        ranked = sorted(((-n, aid) for (s, aid), n in per.items() if s == site))[:10]
        for rank, (neg, aid) in enumerate(ranked, start=1):
            expected[(site, rank)] = (aid, bf.field_text(a[aid]["record_value"], "title"), -neg)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rows_of(enrich.top_articles_by_reads(spark, path))}
    assert got == expected

    u = bf.present(U)
    readers = {}
    for r in bf.counted_reads(R):
        if r["record_key"] in u and r["record_value"] in a:
            c = bf.field_text(u[r["record_key"]]["record_value"], "country")
            s = bf.field_text(a[r["record_value"]]["record_value"], "site")
            if c is not None and s is not None:
                readers.setdefault(f"{s}-{c}", set()).add(r["record_key"])
    estimates = {r[0]: r[1] for r in rows_of(enrich.approx_distinct_readers(spark, path))}
    assert set(estimates) == set(readers)
    for key, exact in readers.items():
        assert abs(estimates[key] - len(exact)) <= 0.1 * len(exact), key


def test_user_country_moves(spark, case):
    path, R, U, A = case
    expected = set()
    by_user: dict[str, list] = {}
    for r in U:
        if r["record_key"] is not None:
            by_user.setdefault(r["record_key"], []).append(r)
    for uid, rows in by_user.items():
        rows.sort(key=lambda r: r["log_offset"])
        for before, after in zip(rows, rows[1:]):
            if bf.decodes(before["record_value"]) and bf.decodes(after["record_value"]):
                c0 = bf.field_text(before["record_value"], "country")
                c1 = bf.field_text(after["record_value"], "country")
                if c0 is not None and c1 is not None and c0 != c1:
                    expected.add((uid, c0, c1, after["topic_partition"], after["log_offset"]))
    got = {(r[0], r[1], r[2], r[4], r[5]) for r in rows_of(users.user_country_moves(spark, path))}
    assert got == expected


def record_id(r):
    return r["topic_partition"], r["log_offset"]


def test_record_transforms(spark, case):
    path, _, _, A = case
    kept, branches, kinds = [], [], []
    for r in A:
        site, title = (bf.field_text(r["record_value"], n) for n in ("site", "title"))
        doc = bf.decode(r["record_value"])
        if site == "cnn":
            kept.append((*record_id(r), r["record_key"], r["record_value"]))
        branch = 0 if site == "bbc" else 1 if ":" in (title or "") else 2 if site == "cnn" else 3
        branches.append((*record_id(r), r["record_key"], branch))
        kind = bf.json_type(doc["site"]) if isinstance(doc, dict) and "site" in doc else None
        kinds.append((*record_id(r), r["record_key"], kind))
    assert same_bag(rows_of(articles.filter_cnn(spark, path)), kept)
    assert same_bag(rows_of(articles.branch_articles(spark, path)), branches)
    assert same_bag(rows_of(articles.site_field_types(spark, path)), kinds)


def test_joined_records(spark, case):
    path, R, U, A = case
    users_now, articles_now = bf.present(U), bf.present(A)
    records, pairs, updates = [], [], Counter()
    for r in bf.counted_reads(R):
        user, article = users_now.get(r["record_key"]), articles_now.get(r["record_value"])
        if user is None or article is None:
            continue
        name, country = (bf.field_text(user["record_value"], n) for n in ("name", "country"))
        site, title, url = (bf.field_text(article["record_value"], n) for n in ("site", "title", "url"))
        records.append((*record_id(r), r["record_key"], r["record_value"], name, country, site, title, url))
        if site is not None and country is not None:
            pairs.append((*record_id(r), f"{site}-{country}", 1))
            at = r["record_ts"]
            updates[f"{site}-{country}", at.replace(second=at.second // 5 * 5, microsecond=0)] += 1
    assert same_bag(rows_of(enrich.enriched_reads(spark, path)), records)
    assert same_bag(rows_of(enrich.site_country_pairs(spark, path)), pairs)
    totals, expected = Counter(), []
    for (key, at), n in sorted(updates.items()):
        totals[key] += n
        expected.append((key, at, totals[key]))
    assert same_bag(rows_of(enrich.reads_by_site_and_country_coalesced(spark, path)), expected)

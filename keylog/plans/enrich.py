"""Reads enriched from the latest users and articles tables, and what is counted from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keylog.operators.counts import count_by, interval_totals, running_totals
from keylog.operators.joins import lookup_join
from keylog.operators.sketches import approx_distinct_by
from keylog.plans.articles import counted_sites, require_decodable
from keylog.plans.common import (
    RECORD_ID,
    article_table,
    counted_reads,
    logs,
    reads_per_user,
    reads_with_users,
    reads_with_users_and_articles,
    site_country,
    user_table,
)
from keylog.session import fresh_dir
from keylog.sinks.console import console_line, print_lines
from keylog.sinks.outputs import materialize
from keylog.sources.logs import ARTICLES, READS, USERS

# Articles kept per site by the top-articles report.
TOP_ARTICLES = 10


def _echo(df: DataFrame, label: str, key: str, value: str) -> None:
    print_lines(df.select(console_line(label, F.col(key), F.col(value)).alias("line")))


def join_users_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads enriched with the reader's latest user record; unknown readers dropped."""
    return reads_with_users(spark, data_dir, ["name", "country"]).select(
        *RECORD_ID, "user_id", "article_id", "name", "country"
    )


def join_users_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads enriched with the reader's latest user record; unknown readers kept with NULLs."""
    return reads_with_users(spark, data_dir, ["name", "country"], how="left").select(
        *RECORD_ID, "user_id", "article_id", "name", "country"
    )


def join_users_then_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads joined to their user by reader id, then to their article by article id."""
    return reads_with_users_and_articles(spark, data_dir, ["country"], ["site"]).select(
        *RECORD_ID, "user_id", "article_id", "country", "site"
    )


def site_country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fully enriched read keyed ``site-country``, paired with the count one."""
    joined = site_country(reads_with_users_and_articles(spark, data_dir, ["country"], ["site"]))
    return joined.select(*RECORD_ID, "site_country", F.lit(1).cast("long").alias("one"))


def enriched_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each read packed with its full user and article records, read back as flat columns."""
    joined = reads_with_users_and_articles(spark, data_dir, ["name", "country"], ["site", "title", "url"])
    packed = joined.select(
        *RECORD_ID,
        F.struct(
            F.col("user_id"),
            F.col("article_id"),
            F.struct("name", "country").alias("user"),
            F.struct("site", "title", "url").alias("article"),
        ).alias("r"),
    )
    return packed.select(
        *RECORD_ID,
        "r.user_id",
        "r.article_id",
        "r.user.name",
        "r.user.country",
        "r.article.site",
        "r.article.title",
        "r.article.url",
    )


def reads_by_country(spark: SparkSession, data_dir: str, echo: bool = True) -> DataFrame:
    """Reads per reader's country (latest user); reads by unknown users are dropped."""
    joined = reads_per_user(spark, data_dir, ["country"])
    result = materialize(count_by(joined, "country", "country", "reads", counted="n"), fresh_dir(spark, "reads-by-country"))
    if echo:
        _echo(result, "reads-by-country", "country", "reads")
    return result


def reads_by_site_and_country(spark: SparkSession, data_dir: str, echo: bool = True) -> DataFrame:
    """Flagship: reads per ``site-country``, joining reads to the latest user and article."""
    joined = site_country(reads_with_users_and_articles(spark, data_dir, ["country"], ["site"]))
    counts = count_by(joined, "site_country", "site_country", "reads")
    result = materialize(counts, fresh_dir(spark, "reads-by-site-and-country"))
    if echo:
        _echo(result, "reads-by-site-and-country", "site_country", "reads")
    return result


def site_country_counts(joined: DataFrame) -> DataFrame:
    """Reads per ``site-country`` key of enriched reads."""
    return count_by(site_country(joined), "site_country", "site_country", "reads")


def reads_by_country_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each counted read, its country's new running total."""
    reads = counted_reads(spark, data_dir, ts=True)
    joined = reads_with_users(spark, data_dir, ["country"], reads=reads).filter(F.col("country").isNotNull())
    return running_totals(joined, "country").select(*RECORD_ID, "country", "total")


def reads_by_site_and_country_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each counted read, its ``site-country`` key's new running total."""
    reads = counted_reads(spark, data_dir, ts=True)
    joined = site_country(reads_with_users_and_articles(spark, data_dir, ["country"], ["site"], reads=reads))
    return running_totals(joined, "site_country").select(*RECORD_ID, "site_country", "total")


def reads_by_site_and_country_coalesced(spark: SparkSession, data_dir: str, interval_seconds: int = 5) -> DataFrame:
    """The flagship count emitted once per changed key per commit interval."""
    reads = counted_reads(spark, data_dir, ts=True)
    joined = site_country(reads_with_users_and_articles(spark, data_dir, ["country"], ["site"], reads=reads))
    return interval_totals(joined.select("site_country", "record_ts"), "site_country", interval_seconds=interval_seconds)


def approx_distinct_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct readers behind each flagship ``site-country`` count."""
    joined = site_country(reads_with_users_and_articles(spark, data_dir, ["country"], ["site"]))
    return approx_distinct_by(joined, "site_country", "user_id", "readers_estimate")


def reads_by_country_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads per country through a left join; unknown, deleted or country-less users count as ``unknown``."""
    joined = reads_per_user(spark, data_dir, ["country"], how="left")
    return count_by(joined, F.coalesce(F.col("country"), F.lit("unknown")), "country", "reads", counted="n")


def unresolved_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the enrichment joins would drop, with which side is missing."""
    reads = counted_reads(spark, data_dir)
    users = user_table(spark, data_dir, []).withColumn("_has_user", F.lit(True))
    articles = article_table(spark, data_dir, []).withColumn("_has_article", F.lit(True))
    j = lookup_join(reads, users, "user_id", "_user_key", how="left", split_hot=True).drop("_user_key")
    j = lookup_join(j, articles, "article_id", "_article_key", how="left", split_hot=True)
    has_user = F.col("_has_user").isNotNull()
    has_article = F.col("_has_article").isNotNull()
    missing = F.when(~has_user & ~has_article, "both").when(~has_user, "user").when(~has_article, "article")
    return j.select(*RECORD_ID, "user_id", "article_id", missing.alias("missing")).filter(F.col("missing").isNotNull())


def reads_per_article_with_sites(spark: SparkSession, data_dir: str, names=("site",)) -> DataFrame:
    """``reads`` of each article joined to its latest record; the reader id may be NULL.

    Counting first leaves one row per article for the join.
    """
    reads = logs(spark, data_dir, READS).filter(F.col("record_value").isNotNull())
    counts = reads.groupBy(F.col("record_value").alias("article_id")).agg(F.count(F.lit(1)).alias("reads"))
    joined = lookup_join(counts, article_table(spark, data_dir, list(names)), "article_id", "_article_key")
    return joined.filter(F.col("site").isNotNull()).drop("_article_key")


def reads_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads per site text of the read article (latest article record)."""
    return count_by(reads_per_article_with_sites(spark, data_dir), "site", "site", "reads", counted="reads")


def top_articles_by_reads(spark: SparkSession, data_dir: str, k: int = TOP_ARTICLES) -> DataFrame:
    """Per site, the ``k`` most-read articles, ties broken by article id."""
    per_article = reads_per_article_with_sites(spark, data_dir, ("site", "title"))
    w = Window.partitionBy("site").orderBy(F.col("reads").desc(), F.col("article_id").asc())
    ranked = per_article.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("site", F.col("rank").cast("int"), "article_id", "title", "reads")


def site_and_country_counts(spark: SparkSession, data_dir: str, echo: bool = True) -> DataFrame:
    """Articles per site and reads per country (left join, unknown users as ``unknown``).

    Decoding is validating: one malformed article or user payload fails the run.
    """
    articles = logs(spark, data_dir, ARTICLES)
    require_decodable(articles, "article_log")
    require_decodable(logs(spark, data_dir, USERS), "user_log")
    by_site = count_by(counted_sites(articles), "site", "group_key", "total")
    by_country = count_by(
        reads_per_user(spark, data_dir, ["country"], how="left"),
        F.coalesce(F.col("country"), F.lit("unknown")),
        "group_key",
        "total",
        counted="n",
    )
    both = by_site.select(F.lit("articles_by_site").alias("metric"), "group_key", "total").unionByName(
        by_country.select(F.lit("reads_by_country").alias("metric"), "group_key", "total")
    )
    result = materialize(both, fresh_dir(spark, "site-and-country-counts"))
    if echo:
        key = F.concat_ws("/", "metric", "group_key")
        print_lines(result.select(console_line("site-and-country", key, F.col("total")).alias("line")))
    return result

"""Inputs shared by the jobs: decoded logs, latest-value tables and enriched reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.functions.keys import composite_key
from keylog.functions.payloads import decode, decodes, field_text, strict_decode
from keylog.operators.asof import as_of_join
from keylog.operators.joins import lookup_join
from keylog.operators.tables import latest_table
from keylog.session import ensure_settings
from keylog.sources.logs import ARTICLES, READS, USERS, read_log

RECORD_ID = ["topic_partition", "log_offset"]


def logs(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One keyed log, with the session set up for payload decoding."""
    ensure_settings(spark)
    return read_log(spark, data_dir, name)


def with_fields(df: DataFrame, names: Sequence[str], value: str = "record_value") -> DataFrame:
    """Add the text of each named top-level field of the JSON payload (decoded once)."""
    doc = decode(F.col(value))
    return df.select("*", *[field_text(doc, n, value).alias(n) for n in names])


def latest_with_fields(
    spark: SparkSession, data_dir: str, name: str, key_as: str, names: Sequence[str], extra: Sequence[str] = ()
) -> DataFrame:
    """The latest-value table of a JSON log: one row per present key with field texts."""
    log = logs(spark, data_dir, name).select("record_key", "record_value", "log_offset", *extra)
    table = latest_table(log)
    return with_fields(table, names).select(F.col("record_key").alias(key_as), *names, *extra)


def counted_reads(spark: SparkSession, data_dir: str, ts: bool = False) -> DataFrame:
    """Reads of the reads log with a reader id and an article id."""
    return named_reads(logs(spark, data_dir, READS), ts)


def named_reads(reads: DataFrame, ts: bool = True) -> DataFrame:
    """Reads (batch or stream) with a reader id and an article id, as ``user_id`` and ``article_id``."""
    cols = [*RECORD_ID, F.col("record_key").alias("user_id"), F.col("record_value").alias("article_id")]
    if ts:
        cols.append("record_ts")
    return reads.filter(F.col("record_key").isNotNull() & F.col("record_value").isNotNull()).select(*cols)


def user_table(spark: SparkSession, data_dir: str, names: Sequence[str] = ("country",)) -> DataFrame:
    """Present users keyed ``_user_key``, with the named field texts."""
    return latest_with_fields(spark, data_dir, USERS, "_user_key", names)


def article_table(spark: SparkSession, data_dir: str, names: Sequence[str] = ("site",)) -> DataFrame:
    """Present articles keyed ``_article_key``, with the named field texts."""
    return latest_with_fields(spark, data_dir, ARTICLES, "_article_key", names)


def reads_per_user(spark: SparkSession, data_dir: str, names: Sequence[str], how: str = "inner") -> DataFrame:
    """``n`` reads of each reader, joined to the latest user record.

    Counting first leaves one row per reader for the join, however many reads there are.
    """
    counts = counted_reads(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return reads_with_users(spark, data_dir, names, how=how, reads=counts, split_hot=False)


def reads_with_users(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    how: str = "inner",
    reads: DataFrame | None = None,
    split_hot: bool = True,
) -> DataFrame:
    """Each read joined to its reader's latest user record (snapshot join)."""
    reads = counted_reads(spark, data_dir) if reads is None else reads
    users = user_table(spark, data_dir, names)
    return lookup_join(reads, users, "user_id", "_user_key", how=how, split_hot=split_hot).drop("_user_key")


def reads_with_users_and_articles(
    spark: SparkSession,
    data_dir: str,
    user_names: Sequence[str],
    article_names: Sequence[str],
    reads: DataFrame | None = None,
) -> DataFrame:
    """Foreign-key enrichment: join users by reader id, then articles by article id."""
    reads = counted_reads(spark, data_dir) if reads is None else reads
    with_users = reads_with_users(spark, data_dir, user_names, reads=reads)
    articles = article_table(spark, data_dir, article_names)
    return lookup_join(with_users, articles, "article_id", "_article_key", split_hot=True).drop("_article_key")


def versions(spark: SparkSession, data_dir: str, name: str, key_as: str, names: Sequence[str]) -> DataFrame:
    """Every record of a JSON log as a table version: live unless a tombstone or undecodable."""
    return versions_of(logs(spark, data_dir, name), key_as, names)


def checked_versions(log: DataFrame, key_as: str, names: Sequence[str], what: str) -> DataFrame:
    """Table versions as of ``versions_of``, but a value that doesn't decode fails the query."""
    doc = strict_decode("record_value", what)
    # The key depends on the check, so that no filter on keys goes ahead of it.
    key = F.when(F.col("record_value").isNull() | doc.isNotNull(), F.col("record_key"))
    return versions_of(log.withColumn("record_key", key), key_as, names)


def versions_of(log: DataFrame, key_as: str, names: Sequence[str]) -> DataFrame:
    """Table versions of a JSON log (batch or stream) with the named field texts."""
    ensure_settings(log.sparkSession)
    log = log.filter(F.col("record_key").isNotNull())
    doc = decode(F.col("record_value"))
    return log.select(
        F.col("record_key").alias(key_as),
        "record_ts",
        *RECORD_ID,
        decodes(F.col("record_value")).alias("_live"),
        *[field_text(doc, n, "record_value").alias(n) for n in names],
    )


def reads_as_of_users(
    spark: SparkSession, data_dir: str, names: Sequence[str], how: str = "inner", reads: DataFrame | None = None
) -> DataFrame:
    """Each read joined to the user record current at the read's time."""
    reads = counted_reads(spark, data_dir, ts=True) if reads is None else reads
    users = versions(spark, data_dir, USERS, "_user_key", names)
    return as_of_join(reads, users, "user_id", "_user_key", names, how=how, split_hot=True)


def reads_as_of_users_and_articles(
    spark: SparkSession,
    data_dir: str,
    user_names: Sequence[str],
    article_names: Sequence[str],
    reads: DataFrame | None = None,
) -> DataFrame:
    """Each read joined to the user and the article records current at the read's time."""
    reads = counted_reads(spark, data_dir, ts=True) if reads is None else reads
    with_users = reads_as_of_users(spark, data_dir, user_names, reads=reads)
    articles = versions(spark, data_dir, ARTICLES, "_article_key", article_names)
    return as_of_join(with_users, articles, "article_id", "_article_key", article_names, split_hot=True)


def site_country(df: DataFrame) -> DataFrame:
    """Reads with both texts present, keyed ``site-country``."""
    return df.filter(F.col("site").isNotNull() & F.col("country").isNotNull()).withColumn(
        "site_country", composite_key(F.col("site"), F.col("country"))
    )

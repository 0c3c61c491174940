"""Jobs run as Structured Streaming queries over the logs read as streams.

Each job reads its logs from the earliest record and runs until everything
available is processed, or until stopped when the session sets
``spark.keylog.stream.interval``. The ``*_run`` functions take a run folder holding the
job's checkpoint and outputs: calling one again with the same folder resumes
from the saved position and state and processes only new records; a new folder
replays from the start. The ``(spark, data_dir)`` functions use a fresh run
folder under ``spark.checkpoint.dir`` and return the outputs read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.functions.payloads import field_text, strict_decode
from keylog.plans.articles import (
    ROUTED_SCHEMA,
    ROUTE_NAMES,
    TITLES_SCHEMA,
    bbc_titles,
    counted_sites,
    require_decodable,
    routed_articles,
)
from keylog.plans.common import (
    RECORD_ID,
    checked_versions,
    logs,
    named_reads,
    site_country,
    versions_of,
)
from keylog.session import ensure_settings, fresh_dir
from keylog.sinks.outputs import add_empty_routes, read_output
from keylog.sources.logs import ARTICLES, LOG_SCHEMA, READS, USERS, stream_table
from keylog.streaming.jobs import append_to_files, count_updates, count_writer, fan_out, latest_updates, start_totals
from keylog.streaming.runner import ensure_streaming_settings, start_job, wait_for
from keylog.streaming.sinks import last_per_key, read_batches
from keylog.streaming.tables import stream_as_of_join, stream_latest_counts

LATEST_SCHEMA = "record_key STRING, record_value STRING, topic_partition INT, log_offset BIGINT, op STRING"
ENRICHED_SCHEMA = (
    "topic_partition INT, log_offset BIGINT, user_id STRING, article_id STRING, "
    "country STRING, site STRING, title STRING"
)


# Session setting bounding the files each micro-batch takes from a log. It sets how
# much work one batch is and never changes results.
MAX_FILES_CONF = "spark.keylog.stream.maxFilesPerTrigger"


def log_stream(spark: SparkSession, data_dir: str, name: str, limited: bool = True) -> DataFrame:
    """One keyed log as a stream, with the session set up for decoding and state."""
    ensure_settings(spark)
    ensure_streaming_settings(spark)
    limit = spark.conf.get(MAX_FILES_CONF, None)
    return stream_table(spark, data_dir, name, max_files_per_trigger=int(limit) if limit and limited else None)


def final_counts(spark: SparkSession, run: str, key: str, count_name: str) -> DataFrame:
    """The last total per key written by a count job's update batches."""
    return last_per_key(read_batches(spark, f"{run}/updates", f"{key} STRING, {count_name} BIGINT"), key)


# --- copies -----------------------------------------------------------------


def copy_log_run(spark: SparkSession, data_dir: str, name: str, run: str) -> DataFrame:
    """Copy a log as a stream into files and read them back."""
    append_to_files(log_stream(spark, data_dir, name), f"{run}/out", f"{run}/checkpoint")
    back = read_output(spark, f"{run}/out", LOG_SCHEMA)
    return back.select("record_key", "record_value", "topic_partition", "log_offset", "record_ts")


def scan_articles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The articles log read as a stream from its earliest record, every record kept as stored."""
    return copy_log_run(spark, data_dir, ARTICLES, fresh_dir(spark, "articles-copy"))


def scan_reads_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reads log read as a stream of plain string records from its earliest record."""
    return copy_log_run(spark, data_dir, READS, fresh_dir(spark, "reads-copy"))


# --- counts -----------------------------------------------------------------


def reads_per_reader_run(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """Reads per reader counted by a resumable stream; the last total per reader."""
    reads = log_stream(spark, data_dir, READS)
    counted = reads.filter(F.col("record_value").isNotNull()).select(F.col("record_key").alias("user_id"))
    count_updates(counted, "user_id", "reads", f"{run}/updates", f"{run}/checkpoint")
    return final_counts(spark, run, "user_id", "reads")


def reads_per_reader_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads per reader as an incremental count; returns the last total per reader."""
    return reads_per_reader_run(spark, data_dir, fresh_dir(spark, "reads-per-reader"))


def articles_by_site_run(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """Article records per site counted by a resumable stream; the last total per site."""
    sites = counted_sites(log_stream(spark, data_dir, ARTICLES)).select("site")
    count_updates(sites, "site", "articles", f"{run}/updates", f"{run}/checkpoint")
    return final_counts(spark, run, "site", "articles")


def articles_by_site_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article records per site, counted continuously; returns the last total per site."""
    return articles_by_site_run(spark, data_dir, fresh_dir(spark, "articles-by-site"))


# --- titles, routes, fan-out ------------------------------------------------


def site_titles_run(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """bbc titles appended to files by a resumable stream, read back."""
    append_to_files(bbc_titles(log_stream(spark, data_dir, ARTICLES)), f"{run}/out", f"{run}/checkpoint")
    return read_output(spark, f"{run}/out", TITLES_SCHEMA)


def site_titles_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """bbc titles written incrementally, each exactly once; returns the written rows."""
    return site_titles_run(spark, data_dir, fresh_dir(spark, "BBC-Titles"))


def route_articles_run(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """Article records routed to four outputs by a resumable stream, read back."""
    routed = routed_articles(log_stream(spark, data_dir, ARTICLES))
    append_to_files(routed, f"{run}/out", f"{run}/checkpoint", partition_by=["route"])
    add_empty_routes(spark, f"{run}/out", "route", ROUTE_NAMES, routed.drop("route").schema)
    back = read_output(spark, f"{run}/out", ROUTED_SCHEMA)
    return back.select("route", *RECORD_ID, "record_key", "record_value")


def route_articles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article records routed continuously to the four site outputs; returns them read back."""
    return route_articles_run(spark, data_dir, fresh_dir(spark, "article-routes"))


def fan_out_titles_run(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """bbc titles delivered to a text output and the console per micro-batch, read back."""
    titles = bbc_titles(log_stream(spark, data_dir, ARTICLES))
    fan_out(titles, f"{run}/text", f"{run}/console", f"{run}/checkpoint", "bbc-titles", "article_id", "title")
    text = read_batches(spark, f"{run}/text", TITLES_SCHEMA).withColumn("sink", F.lit("text"))
    console = read_batches(spark, f"{run}/console", TITLES_SCHEMA + ", line STRING").withColumn(
        "sink", F.lit("console")
    )
    cols = ["sink", *RECORD_ID, "article_id", "title"]
    return text.select(*cols).unionByName(console.select(*cols))


def fan_out_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """bbc titles delivered to a text output and the console; one row per sink and record."""
    return fan_out_titles_run(spark, data_dir, fresh_dir(spark, "bbc-titles-fan-out"))


def site_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """bbc titles written as plain text and printed by a job with its own restart state."""
    delivered = fan_out_titles_run(spark, data_dir, fresh_dir(spark, "BBC-Titles"))
    return delivered.filter(F.col("sink") == "text").drop("sink")


# --- latest-value table ------------------------------------------------------


def table_latest_run(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The latest article per id kept by a resumable stream; the final table."""
    latest_updates(log_stream(spark, data_dir, ARTICLES), f"{run}/updates", f"{run}/checkpoint")
    updates = read_batches(spark, f"{run}/updates", LATEST_SCHEMA)
    final = last_per_key(updates, "record_key").filter(F.col("op") == "upsert")
    return final.select("record_key", "record_value", *RECORD_ID)


def table_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest article per id, maintained from the stream; returns the final table."""
    return table_latest_run(spark, data_dir, fresh_dir(spark, "articles-latest"))


# --- enrichment against changing tables -------------------------------------

# Reads are the stream; users and articles are tables kept in state from their own logs.
# Each read sees the version current at its time, so results don't depend on how records
# are cut into batches, as long as a version is in its log before the reads that follow it
# are processed. These jobs take their logs as streams, from files or from topics.


def enriched_reads(
    reads: DataFrame, users: DataFrame, articles: DataFrame, article_names: Sequence[str] = ("site", "title"), counted: bool = False
) -> DataFrame:
    """Each read with the country of its user and the named texts of its article, as current at its time.

    With ``counted``, equal pairs of country and texts come with their number ``n`` instead.
    """
    named = stream_as_of_join(named_reads(reads), versions_of(users, "_user_key", ["country"]), "user_id", "_user_key", ["country"])
    keep = ["country"] if counted else [*RECORD_ID, "user_id", "article_id", "country"]
    versions = versions_of(articles, "_article_key", article_names)
    return stream_as_of_join(named, versions, "article_id", "_article_key", article_names, keep=keep, counted=counted)


def country_totals(reads: DataFrame, users: DataFrame, run: str, echo_label: str | None = None) -> None:
    """Keep the number of reads per country of the user current at each read, under ``run``."""
    versions = versions_of(users, "_user_key", ["country"])
    counts = stream_as_of_join(named_reads(reads), versions, "user_id", "_user_key", ["country"], keep=[], counted=True)
    wait_for(*start_totals(counts, "country", "reads", run, echo_label))


def site_country_totals(reads: DataFrame, users: DataFrame, articles: DataFrame, run: str, echo_label: str | None = None) -> None:
    """Keep the flagship count, reads per site and country as current at each read, under ``run``."""
    counts = site_country(enriched_reads(reads, users, articles, ["site"], counted=True)).select("site_country", "n")
    wait_for(*start_totals(counts, "site_country", "reads", run, echo_label))


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table's log as a stream, all new records at once: they must be there before the reads that follow them."""
    return log_stream(spark, data_dir, name, limited=False)


def reads_by_country_run(spark: SparkSession, data_dir: str, run: str, echo: bool = True) -> DataFrame:
    """Reads per country of the user current at each read, counted by a resumable stream; the last total per country."""
    label = "reads-by-country" if echo else None
    country_totals(log_stream(spark, data_dir, READS), table_stream(spark, data_dir, USERS), run, label)
    return final_counts(spark, run, "country", "reads")


def reads_by_country_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads per country of the user current at each read, counted continuously."""
    return reads_by_country_run(spark, data_dir, fresh_dir(spark, "reads-by-country"))


def reads_by_site_and_country_run(spark: SparkSession, data_dir: str, run: str, echo: bool = True) -> DataFrame:
    """The flagship count over reads as a stream, resumable; the last total per key. ``echo`` prints changed totals."""
    reads, users, articles = (log_stream(spark, data_dir, READS), *[table_stream(spark, data_dir, t) for t in (USERS, ARTICLES)])
    site_country_totals(reads, users, articles, run, "reads-by-site-and-country" if echo else None)
    return final_counts(spark, run, "site_country", "reads")


def reads_by_site_and_country_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship count over reads as a stream; returns the total per key."""
    return reads_by_site_and_country_run(spark, data_dir, fresh_dir(spark, "reads-by-site-and-country"))


def reads_enriched_run(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """Reads enriched as of their time, appended to files by a resumable stream, read back."""
    reads, users, articles = (log_stream(spark, data_dir, READS), *[table_stream(spark, data_dir, t) for t in (USERS, ARTICLES)])
    append_to_files(enriched_reads(reads, users, articles), f"{run}/out", f"{run}/checkpoint")
    return read_output(spark, f"{run}/out", ENRICHED_SCHEMA)


def reads_enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each read enriched with the country, site and title current when it happened, as it arrives."""
    return reads_enriched_run(spark, data_dir, fresh_dir(spark, "reads-enriched"))


# --- two counts in one application ------------------------------------------


def two_counts(spark: SparkSession, run: str, articles: DataFrame, country_counts: DataFrame) -> DataFrame:
    """Records per site of a log of articles and the given read counts per country, as queries with their own state.

    Both print changed totals. A malformed article payload fails the application before its batch is counted.
    """
    sites = articles.select(field_text(strict_decode("record_value", "article payload"), "site", "record_value").alias("group_key"))
    site_counts = count_writer(sites, "group_key", "total", f"{run}/articles_by_site/updates", "articles-by-site")
    first = start_job(site_counts, f"{run}/articles_by_site/checkpoint")
    try:
        wait_for(first, *start_totals(country_counts, "group_key", "total", f"{run}/reads_by_country", "reads-by-country"))
    finally:
        first.stop()
    metrics = [
        final_counts(spark, f"{run}/{metric}", "group_key", "total").select(F.lit(metric).alias("metric"), "group_key", "total")
        for metric in ("articles_by_site", "reads_by_country")
    ]
    return metrics[0].unionByName(metrics[1]).filter("total > 0")


def checked_users(users: DataFrame) -> DataFrame:
    """Countries of users as a stream of table versions; a malformed user payload fails the query that reads it."""
    return checked_versions(users, "_user_key", ["country"], "user payload")


def latest_country_counts(reads: DataFrame, users: DataFrame) -> DataFrame:
    """Changes of the number of reads per country of their reader's latest record, from two logs as streams."""
    return stream_latest_counts(named_reads(reads), checked_users(users), "user_id", "_user_key", "country")


def site_and_country_counts_run(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """Articles per site and reads per country of the user current at each read, printed as they change.

    Decoding is validating. Unknown, deleted or country-less users count as ``unknown``.
    """
    reads = named_reads(log_stream(spark, data_dir, READS))
    counts = stream_as_of_join(
        reads, checked_users(table_stream(spark, data_dir, USERS)), "user_id", "_user_key", ["country"], how="left", keep=[], counted=True
    )
    counts = counts.select(F.coalesce("country", F.lit("unknown")).alias("group_key"), "n")
    return two_counts(spark, run, log_stream(spark, data_dir, ARTICLES), counts)


def latest_site_and_country_counts_run(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The two counts with reads under the country of their reader's latest record.

    A user who moves takes all reads along: both countries' totals change. Payloads that are
    there at the start are checked before anything is counted, later ones before their batch is.
    """
    require_decodable(logs(spark, data_dir, ARTICLES), ARTICLES)
    require_decodable(logs(spark, data_dir, USERS), USERS)
    counts = latest_country_counts(log_stream(spark, data_dir, READS), table_stream(spark, data_dir, USERS))
    return two_counts(spark, run, log_stream(spark, data_dir, ARTICLES), counts)


def latest_site_and_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per site and reads per latest country, as two counts with their own restart state."""
    return latest_site_and_country_counts_run(spark, data_dir, fresh_dir(spark, "site-and-country-counts"))

"""Jobs over the articles log: feed, filters, routing, per-site counts, typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.functions.payloads import decode, decoded_flag, decodes, field, field_text, json_type
from keylog.operators.counts import count_by, running_totals
from keylog.operators.skew import hot_keys
from keylog.operators.tables import latest_table
from keylog.operators.transforms import branch_index, filter_records, map_values, route
from keylog.operators.validate import require_none
from keylog.plans.common import RECORD_ID, logs, with_fields
from keylog.session import fresh_dir
from keylog.sinks.console import console_line, print_lines
from keylog.sinks.outputs import materialize, read_output, write_output, write_routes
from keylog.sinks.versions import read_version, write_version
from keylog.sources.logs import ARTICLES

# Routes of the article router, in the order their predicates are tried.
ROUTES = (("BBC-Articles", "bbc"), ("CNN-Articles", "cnn"), ("FoxNews-Articles", "foxnews"))
UNKNOWN_ROUTE = "Unknown-Articles"


def require_decodable(df: DataFrame, topic: str) -> None:
    """Validating decode: fail on the first non-null payload that does not decode."""
    bad = F.col("record_value").isNotNull() & ~decodes(F.col("record_value"))
    require_none(df, bad, f"undecodable payload in {topic}", ["topic_partition", "log_offset"])


def article_feed(spark: SparkSession, data_dir: str, echo: bool = True) -> DataFrame:
    """Every article record with its payload when it decodes (else NULL), printed."""
    log = logs(spark, data_dir, ARTICLES)
    feed = log.select(
        *RECORD_ID,
        "record_key",
        F.when(decodes(F.col("record_value")), F.col("record_value")).alias("payload"),
    )
    if echo:
        print_lines(feed.select(console_line("articles", F.col("record_key"), F.col("payload")).alias("line")))
    return feed


def bbc_titles(log: DataFrame) -> DataFrame:
    """Records whose site text is exactly ``bbc``, keyed by article id, valued by title."""
    with_text = with_fields(log, ["site", "title"])
    kept = filter_records(with_text, F.col("site") == "bbc")
    return map_values(kept, F.col("title"), "title").select(
        *RECORD_ID, F.col("record_key").alias("article_id"), "title"
    )


TITLES_SCHEMA = "topic_partition INT, log_offset BIGINT, article_id STRING, title STRING"


def site_titles(spark: SparkSession, data_dir: str, echo: bool = True) -> DataFrame:
    """bbc titles written to a BBC-Titles output as plain strings and printed.

    The titles are computed once, written, and both the console and the
    returned rows read the written output.
    """
    out = fresh_dir(spark, "BBC-Titles")
    write_output(bbc_titles(logs(spark, data_dir, ARTICLES)), out)
    titles = read_output(spark, out, TITLES_SCHEMA)
    if echo:
        print_lines(titles.select(console_line("bbc-titles", F.col("article_id"), F.col("title")).alias("line")))
    return titles


def site_titles_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``site_titles`` with validating decoding: any malformed payload fails the run."""
    log = logs(spark, data_dir, ARTICLES)
    require_decodable(log, "article_log")
    out = fresh_dir(spark, "BBC-Titles")
    write_output(bbc_titles(log), out)
    return read_output(spark, out, TITLES_SCHEMA)


def routed_articles(log: DataFrame) -> DataFrame:
    """Each article record with its route; the value is kept when it decodes, else NULL."""
    site = field_text(decode(F.col("record_value")), "site", "record_value")
    tagged = route(log, [(name, site == s) for name, s in ROUTES], UNKNOWN_ROUTE)
    return tagged.select(
        "route",
        *RECORD_ID,
        "record_key",
        F.when(decodes(F.col("record_value")), F.col("record_value")).alias("record_value"),
    )


ROUTED_SCHEMA = "topic_partition INT, log_offset BIGINT, record_key STRING, record_value STRING, route STRING"
ROUTE_NAMES = [name for name, _ in ROUTES] + [UNKNOWN_ROUTE]


def route_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article record, unchanged, in exactly one of four route outputs."""
    out = fresh_dir(spark, "article-routes")
    write_routes(routed_articles(logs(spark, data_dir, ARTICLES)), out, "route", ROUTE_NAMES, RECORD_ID)
    back = read_output(spark, out, ROUTED_SCHEMA)
    return back.select("route", *RECORD_ID, "record_key", "record_value")


def counted_sites(log: DataFrame) -> DataFrame:
    """Article records that have a site text, with that text as ``site``."""
    return log.select(*RECORD_ID, "record_ts", field_text(decode(F.col("record_value")), "site", "record_value").alias("site")).filter(
        F.col("site").isNotNull()
    )


def articles_by_site(spark: SparkSession, data_dir: str, echo: bool = True) -> DataFrame:
    """Article records per site text; republished and repeated records count again."""
    counts = count_by(counted_sites(logs(spark, data_dir, ARTICLES)), "site", "site", "articles")
    result = materialize(counts, fresh_dir(spark, "articles-by-site"))
    if echo:
        print_lines(result.select(console_line("articles-by-site", F.col("site"), F.col("articles")).alias("line")))
    return result


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-site count as a changelog: each counted record with its site's new total."""
    sites = counted_sites(logs(spark, data_dir, ARTICLES))
    # Sites are few and some are hot; the articles log is small enough to find them first.
    return running_totals(sites, "site", hot=hot_keys(sites, "site")).select(*RECORD_ID, "site", "total")


def filter_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article records whose site is the string ``cnn`` exactly, unchanged."""
    log = logs(spark, data_dir, ARTICLES)
    site = field_text(decode(F.col("record_value")), "site", "record_value")
    return filter_records(log, site == "cnn").select(*RECORD_ID, "record_key", "record_value")


def title_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article record with its value replaced by the title text."""
    log = logs(spark, data_dir, ARTICLES)
    return map_values(log, field_text(decode(F.col("record_value")), "title", "record_value"), "title").select(
        *RECORD_ID, "record_key", "title"
    )


def branch_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the first matching predicate: bbc site, colon in title, cnn site, anything."""
    log = with_fields(logs(spark, data_dir, ARTICLES), ["site", "title"])
    predicates = [
        F.col("site") == "bbc",
        F.col("title").contains(":"),
        F.col("site") == "cnn",
        F.lit(True),
    ]
    return log.select(*RECORD_ID, "record_key", branch_index(predicates).alias("branch"))


def site_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON type of each article's top-level ``site`` field."""
    log = logs(spark, data_dir, ARTICLES)
    site = field(decode(F.col("record_value")), "site")
    return log.select(*RECORD_ID, "record_key", json_type(site).alias("site_type"))


def decode_articles_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validating decode of every article payload; one malformed payload fails the job."""
    log = logs(spark, data_dir, ARTICLES)
    require_decodable(log, "article_log")
    return log.select(
        *RECORD_ID,
        "record_key",
        decoded_flag(F.col("record_value")).alias("decoded"),
        json_type(decode(F.col("record_value"))).alias("json_type"),
    )


ARTICLE_RECORDS_SCHEMA = "topic_partition INT, log_offset BIGINT, record_key STRING, record_value STRING"


def sink_articles_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write keyed article records with JSON text values, deletes as NULL, and read them back."""
    log = logs(spark, data_dir, ARTICLES)
    records = log.select(
        *RECORD_ID, "record_key", F.when(decodes(F.col("record_value")), F.col("record_value")).alias("record_value")
    )
    out = fresh_dir(spark, "Articles-json")
    write_output(records, out)
    return read_output(spark, out, ARTICLE_RECORDS_SCHEMA)


def console_articles(spark: SparkSession, data_dir: str, label: str = "articles", echo: bool = True) -> DataFrame:
    """Console lines ``[label]: key, value`` for every article record."""
    log = logs(spark, data_dir, ARTICLES)
    lines = log.select(*RECORD_ID, console_line(label, F.col("record_key"), F.col("record_value")).alias("line"))
    if echo:
        print_lines(lines)
    return lines


def articles_flat(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The latest article per id as a typed table, replacing the table's previous version."""
    log = logs(spark, data_dir, ARTICLES).select("record_key", "record_value", "log_offset", "record_ts")
    table = with_fields(latest_table(log), ["site", "title", "url"]).select(
        F.col("record_key").alias("article_id"), "site", "title", "url", F.col("record_ts").alias("updated_ts")
    )
    out = target or fresh_dir(spark, "articles-flat")
    write_version(table, out)
    return read_version(spark, out)

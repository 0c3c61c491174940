"""The unkeyed event firehose: typed events and data-quality metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.functions.payloads import decode, string_field
from keylog.plans.ingest import FIREHOSE_LINES
from keylog.session import ensure_settings, fresh_dir
from keylog.sinks.outputs import materialize
from keylog.sources.logs import read_table

# Event time text: ISO-8601 UTC instant with milliseconds.
OCCURRED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
# An instant in UTC, with or without a fraction of a second.
UTC_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"
# Lines longer than this many characters are reported as oversized.
OVERSIZED_LINE = 5000


def event_columns(line: Column) -> list[Column]:
    """Typed event fields of a JSON line; all NULL unless the line begins with a JSON object."""
    doc = decode(line)
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))

    def typed(c: Column) -> Column:
        return F.when(is_object, c)

    occurred = string_field(doc, "$.occurred_at")
    return [
        is_object.alias("decoded"),
        typed(string_field(doc, "$.event_id")).alias("event_id"),
        typed(string_field(doc, "$.type")).alias("event_type"),
        typed(F.try_to_timestamp(occurred, F.lit(OCCURRED_AT_FORMAT))).alias("occurred_at"),
        typed(string_field(doc, "$.site")).alias("site"),
        typed(string_field(doc, "$.user")).alias("user_ref"),
        typed(string_field(doc, "$.article")).alias("article_id"),
        typed(string_field(doc, "$.device.kind")).alias("device_kind"),
        typed(F.try_variant_get(doc, "$.scroll_depth", "double")).alias("scroll_depth"),
    ]


def parse_events(lines: DataFrame) -> DataFrame:
    """Firehose lines as typed events, keyed by file and line number."""
    return lines.select("file_name", "line_no", *event_columns(F.col("line")))


def firehose_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firehose's JSON lines as typed events; undecodable lines kept with NULL fields."""
    ensure_settings(spark)
    return parse_events(read_table(spark, data_dir, FIREHOSE_LINES))


def firehose_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file data-quality metrics of the firehose, published as keyed JSON records.

    Metrics: lines, empty lines, lines with leading blanks, undecodable lines,
    oversized lines, lines repeating the previous line of the file (double
    delivery), and events lacking an event id, a readable time or a user.
    A ``*`` file row sums each metric over all files. Each metric row is also
    a record ``(record_key = "file/metric", record_value = JSON)`` of the
    metrics output.
    """
    ensure_settings(spark)
    lines = read_table(spark, data_dir, FIREHOSE_LINES).select("file_name", "line_no", "line")
    prev = lines.select("file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_prev_line"))
    # Equi-join on (file, line number) rather than a per-file window: a big file still spreads out.
    with_prev = lines.join(prev, ["file_name", "line_no"], "left")
    parsed = with_prev.select(
        "file_name",
        "line",
        F.coalesce(F.col("_prev_line") == F.col("line"), F.lit(False)).alias("_repeat"),
        *event_columns(F.col("line")),
    )
    metrics = {
        "lines": F.count(F.lit(1)),
        "empty_lines": F.count_if(F.col("line") == ""),
        "leading_blank_lines": F.count_if(F.col("line").rlike("^\\s+\\S")),
        "undecodable_lines": F.count_if(~F.col("decoded")),
        "oversized_lines": F.count_if(F.length("line") > OVERSIZED_LINE),
        "repeated_lines": F.count_if(F.col("_repeat")),
        "events_without_id": F.count_if(F.col("decoded") & F.col("event_id").isNull()),
        "events_without_time": F.count_if(F.col("decoded") & F.col("occurred_at").isNull()),
        "events_without_user": F.count_if(F.col("decoded") & F.col("user_ref").isNull()),
    }
    per_file = parsed.rollup("file_name").agg(*[v.alias(k) for k, v in metrics.items()])
    per_file = per_file.withColumn("file_name", F.coalesce("file_name", F.lit("*")))
    long = per_file.select(
        "file_name",
        F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).cast("long").alias("value")) for k in metrics])).alias("m"),
    ).select("file_name", "m.metric", "m.value")
    published = long.select(
        "file_name",
        "metric",
        "value",
        F.concat_ws("/", "file_name", "metric").alias("record_key"),
        F.to_json(F.struct("file_name", "metric", "value")).alias("record_value"),
    )
    return materialize(published, fresh_dir(spark, "firehose-metrics"))


def site_engagement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per site, UTC day and event type.

    An event needs an id, a type, a site and a time. Of events delivered
    repeatedly, the first by file name and line number counts.
    """
    ensure_settings(spark)
    doc = decode(F.col("line"))
    occurred = string_field(doc, "$.occurred_at")
    at = F.when(occurred.rlike(UTC_INSTANT), F.try_to_timestamp(occurred))
    events = read_table(spark, data_dir, FIREHOSE_LINES).select(
        F.struct("file_name", "line_no").alias("_place"),
        string_field(doc, "$.event_id").alias("event_id"),
        string_field(doc, "$.site").alias("site"),
        F.date_from_unix_date(F.floor(F.unix_seconds(at) / F.lit(86_400)).cast("int")).alias("day"),
        string_field(doc, "$.type").alias("event_type"),
        string_field(doc, "$.user").alias("user_ref"),
    )
    first = (
        events.dropna(subset=["event_id", "site", "day", "event_type"])
        .groupBy("event_id")
        .agg(F.min_by(F.struct("site", "day", "event_type", "user_ref"), "_place").alias("e"))
        .select("e.*")
    )
    return first.groupBy("site", "day", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_ref").alias("users")
    )

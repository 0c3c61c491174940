"""Profiles of the three logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keylog.functions.payloads import decodes
from keylog.plans.common import logs
from keylog.sources.logs import ARTICLES, READS, USERS

# Logs profiled, with whether their values are JSON.
PROFILED = (("articles", ARTICLES, True), ("users", USERS, True), ("reads", READS, False))


def profile(log: DataFrame, topic: str, json: bool) -> DataFrame:
    """One profile row for one log."""
    value = F.col("record_value")
    undecodable = (
        F.count_if(value.isNotNull() & ~decodes(value)) if json else F.lit(None).cast("long")
    )
    return log.agg(
        F.lit(topic).alias("topic"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("record_key").isNull()).alias("null_keys"),
        F.count_if(value.isNull()).alias("null_values"),
        undecodable.alias("undecodable"),
        F.count_distinct("record_key").alias("keys"),
    )


def payload_quality_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log: records, null keys, tombstones, undecodable JSON payloads and distinct keys."""
    parts = [profile(logs(spark, data_dir, name), topic, json) for topic, name, json in PROFILED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def running_max_before(
    df: DataFrame, group: str, order: str, value: str, name: str, chunk: int = 100_000
) -> DataFrame:
    """Per row, the largest ``value`` among earlier rows (lower ``order``) of its group.

    Rows are cut into chunks of ``chunk`` order values; a running max within
    ``(group, chunk)`` is combined with the max of the group's earlier chunks,
    so one large group still spreads over many tasks.
    """
    chunk_rows = Window.partitionBy(group, "_c").orderBy(order)
    # Both sides of the join below read the output of this one shuffle.
    rows = (
        df.withColumn("_c", F.floor(F.col(order) / F.lit(chunk)))
        .filter(F.col(group).isNotNull() & F.col("_c").isNotNull())
        .withColumn("_within", F.max(value).over(chunk_rows.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_next", F.lead(order).over(chunk_rows))
    )
    # A chunk's largest value is known at its last row.
    prior = rows.filter(F.col("_next").isNull()).select(
        group,
        "_c",
        F.max(F.greatest("_within", value))
        .over(Window.partitionBy(group).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prior"),
    )
    return (
        rows.join(prior, [group, "_c"])
        .withColumn(name, F.greatest("_within", "_prior"))
        .drop("_c", "_within", "_next", "_prior")
    )


def late_records_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and partition: records whose producer time is earlier than an earlier offset's.

    ``late_records`` counts records older than the newest time seen before them
    in the partition, and ``max_lateness_seconds`` is the largest such gap.
    """
    parts = []
    for topic, name, _ in PROFILED:
        log = logs(spark, data_dir, name).select("topic_partition", "log_offset", "record_ts")
        seen = running_max_before(log, "topic_partition", "log_offset", "record_ts", "_newest_before")
        lateness = F.unix_micros("_newest_before") - F.unix_micros("record_ts")
        parts.append(
            seen.groupBy("topic_partition").agg(
                F.lit(topic).alias("topic"),
                F.count(F.lit(1)).alias("records"),
                F.count_if(lateness > 0).alias("late_records"),
                (F.coalesce(F.max(F.when(lateness > 0, lateness)), F.lit(0)) / 1e6).alias("max_lateness_seconds"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("topic", "topic_partition", "records", "late_records", "max_lateness_seconds")


def producer_retries_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log: records repeating the key, value and producer time of an earlier record.

    Such copies come from producer retries. Repeat reads of the same article at
    a later time are not copies. ``retried_records`` counts the extra copies,
    ``retried_keys`` the distinct records that were copied.
    """
    parts = []
    for topic, name, _ in PROFILED:
        log = logs(spark, data_dir, name)
        copies = log.groupBy("topic_partition", "record_key", "record_value", "record_ts").agg(
            F.count(F.lit(1)).alias("_n")
        )
        parts.append(
            copies.agg(
                F.lit(topic).alias("topic"),
                F.sum("_n").alias("records"),
                F.sum(F.col("_n") - 1).alias("retried_records"),
                F.count_if(F.col("_n") > 1).alias("retried_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Keeping typed latest-value tables current by merging log batches into them.

Batches may arrive in any split and order, and a batch may be merged twice:
the newest log position per key always wins, deletes included (see
``keylog.operators.merge``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.functions.payloads import decode, decodes, field_text
from keylog.operators.merge import merge_into, read_current
from keylog.session import ensure_settings


def user_state_rows(log: DataFrame) -> DataFrame:
    """User log records as state rows: newest position wins, non-live rows are deletes."""
    doc = decode(F.col("record_value"))
    return log.filter(F.col("record_key").isNotNull()).select(
        F.col("record_key").alias("user_id"),
        "log_offset",
        decodes(F.col("record_value")).alias("_live"),
        field_text(doc, "name", "record_value").alias("name"),
        field_text(doc, "country", "record_value").alias("country"),
        F.col("record_ts").alias("updated_ts"),
    )


def merge_users(spark: SparkSession, target: str, batch: DataFrame) -> int:
    """Merge a batch of user log records into the users table at ``target``."""
    ensure_settings(spark)
    return merge_into(spark, target, user_state_rows(batch), "user_id", "log_offset")


def current_users(spark: SparkSession, target: str) -> DataFrame:
    """The merged users table: present users only."""
    return read_current(spark, target, keep=["user_id", "name", "country", "updated_ts"])


def article_state_rows(log: DataFrame) -> DataFrame:
    """Article log records as state rows keeping the original payload text."""
    live = decodes(F.col("record_value"))
    return log.filter(F.col("record_key").isNotNull()).select(
        "record_key",
        F.when(live, F.col("record_value")).alias("record_value"),
        "topic_partition",
        "log_offset",
        live.alias("_live"),
    )


def merge_articles(spark: SparkSession, target: str, batch: DataFrame) -> int:
    """Merge a batch of article log records into the latest-article table at ``target``."""
    ensure_settings(spark)
    return merge_into(spark, target, article_state_rows(batch), "record_key", "log_offset")


def current_articles(spark: SparkSession, target: str) -> DataFrame:
    """The merged latest-article table: present articles only."""
    return read_current(spark, target, keep=["record_key", "record_value", "topic_partition", "log_offset"])

"""Jobs over the users log: latest-value table, decoding, field text, typed users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.functions.payloads import decode, decoded_flag, field_text, json_type
from keylog.operators.counts import count_by
from keylog.operators.sequence import with_previous
from keylog.operators.tables import latest_table
from keylog.plans.common import RECORD_ID, logs, with_fields
from keylog.session import fresh_dir
from keylog.sinks.versions import read_version, write_version
from keylog.sources.logs import USERS


def latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users changelog as a table: latest value per id, deletes applied."""
    log = logs(spark, data_dir, USERS).select("record_key", "record_value", *RECORD_ID)
    return latest_table(log).select("record_key", "record_value", *RECORD_ID)


def decode_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient decode of every user payload: whether it decodes and its JSON type."""
    log = logs(spark, data_dir, USERS)
    return log.select(
        *RECORD_ID,
        "record_key",
        decoded_flag(F.col("record_value")).alias("decoded"),
        json_type(decode(F.col("record_value"))).alias("json_type"),
    )


def country_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``country`` field of every user payload flattened to text."""
    log = logs(spark, data_dir, USERS)
    return log.select(*RECORD_ID, "record_key", field_text(decode(F.col("record_value")), "country", "record_value").alias("country"))


def flat_users(log: DataFrame) -> DataFrame:
    """The latest user per id with name, country and update time."""
    table = latest_table(log.select("record_key", "record_value", "log_offset", "record_ts"))
    return with_fields(table, ["name", "country"]).select(
        F.col("record_key").alias("user_id"), "name", "country", F.col("record_ts").alias("updated_ts")
    )


def users_flat(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The latest user per id as a typed table, replacing the table's previous version."""
    out = target or fresh_dir(spark, "users-flat")
    write_version(flat_users(logs(spark, data_dir, USERS)), out)
    return read_version(spark, out)


def users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present users per country text of their latest record."""
    return count_by(flat_users(logs(spark, data_dir, USERS)), "country", "country", "users")


def user_country_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of a user's country between consecutive records that both decode.

    A move is a record whose country text differs from the user's previous
    record (by offset), both having a country. ``moved_at`` is the new record's
    time. Deletes and undecodable records break the chain: a user who comes
    back after a delete starts afresh.
    """
    log = logs(spark, data_dir, USERS).filter(F.col("record_key").isNotNull())
    doc = decode(F.col("record_value"))
    versions = log.select(
        F.col("record_key").alias("user_id"),
        *RECORD_ID,
        "record_ts",
        doc.isNotNull().alias("live"),
        field_text(doc, "country", "record_value").alias("country"),
    )
    paired = with_previous(versions, "user_id", "log_offset", ["live", "country"])
    moved = (
        F.col("live")
        & F.col("prev_live")
        & F.col("country").isNotNull()
        & F.col("prev_country").isNotNull()
        & (F.col("country") != F.col("prev_country"))
    )
    return paired.filter(moved).select(
        "user_id",
        F.col("prev_country").alias("from_country"),
        F.col("country").alias("to_country"),
        F.col("record_ts").alias("moved_at"),
        *RECORD_ID,
    )

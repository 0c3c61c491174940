"""Erasing the personal data and reads of deleted users from the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.operators.tables import latest_records
from keylog.plans.common import RECORD_ID, logs
from keylog.session import fresh_dir
from keylog.sinks.outputs import write_output
from keylog.sources.logs import READS, USERS, read_log, table_path


def deleted_users(users: DataFrame) -> DataFrame:
    """Keys (``_deleted``) whose latest record has no value. A damaged value is no deletion."""
    marks = users.select("record_key", "log_offset", F.col("record_value").isNull().alias("_gone"))
    return latest_records(marks).filter("_gone").select(F.col("record_key").alias("_deleted"))


def write_erased_logs(spark: SparkSession, data_dir: str, target: str) -> None:
    """Write the user and read logs to ``target`` without the records of deleted users.

    The records that delete a user stay, so tables built from the new log still
    drop that user, and erasing again changes nothing.
    """
    users, reads = logs(spark, data_dir, USERS), logs(spark, data_dir, READS)
    deleted = deleted_users(users)
    theirs = F.col("record_key") == F.col("_deleted")
    write_output(users.join(deleted, theirs & F.col("record_value").isNotNull(), "left_anti"), table_path(target, USERS))
    write_output(reads.join(deleted, theirs, "left_anti"), table_path(target, READS))


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned logs to a new folder and return their records, named by ``log``."""
    target = fresh_dir(spark, "erased")
    write_erased_logs(spark, data_dir, target)
    columns = [*RECORD_ID, "record_key", "record_value", "record_ts"]
    users = read_log(spark, target, USERS).select(F.lit("users").alias("log"), *columns)
    return users.unionByName(read_log(spark, target, READS).select(F.lit("reads").alias("log"), *columns))

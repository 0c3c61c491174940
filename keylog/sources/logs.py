"""Keyed logs: one Parquet table (file or folder) per topic.

Every log has the record layout ``record_key STRING, record_value STRING,
topic_partition INT, log_offset BIGINT, record_ts TIMESTAMP``. Offsets compare
only within one partition; ``(topic_partition, log_offset)`` names a record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = (
    "record_key STRING, record_value STRING, topic_partition INT, "
    "log_offset BIGINT, record_ts TIMESTAMP"
)
LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"

# Table names of the three topics.
ARTICLES = "article_log"
USERS = "user_log"
READS = "read_log"


def table_path(data_dir: str, name: str) -> str:
    """Path of one table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table; columns are pruned by the queries that use it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one keyed log in the record layout."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str = LOG_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream from its earliest file.

    A folder of Parquet files is streamed as it grows. A single local file is
    streamed through its parent folder, restricted to that file's name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def kafka_log(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    stream: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A Kafka topic in the keyed-log layout, read from its earliest offset.

    Keys and values are decoded as UTF-8 text (invalid bytes replaced, never
    failing the job); a null value stays NULL, so tombstones survive. Needs the
    Spark Kafka connector on the cluster's classpath.
    """
    reader = spark.readStream if stream else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**(options or {}))
        .load()
    )
    return from_topic(raw)


def from_topic(records: DataFrame) -> DataFrame:
    """Records with a topic's columns (``key, value, partition, offset, timestamp``) in the keyed-log layout.

    Works on batches and streams, whatever they were read from.
    """
    return records.select(
        F.make_valid_utf8(F.col("key").cast("string")).alias("record_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("record_value"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("record_ts"),
    )


def to_topic(rows: DataFrame, key: str, value: str, topic: str | None = None) -> DataFrame:
    """Two columns of ``rows`` as the text keys and values that a topic takes; null values stay null (deletes)."""
    columns = [F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value")]
    return rows.select(*columns, *([] if topic is None else [F.lit(topic).alias("topic")]))

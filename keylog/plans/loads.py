"""Loading text files as they keep arriving.

Every load appends the records of files that no earlier load has taken to the three
topics, with offsets that go on where the last load ended. A load writes its records,
its bad lines, the names of its files and the next offsets under a name of its own, and
counts once that name is written to ``committed``. A load that stopped midway is
therefore ignored, and its files are taken by the next one. Run one load at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keylog.plans.ingest import keyed_records
from keylog.sinks.outputs import read_if_written

# Partitions of each topic; a key's records share one.
PARTITIONS = 3

# Lines of a file that one task numbers.
LINES_AT_ONCE = 100_000

RECORDS = (
    "topic STRING, topic_partition INT, log_offset BIGINT, record_key STRING, record_value STRING, file_name STRING, line_no BIGINT"
)
REJECTED = "file_name STRING, line_no BIGINT, topic STRING, line STRING"
FILES = "file_name STRING"
OFFSETS = "topic STRING, topic_partition INT, next_offset BIGINT"


def committed(spark: SparkSession, target: str, name: str, schema: str) -> DataFrame:
    """What all finished loads wrote to one of the outputs ``records``, ``rejected``, ``files`` and ``offsets``."""
    loads = read_if_written(spark, f"{target}/committed", "load STRING")
    return read_if_written(spark, f"{target}/{name}", f"{schema}, load STRING").join(loads, "load", "left_semi").drop("load")


def loaded_records(spark: SparkSession, target: str) -> DataFrame:
    """The records of the three topics."""
    return committed(spark, target, "records", RECORDS)


def rejected_lines(spark: SparkSession, target: str) -> DataFrame:
    """Lines without a colon, which were not loaded."""
    return committed(spark, target, "rejected", REJECTED)


def numbered(records: DataFrame, start: DataFrame) -> DataFrame:
    """``log_offset`` of each record: from ``start``'s next one, by file name and line within topic and partition.

    Long files are numbered by several tasks; what comes before each part is summed over one row per part.
    """
    part = ["topic", "topic_partition", "file_name", "_part"]
    rows = records.withColumn("_part", F.floor(F.col("line_no") / LINES_AT_ONCE))
    rows = rows.withColumn("_n", F.row_number().over(Window.partitionBy(*part).orderBy("line_no")))
    earlier = Window.partitionBy("topic", "topic_partition").orderBy("file_name", "_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*part).agg(F.max("_n").alias("_size"))
    before = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    first = F.coalesce("next_offset", F.lit(0))
    return (
        rows.join(before, part)
        .join(F.broadcast(start), ["topic", "topic_partition"], "left")
        .withColumn("log_offset", (first + F.col("_before") + F.col("_n") - 1).cast("long"))
    )


def commit(spark: SparkSession, target: str, load: str) -> None:
    """Make a load count; the last step of each."""
    spark.range(1).select(F.lit(load).alias("load")).write.mode("append").parquet(f"{target}/committed")


def load_files(lines: DataFrame, target: str) -> str | None:
    """Append the new files among ``lines (file_name, line_no, line)`` to the topics under ``target``.

    Files are named after their topic; others are ignored. Returns the load's name, or None if no file is new.
    """
    spark = lines.sparkSession
    new = lines.join(committed(spark, target, "files", FILES), "file_name", "left_anti")
    if new.isEmpty():
        return None
    load = uuid.uuid4().hex[:12]

    def write(df: DataFrame, name: str) -> None:
        df.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load").parquet(f"{target}/{name}")

    split = keyed_records(new).filter(F.col("topic").isNotNull())
    placed = split.filter("_ok").withColumn("topic_partition", F.pmod(F.xxhash64("record_key"), F.lit(PARTITIONS)).cast("int"))
    # One row for each partition of each topic.
    start = committed(spark, target, "offsets", OFFSETS).groupBy("topic", "topic_partition").agg(F.max("next_offset").alias("next_offset"))
    records = numbered(placed, start).select(*[c.split()[0] for c in RECORDS.split(", ")])
    write(records.repartitionByRange("topic", "topic_partition", "log_offset").sortWithinPartitions("topic", "topic_partition", "log_offset"), "records")
    write(split.filter("not _ok").select("file_name", "line_no", "topic", "line"), "rejected")
    write(new.select("file_name").distinct(), "files")
    written = spark.read.schema(f"{RECORDS}, load STRING").parquet(f"{target}/records").filter(F.col("load") == load)
    write(written.groupBy("topic", "topic_partition").agg((F.max("log_offset") + 1).alias("next_offset")), "offsets")
    commit(spark, target, load)
    return load

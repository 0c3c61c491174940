"""Visits: each reader's reads, cut where half an hour passes without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keylog.plans.common import counted_reads

MINUTE = 60_000_000
# A reader's times are looked up in stretches of a day, so a hot reader spreads over many tasks.
DAY = 24 * 60 * MINUTE


def reader_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per reader and visit: first and last read, reads, and distinct articles.

    A read ``gap_minutes`` or more after the reader's previous one starts a new visit. Reads are
    shuffled once, by reader and day. Only visits that may go on across midnight are put together after that.
    """
    gap = gap_minutes * MINUTE
    reads = counted_reads(spark, data_dir, ts=True).select("user_id", "article_id", F.unix_micros("record_ts").alias("at"))
    # Every read has a time; saying so lets Spark see that visits within and across days read the same shuffle.
    reads = reads.withColumn("_day", F.floor(F.col("at") / F.lit(DAY)).cast("long")).filter("_day is not null")
    in_day = Window.partitionBy("user_id", "_day").orderBy("at")
    reads = reads.withColumn("_before", F.lag("at").over(in_day))
    begins = F.col("_before").isNull() | (F.col("at") - F.col("_before") >= gap)
    # The latest start so far is the visit's own.
    reads = reads.withColumn("_start", F.max(F.when(begins, F.col("at"))).over(in_day))
    visits = reads.groupBy("user_id", "_day", "_start").agg(
        F.max("at").alias("_end"), F.count(F.lit(1)).alias("reads"), F.collect_set("article_id").alias("_articles")
    )
    midnight = F.col("_day") * DAY
    at_edge = (F.col("_start") - midnight < gap) | (midnight + DAY - F.col("_end") < gap)
    within = visits.filter(~at_edge).select("user_id", "_start", "_end", "reads", F.size("_articles").cast("long").alias("articles"))
    found = within.unionByName(_across_days(visits.filter(at_edge), gap))
    return found.select(
        "user_id", F.timestamp_micros("_start").alias("session_start"), F.timestamp_micros("_end").alias("session_end"), "reads", "articles"
    )


def _across_days(parts: DataFrame, gap: int) -> DataFrame:
    """Visits made of their parts in single days."""
    own = Window.partitionBy("user_id").orderBy("_start")
    parts = parts.withColumn("_before", F.lag("_end").over(own))
    begins = F.col("_before").isNull() | (F.col("_start") - F.col("_before") >= gap)
    parts = parts.withColumn("_visit", F.max(F.when(begins, F.col("_start"))).over(own))
    # A part's reads are counted at its first article.
    rows = parts.select("user_id", "_visit", "_end", "reads", F.posexplode("_articles").alias("_at", "article_id"))
    return rows.groupBy("user_id", F.col("_visit").alias("_start")).agg(
        F.max("_end").alias("_end"), F.sum(F.when(F.col("_at") == 0, F.col("reads"))).alias("reads"), F.countDistinct("article_id").alias("articles")
    )

"""What readers turn to and whether they return: hourly trends and weekly retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keylog.operators.joins import lookup_join
from keylog.plans.common import article_table, counted_reads
from keylog.plans.streams import log_stream
from keylog.session import fresh_dir
from keylog.sources.logs import READS
from keylog.streaming.runner import run_to_end
from keylog.streaming.sinks import batch_path, batch_writer, last_per_key, read_batches

HOUR = 3600
# Articles kept per hour by the trending list.
TRENDING = 10
COUNTS_SCHEMA = "hour BIGINT, article_id STRING, n BIGINT"
LISTS_SCHEMA = "hour BIGINT, top ARRAY<STRUCT<rank: INT, article_id: STRING, reads: BIGINT, rise: BIGINT>>"


def risers(counts: DataFrame, k: int = TRENDING) -> DataFrame:
    """Per hour, the ``k`` articles whose reads rose most against the hour before, as an array ``top``.

    ``counts`` holds reads ``n`` per ``hour`` (a number) and article, in one or several rows.
    """
    zero = F.lit(0).cast("long")
    here = F.struct(F.col("hour"), F.col("n").alias("reads"), zero.alias("before"))
    after = F.struct((F.col("hour") + 1).alias("hour"), zero.alias("reads"), F.col("n").alias("before"))
    both = counts.select("article_id", F.explode(F.array(here, after)).alias("c")).select("article_id", "c.*")
    rise = both.groupBy("hour", "article_id").agg(
        F.sum("reads").alias("reads"), (F.sum("reads") - F.sum("before")).alias("rise")
    )
    best = Window.partitionBy("hour").orderBy(F.desc("rise"), "article_id")
    ranked = rise.filter(F.col("rise") > 0).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.groupBy("hour").agg(F.sort_array(F.collect_list(F.struct("rank", "article_id", "reads", "rise"))).alias("top"))


def trending_articles_run(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The hourly trending lists kept by a resumable stream of reads; returns the lists so far.

    Each batch adds its counts and writes new lists for the hours it touches and
    the hours after them, so late reads correct earlier lists.
    """
    hour = F.floor(F.unix_seconds("record_ts") / F.lit(HOUR)).cast("long")
    reads = log_stream(spark, data_dir, READS).filter(F.col("record_value").isNotNull())
    reads = reads.select(hour.alias("hour"), F.col("record_value").alias("article_id"))
    add_counts, write_lists = batch_writer(f"{run}/counts"), batch_writer(f"{run}/lists")

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        add_counts(batch.groupBy("hour", "article_id").agg(F.count(F.lit(1)).alias("n")), batch_id)
        new = session.read.schema(COUNTS_SCHEMA).parquet(batch_path(f"{run}/counts", batch_id))
        first, last = new.agg(F.min("hour"), F.max("hour")).first()
        if first is None:
            return
        touched = new.select(F.explode(F.array(F.col("hour"), F.col("hour") + 1)).alias("hour")).distinct()
        # The hour range skips the files of other times.
        known = read_batches(session, f"{run}/counts", COUNTS_SCHEMA).filter(F.col("hour").between(first - 1, last + 1))
        write_lists(touched.join(risers(known), "hour", "left"), batch_id)

    run_to_end(reads.writeStream.foreachBatch(process), f"{run}/checkpoint")
    lists = last_per_key(read_batches(spark, f"{run}/lists", LISTS_SCHEMA), "hour")
    rows = lists.select("hour", F.explode("top").alias("t")).select("hour", "t.*")
    titled = lookup_join(rows, article_table(spark, data_dir, ["title"]), "article_id", "_article_key", how="left")
    return titled.select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour"), "rank", "article_id", "title", "reads", "rise"
    )


def trending_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the ten articles whose reads rose most against the hour before, kept as reads arrive."""
    return trending_articles_run(spark, data_dir, fresh_dir(spark, "trending-articles"))


def reader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of first reads, the readers who read again in each later week and their share.

    Weeks start on Monday, 00:00 UTC. Weeks in which nobody of a cohort read have no row.
    """
    # Days since 1970-01-01, a Thursday; the first Monday is day 4.
    day = F.floor(F.unix_seconds("record_ts") / F.lit(86_400))
    week = F.floor((day - 4) / F.lit(7)).cast("int")
    # A reader's set holds one small number for each week, however many reads there are.
    weeks = counted_reads(spark, data_dir, ts=True).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    readers = active.groupBy("cohort", (F.col("week") - F.col("cohort")).alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("readers")
    )
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("readers"))).over(Window.partitionBy("cohort"))
    return readers.select(
        F.date_from_unix_date(F.col("cohort") * 7 + 4).alias("cohort_week"),
        "weeks_later",
        "readers",
        (F.col("readers") / size).alias("share"),
    )

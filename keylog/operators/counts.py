"""Counts per key: totals, changelogs of running totals, and per-interval updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(
    df: DataFrame, key: Column | str, key_name: str, count_name: str = "count", counted: str | None = None
) -> DataFrame:
    """All-time row count per non-null key (repeats count again).

    Rows that stand for several records name their number in the column
    ``counted``. Spark aggregates partially before the shuffle, so a hot key
    costs one partial count per input task.
    """
    k = F.col(key) if isinstance(key, str) else key
    total = F.count(F.lit(1)) if counted is None else F.sum("_n")
    return (
        df.select(k.alias(key_name), (F.lit(1) if counted is None else F.col(counted)).alias("_n"))
        .filter(F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(total.alias(count_name))
    )


def running_totals(
    df: DataFrame,
    key: str,
    ts: str = "record_ts",
    tiebreak: Sequence[str] = ("topic_partition", "log_offset"),
    total: str = "total",
    bucket_seconds: int = 3600,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Changelog of a count: each row gets its key's running total at that row.

    The total of a row is the number of rows with the same key at or before it
    in the order ``(ts, *tiebreak)``, so per key the totals run 1, 2, ... with no
    gaps. Rows are numbered within ``(key, time bucket)`` and shifted by the
    counts of the key's earlier buckets, so a few hot keys still spread over
    many tasks. Buckets are hours: most keys have few rows in a minute, and every
    bucket costs a row in the sums. Rows without a key are not counted and left out. When ``hot`` (``_jk`` column, as from
    ``keylog.operators.skew.hot_keys``) is given, only those keys are cut into
    time buckets and every other key keeps one bucket.
    """
    b = F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("long")
    if hot is not None:
        flags = F.broadcast(hot.select(F.col("_jk").alias("_hk"), F.lit(True).alias("_hot")))
        df = df.join(flags, F.col(key) == F.col("_hk"), "left").drop("_hk")
        b = F.when(F.col("_hot"), b).otherwise(F.lit(0).cast("long"))
    # The join below needs keys and buckets; dropping rows without them before it lets Spark
    # see that both of its sides are the same rows.
    bucketed = df.withColumn("_b", b).filter(F.col(key).isNotNull() & F.col("_b").isNotNull())
    numbered = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(key, "_b").orderBy(ts, *tiebreak))
    )
    # Bucket sizes come from the numbered rows themselves, so the input is
    # shuffled once and both branches read the same shuffle output.
    before = (
        numbered.groupBy(key, "_b")
        .agg(F.max("_rn").alias("_n"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_n").over(Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .drop("_n")
    )
    out = numbered.join(before, [key, "_b"]).withColumn(total, (F.col("_before") + F.col("_rn")).cast("long"))
    return out.drop("_b", "_rn", "_before", *(["_hot"] if hot is not None else []))


def interval_totals(
    df: DataFrame,
    key: str,
    ts: str = "record_ts",
    interval_seconds: int = 5,
    start: str = "interval_start",
    total: str = "total",
) -> DataFrame:
    """Coalesced updates of a count: one row per key and interval with rows.

    Intervals are ``interval_seconds`` spans of ``ts`` from the epoch. ``total``
    counts the key's rows before the interval's end, so totals never reset and
    the last one per key is the all-time count.
    """
    width = interval_seconds * 1_000_000
    iv = (F.floor(F.unix_micros(F.col(ts)) / F.lit(width)) * F.lit(width)).cast("long")
    per = df.select(key, iv.alias("_iv")).groupBy(key, "_iv").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy("_iv").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(
        key,
        F.timestamp_micros(F.col("_iv")).alias(start),
        F.sum("_n").over(w).cast("long").alias(total),
    )

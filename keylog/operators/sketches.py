"""Approximate distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: str, item: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``item`` values per ``group``.

    Sketches merge across tasks, so memory per group is fixed by ``rsd``
    whatever the data size.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(item, rsd).cast("double").alias(name))


# Items a frequency sketch keeps. Its counts are too high by at most 3.5 rows in this many.
TRACKED_ITEMS = 100_000


def heavy_hitters(
    df: DataFrame,
    item: str,
    min_share: float,
    count_name: str = "count",
    share_name: str = "share",
    tracked: int = TRACKED_ITEMS,
) -> DataFrame:
    """Items holding at least ``min_share`` of the non-null ``item`` rows, with estimated counts.

    One pass with a frequent-items sketch per task, merged at the end, so memory is
    bounded however many different items there are. Counts are never too low, and exact
    while there are fewer than ``tracked`` items. No item that reaches the share is
    missed; one that falls short of it by less than the error may be listed.
    """
    most = min(tracked, int(2 / min_share) + 1)
    found = (
        df.select(F.col(item).alias("_item"))
        .filter("_item is not null")
        .agg(F.count(F.lit(1)).alias("_total"), F.expr(f"approx_top_k(_item, {most}, {tracked})").alias("_top"))
        .select("_total", F.explode("_top").alias("_t"))
    )
    count = F.col("_t.count").cast("double")
    return found.filter(count >= F.col("_total") * F.lit(min_share)).select(
        F.col("_t.item").alias(item), count.alias(count_name), (count / F.col("_total")).alias(share_name)
    )

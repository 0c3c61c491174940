"""Hot keys: the few keys that hold a large share of all rows.

A crawler account or a front-page article can be too big for one task of a
window over its key. Windows cut such keys, and only those, into time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keylog.session import shuffle_partitions


def hot_keys(
    df: DataFrame,
    key: str,
    min_share: float = 0.01,
    splits: int | None = None,
) -> DataFrame:
    """Keys of ``df`` too big for one task of a ``splits``-way shuffle.

    A key is hot when it holds at least ``min_share`` of the non-null-key rows,
    or at least two average partitions' worth (``2 / splits``) if that is less.
    Returns ``(_jk, _splits)``: ``_splits`` is the number of tasks the key should
    be spread over, about ``share * splits``. By construction there are at most
    ``max(1 / min_share, splits / 2)`` rows, so the result is safe to broadcast.
    """
    spark = df.sparkSession
    splits = splits or shuffle_partitions(spark)
    share = min(min_share, 2.0 / splits)
    counts = (
        df.select(F.col(key).alias("_jk"))
        .filter(F.col("_jk").isNotNull())
        .groupBy("_jk")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    total = counts.agg(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= total * F.lit(share)).select(
        "_jk", F.greatest(F.lit(2), F.ceil(F.col("_n") * F.lit(splits) / total)).cast("int").alias("_splits")
    )

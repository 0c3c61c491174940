"""Tables split by key into buckets, which are replaced one by one.

A change writes the buckets it touches to a new folder and then commits them: the
``committed`` folder names for every bucket the folder that holds it now, and is
written last. Readers never see a half-written change, other buckets are neither
read nor written, and nothing that was written before is removed.

The first change sets the number of buckets. Choose it so that a bucket is some
hundred megabytes: small changes then rewrite little.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COMMITTED = "version INT, buckets INT, bucket INT, folder STRING"


def current_buckets(spark: SparkSession, target: str) -> tuple[int, int, dict[int, str]]:
    """Newest version, number of buckets and each bucket's folder; version 0 before the first change."""
    try:
        committed = spark.read.schema(COMMITTED).parquet(f"{target}/committed")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return 0, 0, {}
    newest = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("version")))
    rows = committed.withColumn("_n", newest).filter("_n = 1").collect()
    if not rows:
        return 0, 0, {}
    return max(r.version for r in rows), rows[0].buckets, {r.bucket: r.folder for r in rows if r.folder is not None}


def read_buckets(spark: SparkSession, target: str, only: set[int] | None = None) -> DataFrame | None:
    """The rows of all buckets, or of some; None if none of them has rows."""
    _, _, folders = current_buckets(spark, target)
    paths = [f"{target}/{folder}/bucket={b}" for b, folder in sorted(folders.items()) if only is None or b in only]
    return spark.read.parquet(*paths) if paths else None


def change_buckets(
    spark: SparkSession, target: str, rows: DataFrame, key: str, change: Callable[[DataFrame | None, DataFrame], DataFrame], buckets: int = 64
) -> int:
    """Replace the buckets that ``rows`` touch by ``change(their rows so far, rows)``; returns the new version.

    ``change`` keeps every row's key and at least one row of each bucket.
    """
    version, known, folders = current_buckets(spark, target)
    buckets = known or buckets
    place = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    touched = {r[0] for r in rows.select(place).distinct().collect()}
    if not touched:
        return version
    changed = change(read_buckets(spark, target, touched), rows).withColumn("bucket", place)
    folder = f"rows-{uuid.uuid4().hex[:12]}"
    # Ranges keep a bucket's rows in few files, and split a large bucket over several tasks.
    changed.repartitionByRange("bucket", key).write.partitionBy("bucket").parquet(f"{target}/{folder}")
    mark = spark.createDataFrame([(version + 1, buckets, b, folder) for b in sorted(touched)], COMMITTED)
    mark.coalesce(1).write.mode("append").parquet(f"{target}/committed")
    return version + 1

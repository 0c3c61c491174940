"""Tables replaced as a whole, version by version.

Each version is written to a folder of its own. It counts once it is named in
the ``committed`` folder beside it, which is written last: readers never see a
half-written table, and nothing that was written before is removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def committed_version(spark: SparkSession, target: str) -> tuple[int, str] | None:
    """Number and folder of the newest version of the table at ``target``; None before the first."""
    try:
        committed = spark.read.schema("version INT, folder STRING").parquet(f"{target}/committed")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    version, folder = committed.agg(F.max("version"), F.max_by("folder", "version")).first()
    return None if version is None else (version, f"{target}/{folder}")


def write_version(df: DataFrame, target: str) -> int:
    """Write ``df`` as the next version of the table at ``target``; returns its number."""
    spark = df.sparkSession
    newest = committed_version(spark, target)
    version = 1 if newest is None else newest[0] + 1
    folder = f"rows-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{target}/{folder}")
    mark = spark.range(1).select(F.lit(version).alias("version"), F.lit(folder).alias("folder"))
    mark.write.mode("append").parquet(f"{target}/committed")
    return version


def read_version(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of the table at ``target``."""
    newest = committed_version(spark, target)
    if newest is None:
        raise FileNotFoundError(f"no committed table under {target}")
    return spark.read.parquet(newest[1])

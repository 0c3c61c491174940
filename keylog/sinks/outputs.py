"""Keyed outputs written by Spark and read back.

Outputs default to Parquet, which keeps strings byte for byte (blanks,
newlines, leading zeros) and keeps NULL apart from the text ``'null'``. Any
other Spark format, such as ``kafka`` with its ``topic`` and
``kafka.bootstrap.servers`` options and ``key``/``value`` columns, can be named
instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_output(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    range_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` once.

    ``range_by`` range-partitions the rows, so output files hold consecutive
    ranges (a large group is split over several files, still in order);
    ``order_by`` sorts rows within each output file.
    """
    if range_by:
        df = df.repartitionByRange(*[F.col(c) for c in range_by])
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    w = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def read_output(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read an output written by ``write_output`` with its schema."""
    return spark.read.format(fmt).schema(schema).load(path)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet output at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return it read back, so later steps reuse it."""
    write_output(df, path)
    return read_output(df.sparkSession, path, df.schema)


def write_routes(
    df: DataFrame,
    path: str,
    route: str,
    routes: Sequence[str],
    order_by: Sequence[str] = (),
) -> None:
    """One write of all records, one output folder per route (``route=<name>``).

    Every named route gets an output, empty when no record was routed to it.
    """
    write_output(df, path, partition_by=[route], order_by=[route, *order_by])
    add_empty_routes(df.sparkSession, path, route, routes, df.drop(route).schema)


def add_empty_routes(
    spark: SparkSession, path: str, route: str, routes: Sequence[str], schema: StructType | str
) -> None:
    """Give every named route without an output an empty one; existing outputs stay as they are."""
    empty = spark.createDataFrame([], schema)
    for name in routes:
        empty.write.mode("ignore").parquet(f"{path}/{route}={name}")

"""Upsert-and-delete merges of log batches into a keyed table.

The target keeps one *state* row per key that has been seen: the newest
record's position, whether it is live, and its columns. Deleted keys stay as
non-live rows, so an older record merged later cannot bring them back. Merging
is "newest position wins" over the union of state and batch, which makes it
independent of batch order and harmless to repeat.

The state is split by key into buckets (see ``keylog.sinks.buckets``). A merge reads and
rewrites only the buckets its batch touches, and one that fails half-way leaves the
table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.operators.tables import latest_records
from keylog.sinks.buckets import change_buckets, read_buckets


def merge_state(state: DataFrame | None, batch: DataFrame, key: str, order: str) -> DataFrame:
    """Newest row per key over ``state`` and ``batch`` (same columns)."""
    rows = batch if state is None else state.unionByName(batch)
    return latest_records(rows, key, order)


def merge_into(spark: SparkSession, target: str, batch: DataFrame, key: str, order: str, buckets: int = 64) -> int:
    """Merge one batch of state-shaped rows into ``target``; returns the new version.

    ``buckets`` is the number of buckets of a new table; later merges keep it.
    """
    batch = batch.filter(F.col(key).isNotNull())
    return change_buckets(spark, target, batch, key, lambda state, rows: merge_state(state, rows, key, order), buckets)


def read_current(spark: SparkSession, target: str, live: str = "_live", keep: Sequence[str] | None = None) -> DataFrame:
    """The live rows of ``target``."""
    table = read_buckets(spark, target)
    if table is None:
        raise FileNotFoundError(f"nothing was merged into {target}")
    df = table.filter(F.col(live))
    return df.select(*keep) if keep else df.drop(live)

"""Stream-to-table enrichment joins against a latest-value snapshot.

These are plain equi-joins. Spark broadcasts the table when its measured size
allows it, and otherwise shuffles both sides; adaptive execution then splits the
partitions of hot stream keys, so no list of hot keys is needed. It does so only if
both sides come straight from a shuffle. A table made by an aggregate is in place
already, so joins whose result is shuffled again ask for one with ``split_hot``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def same_key(stream_key: str, table_key: str, split_hot: bool = False) -> Column:
    """Whether the keys are equal; with ``split_hot`` in a form for which Spark shuffles both sides."""
    same = F.col(stream_key) == F.col(table_key)
    return same & (F.xxhash64(stream_key) == F.xxhash64(table_key)) if split_hot else same


def lookup_join(
    stream: DataFrame, table: DataFrame, stream_key: str, table_key: str, how: str = "inner", split_hot: bool = False
) -> DataFrame:
    """Enrich each stream record with its key's table row.

    ``inner`` drops records whose key is not in the table; ``left`` keeps them
    with NULL table columns. Only stream records produce output, once each.
    ``table`` has one row per key and no column names in common with
    ``stream``. ``split_hot`` lets several tasks share a hot key's records.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    return stream.join(table, same_key(stream_key, table_key, split_hot), how)

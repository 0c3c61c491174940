"""Changelogs reduced to tables: the latest value per key.

A log read as a table keeps, per non-null key, the record with the highest
offset. A null value (tombstone) deletes the key, and so does a JSON payload
that does not decode. The delete is applied *after* picking the latest record,
so an older valid version never shows through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keylog.functions.payloads import decodes


def latest_records(log: DataFrame, key: str = "record_key", order: str = "log_offset") -> DataFrame:
    """Per non-null ``key``, the whole row with the highest ``order``.

    One aggregate with map-side partial aggregation, so a key with many
    versions is reduced before the shuffle. Callers should select only the
    columns they need first.
    """
    rest = [c for c in log.columns if c != key]
    return (
        log.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*rest), F.col(order)).alias("_latest"))
        .select(key, "_latest.*")
    )


def latest_table(
    log: DataFrame,
    key: str = "record_key",
    order: str = "log_offset",
    value: str = "record_value",
    json: bool = True,
) -> DataFrame:
    """Present keys only: the latest record's value is non-null (and decodes, for JSON)."""
    latest = latest_records(log, key, order)
    present = decodes(F.col(value)) if json else F.col(value).isNotNull()
    return latest.filter(present)

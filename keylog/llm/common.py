"""What several corpus operators share: table access, cut points, Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.session import fresh_dir
from keylog.sources.logs import read_table

# Texts handed to numpy at once, in bytes; bounds the arrays built per step.
CHUNK_BYTES = 1_000_000


# Texts sent to a Python worker at once; Spark's own limit counts rows, whatever their length.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose rows go to Python workers in batches of bounded size unless the session says otherwise."""
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return df


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return in_small_batches(read_table(spark, data_dir, "documents"))


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, as a new start of lineage.

    Lost executors cost no more than the steps since the last cut, and Spark
    knows the real size of what it reads, so it can choose joins by it.
    """
    spark = in_small_batches(df).sparkSession
    path = fresh_dir(spark, "cut")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """``table``, to be broadcast if it has at most ``rows`` rows.

    For tables of a few numbers a row that were just :func:`cut`, so that
    counting them reads file footers only. Larger ones are joined by a shuffle.
    """
    return F.broadcast(table) if table.count() <= rows else table


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts of at most ``limit`` bytes, with the index of each run's first.

    Only one run at a time is held as Python strings. A null text counts as
    empty. A text longer than ``limit`` is a run of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, [text or "" for text in texts.slice(start, stop - start).to_pylist()]
        start = stop
    # Workers serve later steps as well, so buffers of past batches go back to the system.
    pa.default_memory_pool().release_unused()


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Re-cut batches sorted by ``key`` so that no group is split between two of them.

    Yields a table and the row bounds of its groups (one more bound than groups).
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1].column(key)[-1].as_py() == keys[-1] and last == 0:
            held.append(batch)
            continue
        # Everything before the last group is complete; an earlier batch's last group ends here.
        done = pa.Table.from_batches([*held, batch.slice(0, last)]) if held or last else None
        if held and last == 0:
            done = pa.Table.from_batches(held)
        if done is not None and done.num_rows:
            yield done, _bounds(done, key)
        held = [batch.slice(last)]
    if held:
        rest = pa.Table.from_batches(held)
        yield rest, _bounds(rest, key)


def _bounds(table: pa.Table, key: str) -> np.ndarray:
    keys = table.column(key).to_numpy()
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def packed(docs: DataFrame, **added: F.Column) -> DataFrame:
    """``docs`` with each row as one column ``row``, beside added ones, so that no names can clash."""
    return docs.select(F.struct("*").alias("row"), *[column.alias(name) for name, column in added.items()])


def text_key(*cols: str) -> F.Column:
    """A stable 64-bit name of a row by the given columns, the same after any retry."""
    return F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])

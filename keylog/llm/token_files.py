"""Token ids of a corpus as Parquet files that allow selective reads.

Each document is a row ``(doc_id, n_tokens, ids)`` with ``ids`` a list column:
dictionary-encoded while a row group's distinct ids fit a dictionary page, delta
bit-packed beyond it (Parquet format 2). Rows ascend by document id over files
and row groups, and the page indexes hold each page's id range, so a reader
fetches the pages of the documents it wants, or the counts without any ids.

A null text is an empty one: its row holds the end id alone. Rows with a null
id come first; repeated ids stay, in the order of their texts. An empty corpus
gives an empty file set with the same columns.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keylog.llm.common import chunks, documents
from keylog.llm.pieces import PieceMemo, joined_runs
from keylog.session import fresh_dir, shuffle_partitions

# Parquet settings: format 2 pages (delta encoding beyond dictionaries), row groups of
# 32 MB for bounded memory, pages of 256 kB for fine-grained reads.
FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "compression": "zstd",
}


class Encoder:
    """Token ids of texts by the ``tokenizers`` library, remembered per piece of text."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        # Bytes that each token stands for: a byte-level vocabulary writes every byte as one character.
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.memo = PieceMemo(self.encode_pieces)

    def encode_pieces(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers.

        The library takes most of its time for each call's texts, not their words, so pieces
        are encoded as joined runs. Their ids are then cut apart by the tokens' bytes.
        """
        runs = joined_runs(texts)
        found: list[bytes] = []
        for run, ids in zip(runs, self.ids(["".join(run) for run in runs])):
            found += self.cut_apart(run, ids) or [i.tobytes() for i in self.ids(run)]
        return found

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<i4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def cut_apart(self, run: list[str], ids: np.ndarray) -> list[bytes] | None:
        """The ids of each piece of a run; None if they can't be told apart."""
        if len(run) == 1:
            return [ids.tobytes()]
        text = "".join(run)
        if any(s in text for s in self.special):
            return None
        ends = np.cumsum([len(piece.encode()) for piece in run])
        reached = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        cuts = np.searchsorted(reached, ends)
        if reached[-1] != ends[-1] or (reached[cuts] != ends).any():
            return None
        data, at = ids.tobytes(), [0, *(4 * cuts).tolist()]
        return [data[a:b] for a, b in zip(at[:-1], at[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        return [b"".join(found) for found in self.memo.look_up(texts, self.special)]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder, with its memo, for each Python worker."""
    return Encoder(tokenizer_file)


def encoded(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` of ``(doc_id, text)`` rows, in their order, with ``end_id`` behind each text."""
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_file)
        for batch in batches:
            for start, part in chunks(batch.column("text")):
                found = [ids + end for ids in tokens.encode(part)]
                counts = np.array([len(ids) // 4 for ids in found], dtype=np.int64)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), dtype="<i4"))
                columns = [batch.column("doc_id").slice(start, len(part)), pa.array(counts), ids]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])

    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids array<int>")


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode ``docs`` and write them to a new folder ``path`` in ascending order of ``id_col``."""
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    encoded(ordered, tokenizer_file, end_id).write.options(**FILE_OPTIONS).parquet(path)


def document_starts(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens)``: how many ids precede each document in the file order.

    Reads only ids of documents and their counts. Files are summed first, so no
    task holds more than one file's documents.
    """
    # A file's name orders it; its rows are numbered from 0.
    rows = files.select(
        "doc_id",
        "n_tokens",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    sums = rows.groupBy("_file").agg(F.sum("n_tokens").alias("_sum"))
    before = sums.select(
        "_file", (F.sum("_sum").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_sum")).alias("_before")
    )
    within = F.sum("n_tokens").over(
        Window.partitionBy("_file").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.withColumn("_within", within - F.col("n_tokens"))
        .join(before, "_file")
        .select("doc_id", (F.col("_before") + F.col("_within")).alias("start"), "n_tokens", "_file", "_row")
    )


def ids_checksum(ids: str | Column) -> Column:
    """Unsigned CRC-32 of an id array's little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values, at = batch.values.to_numpy(zero_copy_only=False).astype("<i4"), batch.offsets.to_numpy()
            yield pa.array([zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64())

    return checksum(ids)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's token ids, then describe each document as the files hold it."""
    return token_file_index(documents(spark, data_dir), tokenizer_file)


def token_file_index(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Start, length and checksum of each document in newly written token files of ``docs``.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "tokens")
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    files = spark.read.parquet(path)
    sums = files.select(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
        ids_checksum("ids").alias("ids_crc32"),
    )
    return document_starts(files).join(sums, ["_file", "_row"]).select("doc_id", "start", "n_tokens", "ids_crc32")

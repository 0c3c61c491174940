"""Token counts of whole texts under a byte-level BPE tokenizer.

Pre-tokens are held as ragged numpy arrays of symbol ids. In every step each
sequence finds its pair of lowest merge rank and merges all its occurrences,
all sequences at once; sequences without a mergeable pair leave the arrays.
The surviving symbols are the tokens.

Null and empty texts have 0 tokens. Strings of special tokens inside a text are
one token each, as the tokenizer's library counts them by default. Other
columns, repeated rows and their order are left alone.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.llm.common import chunks, documents
from keylog.llm.pieces import BORDER, PieceMemo

NONE = np.iinfo(np.int64).max


class RankMerger:
    """Merge ranks of a byte-level BPE tokenizer file, applied to batches of pre-tokens."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        key = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(key, kind="stable")
        self.keys, self.ranks = key[order], order.astype(np.int64)
        self.left = key >> 32
        self.right = key & 0xFFFFFFFF
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        # The alphabet is one visible character per byte value.
        self.symbol = np.full(0x400, -1, dtype=np.int64)
        for token, i in vocab.items():
            if len(token) == 1:
                self.symbol[ord(token)] = i
        self.special = tuple(t["content"] for t in spec["added_tokens"])
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.memo = PieceMemo(self.count_pieces)

    def rank(self, sym: np.ndarray, seq: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol with its right neighbour in the same sequence, or NONE."""
        out = np.full(len(sym), NONE, dtype=np.int64)
        if len(sym) > 1:
            key = sym[:-1] << 32 | sym[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = (self.keys[at] == key) & (seq[:-1] == seq[1:])
            out[:-1][hit] = self.ranks[at[hit]]
        return out

    def surviving(self, sequences: list[str]) -> np.ndarray:
        """Symbols left of each pre-token (spelled in the byte alphabet) when no pair can merge."""
        lengths = np.fromiter(map(len, sequences), dtype=np.int64, count=len(sequences))
        counts = lengths.copy()
        codes = np.frombuffer("".join(sequences).encode("utf-32-le"), dtype=np.uint32)
        sym, seq = self.symbol[codes], np.repeat(np.arange(len(sequences)), lengths)
        while len(sym):
            rank = self.rank(sym, seq)
            start = np.flatnonzero(np.r_[True, seq[1:] != seq[:-1]])
            size = np.diff(np.r_[start, len(seq)])
            lowest = np.minimum.reduceat(rank, start)
            counts[seq[start]] = size
            live = np.repeat(lowest != NONE, size)
            sym, seq, rank, lowest = sym[live], seq[live], rank[live], np.repeat(lowest, size)[live]
            first = rank == lowest
            first &= rank != NONE
            first = every_other(first, sym)
            sym[first] = self.merged[rank[first]]
            keep = np.r_[True, ~first[:-1]] if len(first) else first
            sym, seq = sym[keep], seq[keep]
        return counts

    def count_pieces(self, texts: list[str]) -> list[int]:
        """Tokens of each piece: its pre-tokens' surviving symbols."""
        totals = np.zeros(len(texts), dtype=np.int64)
        # Pieces led by a blank keep their borders when joined, so one call splits them all.
        joined = [i for i, t in enumerate(texts) if BORDER.match(t) and not any(s in t for s in self.special)]
        parts = [("".join(texts[i] for i in joined), joined)]
        for i in set(range(len(texts))).difference(joined):
            parts += [(part, [i]) for part in self.between_special(texts[i], totals, i)]
        spelled, owner = [], []
        for text, owners in parts:
            found = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            spelled += [token for token, _ in found]
            begin = np.fromiter((at[0] for _, at in found), dtype=np.int64, count=len(found))
            ends = np.cumsum([len(texts[i]) for i in owners]) if len(owners) > 1 else np.array([len(text)])
            owner.append(np.array(owners, dtype=np.int64)[np.searchsorted(ends, begin, side="right")])
        if spelled:
            np.add.at(totals, np.concatenate(owner), self.surviving(spelled))
        return totals.tolist()

    def between_special(self, text: str, totals: np.ndarray, i: int) -> list[str]:
        """The parts of ``text`` outside special strings, each of which adds one token to ``totals[i]``."""
        parts = [text]
        for s in self.special:
            if s in text:
                split = [p.split(s) for p in parts]
                totals[i] += sum(len(p) - 1 for p in split)
                parts = [x for p in split for x in p]
        return [p for p in parts if p]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        return [sum(found) for found in self.memo.look_up(texts, self.special)]


def every_other(hit: np.ndarray, sym: np.ndarray) -> np.ndarray:
    """Of hits on overlapping pairs (``a a a``), the first, third, fifth and so on."""
    run = hit & np.r_[False, hit[:-1]]
    if not run.any():
        return hit
    at = np.arange(len(hit))
    began = np.maximum.accumulate(np.where(hit & ~run, at, 0))
    return hit & ((at - began) % 2 == 0)


@lru_cache(maxsize=2)
def merger(tokenizer_file: str) -> RankMerger:
    """One merger, with its memo, for each Python worker."""
    return RankMerger(tokenizer_file)


def token_count(text: str | Column, tokenizer_file: str) -> Column:
    """The number of tokens of a text column."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = merger(tokenizer_file)
        for batch in batches:
            yield pa.array([n for _, part in chunks(batch) for n in ranks.count(part)], pa.int64())

    return count(text)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, limit: int = 512
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = documents(spark, data_dir).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

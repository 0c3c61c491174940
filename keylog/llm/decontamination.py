"""Finding benchmark questions and answers inside training documents.

The test items form a BM25 inverted index, scaled so that an item scores 1 on
its own text. Every document is cut into overlapping passages, long enough to
hold any item whole, and every passage queries the index. The search skips like
a block-max WAND: items lie in small blocks, each term knows its highest weight
in every block, and only blocks where a passage's terms together could reach
the threshold have their postings read. Skipped items can't reach it, so
nothing above the threshold is missed. A hit counts once most of the word runs
of both the item's question and its answer stand in the passage.

Words are compared in lower case without ASCII punctuation. Items of fewer than
``LEAST_WORDS`` words share most of their words with ordinary text, so they count
only where the whole question stands with the answer right behind it; without an
answer they can't be told from ordinary text and match nothing. Null or empty
texts match nothing; a longer item without an answer is verified by its question
alone. Documents without a hit have no row, a repeated document has one
for each of its rows, and empty tables give none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.llm.common import chunks, cut, documents, packed, small_side, text_key
from keylog.llm.words import PUNCTUATION, gram_hashes, word_hashes
from keylog.sources.logs import read_table

LEAST_WORDS = 8
RUN = 5
BLOCK_ITEMS = 4
SHARD_ITEMS = 512
# Text of items indexed in one pass over the documents; more items take more passes.
PASS_BYTES = 16 << 20
# BM25's usual saturation and length settings.
K1, B = 1.2, 0.75

HITS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


@dataclass
class Item:
    """A test item as hashes of its words."""

    item_id: int
    question: np.ndarray
    answer: np.ndarray


class BlockMaxIndex:
    """Inverted index of items with each term's highest weight per block of items."""

    def __init__(self, items: list[Item]):
        words = [np.concatenate([i.question, i.answer]) for i in items]
        size = np.array([len(w) for w in words])
        self.items, n = items, len(items)
        self.terms, term = np.unique(np.concatenate(words), return_inverse=True)
        pair, count = np.unique(term * n + np.repeat(np.arange(n), size), return_counts=True)
        term, item = pair // n, pair % n
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log(1 + (n - df + 0.5) / (df + 0.5))
        weight = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * size[item] / size.mean()))
        weight /= np.bincount(item, weight, minlength=n)[item]
        # Postings of a term are a slice, in item order.
        self.posted, self.weight = item, weight
        self.begin = np.concatenate([[0], np.cumsum(df)])
        self.block_max = np.zeros((len(self.terms), -(-n // BLOCK_ITEMS)), dtype=np.float32)
        np.maximum.at(self.block_max, (term, item // BLOCK_ITEMS), weight.astype(np.float32))

    def postings(self, terms: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        """Score of every item of a block that holds any of the terms."""
        scores = np.zeros(BLOCK_ITEMS)
        first = block * BLOCK_ITEMS
        for t in terms[self.block_max[terms, block] > 0]:
            part = slice(self.begin[t], self.begin[t + 1])
            a, b = np.searchsorted(self.posted[part], [first, first + BLOCK_ITEMS])
            scores[self.posted[part][a:b] - first] += self.weight[part][a:b]
        return ((first + k, s) for k, s in enumerate(scores) if s > 0)

    def search(self, words: np.ndarray, part: np.ndarray, parts: int, follows: np.ndarray, threshold: float):
        """Passages and items that reach the threshold, with their scores.

        ``part`` numbers the stretch of text each word is in. A passage is a
        stretch and, where ``follows`` says so, the next one.
        """
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[at] == words
        pair = np.unique(part[known] * len(self.terms) + at[known])
        stretch, term = pair // len(self.terms), pair % len(self.terms)
        if not len(pair):
            return
        first = np.flatnonzero(np.r_[True, stretch[1:] != stretch[:-1]])
        bound = np.zeros((parts + 1, self.block_max.shape[1]), dtype=np.float32)
        bound[stretch[first]] = np.add.reduceat(self.block_max[term], first, axis=0)
        bound[:-1][follows] += bound[1:][follows]
        edges = np.searchsorted(stretch, np.arange(parts + 2))
        for passage, block in zip(*np.nonzero(bound[:parts] >= threshold - 1e-4)):
            terms = np.unique(term[edges[passage] : edges[passage + 1 + int(follows[passage])]])
            for item, score in self.postings(terms, block):
                if score >= threshold:
                    yield int(passage), self.items[item], float(score)


class ShortItems:
    """Items found only as exact runs of words, by one hash per run."""

    def __init__(self, items: list[Item]):
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in {len(i.question) + len(i.answer) for i in items}:
            own = [i for i in items if len(i.question) + len(i.answer) == size]
            words = np.concatenate([part for i in own for part in (i.question, i.answer)])
            runs, _ = gram_hashes(words, np.arange(len(own) + 1) * size, size)
            order = np.argsort(runs)
            self.by_size[size] = runs[order], np.array([i.item_id for i in own])[order]

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(text number, item_id)`` of every item that stands in a text."""
        for size, (wanted, ids) in self.by_size.items():
            runs, run_bounds = gram_hashes(words, bounds, size)
            at = np.flatnonzero(np.isin(runs, wanted))
            for text, run in zip(np.searchsorted(run_bounds, at, side="right") - 1, runs[at]):
                for k in range(*(np.searchsorted(wanted, run, side=side) for side in ("left", "right"))):
                    yield int(text), int(ids[k])


def run_overlap(wanted: np.ndarray, passage: np.ndarray) -> float:
    """Share of the runs of ``RUN`` words (or of all, if fewer) that also stand in the passage."""
    n = min(RUN, len(wanted))
    runs = lambda w: {w[i : i + n].tobytes() for i in range(len(w) - n + 1)}
    looked_for = runs(wanted)
    return len(looked_for & runs(passage)) / len(looked_for)


def normal_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of lower-case texts without punctuation, and each text's bounds."""
    return word_hashes([t.lower() for t in texts], PUNCTUATION)


def index_items(rows: list) -> tuple[list[BlockMaxIndex], int, ShortItems]:
    """Indexes over ``(item_id, question, answer)`` rows, the words of the longest item, and the short items."""
    words, at = normal_words([t or "" for r in rows for t in (r["question"], r["answer"])])
    items = [
        Item(r["item_id"], words[at[2 * i] : at[2 * i + 1]], words[at[2 * i + 1] : at[2 * i + 2]]) for i, r in enumerate(rows)
    ]
    is_short = lambda i: len(i.question) + len(i.answer) < LEAST_WORDS
    short = ShortItems([i for i in items if is_short(i) and len(i.question) and len(i.answer)])
    items = [i for i in items if len(i.question) and not is_short(i)]
    shards = [BlockMaxIndex(items[k : k + SHARD_ITEMS]) for k in range(0, len(items), SHARD_ITEMS)]
    return shards, max((len(i.question) + len(i.answer) for i in items), default=0), short


def find_items(
    texts: list[str], shards: list[BlockMaxIndex], longest: int, short: ShortItems, threshold: float, overlap: float
):
    """``(text number, item_id, score, question_overlap, answer_overlap)``, the best passage per text and item."""
    words, bounds = normal_words(texts)
    stretch = max(64, longest)
    counts = np.diff(bounds)
    parts = -(-counts // stretch)
    offset = np.concatenate([[0], np.cumsum(parts)])
    owner = np.repeat(np.arange(len(texts)), counts)
    part = (np.arange(len(words)) - bounds[owner]) // stretch + offset[owner]
    text_of = np.repeat(np.arange(len(texts)), parts)
    follows = np.r_[text_of[1:] == text_of[:-1], False] if len(text_of) else np.zeros(0, dtype=bool)
    best: dict[tuple[int, int], tuple] = {found: (1.0, 1.0, 1.0) for found in short.search(words, bounds)}
    for shard in shards:
        for passage, item, score in shard.search(words, part, len(text_of), follows, threshold):
            text = int(text_of[passage])
            begin = bounds[text] + (passage - offset[text]) * stretch
            inside = words[begin : min(begin + 2 * stretch, bounds[text + 1])]
            question = run_overlap(item.question, inside)
            answer = run_overlap(item.answer, inside) if len(item.answer) else None
            if question >= overlap and (answer is None or answer >= overlap):
                key = (text, item.item_id)
                best[key] = max(best.get(key, ()), (score, question, answer if answer is not None else 1.0))
    return [(*key, *found) for key, found in best.items()]


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.7, overlap: float = 0.8) -> DataFrame:
    """The test items that documents hold: ``docs (doc_id, text)`` against ``items (item_id, question, answer)``.

    Items are collected a bounded part at a time; each part is one pass over
    the documents, which are never shuffled.
    """
    spark = docs.sparkSession
    size = F.octet_length(F.concat_ws("", "question", "answer"))
    passes = max(1, -(-(items.agg(F.sum(size)).first()[0] or 0) // PASS_BYTES))
    found = None
    for k in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "question"), F.lit(passes)) == k).orderBy("item_id", "question").collect()
        index = spark.sparkContext.broadcast(index_items(rows))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            shards, longest, short = index.value
            for batch in batches:
                ids, hits = batch.column("doc_id").to_pylist(), []
                for start, part in chunks(batch.column("text")):
                    hits += [(ids[start + t], *rest) for t, *rest in find_items(part, shards, longest, short, threshold, overlap)]
                columns = list(zip(*hits)) or [()] * 5
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        hits = docs.select("doc_id", "text").mapInArrow(run, HITS)
        found = hits if found is None else found.union(hits)
    return found


def questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split ``(item_id, text)`` items before their last sentence, which is taken for the answer."""
    part = lambda k: F.nullif(F.regexp_extract("text", r"(?s)^(.*[.?!])\s+(\S.*)$", k), F.lit(""))
    return benchmark.select("item_id", F.coalesce(part(1), "text").alias("question"), part(2).alias("answer"))


def without_leaks(docs: DataFrame, items: DataFrame, **limits: float) -> DataFrame:
    """``docs`` without those that hold any of the items."""
    named = docs.select(text_key("doc_id", "text").alias("doc_id"), "text")
    leaks = cut(contaminated(named, items, **limits).select(F.col("doc_id").alias("node")).distinct())
    rows = packed(docs, node=text_key("doc_id", "text"))
    return rows.join(small_side(leaks), "node", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return contaminated(documents(spark, data_dir), questions_and_answers(read_table(spark, data_dir, "benchmark")))

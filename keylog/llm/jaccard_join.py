"""Joining documents whose sets of word n-grams are similar, without losing a pair.

1. Texts with equal n-gram sets are one *set* from here on.
2. Each set gets MinHash values. Sets that agree on all values of a band are
   candidates; with the default bands, two sets of similarity 0.8 miss each
   other with a probability of 5e-8.
3. Candidates are compared a few values at a time and dropped as soon as the
   posterior probability that they reach the threshold, given the matches so
   far, falls below a tolerance. What is left joins sets into groups.
4. Within a group, every pair's similarity is computed exactly.

Hot groups are cut into blocks, and each pair of blocks is one task's work, so
no task holds more than two blocks however many copies a text has. Only a
document's number of links and its class leave a task, never the pairs.

Words are separated by ASCII white space and compared as they are; a text of
fewer words than ``n`` is one n-gram. A null text, or one without words, is
similar to none. Rows of the same id and text are copies of each other. A null
id is never the name of a class unless all its documents lack one. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.llm.common import chunks, cut, documents, packed, small_side, text_key, whole_groups
from keylog.llm.components import connected_components
from keylog.llm.words import U64, gram_hashes, mix, word_hashes

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
STEP = 16
FACTORS = mix(np.arange(1, HASHES + 1, dtype=U64)) | U64(1)
TOLERANCE = 1e-6

# Most sets in a block of signatures, and most sets and n-grams in a block of exact comparisons.
SIGNATURE_BLOCK = 4096
EXACT_BLOCK, EXACT_GRAMS = 256, 1_000_000

SKETCH = "node long, doc_id long, set_a long, set_b long, n_grams long, bands array<long>, minima binary"


def gram_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes, sorted."""
    for _, part in chunks(texts):
        grams, bounds = gram_hashes(*word_hashes(part), n)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(grams[a:b])


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    low = np.full(HASHES, np.iinfo(U64).max, dtype=U64)
    for at in range(0, len(grams), 1024):
        np.minimum(low, (FACTORS[:, None] * grams[None, at : at + 1024]).min(axis=1), out=low)
    return low


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One key per band, equal only for sets that agree on all its hash values."""
    key = np.arange(1, BANDS + 1, dtype=U64)
    for column in minima.reshape(BANDS, ROWS).T:
        key = mix(key ^ column)
    return key


def sketch(docs: DataFrame, n: int) -> DataFrame:
    """Names, size and MinHash values of each document's n-gram set. One byte per value is kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {name: [] for name in ("set_a", "set_b", "n_grams", "bands", "minima")}
            for grams in gram_sets(batch.column("text"), n):
                minima = min_hashes(grams)
                rows["set_a"].append(int(mix(grams).sum().astype(np.int64)))
                rows["set_b"].append(int(mix(~grams).sum().astype(np.int64)))
                rows["n_grams"].append(len(grams))
                rows["bands"].append(band_keys(minima).astype(np.int64))
                rows["minima"].append((minima >> U64(20)).astype(np.uint8).tobytes())
            bands = np.concatenate(rows.pop("bands")) if batch.num_rows else np.zeros(0, dtype=np.int64)
            offsets = np.arange(0, len(bands) + 1, BANDS, dtype=np.int32)
            columns = [
                batch.column("node"), batch.column("doc_id"),
                *[pa.array(rows[k], pa.int64()) for k in ("set_a", "set_b", "n_grams")],
                pa.ListArray.from_arrays(offsets, bands), pa.array(rows["minima"], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["node", "doc_id", "set_a", "set_b", "n_grams", "bands", "minima"])

    return docs.select("node", "doc_id", "text").mapInArrow(run, SKETCH)


@lru_cache(maxsize=4)
def least_matches(threshold: float, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """For each step, the fewest matches with which a pair may still reach the threshold.

    With a uniform prior on the chance of a match, the posterior probability
    that it is at least ``p`` after m matches in n values is that of at most m
    successes in n + 1 trials of chance p. Values of one byte also match by chance.
    """
    p = threshold + (1 - threshold) / 256
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        below, m = (1 - p) ** (n + 1), 0
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)
        least.append(m)
    return tuple(least)


def may_reach(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of two signature tables are pairs that may reach the threshold."""
    alive, matches = np.arange(len(b)), np.zeros(len(b), dtype=np.int64)
    a = np.broadcast_to(a, b.shape)
    for k, least in enumerate(least_matches(threshold)):
        part = slice(k * STEP, (k + 1) * STEP)
        matches = matches + (a[alive, part] == b[alive, part]).sum(axis=1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    out = np.zeros(len(b), dtype=bool)
    out[alive] = True
    return out


def link_rest(minima: np.ndarray, label: np.ndarray, threshold: float) -> None:
    """Merge the labels of all candidates of a group that are linked, skipping pairs already joined."""
    for i in range(1, len(label) - 1):
        rest = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
        if len(rest):
            hit = rest[may_reach(minima[i], minima[rest], threshold)]
            label[np.isin(label, label[hit])] = label[i]


def candidate_links(groups: DataFrame, threshold: float) -> DataFrame:
    """``(src, dst)`` edges that join the sets of each candidate group that may be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "grp"):
            node = table.column("node").to_numpy()
            minima = np.frombuffer(b"".join(table.column("minima").to_pylist()), dtype=np.uint8).reshape(-1, HASHES)
            first = np.repeat(bounds[:-1], np.diff(bounds))
            near = may_reach(minima[first], minima, threshold)
            label = np.where(near, first, np.arange(len(node)))
            apart = np.add.reduceat(~near, bounds[:-1]) if len(node) else []
            for g in np.flatnonzero((np.diff(bounds) > 2) & (np.asarray(apart) > 0)):
                part = slice(bounds[g], bounds[g + 1])
                link_rest(minima[part], label[part], threshold)
            joined = np.flatnonzero(label != np.arange(len(node)))
            yield pa.RecordBatch.from_pydict({"src": node[joined], "dst": node[label[joined]]})

    placed = groups.repartition("grp").sortWithinPartitions("grp").select("grp", "node", "minima")
    return placed.mapInArrow(run, "src long, dst long").distinct()


def pair_blocks(rows: DataFrame, key: str, blocks: str) -> DataFrame:
    """Copy each row to every pair of blocks of its group that its own block is in.

    Adds ``blk``, ``alone`` (a block paired with itself) and ``grp``, the pair's name.
    """
    return (
        rows.withColumn("blk", F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
        .withColumn("alone", F.col("_other") == F.col("blk"))
        .withColumn("grp", F.xxhash64(key, F.least("blk", "_other"), F.greatest("blk", "_other")))
        .drop("_other")
    )


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    n, owner = len(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    place = np.cumsum(common) - 1
    keep = common[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((n, n), dtype=np.float32)
    width = 4096
    for at in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [at, at + width])
        dense = np.zeros((n, width), dtype=np.float32)
        dense[owner[a:b], column[a:b] - at] = 1
        counts += dense @ dense.T
    return counts.astype(np.int64)


def exact_links(groups: DataFrame, n: int, threshold: float) -> DataFrame:
    """``(node, links, leader)``: links of each set within a pair of blocks, and one set it is joined to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "grp"):
            for a, b in zip(bounds[:-1], bounds[1:]):
                part = table.slice(a, b - a)
                node, at = np.unique(part.column("node").to_numpy(), return_index=True)
                if len(node) < 2:
                    continue
                part = part.take(at)
                copies, block = part.column("copies").to_numpy(), part.column("blk").to_numpy()
                sets = list(gram_sets(part.column("text"), n))
                size, both = np.array([len(s) for s in sets]), shared_counts(sets)
                union = size[:, None] + size[None, :] - both
                linked = both >= threshold * union - 1e-9
                np.fill_diagonal(linked, False)
                if not part.column("alone")[0].as_py():
                    linked &= block[:, None] != block[None, :]
                links = linked @ copies
                leader = np.arange(len(node))
                src, dst = spanning_edges(linked)
                leader[src] = dst
                yield pa.RecordBatch.from_pydict({"node": node, "links": links, "leader": node[leader]})

    placed = groups.repartition("grp").sortWithinPartitions("grp").select("grp", "node", "copies", "blk", "alone", "text")
    return placed.mapInArrow(run, "node long, links long, leader long")


def spanning_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edges that keep the components of an adjacency matrix."""
    src, dst, todo = [], [], np.ones(len(linked), dtype=bool)
    while todo.any():
        root = int(todo.argmax())
        front, todo[root] = [root], False
        while front:
            reached = np.flatnonzero(linked[front].any(axis=0) & todo)
            todo[reached] = False
            src += reached.tolist()
            dst += [root] * len(reached)
            front = reached.tolist()
    return np.array(src, dtype=np.int64), np.array(dst, dtype=np.int64)


def similar_documents(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """``(node, doc_id, class_id, n_links, stays)`` for every row of ``docs (doc_id, text)``.

    ``n_links`` counts the other documents at or above the threshold;
    ``class_id`` is the smallest id among those linked to a document directly or
    through others, and its own id if there are none. ``node`` names the row by
    id and text, and ``stays`` is true for one node of each class.
    """
    keyed = docs.select("doc_id", "text", text_key("doc_id", "text").alias("node"))
    sketches = cut(sketch(keyed, n))
    sets = cut(
        sketches.filter("n_grams > 0").groupBy("set_a", "set_b").agg(
            F.min("node").alias("node"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
            F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands"), F.first("minima").alias("minima"),
        )
    )
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("_n")).filter("_n > 1")
    shared = shared.select("band", F.ceil(F.col("_n") / SIGNATURE_BLOCK).alias("_blocks"))
    candidates = cut(banded.join(shared, "band"))
    groups = pair_blocks(candidates.join(sets.select("node", "minima"), "node"), "band", "_blocks")
    near = cut(connected_components(candidate_links(groups, threshold)))

    members = near.join(sets.select("node", "copies", "n_grams"), "node")
    blocks = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / EXACT_BLOCK), F.ceil(F.sum("n_grams") / EXACT_GRAMS)).alias("_blocks")
    )
    members = cut(members.join(blocks, "component").select("node", "component", "copies", "_blocks"))
    exact = cut(exact_links(pair_blocks(keyed.join(small_side(members), "node"), "component", "_blocks"), n, threshold))

    links = exact.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(exact.select(F.col("node").alias("src"), F.col("leader").alias("dst")))
    classes = (
        sets.select("node", "set_a", "set_b", "first_id", "copies")
        .join(links, "node", "left").join(joined, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    names = classes.groupBy("component").agg(F.min("first_id").alias("class_id"))
    classes = cut(
        classes.join(names, "component").select(
            "set_a", "set_b", "component", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
        )
    )
    return (
        sketches.select("node", "doc_id", "set_a", "set_b")
        .join(classes, ["set_a", "set_b"], "left")
        .select(
            "node",
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce(F.col("component") == F.col("node"), F.lit(True)).alias("stays"),
        )
    )


def one_of_each(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of similar ones."""
    found = similar_documents(docs, n, threshold).groupBy("node")
    odd = cut(found.agg(F.max("stays").alias("_stays"), F.count("*").alias("_rows")).filter("not _stays or _rows > 1"))
    rows = packed(docs, node=text_key("doc_id", "text"))
    single = rows.join(small_side(odd), "node", "left_anti")
    # Rows that repeat an id and text share a node, of which one row stays.
    repeated = cut(odd.filter("_stays").select("node"))
    repeated = rows.join(small_side(repeated), "node", "left_semi").dropDuplicates(["node"])
    return single.select("row.*").union(repeated.select("row.*"))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document: 5-word n-grams, similarity 0.8 or more."""
    return similar_documents(documents(spark, data_dir)).select("doc_id", "class_id", "n_links")

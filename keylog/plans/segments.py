"""Audience segments: readers grouped by the mix of sites they read."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keylog.operators.joins import lookup_join
from keylog.plans.common import article_table, counted_reads
from keylog.session import fresh_dir
from keylog.sinks.outputs import materialize, write_output

SEGMENTS = 8
# Clusterings tried on the summary, and the mixes it holds of each sort.
STARTS, SUMMARY = 60, 2000
# Centres that move less than this share of any site are at rest.
RESTING = 0.001


def reader_mixes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """``(user_id, mix)``: the share of each site in a reader's reads, and the sites in that order."""
    reads = counted_reads(spark, data_dir).groupBy("user_id", "article_id").agg(F.count("*").alias("n"))
    known = lookup_join(reads, article_table(spark, data_dir), "article_id", "_article_key").filter("site is not null")
    per_site = materialize(known.groupBy("user_id", "site").agg(F.sum("n").alias("n")), fresh_dir(spark, "reads-per-site"))
    # A publisher has few sites, so their names fit a list.
    sites = sorted(r["site"] for r in per_site.select("site").distinct().collect())
    counts = per_site.groupBy("user_id").agg(F.sum("n").alias("total"), F.collect_list(F.struct("site", "n")).alias("own"))

    @F.arrow_udf("array<double>")
    def mix(own: pa.Array, reads: pa.Array, total: pa.Array) -> pa.Array:
        shares = np.zeros((len(own), len(sites)))
        shares[pc.list_parent_indices(own), pc.index_in(pc.list_flatten(own), pa.array(sites))] = pc.list_flatten(reads)
        shares /= total.to_numpy()[:, None]
        return pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype="int32") * len(sites), shares.ravel())

    return counts.select("user_id", mix("own.site", "own.n", "total").alias("mix")), sites


def first_centres(mixes: DataFrame, k: int) -> np.ndarray:
    """Centres of the tightest of many clusterings of a summary of the mixes.

    The summary holds the mixes of most readers, and as many others drawn at random that
    stand for the rest. It has all mixes if there are at most ``2 * SUMMARY``.
    """
    common = mixes.orderBy(F.desc("readers"), "mix").limit(SUMMARY).collect()
    rest = mixes.join(mixes.sparkSession.createDataFrame([(r["mix"],) for r in common], "mix array<double>"), "mix", "left_anti")
    drawn = rest.orderBy(F.xxhash64("mix"), "mix").limit(SUMMARY).collect()
    readers = mixes.agg(F.sum("readers")).first()[0]
    weights = np.array([r["readers"] for r in common + drawn], float)
    n = len(common)
    if drawn:
        weights[n:] *= (readers - weights[:n].sum()) / weights[n:].sum()
    points, rng = np.array([r["mix"] for r in common + drawn]), np.random.default_rng(0)
    return min((_clustered(points, weights, k, rng) for _ in range(STARTS)), key=lambda found: found[0])[1]


def _clustered(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """Cost and centres of one clustering; each first centre is drawn by its distance to those before."""
    apart = lambda centres: np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)
    chosen = [rng.choice(len(points), p=weights / weights.sum())]
    for _ in range(k - 1):
        far = apart(points[chosen]).min(1) * weights
        far[chosen] = 0
        chosen.append(rng.choice(len(points), p=far / far.sum()))
    centres, cost = points[chosen], np.inf
    while True:
        distance = apart(centres)
        member = np.eye(k)[distance.argmin(1)] * weights[:, None]
        if not member.any(0).all():
            return np.inf, centres
        now = (distance.min(1) * weights).sum()
        if now >= cost * (1 - 1e-6):
            return now, centres
        centres, cost = member.T @ points / member.sum(0)[:, None], now


def nearest(centres: np.ndarray) -> Column:
    """The number, from 1, of the centre nearest to ``mix``."""

    @F.arrow_udf("int")
    def number(mixes: pa.Array) -> pa.Array:
        points = mixes.flatten().to_numpy().reshape(len(mixes), centres.shape[1])
        distance = np.stack([((points - c) ** 2).sum(1) for c in centres])
        return pa.array(distance.argmin(0).astype("int32") + 1)

    return number("mix")


def cluster_mixes(mixes: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Add ``segment``, from 1, to distinct mixes ``(mix, readers)`` so that mixes of a segment are close.

    Centres found on a summary are moved to the average of their readers, over all mixes,
    until they rest. Up to ``k`` different mixes are a segment each.
    """
    if mixes.count() <= k:
        return mixes.withColumn("segment", F.row_number().over(Window.orderBy("mix")))
    centres, moved = first_centres(mixes, k), np.inf
    while moved > RESTING:
        placed = mixes.select(nearest(centres).alias("segment"), array_to_vector("mix").alias("features"), "readers")
        means = placed.groupBy("segment").agg(Summarizer.mean(F.col("features"), F.col("readers")).alias("mean")).collect()
        before, centres = centres, centres.copy()
        for row in means:
            centres[row["segment"] - 1] = row["mean"].toArray()
        moved = np.abs(centres - before).max()
    return mixes.withColumn("segment", nearest(centres))


def reader_segments_run(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Every reader's segment; writes each segment's readers and average mix to ``out/segments``."""
    mixes, sites = reader_mixes(spark, data_dir)
    mixes = materialize(mixes, f"{out}/mixes")
    distinct = materialize(mixes.groupBy("mix").agg(F.count("*").alias("readers")), f"{out}/distinct-mixes")
    clustered = materialize(cluster_mixes(distinct), f"{out}/clustered")
    shares = clustered.select("segment", "readers", F.posexplode("mix").alias("_at", "share"))
    centres = shares.groupBy("segment", "_at").agg(
        F.sum("readers").alias("readers"), (F.sum(F.col("share") * F.col("readers")) / F.sum("readers")).alias("share")
    )
    named = F.struct(F.get(F.lit(sites), F.col("_at")).alias("site"), "share")
    profile = centres.groupBy("segment").agg(F.max("readers").alias("readers"), F.map_from_entries(F.sort_array(F.collect_list(named))).alias("mix"))
    write_output(profile, f"{out}/segments")
    return mixes.join(clustered.select("mix", "segment"), "mix").select("user_id", "segment")


def reader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers in eight segments by the mix of sites they read, to aim newsletters and advertising."""
    return reader_segments_run(spark, data_dir, fresh_dir(spark, "reader-segments"))

"""Reader segments: the mixes against plain Python, and how tight the segments are."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from keylog.plans.segments import cluster_mixes, nearest, reader_segments_run
from tests import brute_force as bf
from tests.compare import rows_of, table_rows


def lloyd(points: np.ndarray, k: int, seed: int) -> float:
    """Cost of a plain k-means from random points."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(60):
        nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[nearest == i].mean(0) if (nearest == i).any() else centres[i] for i in range(k)])
    return ((points[:, None] - centres) ** 2).sum(2).min(1).sum()


def test_segments_are_tight_and_described(spark, sf_small, tmp_path):
    articles = bf.present(table_rows(sf_small, "article_log"))
    site = {a: bf.field_text(r["record_value"], "site") for a, r in articles.items()}
    counts = defaultdict(Counter)
    for r in table_rows(sf_small, "read_log"):
        if r["record_key"] is not None and site.get(r["record_value"]) is not None:
            counts[r["record_key"]][site[r["record_value"]]] += 1
    found = dict(rows_of(reader_segments_run(spark, sf_small, str(tmp_path))))
    assert found.keys() == counts.keys() and set(found.values()) == set(range(1, 9))

    sites = sorted({s for c in counts.values() for s in c})
    users = sorted(counts)
    mixes = np.array([[counts[u][s] / counts[u].total() for s in sites] for u in users])
    own = np.array([found[u] for u in users]) - 1
    centres = np.array([mixes[own == i].mean(0) for i in range(8)])
    distance = np.sqrt(((mixes[:, None] - centres) ** 2).sum(2))
    mine = distance[np.arange(len(users)), own]
    assert (mine - distance.min(1)).max() <= 0.01
    assert (mine**2).sum() <= 1.1 * min(lloyd(mixes, 8, seed) for seed in range(40))
    for row in spark.read.parquet(f"{tmp_path}/segments").collect():
        assert row["readers"] == (own == row["segment"] - 1).sum()
        assert [row["mix"][s] for s in sites] == pytest.approx(list(centres[row["segment"] - 1]))


@pytest.mark.parametrize("n", [0, 1, 8, 9, 12])
def test_few_different_mixes(spark, n):
    mixes = [([i / 20, 1 - i / 20], 10**i % 1009 + 1) for i in range(n)]
    found = rows_of(cluster_mixes(spark.createDataFrame(mixes, "mix array<double>, readers long")).select("segment"))
    assert {s for (s,) in found} == set(range(1, min(n, 8) + 1)) and len(found) == n


def test_mixes_are_compared_with_centres_in_batches(spark, capsys):
    mixes = spark.createDataFrame([([1.0, 0.0],), ([0.4, 0.6],), ([0.5, 0.5],)], "mix array<double>")
    found = mixes.select(nearest(np.array([[0.0, 1.0], [1.0, 0.0]])).alias("segment"))
    assert [s for (s,) in rows_of(found)] == [2, 1, 1]
    found.explain()
    assert "ArrowEvalPython" in capsys.readouterr().out

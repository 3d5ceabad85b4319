"""Centroid clustering against plain rounds over all vectors and centroids, on vectors made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from shopfloor.llm import hilbert_clusters
from shopfloor.llm.hilbert_clusters import candidates, cluster, hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, cluster string, curve string"


def brute_force(vectors, k, rounds):
    """{vec_id: (cluster, distance, cluster's inertia, inertia, centroid)} for distinct ids."""
    x = {i: [math.floor(256 * c) for c in v] for i, v in vectors.items()}
    first = sorted(x, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [x[i] for i in first]
    for final in [False] * rounds + [True]:
        near = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in x.items()}
        if not final:
            for n in range(len(centroids)):
                own = [x[i] for i in x if near[i][1] == n]
                if own:
                    centroids[n] = [sum(c) // len(own) for c in zip(*own)]
    total = lambda n: sum(d for d, m in near.values() if n in (m, None))
    return {i: (n, d, total(n), total(None), centroids[n]) for i, (d, n) in near.items()}


@pytest.mark.parametrize("n,dims,k", [(400, 6, 12), (5, 3, 9), (300, 2, 40)])
def test_clusters_match_plain_rounds(spark, n, dims, k):
    make = np.random.default_rng(n)
    centres = make.normal(size=(7, dims))
    vectors = {i: (centres[i % 7] + make.normal(size=dims) * 0.05 if i % 5 else centres[0]).astype(np.float32).tolist() for i in range(n)}
    rows = [(i, v, "x", "y") for i, v in vectors.items()]
    odd = [None, [], [1.0], [float("nan")] * dims, [float("inf")] * dims, [None] * dims, [1e30] * dims]
    rows += [(10_000 + i, v, "x", "y") for i, v in enumerate(odd)]
    got = cluster(spark.createDataFrame(rows, SCHEMA).repartition(5), dims, k, rounds=5).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == brute_force(vectors, k, 5)
    assert len(got) == n


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, [0.5, 0.5], "", "")] * 3 + [(None, [0.0, 0.0], "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.vec_id or 0, r.cluster, r.distance) for r in cluster(table, 2, 3, 2).collect())
    # The first centroids are three equal vectors; the first of them takes all, and moves to the odd one out.
    assert got == [(0, 0, 0)] + [(1, 1, 0)] * 3
    assert cluster(table.filter("false"), 2, 3, 2).count() == 0


def test_the_curve_visits_every_cell_and_neighbours_follow_each_other():
    for dims, bits in ((2, 3), (3, 2), (4, 1)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        order = sorted(range(len(cells)), key=lambda i: hilbert_keys(cells, bits)[i].tobytes())
        steps = np.abs(np.diff(cells[order], axis=0)).sum(1)
        assert (steps == 1).all()


def test_boxes_rule_out_far_centroids_only():
    make = np.random.default_rng(1)
    x, centroids = make.integers(0, 9, (50, 3)), make.integers(-40, 40, (30, 3))
    near = candidates(x.min(0), x.max(0), centroids)
    nearest = hilbert_clusters.assign(x, centroids)[0]
    assert set(nearest) <= set(near) and len(near) < 30

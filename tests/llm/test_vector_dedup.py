"""Near-duplicate vectors against comparing every pair; all vectors are invented."""

import os

import numpy as np
import pytest

from conftest import data_dir
from depotflow.llm import vector_dedup


def expected(rows, threshold=0.98):
    """One row per vector from all pairs of cosines."""
    wide = [None if v is None or None in v else np.array(v, dtype=float) for _, v, _ in rows]
    usable = [v is not None and len(v) > 0 and np.isfinite(v).all() and v.any() and label is not None for v, (_, _, label) in zip(wide, rows)]
    links, root = [0] * len(rows), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if usable[i] and usable[j] and rows[i][2] == rows[j][2] and len(wide[i]) == len(wide[j]):
                if wide[i] @ wide[j] / np.linalg.norm(wide[i]) / np.linalg.norm(wide[j]) >= threshold:
                    links[i] += 1
                    links[j] += 1
                    old, new = root[i], root[j]
                    root = [new if r == old else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    return sorted((rows[i][0], links[i], least[root[i]], rows[i][0] == least[root[i]]) for i in range(len(rows)))


def found(spark, rows, kind="float"):
    table = spark.createDataFrame([(*r, 0) for r in rows], f"vec_id long, embedding array<{kind}>, label int, n_links int")
    return sorted(tuple(r) for r in vector_dedup.near_duplicate_vectors(table).collect())


def around(random, centre, spread):
    """A vector at about the distance ``spread`` from a unit vector."""
    return (centre + random.standard_normal(len(centre)) * spread / np.sqrt(len(centre))).astype(np.float32).astype(float).tolist()


def clusters(seed, n_clusters, size, spreads):
    random = np.random.default_rng(seed)
    rows = []
    for c in range(n_clusters):
        centre = random.standard_normal(64)
        centre /= np.linalg.norm(centre)
        rows += [(len(rows) + i, around(random, centre, random.choice(spreads)), c % 3) for i in range(size)]
    return rows


def test_clusters_of_many_spreads(spark):
    rows = clusters(5, 60, 6, [0.0, 0.05, 0.12, 0.14, 0.16, 0.3])
    want, got = expected(rows), found(spark, rows)
    assert sum(w[1] for w in want) > 300
    assert [g[0] for g in got] == [w[0] for w in want]
    missed = sum(w[1] for w in want) - sum(g[1] for g in got)
    assert all(g[1] <= w[1] for g, w in zip(got, want)) and missed <= 0.005 * sum(w[1] for w in want)


def test_recall_at_the_threshold(spark):
    """Pairs barely above the threshold, the hardest ones, are found too."""
    random = np.random.default_rng(9)
    rows = []
    for i in range(0, 2000, 2):
        a, b = random.standard_normal((2, 64))
        a /= np.linalg.norm(a)
        b -= (b @ a) * a
        b /= np.linalg.norm(b)
        rows += [(i, a.tolist(), 1), (i + 1, (0.9801 * a + np.sqrt(1 - 0.9801**2) * b).tolist(), 1)]
    assert sum(r[1] for r in found(spark, rows, "double")) >= 0.995 * len(rows)


def test_large_group_in_blocks(spark, monkeypatch):
    """A group of near copies gives the same counts when it is split into many blocks."""
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(vector_dedup, "ROW_STEP", 5)
    rows = clusters(3, 1, 150, [0.02]) + [(1000, [1.0] + [0.0] * 63, 0)]
    assert found(spark, rows) == expected(rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1), (2, [], 1), (3, [0.0, 0.0], 1), (4, [1.0, None], 1), (5, [1.0, nan], 1), (6, [inf, 1.0], 1), (7, [1.0, 1.0], None),
            (8, [1.0, 1.0], 1), (9, [1.0, 1.0], 1), (9, [1.0, 1.0], 1), (10, [2e30, 2e30], 1), (11, [1.0, 1.0], 2), (12, [1.0, 1.0, 0.0], 1),
            (13, [-1.0, -1.0], 1), (14, [1e-30, 1.1e-30], 1), (15, None, None), (16, [-0.0, 1.0], 3), (17, [0.0, 1.0], 3)]
    for kind in ("float", "double"):
        assert found(spark, rows, kind) == expected(rows)
    assert found(spark, []) == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_tables(spark, scale):
    table = spark.read.parquet(os.path.join(data_dir(), scale, "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    assert sorted(tuple(r) for r in vector_dedup.near_duplicate_vectors(table).collect()) == expected(rows)

"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np

from tidewire.llm import nearest
from tidewire.llm.inner_products import ImpactIndex, largest_products
from tidewire.llm.nearest import nearest_neighbours


def embeddings(spark, rows=1500, size=16):
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, size))
    vectors = (centres[random.integers(0, 12, rows)] + random.normal(size=(rows, size))).round(3)
    vectors[700:1100] = vectors[0]  # one vector that many rows share
    odd = [(rows, None), (rows + 1, [0.0] * size), (rows + 2, [float("nan")] * size), (rows + 3, [None] * size), (rows + 4, [1.0]), (None, vectors[0].tolist())]
    return vectors, spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")


def by_query(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return found


def test_products_are_exact(spark):
    vectors, df = embeddings(spark)
    whole = np.vstack([np.floor(vectors * 256), np.zeros((2, 16))]).astype(int)
    ids = np.array([*range(len(vectors)), len(vectors) + 1])
    found = by_query(largest_products(df))
    for query in range(0, len(vectors), 50):
        scores = whole[: len(ids)] @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        assert found[query] == [(ids[i], scores[i]) for i in order]


def test_most_neighbours_are_found(spark):
    vectors, df = embeddings(spark)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found, hits = by_query(nearest_neighbours(df, least=100)), 0
    for query in range(0, len(vectors), 50):
        cosines = unit @ unit[query]
        cosines[query] = -2
        hits += sum(score >= np.sort(cosines)[-5] - 1e-9 for _, score in found[query])
        assert np.allclose([cosines[i] for i, _ in found[query]], [s for _, s in found[query]])
    assert hits >= 0.9 * 5 * len(found)
    assert nearest_neighbours(df.limit(0)).count() == largest_products(df.limit(0)).count() == 0


def test_neighbours_are_found_without_clusters(spark, monkeypatch):
    """Vectors in all directions are the hardest case for an index of cells."""
    monkeypatch.setattr(nearest, "ASKED", 60)
    random = np.random.default_rng(6)
    vectors = random.normal(size=(6000, 64)) * np.linspace(1.5, 0.5, 64)
    vectors[1000] = vectors[3000]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = by_query(nearest_neighbours(df))
    right = []
    for query in range(0, 6000, 50):
        cosines = unit @ unit[query]
        cosines[query] = -2
        right.append(len({i for i, _ in found[query]} & set(np.lexsort((np.arange(6000), -cosines.round(12)))[:5].tolist())) / 5)
    assert np.mean(right) > 0.92
    assert found[1000][0] == (3000, found[1000][0][1]) and abs(found[1000][0][1] - 1) < 1e-12


def test_few_rows_are_scored_exactly():
    random = np.random.default_rng(7)
    rows = np.floor(random.normal(size=(4000, 64)) * 32).astype(int)
    index, scored = ImpactIndex(rows), []
    index.rows = type("Counted", (), {"__len__": lambda self: len(rows), "__getitem__": lambda self, at: scored.append(len(at)) or rows[at].astype(float)})()
    for query in rows[:20]:
        found, scores = index.search(query, 5)
        assert sorted(scores.tolist(), reverse=True)[:5] == sorted((rows @ query).tolist(), reverse=True)[:5]
    assert np.mean(scored) < 0.25 * len(rows)


def test_less_than_half_of_the_lists_is_read():
    random = np.random.default_rng(8)
    rows = np.floor(random.normal(size=(4000, 64)) * 32).astype(int)
    index, read = ImpactIndex(rows), []
    order = index.order
    index.order = type("Counted", (), {"__getitem__": lambda self, at: read.append(order[at].size) or order[at]})()
    for query in rows[:20]:
        index.search(query, 5)
    assert sum(read) < 0.5 * 20 * rows.size


def test_products_are_exact_for_vectors_of_all_lengths():
    random = np.random.default_rng(9)
    normal = random.normal(size=(700, 12)) * 50
    for rows in (normal, normal * random.exponential(size=(700, 1)) ** 3, normal + 4000, np.sign(normal), normal * (np.arange(12) > 8), normal[:3], normal[:, :1]):
        rows = np.floor(rows).astype(int)
        for query in (*rows[:3], -rows[0], rows[0] * 0):
            scores = rows @ query
            wanted = np.flatnonzero(scores >= np.sort(scores)[-min(5, len(rows))])
            found, products = ImpactIndex(rows).search(query, 5)
            assert found.tolist() == wanted.tolist() and products.tolist() == scores[wanted].tolist()

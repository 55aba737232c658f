"""Approximate nearest neighbours by cosine with an inverted multi-index.

Both halves of each vector are quantised on their own, so two small codebooks
make a fine grid of cells.  A query visits cells by the summed distance of
their two centroids, taken from a heap, until they hold enough vectors, which
are then ranked exactly.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import keep, map_batches, ship_package, with_longs
from tidewire.llm.vectors import best, flattened, found_rows, matrix, per_query, prepared, usable

PART = 4096  # vectors that are compared in one task
ASKED = 2048  # queries that are compared with them at once


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by k-means, started from points spread over the sample."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        n = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, points[:, d], len(centres)) for d in range(points.shape[1])], axis=1)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, short of each point's own square."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of the vectors at length one; vectors of one component have an empty first half."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors[:, : vectors.shape[1] // 2], vectors[:, vectors.shape[1] // 2 :]


def cells_by_distance(first: np.ndarray, second: np.ndarray, sizes: dict[tuple[int, int], int], enough: int) -> Iterator[tuple[int, int]]:
    """Cells that hold vectors, nearest first, until they hold ``enough``; the arguments are a query's centroid distances."""
    order, other = np.argsort(first), np.argsort(second)
    heap, found = [(first[order[0]] + second[other[0]], 0, 0)], 0
    while heap and found < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(order[i]), int(other[j])
        if cell in sizes:
            found += sizes[cell]
            yield cell
        if j + 1 < len(other):
            heapq.heappush(heap, (first[order[i]] + second[other[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(order):
            heapq.heappush(heap, (first[order[i + 1]] + second[other[0]], i + 1, 0))


def nearest_neighbours(vectors: DataFrame, every: int = 50, k: int = 5, visited: float = 0.5, least: int = 2000, sample: int = 20_000, most_centres: int = 256) -> DataFrame:
    """The ``k`` nearest rows found for each row whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``; see ``usable`` for rows that
    take no part.  The codebooks are fitted to ``sample`` vectors and all are
    indexed.  A query looks at the share ``visited`` of them, or ``least`` if
    that is more; the default finds well over nine in ten neighbours among
    vectors without any clusters, and clustered ones need far less.  Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``, the cosine; among equal
    ones the smaller ``vec_id`` comes first.
    """
    groups, queries = prepared(usable(vectors, zero=False), every, k)
    total = groups.count()
    if not total:
        return per_query(groups.select("group", F.col("group").alias("vec_id"), F.lit(0.0).alias("score")), queries, k)
    drawn = groups.orderBy(F.xxhash64("group")).limit(sample).select("vector").toPandas()["vector"]  # ``sample`` rows at most
    size = int(np.clip((total / 4) ** 0.5, 1, most_centres))
    books = [codebook(half, size) if half.shape[1] else np.zeros((1, 0)) for half in halves(np.stack(drawn.to_list()))]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = (pa.array(distances(h, b).argmin(axis=1), pa.int64()) for h, b in zip(halves(matrix(batch.column("vector"), batch.num_rows)), books, strict=True))
                yield pa.RecordBatch.from_arrays([*batch.columns, *cell], [*batch.schema.names, "one", "two"])

    indexed = keep(map_batches(groups, locate, with_longs(groups.schema, "one", "two")), "cells")
    sizes = {(r["one"], r["two"]): r["count"] for r in indexed.groupBy("one", "two").count().collect()}  # ``most_centres`` squared at most
    enough = max(least, int(visited * total))
    in_first = np.bincount([one for one, _ in sizes], [*sizes.values()], size)
    parts = np.maximum(np.ceil(in_first / PART), 1).astype(int).tolist()

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per query and first centroid, with the second centroids to visit there."""
        for batch in batches:
            if not batch.num_rows:
                continue
            to = [distances(h, b) for h, b in zip(halves(matrix(batch.column("vector"), batch.num_rows)), books, strict=True)]
            stops = []
            for row in range(batch.num_rows):
                there = defaultdict(list)
                for one, two in cells_by_distance(to[0][row], to[1][row], sizes, enough):
                    there[one].append(two)
                stops += [(row, one, part, twos) for one, twos in there.items() for part in range(parts[one])]
            row, one, part, twos = (pa.array(x) for x in zip(*stops, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column("group").take(row), batch.column("vector").take(row), one, part, twos], ["group", "vector", "one", "part", "twos"])

    def compare(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not asked.num_rows or not there.num_rows:
            return flattened(iter(()), pa.float64())
        left, right = matrix(asked["vector"], asked.num_rows), matrix(there["vector"], there.num_rows)
        cosines = left @ right.T / np.linalg.norm(left, axis=1)[:, None] / np.linalg.norm(right, axis=1)
        two, ids, found = there["two"].to_numpy(), there["ids"].to_pylist(), []
        for group, row, twos in zip(asked["group"].to_pylist(), cosines, asked["twos"].to_pylist(), strict=True):
            at = np.flatnonzero(np.isin(two, twos))
            at = at[best(row[at], k + 1)]
            found.append(found_rows(group, row[at], [ids[i] for i in at.tolist()], k + 1))
        return flattened(iter(found), pa.float64())

    ship_package(vectors)
    asked = groups.join(queries.select("group").distinct(), "group", "left_semi").select("group", "vector")
    stops = map_batches(asked, visit, "group bigint, vector array<double>, one bigint, part bigint, twos array<bigint>")
    part = F.pmod(F.xxhash64("group"), F.element_at(F.array(*map(F.lit, parts)), F.col("one").cast("int") + 1).cast("long"))
    blocks = max(1, -(-asked.count() // ASKED))
    stops = stops.withColumn("block", F.pmod(F.xxhash64("group"), F.lit(blocks)))
    there = indexed.withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    hits = stops.groupBy("one", "part", "block").cogroup(there.groupBy("one", "part", "block")).applyInArrow(compare, "group bigint, vec_id bigint, score double")
    return per_query(hits, queries, k)

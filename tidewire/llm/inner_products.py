"""Exact top-k search by inner product of integer vectors, score at a time.

The product of two vectors is half the sum of their squared lengths, less half
the squared difference of each component.  Those halves are the impacts: what a
component takes from a row's score.  Per component, rows are listed by value,
so the greatest impacts stand at the two ends.  A query is first brought to the
rows' usual length, which changes no order, and then reads the ends of all lists
by descending impact.  What a row has lost by then bounds its product, and the
products of the rows with the highest bounds tell which others cannot be among
the best.  The search stops once only few rows are left, which are then scored
exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import ship_package
from tidewire.llm.vectors import best, flattened, found_rows, matrix, per_query, prepared, usable

BLOCK = 16_384  # rows of one index, and queries that meet it at once
STEPS = (1.1, 0.7, 0.4, 0.0)  # differences at which to look whether to stop, as shares of the usual one
FEW = 0.25  # share of the rows that are scored exactly at most, unless more are tied
FIRST = 64  # rows that are scored at each look, besides those asked for


class ImpactIndex:
    """Rows of an integer matrix, listed by value for each component."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows.astype(float)  # products of such integers are exact in double precision
        self.halves = np.einsum("ij,ij->i", self.rows, self.rows) / 2
        self.length = float(np.sqrt(2 * self.halves.mean()))
        # The lists stand end to end; a shift for each component keeps the whole in order.
        span = 2 * np.abs(self.rows).max() + 1
        self.shifts = span * np.arange(rows.shape[1])
        self.slack = (span * rows.shape[1]) ** 2 * 2.0**-50  # for rounding
        lists = self.rows.T.copy()
        self.order = lists.argsort(axis=1).ravel()
        lists.sort(axis=1)
        lists += self.shifts[:, None]
        self.values = lists.ravel()

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that include the ``k`` of largest product (and all equal to the last), and their products."""
        n, width, length = len(self.rows), len(query), float(np.linalg.norm(query))
        possible = np.arange(n)
        if n > k and length and self.length:
            scale = self.length / length
            wanted = query * scale + self.shifts
            bounds = self.halves + self.length**2 / 2
            low = n * np.arange(width)  # of each list, what lies between low and high is not read yet
            high = low + n
            for step in STEPS:
                reach = step * self.length * (2 / width) ** 0.5
                left, right = np.clip(self.values.searchsorted((wanted - reach, wanted + reach)), low, high)
                begins, ends = np.concatenate([low, right]), np.concatenate([left, high])
                parts = [slice(*part) for part in zip(begins.tolist(), ends.tolist(), strict=True)]
                apart = np.concatenate([self.values[part] for part in parts]) - np.repeat(np.tile(wanted, 2), ends - begins)
                bounds -= np.bincount(np.concatenate([self.order[part] for part in parts]), apart * apart / 2, n)
                low, high = left, right
                first = np.argpartition(-bounds, k + FIRST)[: k + FIRST] if n > k + FIRST else np.arange(n)
                scores = self.rows[first] @ query
                possible = np.flatnonzero(bounds >= np.partition(scores, len(scores) - k)[len(scores) - k] * scale - self.slack)
                if len(possible) <= FEW * n:
                    break
        scores = self.rows[possible] @ query
        keep = best(scores, k)
        return possible[keep], scores[keep].astype(np.int64)


def largest_products(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows of largest inner product for each row whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components x count as
    floor(``scale`` * x); see ``usable`` for rows that take no part.  Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``; among equal scores the
    smaller ``vec_id`` comes first.  Every query meets every row, in blocks.
    """
    rows = usable(vectors, zero=True).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    groups, queries = prepared(rows, every, k)
    blocks = max(1, -(-groups.count() // BLOCK))
    asked = groups.join(queries.select("group").distinct(), "group", "left_semi")
    query_blocks = max(1, -(-asked.count() // 512))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not asked.num_rows or not there.num_rows:
            return flattened(iter(()), pa.int64())
        index, ids = ImpactIndex(matrix(there["vector"], there.num_rows)), there["ids"].to_pylist()
        found = ((group, *index.search(query, k + 1)) for group, query in zip(asked["group"].to_pylist(), matrix(asked["vector"], asked.num_rows), strict=True))
        return flattened((found_rows(group, scores, [ids[i] for i in at.tolist()], k + 1) for group, at, scores in found), pa.int64())

    ship_package(vectors)
    part = lambda n: F.pmod(F.xxhash64("group"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asked.select("group", "vector", part(query_blocks), each(blocks)).toDF("group", "vector", "asked", "block")
    right = groups.select("ids", "vector", part(blocks).alias("block"), each(query_blocks).alias("asked"))
    hits = left.groupBy("block", "asked").cogroup(right.groupBy("block", "asked")).applyInArrow(search, "group bigint, vec_id bigint, score bigint")
    return per_query(hits, queries, k)

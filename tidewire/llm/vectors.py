"""What the vector searches share: usable vectors, equal vectors as one, and results per query row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.common import keep


def usable(vectors: DataFrame, zero: bool, *more: str) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and the columns ``more`` of the rows that a search can compare.

    Rows without an id, and vectors that are null, empty or hold null or
    non-finite components take no part, nor (unless ``zero``) do those of
    zeros alone.  Of vectors of different lengths the most frequent length
    takes part, the shortest among equally frequent ones.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), *more)
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = rows.where(f"vec_id is not null and size(vector) > 0 and {finite}" + ("" if zero else " and exists(vector, x -> x != 0)"))
    most = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (most["n"] if most else 0))


def distinct_vectors(rows: DataFrame, n: int) -> DataFrame:
    """Each different ``vector`` once, as ``group`` (its smallest ``vec_id``) with its ``n`` smallest ``ids``.

    More than ``n`` equal vectors never matter in a search for ``n``, so a
    vector that a third of all rows share costs no more than another.
    """
    first = rows.withColumn("_place", F.row_number().over(Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id"))).where(F.col("_place") <= n)
    return first.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select(F.element_at("ids", 1).alias("group"), "ids", "vector")


def matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """A column of vectors of one length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def best(scores: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` largest scores, with all that equal the last of them."""
    if len(scores) <= n:
        return np.arange(len(scores))
    return np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])


def found_rows(queries: np.ndarray, scores: np.ndarray, ids: list[list[int]], n: int) -> tuple[list, list, list]:
    """The ``n`` best single rows of one query's groups, as lists of query, id and score."""
    rows = sorted((-s, i) for s, group in zip(scores.tolist(), ids, strict=True) for i in group)[:n]
    return [queries] * len(rows), [i for _, i in rows], [-s for s, _ in rows]


def per_query(hits: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best ``hits`` for each row of ``queries``, without the row itself.

    ``hits`` has ``group``, ``vec_id`` and ``score`` and at least the ``k + 1``
    best of each group; ``queries`` has ``query_id`` and its ``group``.
    """
    by_score = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    hits = hits.withColumn("_place", F.row_number().over(by_score("group"))).where(F.col("_place") <= k + 1).drop("_place")
    pairs = queries.join(hits, "group").where("query_id != vec_id").withColumn("rank", F.row_number().over(by_score("query_id")))
    return pairs.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def prepared(rows: DataFrame, every: int, k: int) -> tuple[DataFrame, DataFrame]:
    """The different vectors, stored, and the queries (``vec_id`` divisible by ``every``) with their ``group``."""
    rows = keep(rows, "vectors")
    groups = keep(distinct_vectors(rows, k + 1), "vectors")
    queries = rows.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "vector").join(groups.select("vector", "group"), "vector")
    return groups, keep(queries.select("query_id", "group").distinct(), "queries")


def flattened(parts: Iterator[tuple[list, list, list]], kind: pa.DataType) -> pa.Table:
    columns = [sum(c, []) for c in zip(*parts, strict=True)] or [[], [], []]
    return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], kind)], ["group", "vec_id", "score"])

"""Hard negatives: rows of another label that are nearly as near to an anchor as its positives.

Rows are dealt into parts, each with an inverted multi-index of its own: both
halves of a vector belong to a cluster, and the pair of clusters is its cell.
No inner product in a cell exceeds the sum of two bounds, one per half, each
made of the cluster's centre and radius.  A query scores the cells of the
highest sums first.  What it finds there tells which other cells can change its
result, and these are scored together, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.common import keep, ship_package
from tidewire.llm.nearest import codebook, distances
from tidewire.llm.vectors import matrix, usable

PART = 16_384  # rows of one index
ASKED = 512  # anchors that meet an index in one task
CELL = 64  # rows of a cell, on average
LOOK = 512  # rows that a query visits before it looks which others it needs
MANY = 0.25  # share of the rows from which one product with all of them costs less than to pick them out


class CellIndex:
    """An inverted multi-index over the rows of an integer matrix."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows.astype(float)  # products of such integers are exact in double precision
        self.cut = rows.shape[1] // 2
        centres = int(np.clip((len(rows) / CELL) ** 0.5, 1, 256))
        drawn = self.rows[np.linspace(0, len(rows) - 1, min(len(rows), 2048)).astype(int)]
        self.books, self.radii, found = [], [], []
        for half, sample in zip(self._halves(self.rows), self._halves(drawn), strict=True):
            book = codebook(sample, centres) if half.shape[1] else np.zeros((1, 0))
            nearest = distances(half, book).argmin(axis=1)
            radii = np.zeros(len(book))
            np.maximum.at(radii, nearest, np.linalg.norm(half - book[nearest], axis=1))
            self.books.append(book)
            self.radii.append(radii)
            found.append(nearest)
        cell = found[0] * len(self.books[1]) + found[1]
        self.order = np.argsort(cell, kind="stable")
        begin = np.searchsorted(cell[self.order], np.arange(len(self.books[0]) * len(self.books[1]) + 1))
        self.filled = np.flatnonzero(np.diff(begin))
        self.begin, self.end = begin[self.filled], begin[self.filled + 1]

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., : self.cut], vectors[..., self.cut :]

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """For each cell that has rows, a bound that no product there exceeds."""
        one, two = (book @ half + radii * np.linalg.norm(half) for half, book, radii in zip(self._halves(query), self.books, self.radii, strict=True))
        slack = 1e-9 * (np.abs(one).max() + np.abs(two).max())  # for rounding
        return np.add.outer(one, two).ravel()[self.filled] + slack

    def scored(self, cells: np.ndarray, query: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``allowed`` rows of some cells, and their products with the query."""
        parts = zip(self.begin[cells].tolist(), self.end[cells].tolist(), strict=True)
        at = np.concatenate([self.order[:0], *(self.order[begin:end] for begin, end in parts)])
        at = at[allowed[at]]
        return at, (self.rows @ query)[at] if len(at) > MANY * len(allowed) else self.rows[at] @ query

    def search(self, query: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], n: int) -> list[np.ndarray]:
        """For each window of scores (least, most), the ``allowed`` rows that include its ``n`` of highest score, with all that equal the last."""

        def inside(scores: np.ndarray, least: int, most: int) -> tuple[np.ndarray, float]:
            """Which scores lie in a window, and the ``n``-th best of them, or ``least`` if there are fewer."""
            at = np.flatnonzero((scores >= least) & (scores <= most))
            return at, np.partition(scores[at], len(at) - n)[len(at) - n] if len(at) >= n else least

        bounds = self.bounds(query)
        order = np.argsort(-bounds)
        first = int(np.searchsorted(np.cumsum((self.end - self.begin)[order]), LOOK)) + 1
        rows, scores = self.scored(order[:first], query, allowed)
        needed = min((inside(scores, *window)[1] for window in windows), default=np.inf)  # no window needs a lower score
        more, more_scores = self.scored(order[first:][bounds[order[first:]] >= needed], query, allowed)
        rows, scores = np.concatenate([rows, more]), np.concatenate([scores, more_scores])
        enough = scores >= needed
        rows, scores, found = rows[enough], scores[enough], []
        for window in windows:
            at, last = inside(scores, *window)
            at = at[scores[at] >= last]
            found.append(np.stack([rows[at], scores[at].astype(np.int64)], axis=1))
        return found


def rows_of_labels(rows: DataFrame, n: int) -> DataFrame:
    """Each different pair of ``vector`` and ``label`` once, as ``group`` (its smallest ``vec_id``) with its ``n`` smallest ``ids``.

    No result needs more than ``n`` equal rows, so a vector that a third of
    all rows share costs no more than another.
    """
    first = rows.withColumn("_place", F.row_number().over(Window.partitionBy("label", F.xxhash64("vector"), "vector").orderBy("vec_id"))).where(F.col("_place") <= n)
    return first.groupBy("vector", "label").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select(F.element_at("ids", 1).alias("group"), "ids", "vector", "label")


def best_rows(groups: DataFrame, asked: DataFrame, same_label: bool, n: int) -> DataFrame:
    """For each row of ``asked`` and each of its ``windows``, the ``n`` best rows of the same or of other labels.

    ``asked`` has ``group``, ``vector``, ``label`` and ``windows``, an array of
    structs (``key``, ``least``, ``most``).  Returns ``group``, ``key``,
    ``vec_id`` and ``score``.  Anchors meet all rows, in blocks.
    """
    parts, blocks = max(1, -(-groups.count() // PART)), max(1, -(-asked.count() // ASKED))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if asked.num_rows and there.num_rows:
            index, ids, labels = CellIndex(matrix(there["vector"], there.num_rows)), there["ids"].to_pylist(), there["label"].to_numpy()
            for group, query, label, windows in zip(asked["group"].to_pylist(), matrix(asked["vector"], asked.num_rows), asked["label"].to_pylist(), asked["windows"].to_pylist(), strict=True):
                hits = index.search(query.astype(float), (labels == label) == same_label, [(w["least"], w["most"]) for w in windows], n)
                for window, found in zip(windows, hits, strict=True):
                    out += [(group, window["key"], -s, i) for s, i in sorted((-score, i) for row, score in found.tolist() for i in ids[row])[:n]]
        columns = zip(*out, strict=True) if out else [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["group", "key", "score", "vec_id"])

    ship_package(groups)
    dealt = lambda n: F.pmod(F.xxhash64("group"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asked.withColumn("block", dealt(blocks)).withColumn("part", each(parts))
    right = groups.withColumn("part", dealt(parts)).withColumn("block", each(blocks))
    hits = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(search, "group bigint, key bigint, score bigint, vec_id bigint")
    place = F.row_number().over(Window.partitionBy("group", "key").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def mine_hard_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that are nearly as near.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Anchors are the
    rows whose ``vec_id`` is divisible by ``every``.  Scores are inner products
    of vectors whose components x count as floor(``scale`` * x); among equal
    ones the smaller ``vec_id`` comes first.  Positives are an anchor's best
    other rows of its label, and negatives the best rows of other labels that
    reach ``least`` to ``most`` percent of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without a label take no
    part, nor do those that ``usable`` leaves out; a pair without such
    negatives has no rows.
    """
    rows = usable(vectors.where("label is not null"), True, "label")
    rows = keep(rows.select("vec_id", F.col("label").cast("long").alias("label"), F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")), "vectors")
    groups = keep(rows_of_labels(rows, positives + 1), "vectors")
    anchors = rows.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("anchor_id"), "vector", "label").join(groups.drop("ids"), ["vector", "label"])
    anchors = keep(anchors.select("anchor_id", "group"), "anchors")
    asked = keep(groups.drop("ids").join(anchors.select("group").distinct(), "group", "left_semi"), "anchors")

    any_score = F.expr(f"array(named_struct('key', 0L, 'least', {-(2**62)}L, 'most', {2**62}L))")
    near = best_rows(groups, asked.withColumn("windows", any_score), True, positives + 1)
    pairs = anchors.join(near, "group").where("anchor_id != vec_id")
    pairs = pairs.withColumn("_place", F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))).where(F.col("_place") <= positives)
    pairs = keep(pairs.select("anchor_id", "group", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "pairs")

    # Anchors with equal vectors and positives with equal scores share their negatives.
    share = lambda percent, sign: F.expr(f"{sign}(({sign}{percent} * positive_score - pmod({sign}{percent} * positive_score, 100)) div 100)")
    window = F.struct(F.col("positive_score").alias("key"), share(least, "-").alias("least"), share(most, "+").alias("most"))  # rounded up and down
    windows = pairs.groupBy("group").agg(F.collect_set(window).alias("windows"))
    hard = best_rows(groups, keep(asked.join(windows, "group"), "anchors"), False, negatives)
    found = pairs.join(hard.withColumnRenamed("key", "positive_score"), ["group", "positive_score"])
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("anchor_id", "positive_id", rank.alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

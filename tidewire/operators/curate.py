"""Curating the post archive: copies, authors, recency and search.

Per-author and per-post selections are written as grouped ``min``/``max`` over
a struct whose leading fields are the ordering, rather than as a window.  A
grouped aggregate combines on the map side, so an author who wrote a third of
all posts still reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions import text as tx

POST_KEY = ["post", "usertag", "time_date", "label"]

# Sorts before every real post time: used for times that do not parse.
_OLDEST = -(2**62)


def dedup_posts(
    df: DataFrame,
    keys: Sequence[str] = POST_KEY,
    first_by: Sequence[str] = ("saved_at", "doc_id"),
    id_col: str = "doc_id",
) -> DataFrame:
    """One row per group of rows equal on ``keys`` (nulls equal to nulls).

    Keeps the row that is first by ``first_by`` and counts the group in
    ``copies``.  Partial aggregation removes most copies before the shuffle.
    """
    first = F.min(F.struct(*[F.col(c) for c in first_by]))
    return (
        df.groupBy(*keys)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(F.col(f"_first.{id_col}").alias(id_col), *keys, "copies")
    )


def _time_rank(time_text: Column) -> Column:
    """Epoch microseconds of a post time; unparseable times sort as oldest."""
    return F.coalesce(F.unix_micros(tx.parse_post_time(time_text)), F.lit(_OLDEST))


def latest_post_per_author(df: DataFrame) -> DataFrame:
    """Each author's newest post: latest parsed time, then latest save, then smallest id."""
    order = F.struct(
        (-_time_rank(F.col("time_date"))).alias("t"),
        (-F.unix_micros("saved_at")).alias("s"),
        F.col("doc_id"),
        F.col("post"),
        F.col("time_date"),
    )
    return (
        df.where(F.col("usertag").isNotNull())
        .groupBy("usertag")
        .agg(F.min(order).alias("_m"))
        .select("usertag", "_m.doc_id", "_m.post", "_m.time_date")
    )


def ranked_head(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition; only those rows are numbered.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def latest_posts(df: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest posts with a parseable time, ties to the smaller id."""
    timed = df.withColumn("_ts", tx.parse_post_time(F.col("time_date"))).where(F.col("_ts").isNotNull())
    out = ranked_head(timed, [F.col("_ts").desc(), F.col("doc_id").asc()], n)
    return out.select(F.col("rank").cast("int"), "doc_id", "time_date", "usertag")


def exclude_authors(df: DataFrame, seen: DataFrame, column: str = "usertag") -> DataFrame:
    """Drop rows whose author is on the ``seen`` list; null authors stay.

    An anti join: Spark broadcasts the list when its measured size is under
    the broadcast threshold and shuffles both sides otherwise.
    """
    listed = seen.select(column).where(F.col(column).isNotNull()).distinct()
    return df.join(listed, column, "left_anti")


def search_posts(df: DataFrame, terms: Sequence[str], text: str = "post") -> DataFrame:
    """Rows with at least one cleaned token equal to a search term (case-blind)."""
    wanted = sorted({t.lower() for t in terms})
    if not wanted:
        return df.limit(0)
    tokens = tx.tokenize(tx.clean_text(F.col(text)))
    term_array = F.array(*[F.lit(t) for t in wanted])
    return df.where(F.coalesce(F.arrays_overlap(tokens, term_array), F.lit(False)))


def drop_empty_posts(df: DataFrame, text: str = "post") -> DataFrame:
    return df.where(F.col(text) != "")


def assign_label(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("label", F.lit(label))


def slice_posts(df: DataFrame, n: int, offset: int = 0, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Rows ``offset+1 .. offset+n`` in ``order``."""
    return df.orderBy(*order).offset(offset).limit(n)


__all__ = [
    "POST_KEY",
    "assign_label",
    "dedup_posts",
    "drop_empty_posts",
    "exclude_authors",
    "latest_post_per_author",
    "latest_posts",
    "ranked_head",
    "search_posts",
    "slice_posts",
]

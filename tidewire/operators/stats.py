"""Corpus and table statistics: term frequencies, class sizes, profiles.

Term counting explodes tokens and aggregates with Spark's two-phase hash
aggregation.  Top-k per group uses a ``row_number`` filter with a literal
bound, which Spark plans as a per-partition group limit before the shuffle,
so a class with millions of distinct terms still ships only k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.arrays import explode_elements
from tidewire.operators.curate import ranked_head
from tidewire.operators.normalize import adjacent_pairs


def term_counts(df: DataFrame, tokens: str = "tokens", by: Sequence[str] = (), n: int = 1, term: str = "term") -> DataFrame:
    """Counts of terms (n=1) or adjacent pairs (n=2) per ``by`` group, repeats counted."""
    if n == 1:
        items = F.col(tokens)
    elif n == 2:
        items = adjacent_pairs(tokens)
    else:
        raise ValueError("n must be 1 or 2")
    return explode_elements(df, items, term, by).groupBy(*by, term).agg(F.count(F.lit(1)).alias("count"))


def top_terms(df: DataFrame, k: int, tokens: str = "tokens", n: int = 1, term: str = "term") -> DataFrame:
    """The k most frequent terms, ties to the term first in code-point order; rank 1..k."""
    counts = term_counts(df, tokens, n=n, term=term)
    out = ranked_head(counts, [F.col("count").desc(), F.col(term).asc()], k)
    return out.select(F.col("rank").cast("int"), term, F.col("count").cast("long"))


def top_per_group(counts: DataFrame, group: Sequence[str], k: int, term: str = "term", rank: str = "rank") -> DataFrame:
    """Top-k rows of a (group, term, count) table per group, rank 1..k."""
    w = Window.partitionBy(*group).orderBy(F.col("count").desc(), F.col(term).asc())
    return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_terms_by_class(df: DataFrame, label: str, k: int, tokens: str = "tokens") -> DataFrame:
    counts = term_counts(df, tokens, by=[label])
    out = top_per_group(counts, [label], k)
    return out.select(label, F.col("rank").cast("int"), "term", F.col("count").cast("long"))


def approx_top_terms(df: DataFrame, k: int, capacity: int = 1_000_000, tokens: str = "tokens") -> DataFrame:
    """Approximate heavy hitters in one pass, by Spark's ``approx_top_k`` with at most ``capacity`` counters."""
    terms = explode_elements(df, F.col(tokens), "term", [])
    found = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(capacity)})").alias("found"))
    return found.select(F.inline("found")).toDF("term", "count").select("term", F.col("count").cast("double").alias("est_count"))


def value_counts(df: DataFrame, column: str, count: str = "count") -> DataFrame:
    """Rows per distinct value of ``column``; null is one value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count))


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: its type, its count of non-null values and the table's row count.

    One pass: a single aggregate computes every count, then ``stack`` turns the
    one-row result into a row per column.
    """
    cols = list(columns or df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        pieces += [F.lit(i), F.lit(c), F.lit(types[c]), F.col(f"_nn{i}")]
    stacked = one.select(
        F.col("_rows"),
        F.inline(
            F.array(*[F.struct(pieces[j].alias("ord"), pieces[j + 1].alias("column"), pieces[j + 2].alias("type"), pieces[j + 3].alias("non_null")) for j in range(0, len(pieces), 4)])
        ),
    )
    return stacked.select("ord", "column", "type", F.col("non_null").cast("long"), F.col("_rows").cast("long").alias("rows"))

"""A stored index from terms to posts, so that a search reads only what lies under its terms.

The index is a Parquet table partitioned by a hash of the term and sorted by
term within files.  Spark prunes the partitions of other terms and skips the
parts of files whose range of terms cannot match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions import text as tx
from tidewire.functions.arrays import explode_elements

PARTS = 64


def part_of(term: Column) -> Column:
    """The partition of the index that holds a term."""
    return F.pmod(F.crc32(term), F.lit(PARTS)).cast("int")


def write_term_index(posts: DataFrame, path: str, text: str = "post", key: str = "doc_id", batch: int | None = None) -> None:
    """Index the cleaned terms of ``posts`` in the new folder ``path``; each term of a post counts once.

    With ``batch`` they are added to an index that grows in numbered batches;
    a batch that is written again replaces what it wrote before.

    Rows are dealt out by term and key, so a term that most posts hold is
    written by several tasks.
    """
    terms = posts.select(key, F.array_distinct(tx.tokenize(tx.clean_text(F.col(text)))).alias("terms"))
    entries = explode_elements(terms, F.col("terms"), "term", [key]).withColumn("part", part_of(F.col("term")))
    dealt = entries.repartitionByRange("part", "term", key).sortWithinPartitions("part", "term", key)
    if batch is None:
        dealt.write.partitionBy("part").parquet(path)
    else:
        out = dealt.withColumn("batch", F.lit(batch).cast("long")).write.partitionBy("batch", "part")
        out.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def search_term_index(index: DataFrame, posts: DataFrame, terms: Sequence[str], key: str = "doc_id") -> DataFrame:
    """The ``posts`` that hold any of ``terms`` according to ``index``; case does not matter."""
    wanted = sorted({t.lower() for t in terms})
    parts = [r[0] for r in posts.sparkSession.createDataFrame([(t,) for t in wanted], "t string").select(part_of(F.col("t"))).distinct().collect()]  # one per term
    found = index.where(F.col("part").isin(parts) & F.col("term").isin(wanted)).select(key).distinct()
    return posts.join(found, key, "left_semi")

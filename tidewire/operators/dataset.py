"""Building labelled training sets: weak labels, augmentation, balance, split.

Balancing keeps the *first* rows of each class in a given order.  A window
partitioned by class would put each class in a single task, so ordered
numbering is done with ``sequential_rank``: a range partitioning of the order
key, a per-partition count table (a few rows per partition), prefix sums over
that table, and a join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.functions import lookup
from tidewire.functions import text as tx
from tidewire.functions.arrays import explode_elements
from tidewire.session import cut_lineage
from tidewire.sources.tables import read_lexicon

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def tag_label_map(tag_labels: DataFrame) -> dict[str, str]:
    """The hashtag-to-class lexicon as a dict."""
    rows = read_lexicon(tag_labels.select(F.lower("tag").alias("tag"), "label"))
    return {r["tag"]: r["label"] for r in rows}


def label_by_hashtag(df: DataFrame, tag_labels: DataFrame, text: str = "post", key: str = "doc_id") -> DataFrame:
    """Weak labels from label hashtags.

    Adds ``n_tags`` (distinct label tags in the post), ``status`` (``none``,
    ``tagged`` or ``conflict``) and ``weak_label`` (the class when tagged).
    """
    mapping = tag_label_map(tag_labels)
    tags = tx.hashtags(F.col(text))
    found = lookup.map_elements(df.sparkSession, tags, mapping, F.lit(None).cast("string"), T.StringType())
    labels = F.filter(found, lambda v: v.isNotNull())
    out = df.withColumn("_labels", F.when(F.col(text).isNotNull(), labels))
    n_tags = F.coalesce(F.size("_labels"), F.lit(0)).cast("int")
    distinct = F.array_distinct("_labels")
    status = (
        F.when(n_tags == 0, "none").when(F.size(distinct) == 1, "tagged").otherwise("conflict")
    )
    return (
        out.withColumn("n_tags", n_tags)
        .withColumn("status", status)
        .withColumn("weak_label", F.when(F.col("status") == "tagged", distinct[0]))
        .drop("_labels")
    )


def augment_without_tags(
    df: DataFrame, tags: Sequence[str], text: str = "post", variant: str = "variant"
) -> DataFrame:
    """Each row twice: ``variant`` 0 unchanged, 1 with label tags stripped.

    Always exactly twice the rows, even where the copy equals the original.
    """
    original = df.withColumn(variant, F.lit(0))
    stripped = df.withColumn(text, tx.strip_label_tags(F.col(text), list(tags))).withColumn(variant, F.lit(1))
    return original.unionByName(stripped)


def label_tags_list(tag_labels: DataFrame) -> list[str]:
    return [r[0] for r in read_lexicon(tag_labels.select("tag"))]


def sequential_rank(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    rank: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n within each ``by`` group in ``order``, without a per-group task.

    ``order`` (with ``by``) must be unique per row.  Rows are range
    partitioned on ``by + order`` and sorted within each partition, so each
    partition holds a contiguous run of the global order and
    ``monotonically_increasing_id`` gives the position inside it.  The result
    is checkpointed so that the count table and the join back see the same
    partitioning, then each row's rank is the rows of its group in earlier
    partitions plus its position in its own.  The count table has at most
    (partitions x groups per partition) rows and is broadcast, so ``by`` is
    meant for a few large groups such as classes; many small groups are
    better served by a window partitioned on them.
    """
    keys = [*by, *order]
    # The range partitioner reads its input once to sample the key bounds and
    # again to partition it; keeping the input avoids computing it twice.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges, which keeps every partition a contiguous run of the order.
    ranged = source.repartitionByRange(partitions, *keys) if partitions else source.repartitionByRange(*keys)
    ordered = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = cut_lineage(ordered)
    source.unpersist()
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    )
    stats = ordered.groupBy(*by, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_start")
    )
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ordered.join(F.broadcast(stats.drop("_n")), [*by, "_part"])
    return joined.withColumn(
        rank, (F.col("_before") + F.col("_local") - F.col("_start") + 1).cast("long")
    ).drop("_mid", "_part", "_local", "_start", "_before")


def class_sizes(df: DataFrame, label: str = "label") -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("posts"))


def minority_size(df: DataFrame, classes: Sequence[str], label: str = "label") -> int:
    """Size of the smallest of ``classes``; 0 when one is absent."""
    rows = read_lexicon(class_sizes(df.where(F.col(label).isin(list(classes))), label))
    counts = {r[label]: r["posts"] for r in rows}
    return min(counts.get(c, 0) for c in classes)


def ranked_minority(ranked: DataFrame, classes: Sequence, label: str, rank: str) -> int:
    """Smallest class size read off a ``sequential_rank`` result: the largest rank per class."""
    rows = read_lexicon(ranked.where(F.col(label).isin(list(classes))).groupBy(label).agg(F.max(rank).alias("_n")))
    sizes = {r[label]: r["_n"] for r in rows}
    return min(sizes.get(c, 0) for c in classes)


def balance_classes(
    df: DataFrame,
    order: Sequence[str],
    classes: Sequence[str],
    label: str = "label",
    rank: str = "rank",
) -> DataFrame:
    """Keep the first m rows of each class in ``order``, m the smallest class size.

    Not random: which rows survive depends only on ``order``.  Rows of other
    classes are dropped.  ``rank`` numbers the kept rows 1..m per class.
    """
    stance = df.where(F.col(label).isin(list(classes)))
    ranked = sequential_rank(stance, order, by=[label], rank=rank)
    m = ranked_minority(ranked, classes, label, rank)
    return ranked.where(F.col(rank) <= m)


def split_train_test(
    df: DataFrame, key: Sequence[str] | str, test_fraction: float = 0.2, seed: int = 42, split: str = "split"
) -> DataFrame:
    """Seeded hash split into ``train`` and ``test``.

    A row's side depends only on its key and the seed, never on partitioning
    or row order; rows sharing a key (such as both variants of a post) land
    on the same side.
    """
    cols = [key] if isinstance(key, str) else list(key)
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1_000_000))
    threshold = int(round(test_fraction * 1_000_000))
    return df.withColumn(split, F.when(bucket < threshold, "test").otherwise("train"))


def encode_target(label: Column, negative: str = "P", positive: str | None = "I") -> Column:
    """0 for the negative class, 1 for the positive one, null otherwise.

    With ``positive=None`` every non-null label other than ``negative`` is 1.
    """
    if positive is None:
        return F.when(label == negative, 0).when(label.isNotNull(), 1).cast("int")
    return F.when(label == negative, 0).when(label == positive, 1).cast("int")


def sample_for_review(df: DataFrame, n: int, seed: int, key: Sequence[str]) -> DataFrame:
    """``n`` pseudo-random rows, fixed for a given seed: the n smallest seeded hashes."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    return df.withColumn("_h", h).orderBy("_h", *key).limit(n).drop("_h")

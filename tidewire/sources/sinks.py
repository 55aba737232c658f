"""Keyed sinks: the post archive and the search index.

A stream writes each micro-batch as a partition of its own, ``batch=<id>``, of
a Parquet table.  A micro-batch that runs again after a failure overwrites
that partition, so a replay changes nothing.  Readers take the newest row of
each key with one grouped aggregate.

The live search index uses the Elasticsearch connector with the document id
mapped to the key, which gives the same upsert semantics.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What Spark says of a folder that is missing or has no data files yet.
_NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of the table at ``path``, in place of what an earlier attempt left there."""
    out = df.withColumn("batch", F.lit(int(batch_id)).cast("long")).write.partitionBy("batch")
    out.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch to the table at ``path``."""
    return lambda batch, batch_id: write_batch(batch, path, batch_id)


def read_existing(spark: SparkSession, path: str, kind: str = "parquet") -> DataFrame | None:
    """The folder ``path`` of ``kind`` files, or None if nothing has been written there; other errors are raised."""
    try:
        return spark.read.format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() in _NOTHING_WRITTEN:
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the Parquet folder ``path``; a folder that was never written reads as no rows of ``schema``."""
    existing = read_existing(spark, path)
    return spark.createDataFrame([], schema) if existing is None else existing


def read_newest(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The newest row of each key in a table of micro-batches; ``schema`` gives the columns of one that has none yet."""
    rows = read_or_empty(spark, path, T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    # A grouped max_by combines on the map side, so hot keys cost one partial row per task.
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v")).select(*keys, "_v.*")


def write_search_index(
    df: DataFrame,
    index: str,
    id_col: str = "doc_id",
    kind: str = "files",
    batch_id: int | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Upsert scored posts into a search index under their ``id_col``.

    ``kind="elasticsearch"`` writes through the Elasticsearch connector with
    ``es.mapping.id``; ``kind="files"`` writes one more batch of the table at
    ``index``, which by default is newer than all before it.
    """
    if kind == "elasticsearch":
        writer = (
            df.write.format("org.elasticsearch.spark.sql")
            .option("es.mapping.id", id_col)
            .option("es.write.operation", "upsert")
        )
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.mode("append").save(index)
    elif kind == "files":
        write_batch(df, index, int(time.time() * 1000) if batch_id is None else batch_id)
    else:
        raise ValueError(f"unknown index kind {kind!r}")


def archive_ids(df: DataFrame, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Add a ``doc_id`` generated from ``columns``: 20 hex characters of their SHA-256."""
    joined = F.concat_ws("\x1f", *[F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in columns])
    return df.withColumn("doc_id", F.concat(F.lit(prefix), F.substring(F.sha2(joined, 256), 1, 20)))


def append_archive(df: DataFrame, path: str, existing: DataFrame | None = None) -> None:
    """Append posts to the archive at ``path``, skipping ids already stored.

    ``existing`` is the current archive, when there is one, so a repeated
    append of the same run adds nothing.  The archive is only scanned for the
    ids of the new rows (a semi join whose small side, the new ids, Spark
    broadcasts), so a run of a hundred posts never shuffles the archive.
    """
    out = df
    if existing is not None:
        present = existing.select("doc_id").join(df.select("doc_id"), "doc_id", "left_semi")
        out = df.join(present, "doc_id", "left_anti")
    out.write.mode("append").parquet(path)


def write_posts(df: DataFrame, kind: str, **options) -> None:
    """Send posts to the archive (``kind="archive"``) or a topic (``kind="topic"``)."""
    from tidewire.sources.broker import publish_messages

    if kind == "archive":
        append_archive(df, options["path"], options.get("existing"))
    elif kind == "topic":
        publish_messages(df, options["topic"], options.get("transport", "files"), options["target"])
    else:
        raise ValueError(f"unknown post sink {kind!r}")


def store_count(spark: SparkSession, folder: str, what: str, rows: int) -> None:
    """Keep a run's row count in its folder, as the one-row table ``<folder>/report``."""
    spark.createDataFrame([(what, rows)], "what string, rows long").coalesce(1).write.parquet(f"{folder}/report")


def fresh_folder(parent: str) -> str:
    """A new, unused folder name under ``parent`` for one run's outputs."""
    return f"{parent}/run-{int(time.time())}-{uuid.uuid4().hex[:8]}"

"""Table access by name and the reading of fixed lexicons.

Post data lives in Parquet tables, one folder per data set, with one
``<name>.parquet`` entry per table.  Callers pass the folder; nothing here
names a particular data set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` from folder ``base``; projection and filters push down.

    With ``spread``, a table that arrives in fewer scan partitions than the
    cluster has cores is spread evenly over all of them.
    """
    df = spark.read.parquet(table_path(base, name))
    return spread_over_cores(df) if spread else df


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over every core when its scan has fewer partitions than cores.

    Text cleaning is CPU-bound per row, so a table stored in a few large row
    groups would otherwise keep most cores idle.  Inputs that already have
    enough partitions, as any large table does, are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_lexicon(df: DataFrame) -> list[Row]:
    """The rows of a fixed lexicon or of a table with one row per class, whole."""
    return df.collect()

"""Post topics: reading broker records and publishing messages.

Records have the columns ``topic``, ``msg_partition``, ``msg_offset``,
``msg_time``, ``msg_key`` and ``msg_value``.  Two transports give them:

* Kafka (``kind="kafka"``): Spark's Kafka source and sink, renamed to the
  record columns.  Needs the Kafka connector on the classpath.
* Files (``kind="files"``): a folder of Parquet files with the record
  columns, as a broker export or a replay log delivers them.  Streaming reads
  pick up new files as they land; this is also how jobs are tested offline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to record columns."""
    return df.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def read_post_stream(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] | None = None,
    kind: str = "files",
    starting_offsets: str = "earliest",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of broker records.

    For Kafka, ``source`` is the bootstrap server list and ``topics`` are
    subscribed; ``partitions`` becomes ``minPartitions``, which splits offset
    ranges over more tasks without a shuffle.  For files, ``source`` is a
    folder; ``file_pattern`` limits which files are read, ``topics`` filters
    records, and ``partitions`` spreads each micro-batch over that many tasks
    (a file is otherwise read by as few tasks as it has row groups).
    """
    if kind == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", ",".join(topics or []))
            .option("startingOffsets", starting_offsets)
        )
        if partitions:
            reader = reader.option("minPartitions", str(partitions))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return from_kafka_columns(reader.load())
    if kind != "files":
        raise ValueError(f"unknown stream kind {kind!r}")
    reader = spark.readStream.schema(RECORD_SCHEMA).format("parquet")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    records = reader.load(source)
    if topics:
        records = records.where(F.col("topic").isin(list(topics)))
    if partitions:
        records = records.repartition(partitions)
    return records


def read_post_records(spark: SparkSession, path: str, topics: Sequence[str] | None = None) -> DataFrame:
    """Broker records of a file transport as a batch DataFrame."""
    records = spark.read.parquet(path)
    if topics:
        records = records.where(F.col("topic").isin(list(topics)))
    return records


def publish_messages(
    messages: DataFrame,
    topic: str,
    kind: str,
    target: str,
    options: dict[str, str] | None = None,
) -> int:
    """Publish a ``msg_value`` column (binary or string) to ``topic``, without a key; returns the number of messages.

    ``kind="kafka"`` writes through Spark's Kafka sink to the brokers in
    ``target``; ``kind="files"`` appends record rows under folder ``target``.
    ``messages`` is read twice, to send and to count them, so pass a stored table.
    """
    out = messages.select(F.col("msg_value").cast("binary").alias("value"))
    if kind == "kafka":
        writer = out.write.format("kafka").option("kafka.bootstrap.servers", target).option("topic", topic)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
    elif kind == "files":
        out.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("msg_key"), F.col("value").alias("msg_value")).write.mode(
            "append"
        ).parquet(target)
    else:
        raise ValueError(f"unknown topic kind {kind!r}")
    return out.count()


def topic_message_count(spark: SparkSession, target: str, topic: str | None = None) -> int:
    """Number of messages in a file-transport topic folder."""
    return read_post_records(spark, target, [topic] if topic else None).count()


def publish_posts(
    posts: DataFrame,
    topic: str,
    kind: str,
    target: str,
    fields: Sequence[str] = ("post", "label", "usertag", "time_date"),
    options: dict[str, str] | None = None,
) -> int:
    """Publish posts as JSON messages holding ``fields`` (nulls as JSON null), one per row; returns their number."""
    from tidewire.functions.records import encode_post_json

    messages = posts.select(encode_post_json(list(fields)).alias("msg_value"))
    return publish_messages(messages, topic, kind, target, options)

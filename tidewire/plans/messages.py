"""Batch jobs over broker records: parsing, quarantine and publishing the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.records import encode_post_json, parse_broker_records
from tidewire.session import cut_lineage, job_folder
from tidewire.sources.broker import publish_messages
from tidewire.sources.sinks import fresh_folder, store_count
from tidewire.sources.tables import read_table

RECORD_KEY = ["topic", "msg_partition", "msg_offset"]


def post_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "post_messages", spread=True)


def parse_post_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every broker record parsed into post fields, with a flag for values that are not JSON objects."""
    parsed = parse_broker_records(post_messages(spark, base))
    return parsed.select("topic", "msg_partition", "msg_offset", "usertag", "text", "time_date", "label", "corrupt")


def bad_reason() -> Column:
    """Why a parsed record cannot become a post: ``corrupt``, ``no_text``, ``no_time``; null if it can."""
    return (
        F.when(F.col("corrupt"), "corrupt")
        .when(F.col("text").isNull(), "no_text")
        .when(F.col("time_date").isNull(), "no_time")
    )


def checked_messages(records: DataFrame) -> DataFrame:
    """Parsed records, each once, with the ``reason`` why one cannot become a post.

    Redelivered copies are identical rows, so one row per record key is kept.
    """
    return parse_broker_records(records.dropDuplicates(RECORD_KEY)).withColumn("reason", bad_reason())


def quarantine_bad_messages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store all records in one pass, posts apart from what cannot become one; returns the latter.

    The table has a partition ``quarantined=false`` with the posts and one
    ``quarantined=true`` with the bad records as they were sent.
    """
    checked = checked_messages(post_messages(spark, base)).withColumn("quarantined", F.col("reason").isNotNull())
    checked = checked.withColumn("raw_value", F.when(F.col("quarantined"), F.col("raw_value"))).drop("corrupt")
    folder = out or fresh_folder(job_folder(spark, "quarantine_bad_messages", base))
    checked.write.partitionBy("quarantined").parquet(folder)
    stored = spark.read.schema(checked.schema).parquet(folder)
    return stored.where("quarantined").select(*RECORD_KEY, "reason", "raw_value")


def archive_messages(spark: SparkSession, base: str) -> DataFrame:
    """Archived posts as collector-format JSON messages."""
    posts = read_table(spark, base, "post_archive", spread=True)
    msg = encode_post_json(["post", "label", "usertag", "time_date"])
    return posts.select("doc_id", "post", "label", "usertag", "time_date", msg.cast("binary").alias("msg_value"))


def publish_archive_to_topic(
    spark: SparkSession, base: str, kind: str = "files", target: str | None = None, topic: str = "posts_live"
) -> DataFrame:
    """Publish every archived post to the live topic; returns the messages.

    The number of messages written is kept in the run's folder (``report``).
    """
    messages = cut_lineage(archive_messages(spark, base))
    folder = fresh_folder(job_folder(spark, "publish_archive_to_topic", base))
    store_count(spark, folder, topic, publish_messages(messages, topic, kind, target or f"{folder}/{topic}"))
    return messages

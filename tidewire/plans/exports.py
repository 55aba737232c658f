"""Jobs over CSV exports of the archive: reading, profiling, tidying, sampling, replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.functions.records import encode_post_json
from tidewire.operators import dataset, stats
from tidewire.session import cut_lineage, job_folder
from tidewire.sources import exports
from tidewire.sources.broker import publish_messages
from tidewire.sources.large_csv import read_large_csv
from tidewire.sources.sinks import fresh_folder
from tidewire.sources.tables import read_table

RECORD_COLUMNS = ["file_name", "record_no", *exports.EXPORT_FIELDS]


def export_files(spark: SparkSession, base: str, dataset_name: str | None = None) -> DataFrame:
    files = read_table(spark, base, "export_files", spread=True)
    if dataset_name is not None:
        files = files.where(F.col("dataset") == dataset_name)
    return files


def read_export_csv(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every export file, padded or cut to seven fields, with its true width."""
    return exports.parse_export_files(export_files(spark, base)).drop("position")


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the CSV export files that lie in ``folder``, without those with too many fields; large files are split."""
    return read_large_csv(spark, folder, exports.EXPORT_FIELDS)


def read_export_skip_bad(spark: SparkSession, base: str, dataset_name: str | None = None) -> DataFrame:
    """Export records without the ones that have too many fields; numbering keeps its gaps."""
    records = exports.parse_export_files(export_files(spark, base, dataset_name))
    return exports.skip_wide_records(records).select(*RECORD_COLUMNS)


def skipped_records(spark: SparkSession, base: str, dataset_name: str | None = None) -> DataFrame:
    """How many records of each export file are skipped for having too many fields."""
    return exports.skipped_per_file(exports.parse_export_files(export_files(spark, base, dataset_name)))


def profile_export(spark: SparkSession, base: str) -> DataFrame:
    """Row count and, per column, type and non-null count of the labelled export."""
    rows = read_export_skip_bad(spark, base, "labelled")
    prof = stats.profile_columns(rows, exports.EXPORT_FIELDS)
    return prof.select(F.col("column"), "type", "non_null", "rows")


def export_error_flags(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values of the export error flag with the records carrying each."""
    rows = read_export_skip_bad(spark, base)
    return stats.value_counts(rows, "has_error", "records").select("has_error", F.col("records").cast("long"))


def numbered_records(spark: SparkSession, base: str, dataset_name: str) -> DataFrame:
    """Records of one export set numbered ``seq`` 1..n by file name, then record number.

    Records with too many fields are left out.  Each file is parsed once: the
    parser numbers its records, and one count per file then says how many
    records lie before it.
    """
    records = exports.parse_export_files(export_files(spark, base, dataset_name)).where(F.col("position").isNotNull())
    records = cut_lineage(records.select(*RECORD_COLUMNS, "position"))
    files = records.groupBy("file_name").agg(F.max("position").alias("_n"))
    files = files.select("file_name", (F.sum("_n").over(Window.orderBy("file_name")) - F.col("_n")).alias("_before"))
    return records.join(files, "file_name").select(*RECORD_COLUMNS, (F.col("_before") + F.col("position")).alias("seq"))


def slice_posts(spark: SparkSession, base: str, first: int = 2, last: int | None = None) -> DataFrame:
    """Rows ``first`` to ``last`` of the labelled export in file order; by default all but the very first."""
    rows = numbered_records(spark, base, "labelled").where(F.col("seq") >= first)
    rows = rows if last is None else rows.where(F.col("seq") <= last)
    return rows.select(F.col("seq").cast("long").alias("position"), "file_name", "record_no", "post", "usertag", "time_date", "label")


def tidy_export(spark: SparkSession, base: str) -> DataFrame:
    """Labelled records, complete and encoded, bookkeeping dropped, exact copies kept once."""
    rows = numbered_records(spark, base, "labelled")
    complete = rows.dropna(subset=["post", "time_date", "label"])
    encoded = complete.withColumn("target", dataset.encode_target(F.col("label"))).where(F.col("target").isNotNull())
    renamed = encoded.select(
        "seq", F.col("post").alias("text"), "usertag", F.col("time_date").alias("date"), "label", "target"
    )
    first = F.min(F.struct("seq", "target"))
    return (
        renamed.groupBy("text", "usertag", "date", "label")
        .agg(first.alias("_f"))
        .select(F.col("_f.seq").cast("long").alias("seq"), "text", "usertag", "date", "label", F.col("_f.target").cast("int").alias("target"))
    )


def review_candidates(spark: SparkSession, base: str) -> DataFrame:
    rows = read_export_skip_bad(spark, base, "unlabelled")
    return rows.select(
        F.col("post").alias("text"), "usertag", F.col("time_date").alias("date"), "label"
    ).distinct()


def export_review_sample(spark: SparkSession, base: str, n: int = 100, seed: int = 42, out: str | None = None) -> DataFrame:
    """Draw n distinct unlabelled posts, write them as one CSV file, and read that file back."""
    key = ["text", "usertag", "date", "label"]
    sample = dataset.sample_for_review(review_candidates(spark, base), n, seed, key)
    target = out or fresh_folder(job_folder(spark, "export_review_sample", base))
    exports.write_posts_csv(sample, target)
    schema = "text string, usertag string, date string, label string"
    return exports.read_posts_csv(spark, target, schema)


def replay_messages(spark: SparkSession, base: str) -> DataFrame:
    """Unlabelled records as replay-format JSON messages, numbered in file order."""
    rows = numbered_records(spark, base, "unlabelled")
    msg = encode_post_json(["text", "usertag", "time_date", "label"])
    return rows.select(
        F.col("seq").cast("long"),
        F.col("post").alias("text"),
        "usertag",
        "time_date",
        "label",
    ).withColumn("msg_value", msg.cast("binary"))


def replay_export_to_topic(
    spark: SparkSession, base: str, kind: str = "files", target: str | None = None, topic: str = "posts_replay"
) -> DataFrame:
    """Publish the unlabelled exports to the replay topic, one message per record; returns the messages."""
    messages = cut_lineage(replay_messages(spark, base))
    sink = target or fresh_folder(job_folder(spark, "replay_export_to_topic", base))
    publish_messages(messages, topic, kind, sink)
    return messages

"""Structured Streaming jobs over post topics.

Every job reads broker records as a stream, applies the same Column
functions as the batch jobs, and writes to a sink that makes replays
harmless:

* keyed results (the search index, the archive, running counts) go through
  ``foreachBatch`` into a table with one partition per micro-batch, which a
  re-executed micro-batch overwrites;
* append-only results use Spark's file sink, which commits each batch once
  through its metadata log.

Checkpoints live under the session's shared checkpoint folder, one per job
and input, so a stopped job resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewire.functions.records import message_id, parse_broker_records
from tidewire.functions.text import hashtags
from tidewire.operators import scoring
from tidewire.operators.stats import top_per_group
from tidewire.operators.term_index import write_term_index
from tidewire.session import job_folder
from tidewire.sources import sinks
from tidewire.sources.broker import read_post_stream
from tidewire.sources.tables import read_table, spread_over_cores
from tidewire.streaming.totals import TOTALS_KEY, totals_once

RECORD_KEY = ["topic", "msg_partition", "msg_offset"]


@dataclass
class StreamPaths:
    """Where one streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> StreamPaths:
        return cls(f"{folder}/output", f"{folder}/checkpoint")


def run_stream(
    df: DataFrame,
    paths: StreamPaths,
    sink: str | Callable[[DataFrame, int], None] = "parquet",
    mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Start a streaming query with a checkpoint and, by default, run it until its input is drained.

    ``sink`` is a file format, ``"console"``, or a ``foreachBatch`` function.
    ``trigger`` defaults to ``{"availableNow": True}``; pass
    ``{"processingTime": "10 seconds"}`` for a long-running job.  With
    ``wait`` the call returns after all available input is processed and the
    query is stopped; otherwise the running query is returned.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", paths.checkpoint)
    if name:
        writer = writer.queryName(name)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    elif sink == "console":
        writer = writer.format("console").option("truncate", "false")
    else:
        writer = writer.format(sink).option("path", paths.output)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if wait:
        if (trigger or {"availableNow": True}).get("availableNow"):
            query.awaitTermination()
        else:
            query.processAllAvailable()
            query.stop()
        if query.exception() is not None:
            raise query.exception()
    return query


def _topic_stream(spark: SparkSession, base: str, topics: Sequence[str] | None) -> DataFrame:
    """Broker records of the ``post_messages`` table of a folder, read as a file stream from the earliest file.

    The table may be one file, a folder of part files, or several of either
    whose names begin with ``post_messages``.  What lands there later is picked
    up by the next micro-batch.
    """
    return read_post_stream(spark, f"{base.rstrip('/')}/post_messages*.parquet", topics, kind="files")


def classify_stream(records: DataFrame, weights: DataFrame | dict) -> DataFrame:
    """Parse, clean and score each record; one row out per record in.

    Corrupt values are dropped; null text gives null score and prediction.
    Adds the deterministic ``doc_id`` and the processing time ``ingest_time``.
    """
    parsed = parse_broker_records(records).where(~F.col("corrupt"))
    scored = scoring.score_text(parsed, weights, "text", RECORD_KEY)
    return scored.select(
        message_id(*RECORD_KEY).alias("doc_id"),
        *RECORD_KEY,
        "usertag",
        "text",
        "time_date",
        "label",
        "score",
        "prediction",
        F.current_timestamp().alias("ingest_time"),
    )


def classify_stream_with_model(records: DataFrame, model) -> DataFrame:
    """Parse each record and score it with a trained stance model; one row out per record in.

    Text is normalised with the settings saved alongside the model (cleaning,
    contractions, stop words), so live posts are prepared as the training
    posts were.  Corrupt values are dropped; null text gives null scores.
    """
    parsed = parse_broker_records(records).where(~F.col("corrupt"))
    scored = model.score(parsed.withColumn("tokens", model.settings.tokens(F.col("text"))))
    score = F.when(F.col("text").isNotNull(), F.col("score"))
    return scored.select(
        message_id(*RECORD_KEY).alias("doc_id"),
        *RECORD_KEY,
        "usertag",
        "text",
        "time_date",
        "label",
        score.alias("score"),
        F.when(F.col("text").isNotNull(), F.col("prediction")).alias("prediction"),
        F.current_timestamp().alias("ingest_time"),
    )


def index_writer(
    classify: Callable[[DataFrame], DataFrame], index: str, kind: str = "files", options: dict[str, str] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that classifies each micro-batch of records and upserts it into a search index.

    A micro-batch read in fewer tasks than there are cores (one small file, a
    topic with few partitions) is spread over all cores first, because
    cleaning is CPU-bound; a batch that is already split is not shuffled.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        scored = classify(spread_over_cores(batch))
        if kind == "files":
            sinks.write_batch(scored, index, batch_id)
        else:
            sinks.write_search_index(scored, index, "doc_id", kind, options=options)

    return write


INDEX_SCHEMA = (
    "doc_id string, topic string, msg_partition int, msg_offset long, usertag string, text string, "
    "time_date timestamp, label string, score double, prediction int, ingest_time timestamp"
)


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """The documents of a search index kept in files, one per message."""
    schema = spark.createDataFrame([], INDEX_SCHEMA).schema
    return sinks.read_newest(spark, index, ["doc_id", *RECORD_KEY], schema).select(*schema.names)


def stream_score_posts_to_index(spark: SparkSession, base: str) -> DataFrame:
    """Serving job: score both topics into the index under per-message ids; returns the index."""
    paths = StreamPaths.under(job_folder(spark, "stream_score_posts_to_index", base))
    weights = scoring.weight_map(read_table(spark, base, "stance_weights"))  # read once, not for every micro-batch
    run_stream(_topic_stream(spark, base, None), paths, sink=index_writer(lambda records: classify_stream(records, weights), paths.output))
    return read_index(spark, paths.output)


def preview_sink(output: str, rows: int = 20) -> Callable[[DataFrame, int], None]:
    """A console-style ``foreachBatch`` sink that also keeps what it showed under ``output``."""

    def show(batch: DataFrame, batch_id: int) -> None:
        # Two actions read the batch; keep it rather than parse it twice.
        batch.persist()
        try:
            batch.show(rows, truncate=False)
            sinks.write_batch(batch, output, batch_id)
        finally:
            batch.unpersist()

    return show


def preview_post_stream(spark: SparkSession, base: str, interval: str = "10 seconds") -> DataFrame:
    """Console preview of the replay topic: parsed, unscored records every ``interval``.

    Runs until the available input is drained, then stops; returns every
    previewed row (a redelivered record appears as often as it was delivered).
    """
    paths = StreamPaths.under(job_folder(spark, "preview_post_stream", base))
    parsed = parse_broker_records(_topic_stream(spark, base, ["posts_replay"])).where(~F.col("corrupt"))
    preview = parsed.select("msg_partition", "msg_offset", "usertag", "text", "time_date", "label")
    run_stream(preview, paths, sink=preview_sink(paths.output), mode="update", trigger={"processingTime": interval})
    return sinks.read_or_empty(spark, paths.output, preview.schema).select(preview.columns)


def live_archive_rows(records: DataFrame) -> DataFrame:
    """Collector messages as archive documents, with ids from partition and offset."""
    parsed = parse_broker_records(records).where(~F.col("corrupt"))
    return parsed.select(
        message_id("msg_partition", "msg_offset").alias("doc_id"),
        "msg_partition",
        "msg_offset",
        "post",
        F.col("raw_label").alias("label"),
        "usertag",
        F.col("raw_time").alias("time_date"),
        F.col("msg_time").alias("saved_at"),
    )


ARCHIVE_KEY = ["doc_id", "msg_partition", "msg_offset"]


def saved_posts(spark: SparkSession, archive: str) -> int:
    """How many posts a streamed archive holds by now; a redelivered message is no new post."""
    existing = sinks.read_existing(spark, archive)
    return existing.select(*ARCHIVE_KEY).distinct().count() if existing else 0


def stream_archive_live_posts(spark: SparkSession, base: str) -> DataFrame:
    """Merge live-topic messages into the archive by doc_id; returns the archive."""
    paths = StreamPaths.under(job_folder(spark, "stream_archive_live_posts", base))
    rows = live_archive_rows(_topic_stream(spark, base, ["posts_live"]))
    run_stream(rows, paths, sink=sinks.batch_writer(paths.output))
    return sinks.read_newest(spark, paths.output, ARCHIVE_KEY, rows.schema).select(
        "doc_id", "msg_partition", "msg_offset", "post", "label", "usertag", "time_date", "saved_at"
    )


def first_per_author(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first record of each ``usertag`` that a task holds."""
    seen: set[str] = set()
    for batch in batches:
        authors = batch.column("usertag").to_pandas()
        new = ~(authors.duplicated() | authors.isin(seen))
        seen.update(authors[new])
        yield batch.filter(pa.array(new))


def dedup_authors_stream(records: DataFrame, delay: str | None = None) -> DataFrame:
    """Admit each author once: later records of a known author are dropped.

    Each task first drops the repeats that it holds, so an author who floods
    the topic sends one row per task to the state.  Without ``delay`` the
    state keeps every author seen.  With a delay,
    ``dropDuplicatesWithinWatermark`` on the record time bounds the state, and
    an author may be admitted again once the delay has passed.
    """
    parsed = parse_broker_records(records).where(~F.col("corrupt") & F.col("usertag").isNotNull())
    slim = parsed.select("usertag", "msg_partition", "msg_offset", "msg_time")
    first = slim.mapInArrow(first_per_author, slim.schema)
    if delay is None:
        return first.dropDuplicates(["usertag"])
    return first.withWatermark("msg_time", delay).dropDuplicatesWithinWatermark(["usertag"])


def stream_dedup_authors(spark: SparkSession, base: str) -> DataFrame:
    """Each author admitted once from the live topic; returns the admitted authors."""
    paths = StreamPaths.under(job_folder(spark, "stream_dedup_authors", base))
    admitted = dedup_authors_stream(_topic_stream(spark, base, ["posts_live"])).select(
        "usertag", "msg_partition", "msg_offset"
    )
    run_stream(admitted, paths, sink="parquet")
    return sinks.read_or_empty(spark, paths.output, admitted.schema)


def saved_counts(records: DataFrame) -> DataFrame:
    """Running counts per topic and partition of records saved (a JSON object) and rejected, as kinds of ``totals_once``."""
    parsed = parse_broker_records(records)
    kind = F.when(F.col("corrupt"), "rejected").otherwise("saved")
    new = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("new")).otherwise(0)).alias(kind)
    return totals_once(parsed.select(*RECORD_KEY, kind.alias("kind"), F.lit(0.0).alias("value"))).observe("saved_per_batch", new("saved"), new("rejected"))


def stream_count_saved(spark: SparkSession, base: str) -> DataFrame:
    """Running count of saved and rejected records per topic; returns the latest counts."""
    paths = StreamPaths.under(job_folder(spark, "stream_count_saved", base))
    counts = saved_counts(_topic_stream(spark, base, None))
    run_stream(counts, paths, sink=sinks.batch_writer(paths.output), mode="update")
    latest = sinks.read_newest(spark, paths.output, TOTALS_KEY, counts.schema)
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("posts")).otherwise(0)).alias(kind)
    return latest.groupBy("topic").agg(of("saved"), of("rejected"))


def stance_counts(scored: DataFrame) -> DataFrame:
    """Running count and sum of scores per topic, partition and prediction, as kinds of ``totals_once``."""
    kind = F.coalesce(F.col("prediction").cast("string"), F.lit("none"))
    return totals_once(scored.select(*RECORD_KEY, kind.alias("kind"), F.coalesce("score", F.lit(0.0)).alias("value")))


def stream_stance_counts(spark: SparkSession, base: str) -> DataFrame:
    """Live dashboard numbers: distinct scored posts per topic and side; returns the latest counts."""
    paths = StreamPaths.under(job_folder(spark, "stream_stance_counts", base))
    counts = stance_counts(classify_stream(_topic_stream(spark, base, None), read_table(spark, base, "stance_weights")))
    run_stream(counts, paths, sink=sinks.batch_writer(paths.output), mode="update")
    latest = sinks.read_newest(spark, paths.output, TOTALS_KEY, counts.schema)
    latest = latest.withColumn("prediction", F.when(F.col("kind") != "none", F.col("kind").cast("int")))
    mean = F.when(F.col("prediction").isNotNull(), F.sum("total") / F.sum("posts"))
    return latest.groupBy("topic", "prediction").agg(F.sum("posts").alias("posts"), mean.alias("mean_score"))


def stance_windows(scored: DataFrame, delay: str = "200 days") -> DataFrame:
    """Distinct messages per 10 minutes of post time and side; ``delay`` is how late a post may arrive to count.

    Every text has a prediction, so ``text`` tells which rows to leave out: Spark
    copies what a filter reads below the projection, and for ``prediction`` that
    is all of the cleaning and scoring.
    """
    timed = scored.where(F.col("time_date").isNotNull() & F.col("text").isNotNull()).withWatermark("time_date", delay)
    window = F.window("time_date", "10 minutes")
    counts = timed.dropDuplicates([*RECORD_KEY, "time_date"]).groupBy(window.alias("window"), "prediction").count()
    return counts.select(F.col("window.start").alias("window_start"), "prediction", F.col("count").alias("posts"))


def stream_stance_windows(spark: SparkSession, base: str) -> DataFrame:
    """Live trend line: streamed posts per side in 10-minute windows of post time; returns the latest counts."""
    paths = StreamPaths.under(job_folder(spark, "stream_stance_windows", base))
    counts = stance_windows(classify_stream(_topic_stream(spark, base, None), read_table(spark, base, "stance_weights")))
    run_stream(counts, paths, sink=sinks.batch_writer(paths.output), mode="update")
    return sinks.read_newest(spark, paths.output, ["window_start", "prediction"], counts.schema).select("window_start", "prediction", "posts")


def hashtag_days(records: DataFrame, delay: str = "200 days") -> DataFrame:
    """Distinct messages per UTC day of post time and hashtag; ``delay`` is how late a post may arrive to count."""
    parsed = parse_broker_records(records).where(~F.col("corrupt") & F.col("text").isNotNull() & F.col("time_date").isNotNull())
    timed = parsed.select(*RECORD_KEY, "time_date", hashtags(F.col("text")).alias("tags")).withWatermark("time_date", delay)
    used = timed.dropDuplicates([*RECORD_KEY, "time_date"]).select("time_date", F.explode("tags").alias("hashtag"))
    counts = used.groupBy(F.window("time_date", "1 day").alias("window"), "hashtag").count()
    return counts.select(F.col("window.start").alias("day_start"), "hashtag", F.col("count").alias("posts"))


def stream_trending_hashtags(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Live list of what people talk about: the ``n`` most used hashtags of each day; returns the latest list."""
    paths = StreamPaths.under(job_folder(spark, "stream_trending_hashtags", base))
    counts = hashtag_days(_topic_stream(spark, base, None))
    run_stream(counts, paths, sink=sinks.batch_writer(paths.output), mode="update")
    latest = sinks.read_newest(spark, paths.output, ["day_start", "hashtag"], counts.schema)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("day_start") / 86_400).cast("int"))
    top = top_per_group(latest.select(day.alias("day"), "hashtag", F.col("posts").alias("count")), ["day"], n, "hashtag")
    return top.select("day", F.col("rank").cast("int").alias("rank"), "hashtag", F.col("count").alias("posts"))


def author_hours(records: DataFrame, delay: str = "200 days") -> DataFrame:
    """First and last post time and number of distinct messages per author and clock hour of post time.

    ``delay`` is how late a post may arrive to count.
    """
    parsed = parse_broker_records(records).where(~F.col("corrupt") & F.col("usertag").isNotNull() & F.col("time_date").isNotNull())
    timed = parsed.select(*RECORD_KEY, "time_date", "usertag").withWatermark("time_date", delay).dropDuplicates([*RECORD_KEY, "time_date"])
    hours = timed.groupBy(F.window("time_date", "1 hour").alias("window"), "usertag")
    return hours.agg(F.min("time_date").alias("first_post"), F.max("time_date").alias("last_post"), F.count("*").alias("posts")).select(
        F.col("window.start").alias("hour"), "usertag", "first_post", "last_post", "posts"
    )


def join_bursts(hours: DataFrame) -> DataFrame:
    """Runs of posts by one author in which none is more than an hour after the one before.

    The posts of a clock hour always belong together, so only the ends of an
    author's hours (see ``author_hours``) are compared, however many posts they hold.
    """
    in_time = Window.partitionBy("usertag").orderBy("hour")
    apart = F.col("first_post") > F.lag("last_post").over(in_time) + F.expr("interval 1 hour")
    numbered = hours.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("burst", F.sum("apart").over(in_time))
    bursts = numbered.groupBy("usertag", "burst").agg(F.min("first_post").alias("first_post"), F.max("last_post").alias("last_post"), F.sum("posts").alias("posts"))
    return bursts.drop("burst")


def stream_author_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that flood the topics: unbroken runs of posts by one author; returns the runs as of the latest message."""
    paths = StreamPaths.under(job_folder(spark, "stream_author_bursts", base))
    hours = author_hours(_topic_stream(spark, base, None))
    run_stream(hours, paths, sink=sinks.batch_writer(paths.output), mode="update")
    return join_bursts(sinks.read_newest(spark, paths.output, ["hour", "usertag"], hours.schema))


def refresh_term_index(spark: SparkSession, base: str, index: str | None = None) -> DataFrame:
    """Add the posts of archive files that came since the last run to a stored term index; returns the index.

    The archive only grows, so its files are read as a stream: each is indexed
    once, and the checkpoint knows which ones are done.  ``search_indexed_posts``
    takes the folder ``index``.
    """
    paths = StreamPaths.under(job_folder(spark, "refresh_term_index", base, *([index] if index else [])))
    target = index or paths.output
    posts = spark.readStream.schema(read_table(spark, base, "post_archive").schema).parquet(f"{base.rstrip('/')}/post_archive*.parquet")
    run_stream(posts, paths, sink=lambda batch, batch_id: write_term_index(spread_over_cores(batch), target, batch=batch_id))
    return sinks.read_or_empty(spark, target, T.StructType.fromDDL("term string, doc_id string")).select("term", "doc_id")


def rescore_archive_to_index(spark: SparkSession, base: str, index: str | None = None) -> DataFrame:
    """Backfill: score the deduplicated archive and upsert it into the index by doc_id; returns the index."""
    from tidewire.functions.text import parse_post_time
    from tidewire.operators.curate import dedup_posts

    posts = dedup_posts(read_table(spark, base, "post_archive", spread=True)).where(F.col("post").isNotNull())
    scored = scoring.score_text(posts, read_table(spark, base, "stance_weights"), "post", ["doc_id"])
    docs = scored.select(
        "doc_id", "usertag", "post", parse_post_time(F.col("time_date")).alias("time_date"), "label", "score", "prediction"
    )
    target = index or f"{job_folder(spark, 'rescore_archive_to_index', base)}/index"
    sinks.write_search_index(docs, target, kind="files")
    return sinks.read_newest(spark, target, ["doc_id"], docs.schema).select(
        "doc_id", "usertag", "post", "time_date", "label", "score", "prediction"
    )

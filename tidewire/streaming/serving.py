"""Serve a saved stance model: score post messages as they arrive and keep them in a search index.

    spark-submit --py-files tidewire.zip -m tidewire.streaming.serving \\
        --model s3a://bucket/models/stance --source broker1:9092 --source-kind kafka --topics posts_live,posts_replay \\
        --index posts --index-kind elasticsearch --checkpoint s3a://bucket/checkpoints/serving --every "10 seconds"

Messages come from broker topics or from a folder of record files; documents
go to Elasticsearch or to an index kept in files.  A job that is stopped
resumes from its checkpoint, and a message that is read again overwrites its
own document.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewire.operators.models import load_model
from tidewire.plans import training
from tidewire.session import job_folder
from tidewire.sources.broker import read_post_stream
from tidewire.sources.sinks import fresh_folder
from tidewire.streaming import jobs


def serve_model(
    spark: SparkSession,
    model: str,
    source: str,
    index: str,
    checkpoint: str,
    topics: Sequence[str] | None = None,
    source_kind: str = "files",
    index_kind: str = "files",
    every: str | None = None,
    source_options: dict[str, str] | None = None,
    index_options: dict[str, str] | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Score the messages of ``source`` with the model saved at ``model`` and upsert them into ``index``.

    ``source`` is a server list for ``source_kind="kafka"`` and a path for
    ``"files"``.  Without ``every`` the job ends once it has read what is
    there; with an interval such as ``"10 seconds"`` it runs until stopped.
    ``wait=False`` returns the running query.
    """
    fitted = load_model(spark, model)
    records = read_post_stream(spark, source, topics, source_kind, options=source_options)
    writer = jobs.index_writer(lambda batch: jobs.classify_stream_with_model(batch, fitted), index, index_kind, index_options)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = jobs.run_stream(records, jobs.StreamPaths(index, checkpoint), sink=writer, trigger=trigger, wait=False)
    if wait:
        query.awaitTermination()
    return query


def stream_score_with_trained_model(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Serving job with the project's own model: score both topics and keep one document per message; returns the scored posts.

    ``model`` is the folder of a saved model; runs with the same one resume
    where the last stopped.  Without it, the order-aware model is trained and
    saved first, and gets an index of its own.
    """
    if model:
        folder = job_folder(spark, "stream_score_with_trained_model", base, model)
    else:
        folder = fresh_folder(job_folder(spark, "stream_score_with_trained_model", base))
        training.save_sequence_model(spark, base, f"{folder}/model")
    index = f"{folder}/index"
    serve_model(spark, model or f"{folder}/model", f"{base.rstrip('/')}/post_messages*.parquet", index, f"{folder}/checkpoint")
    return jobs.read_index(spark, index).drop("doc_id", "ingest_time")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Score post messages with a saved model as they arrive.")
    parser.add_argument("--model", required=True, help="folder of a saved stance model")
    parser.add_argument("--source", required=True, help="broker servers, or the path of record files")
    parser.add_argument("--source-kind", choices=["kafka", "files"], default="files")
    parser.add_argument("--topics", help="comma-separated; files are read whole without it")
    parser.add_argument("--index", required=True, help="name of the search index, or the folder of one kept in files")
    parser.add_argument("--index-kind", choices=["elasticsearch", "files"], default="files")
    parser.add_argument("--checkpoint", required=True, help="folder on shared storage from which a stopped job resumes")
    parser.add_argument("--every", help='interval such as "10 seconds"; without it the job ends when all is read')
    args = vars(parser.parse_args(argv))
    args["topics"] = args["topics"].split(",") if args["topics"] else None
    serve_model(SparkSession.builder.appName("tidewire-serving").getOrCreate(), **args)


if __name__ == "__main__":
    main()

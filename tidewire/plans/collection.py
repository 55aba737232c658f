"""Collection runs over stored post pages.

A run takes the posts that match a search, skips authors already collected,
keeps each remaining author's newest post (an author whose newest post is
empty yields nothing), keeps the ``n`` newest of those and stamps them with
the run label.  The selected posts go to the archive or to the live topic,
and every author met is added to the seen list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import html
from tidewire.functions import text as tx
from tidewire.functions.records import encode_post_json
from tidewire.operators import curate
from tidewire.session import cut_lineage, job_folder
from tidewire.sources import sinks
from tidewire.sources.broker import publish_messages
from tidewire.sources.tables import read_table

_UNKNOWN_LAST = -(2**62)


def extract_posts(pages: DataFrame, keep: Sequence[str] = (), patterns: dict[str, str] | None = None) -> DataFrame:
    """Body, author handle and post time of each page (plus the ``keep`` columns).

    ``patterns`` overrides the element patterns (keys ``body``, ``handle``,
    ``time``) for pages of another layout.
    """
    p = {**html.PAGE_PATTERNS, **(patterns or {})}
    return pages.select(
        "fetch_id",
        "status_id",
        *keep,
        html.page_handle(F.col("html"), p["handle"]).alias("usertag"),
        html.page_body(F.col("html"), p["body"]).alias("post"),
        html.page_time(F.col("html"), p["time"]).alias("time_date"),
    )


def extract_page_posts(spark: SparkSession, base: str) -> DataFrame:
    """Body, author and post time from each stored single-post page."""
    return extract_posts(read_table(spark, base, "timeline_pages", spread=True))


def latest_fetch_posts(pages: DataFrame) -> DataFrame:
    """Extracted posts, one per status id: its latest fetch, then the largest fetch id.

    Fields are extracted first, so the shuffle carries short fields rather
    than whole pages, and the grouped max combines re-fetches on the map side.
    """
    extracted = extract_posts(pages, keep=["fetched_at"])
    last = F.max(F.struct("fetched_at", "fetch_id", "usertag", "post", "time_date"))
    return extracted.groupBy("status_id").agg(last.alias("_l")).select(
        "status_id", "_l.fetch_id", "_l.usertag", "_l.post", "_l.time_date"
    )


def _newest_first(time_date: str = "time_date", status: str = "status_id"):
    t = F.coalesce(F.unix_micros(tx.parse_post_time(F.col(time_date))), F.lit(_UNKNOWN_LAST))
    return t, F.col(status)


def select_run_posts(posts: DataFrame, seen: DataFrame, terms: Sequence[str], n: int) -> tuple[DataFrame, DataFrame]:
    """The posts a run keeps, and every author it met.

    ``posts`` has ``status_id``, ``usertag``, ``post`` and ``time_date``.
    Returns (selected posts, authors met).  An author's newest post is chosen
    with a grouped max over (time, status id), which combines on the map side.
    """
    matching = curate.search_posts(posts, terms)
    fresh = curate.exclude_authors(matching, seen)
    t, s = _newest_first()
    newest = F.max(F.struct(t.alias("t"), s.alias("s"), F.col("post"), F.col("time_date")))
    per_author = fresh.groupBy("usertag").agg(newest.alias("_n")).select(
        "usertag",
        F.col("_n.s").alias("status_id"),
        F.col("_n.post").alias("post"),
        F.col("_n.time_date").alias("time_date"),
        F.col("_n.t").alias("_t"),
    )
    # One row per author; materialised once because the run writes posts,
    # counts them and records authors from the same selection.
    per_author = cut_lineage(per_author)
    authors = per_author.select("usertag")
    kept = per_author.where(F.col("post").isNotNull() & (F.col("post") != ""))
    top = kept.orderBy(F.col("_t").desc(), F.col("status_id").desc()).limit(n).drop("_t")
    return top, authors


@dataclass
class CollectionResult:
    posts: DataFrame
    authors: DataFrame
    saved: int


def run_collection(
    spark: SparkSession,
    pages: DataFrame,
    seen: DataFrame,
    terms: Sequence[str],
    label: str,
    n: int = 100,
    sink: str = "archive",
    archive_path: str | None = None,
    seen_path: str | None = None,
    topic_target: str | None = None,
    transport: str = "files",
) -> CollectionResult:
    """Run one collection: select, then send to the archive or the live topic.

    ``sink`` chooses where the posts go: ``"archive"`` appends them under
    generated ids (skipping ids already there), ``"topic"`` publishes them as
    collector messages.  Every author met is appended to ``seen_path``.  The
    result reports how many of the run's posts are saved.
    """
    posts = latest_fetch_posts(pages)
    top, authors = select_run_posts(posts, seen, terms, n)
    selected = curate.assign_label(top, label).select("status_id", "usertag", "post", "time_date", "label")
    if sink == "archive":
        if archive_path is None:
            raise ValueError("archive sink needs archive_path")
        rows = sinks.archive_ids(selected, ["status_id", "label"]).withColumn("saved_at", F.current_timestamp())
        rows = rows.select("doc_id", "post", "label", "usertag", "time_date", "saved_at")
        sinks.append_archive(rows, archive_path, sinks.read_existing(spark, archive_path))
        saved = selected.count()  # whatever was selected is in the archive now
    elif sink == "topic":
        if topic_target is None:
            raise ValueError("topic sink needs topic_target")
        msgs = selected.withColumn("msg_value", encode_post_json(["post", "label", "usertag", "time_date"]).cast("binary"))
        saved = publish_messages(msgs, "posts_live", transport, topic_target)
    else:
        raise ValueError(f"unknown sink {sink!r}")
    if seen_path is not None:
        authors.where(F.col("usertag").isNotNull()).withColumn("added_at", F.current_timestamp()).write.mode(
            "append"
        ).parquet(seen_path)
    return CollectionResult(selected, authors, saved)


def collect_search_run(
    spark: SparkSession,
    base: str,
    terms: Sequence[str] = ("tunnel",),
    label: str = "P",
    n: int = 100,
    sink: str = "archive",
) -> DataFrame:
    """One collection run over the stored pages; returns the posts it selected.

    The number of posts saved is kept in the run's folder (``report``).
    """
    folder = sinks.fresh_folder(job_folder(spark, "collect_search_run", base))
    result = run_collection(
        spark,
        read_table(spark, base, "timeline_pages", spread=True),
        read_table(spark, base, "seen_authors"),
        terms,
        label,
        n,
        sink=sink,
        archive_path=f"{folder}/archive",
        seen_path=f"{folder}/seen_authors",
        topic_target=f"{folder}/posts_live",
    )
    sinks.store_count(spark, folder, sink, result.saved)
    return result.posts

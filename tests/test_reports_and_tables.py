"""Reports over posts against plain Python, and tables stored as folders of files."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidewire.functions.records import parse_post_json
from tidewire.operators import dataset, normalize, scoring
from tidewire.plans import archive, exports, training
from tidewire.sources.broker import RECORD_SCHEMA
from tidewire.sources.exports import parse_export_files
from tidewire.streaming import jobs


def test_streams_read_a_table_of_many_files(spark, small, tmp_path):
    records = spark.read.parquet(f"{small}/post_messages.parquet")
    records.repartition(3).write.parquet(f"{tmp_path}/post_messages.parquet")
    spark.read.parquet(f"{small}/stance_weights.parquet").write.parquet(f"{tmp_path}/stance_weights.parquet")
    for job in (jobs.stream_count_saved, jobs.stream_score_posts_to_index, jobs.stream_stance_windows):
        drop = [c for c in ("ingest_time",) if c in job(spark, small).columns]
        one, many = (sorted(job(spark, base).drop(*drop).collect(), key=repr) for base in (small, str(tmp_path)))
        assert one and one == many


def test_stance_windows_count_each_message_once(spark, small):
    index = jobs.stream_score_posts_to_index(spark, small).where("time_date is not null and prediction is not null").collect()
    expected = Counter((r["time_date"].replace(minute=r["time_date"].minute // 10 * 10, second=0, microsecond=0), r["prediction"]) for r in index)
    assert {(r["window_start"], r["prediction"]): r["posts"] for r in jobs.stream_stance_windows(spark, small).collect()} == expected


def test_stance_windows_clean_each_text_once(spark):
    # Made-up broker values: a post, one without text and one without a time.
    values = ['{"text":"a tunnel","time_date":"2024-05-01 10:07:00"}', '{"time_date":"2024-05-01 10:07:00"}', '{"text":"a tunnel"}', None]
    rows = [("posts_live", 0, i, None, None, v and v.encode()) for i, v in enumerate(values)]
    counts = jobs.stance_windows(jobs.classify_stream(spark.createDataFrame(rows, RECORD_SCHEMA), {"tunnel": 1.0}))
    assert [(r["prediction"], r["posts"]) for r in counts.collect()] == [(1, 1)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("https?://") == 1


def test_only_a_single_json_object_is_a_post(spark):
    # Made-up broker values, some broken on purpose.
    values = ['{"post":"a"}', ' {"post":"a"} ', '{"post":"a"} junk', '{"post":"a"} {"post":"b"}', '{"post":"a"},{"post":"b"}', "[]", "", "{oops", '{"post":"a"', None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(parse_post_json(F.col("v"))["corrupt"]).collect()
    assert [r[0] for r in rows] == [False, False] + [True] * 8


def test_lexicons_of_any_size_are_applied_whole(spark):
    posts = spark.createDataFrame([(1, "w1 w20001 tunnel #t20001")], "doc_id long, post string")
    words = spark.range(20_002).select(F.concat(F.lit("w"), "id").alias("word"))
    assert normalize.normalize_posts(posts, words).first()["tokens"] == ["tunnel", "t20001"]
    weights = words.select(F.col("word").alias("term"), F.lit(0.5).alias("weight"))
    assert scoring.score_text(posts, weights, "post", ["doc_id"]).first()["prediction"] == 1
    tags = spark.range(20_002).select(F.concat(F.lit("#t"), "id").alias("tag"), F.lit("P").alias("label"))
    assert dataset.label_by_hashtag(posts, tags).first()["weak_label"] == "P"


def test_long_export_fields_are_kept(spark):
    # A made-up export with one very long post.
    content = "post,usertag,time_date,label,__key__,__error__,__has_error__\n" + "x" * 200_000 + ",@a,,,,,\n"
    row = parse_export_files(spark.createDataFrame([("f", content)], "file_name string, content string")).first()
    assert len(row["post"]) == 200_000 and row["usertag"] == "@a"


def test_slices_follow_file_order(spark, small):
    rows = exports.read_export_skip_bad(spark, small, "labelled").collect()
    ordered = sorted((r["file_name"], r["record_no"]) for r in rows)
    sliced = sorted((r["position"], r["file_name"], r["record_no"]) for r in exports.slice_posts(spark, small).collect())
    assert sliced == [(i, *key) for i, key in enumerate(ordered, 1)][1:]
    assert exports.slice_posts(spark, small, 3, 5).count() == 3


def test_reports_match_plain_counts(spark, sf001):
    posts = archive.dedup_posts(spark, sf001).join(archive.label_by_hashtag(spark, sf001), "doc_id").join(archive.parse_post_time(spark, sf001).drop("time_date"), "doc_id").collect()
    days = Counter((r["time_ts"].date(), r["label"]) for r in posts if r["time_ts"] and r["label"] in ("P", "I"))
    assert {(r["day"], r["label"]): r["posts"] for r in archive.stance_by_day(spark, sf001).collect()} == days

    by_author = defaultdict(list)
    for r in posts:
        if r["usertag"] is not None:
            by_author[r["usertag"]].append(r)
    for r in archive.author_activity(spark, sf001).collect():
        own = by_author.pop(r["usertag"])
        times = [x["time_ts"] for x in own if x["time_ts"]]
        sides = Counter(x["label"] for x in own)
        assert (r["posts"], r["p_posts"], r["i_posts"]) == (len(own), sides["P"], sides["I"])
        assert (r["first_post"], r["last_post"]) == ((min(times), max(times)) if times else (None, None))
    assert not by_author
    assert all(isinstance(day, dt.date) for day, _ in days)


def test_suggested_tags_are_not_label_tags(spark, sf001):
    known = {r["tag"] for r in archive.label_tags(spark, sf001).collect()}
    rows = archive.suggest_label_tags(spark, sf001).collect()
    assert rows and not known & {r["hashtag"] for r in rows}


def test_disagreements_are_the_errors_of_the_evaluation(spark, sf001):
    cells = {(r[0], r[1]): r[2] for r in training.confusion_matrix(spark, sf001).collect()}
    assert training.holdout_disagreements(spark, sf001).count() == sum(n for (actual, predicted), n in cells.items() if actual != predicted)

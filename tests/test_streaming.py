"""Streaming jobs: output equals the batch computation, and a rerun adds nothing."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidewire.functions.records import parse_broker_records
from tidewire.operators import scoring
from tidewire.plans import messages
from tidewire.session import job_folder
from tidewire.sources import sinks
from tidewire.sources.tables import read_table
from tidewire.streaming import jobs, totals

KEY = ["topic", "msg_partition", "msg_offset"]


def _copy_of(folder: str) -> str:
    """A private copy of the broker table, so each test streams from its own source folder."""
    target = tempfile.mkdtemp(prefix="tidewire-stream-src-")
    for name in ("post_messages", "stance_weights"):
        shutil.copy(os.path.join(folder, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    return target


def _batch_scored(spark, base):
    parsed = parse_broker_records(read_table(spark, base, "post_messages")).where(~F.col("corrupt")).dropDuplicates(KEY)
    return scoring.score_text(parsed, read_table(spark, base, "stance_weights"), "text", KEY)


def test_index_equals_batch_and_restart_adds_nothing(spark, odd):
    base = _copy_of(odd)
    first = jobs.stream_score_posts_to_index(spark, base)
    cols = [*KEY, "usertag", "text", "time_date", "label", "score", "prediction"]
    got = sorted(map(tuple, first.select(*cols).collect()), key=repr)
    want = sorted(map(tuple, _batch_scored(spark, base).select(*cols).collect()), key=repr)
    assert got == want
    assert first.groupBy("doc_id").count().where("count > 1").count() == 0
    second = jobs.stream_score_posts_to_index(spark, base)
    assert second.count() == len(got)


def test_dedup_authors(spark, odd):
    base = _copy_of(odd)
    admitted = jobs.stream_dedup_authors(spark, base)
    parsed = parse_broker_records(read_table(spark, base, "post_messages")).where(
        (F.col("topic") == "posts_live") & ~F.col("corrupt") & F.col("usertag").isNotNull()
    )
    authors = {r[0] for r in parsed.select("usertag").distinct().collect()}
    rows = admitted.collect()
    assert len(rows) == len(authors) == len({r["usertag"] for r in rows})
    pairs = {(r["usertag"], r["msg_partition"], r["msg_offset"]) for r in parsed.select("usertag", "msg_partition", "msg_offset").collect()}
    assert all((r["usertag"], r["msg_partition"], r["msg_offset"]) in pairs for r in rows)
    assert jobs.stream_dedup_authors(spark, base).count() == len(authors)


def test_counts_equal_batch(spark, odd):
    base = _copy_of(odd)
    parsed = parse_broker_records(read_table(spark, base, "post_messages").dropDuplicates(KEY))
    want = {
        r["topic"]: (r["saved"], r["rejected"])
        for r in parsed.groupBy("topic").agg(
            F.count(F.when(~F.col("corrupt"), 1)).alias("saved"), F.count(F.when(F.col("corrupt"), 1)).alias("rejected")
        ).collect()
    }
    got = {r["topic"]: (r["saved"], r["rejected"]) for r in jobs.stream_count_saved(spark, base).collect()}
    assert got == want

    scored = _batch_scored(spark, base)
    by_side = scored.groupBy("topic", "prediction").agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score"))
    want2 = {
        (r["topic"], r["prediction"]): (r["posts"], round(r["mean_score"], 9) if r["mean_score"] is not None else None)
        for r in by_side.collect()
    }
    got2 = {
        (r["topic"], r["prediction"]): (r["posts"], round(r["mean_score"], 9) if r["mean_score"] is not None else None)
        for r in jobs.stream_stance_counts(spark, base).collect()
    }
    assert got2 == want2


def test_archive_live_posts(spark, odd):
    base = _copy_of(odd)
    out = jobs.stream_archive_live_posts(spark, base)
    live = parse_broker_records(read_table(spark, base, "post_messages")).where(
        (F.col("topic") == "posts_live") & ~F.col("corrupt")
    )
    assert out.count() == live.select("msg_partition", "msg_offset").distinct().count()
    assert out.groupBy("doc_id").count().where("count > 1").count() == 0
    assert jobs.stream_archive_live_posts(spark, base).count() == out.count()
    archive = f"{job_folder(spark, 'stream_archive_live_posts', base)}/output"
    assert jobs.saved_posts(spark, archive) == out.count()


def test_saved_posts_ignore_redelivery_and_replays(spark):
    archive = tempfile.mkdtemp(prefix="tidewire-saved-") + "/archive"
    batch = lambda *offsets: spark.createDataFrame([(f"d{o}", 0, o, "x") for o in offsets], "doc_id string, msg_partition int, msg_offset long, post string")
    counts = [jobs.saved_posts(spark, archive)]
    for batch_id, rows in [(0, batch(1, 2, 2)), (1, batch(2, 3, 9)), (1, batch(2, 3, 9)), (2, batch()), (3, batch(5, 1))]:
        sinks.write_batch(rows, archive, batch_id)
        counts.append(jobs.saved_posts(spark, archive))
    assert counts == [0, 2, 4, 4, 4, 5]


def test_seen_offsets_are_kept_as_ranges():
    random = np.random.default_rng(1)
    starts = ends = np.zeros(0, np.int64)
    seen = set()
    for _ in range(200):
        offsets = np.unique(random.integers(0, 300, random.integers(0, 9)))
        new, starts, ends = totals.add_offsets(starts, ends, offsets)
        assert new.tolist() == [o not in seen for o in offsets.tolist()]
        seen.update(offsets.tolist())
        assert {o for a, b in zip(starts, ends, strict=True) for o in range(a, b)} == seen
        assert (starts[1:] > ends[:-1]).all()
    _, starts, ends = totals.add_offsets(starts, ends, np.arange(300))
    assert (starts.tolist(), ends.tolist()) == ([0], [300])


def test_totals_stay_exact_with_redelivery_over_many_batches(spark):
    """Messages arrive in order, in pieces that repeat part of the one before."""
    folder = tempfile.mkdtemp(prefix="tidewire-totals-")
    paths = jobs.StreamPaths.under(tempfile.mkdtemp(prefix="tidewire-totals-out-"))
    schema = "topic string, msg_partition int, msg_offset long, kind string, value double"
    for piece in range(4):
        rows = [("t", p, o, "odd" if o % 2 else "even", float(o)) for p in (0, 1) for o in range(piece * 10, piece * 10 + 15)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        query = jobs.run_stream(totals.totals_once(spark.readStream.schema(schema).parquet(folder)), paths, sink=sinks.batch_writer(paths.output), mode="update")
        assert sum(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress[-1:]) == 2
        got = sinks.read_newest(spark, paths.output, totals.TOTALS_KEY, spark.createDataFrame([], totals.TOTALS).schema).collect()
        end = piece * 10 + 15
        want = {(p, k): (len(range(k == "odd", end, 2)), float(sum(range(k == "odd", end, 2)))) for p in (0, 1) for k in ("odd", "even")}
        assert {(r["msg_partition"], r["kind"]): (r["posts"], r["total"]) for r in got} == want


def test_a_task_sends_each_author_once():
    batches = [pa.RecordBatch.from_pydict({"usertag": x, "msg_offset": list(range(len(x)))}) for x in (["@a", "@b", "@a"], [], ["@b", "@c", "@c"])]
    assert [b.to_pydict() for b in jobs.first_per_author(iter(batches))] == [{"usertag": ["@a", "@b"], "msg_offset": [0, 1]}, {"usertag": [], "msg_offset": []}, {"usertag": ["@c"], "msg_offset": [1]}]


def test_preview_keeps_redeliveries(spark, small):
    base = _copy_of(small)
    out = jobs.preview_post_stream(spark, base, interval="1 second")
    replay = parse_broker_records(read_table(spark, base, "post_messages")).where(
        (F.col("topic") == "posts_replay") & ~F.col("corrupt")
    )
    assert out.count() == replay.count()


def test_rescore_replaces_documents(spark, small):
    first = jobs.rescore_archive_to_index(spark, small)
    n = first.count()
    assert n == first.select("doc_id").distinct().count()
    assert jobs.rescore_archive_to_index(spark, small).count() == n


def test_quarantine_and_good_partition_records(spark, small):
    folder = tempfile.mkdtemp(prefix="tidewire-quarantine-") + "/checked"
    bad = messages.quarantine_bad_messages(spark, small, folder)
    total = read_table(spark, small, "post_messages").select(*KEY).distinct().count()
    good = spark.read.parquet(folder).where("not quarantined")
    assert good.count() + bad.count() == total and bad.count() > 0
    assert good.where("reason is not null or text is null or time_date is null or raw_value is not null").isEmpty()


def test_model_scoring_stream_equals_batch(spark, small):
    from tidewire.operators import models
    from tidewire.plans import training

    base = _copy_of(small)
    train, _ = training._split_frames(spark, small)
    model = models.train_stance_model(train, "sequence", training.text_settings(spark, small))
    stream = jobs.classify_stream_with_model(jobs._topic_stream(spark, base, None), model)
    paths = jobs.StreamPaths.under(tempfile.mkdtemp(prefix="tidewire-model-stream-"))
    jobs.run_stream(stream, paths, sink=sinks.batch_writer(paths.output))
    got = sinks.read_newest(spark, paths.output, KEY, stream.schema).select(*KEY, "score", "prediction")
    batch = jobs.classify_stream_with_model(read_table(spark, base, "post_messages").dropDuplicates(KEY), model)
    want = batch.select(*KEY, "score", "prediction")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_empty_topic_gives_empty_results(spark, small):
    base = _copy_of(small)
    empty = tempfile.mkdtemp(prefix="tidewire-empty-")
    records = read_table(spark, base, "post_messages").limit(0)
    records.write.mode("overwrite").parquet(os.path.join(empty, "post_messages.parquet"))
    shutil.copy(os.path.join(base, "stance_weights.parquet"), os.path.join(empty, "stance_weights.parquet"))
    assert jobs.stream_score_posts_to_index(spark, empty).count() == 0
    assert jobs.stream_dedup_authors(spark, empty).count() == 0
    assert jobs.stream_count_saved(spark, empty).count() == 0
    assert jobs.stream_archive_live_posts(spark, empty).count() == 0


def test_replayed_batch_replaces_its_rows(spark):
    path = tempfile.mkdtemp(prefix="tidewire-batches-") + "/t"
    rows = lambda *rows: spark.createDataFrame(list(rows), "k string, v int")
    read = lambda: sorted(map(tuple, sinks.read_newest(spark, path, ["k"], rows().schema).collect()), key=repr)
    assert read() == []
    sinks.write_batch(rows(), path, 0)
    assert read() == []
    sinks.write_batch(rows(("k1", 1), ("k2", 2), (None, 3)), path, 1)
    sinks.write_batch(rows(("k1", 5)).repartition(3), path, 2)
    sinks.write_batch(rows(("k1", 1), ("k2", 2), (None, 3)), path, 1)
    assert read() == sorted([("k1", 5), ("k2", 2), (None, 3)], key=repr)
    assert spark.read.parquet(path).count() == 4


def test_folder_table_streams_like_a_file(spark, odd):
    base = tempfile.mkdtemp(prefix="tidewire-folder-")
    read_table(spark, odd, "post_messages").repartition(3).write.parquet(os.path.join(base, "post_messages.parquet"))
    shutil.copy(os.path.join(odd, "stance_weights.parquet"), os.path.join(base, "stance_weights.parquet"))
    got = jobs.stream_score_posts_to_index(spark, base).select(*KEY, "score").collect()
    want = _batch_scored(spark, odd).select(*KEY, "score").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_saved_model_is_served_and_resumed(spark, small):
    from tidewire.operators import models
    from tidewire.plans import training
    from tidewire.streaming import serving

    base = _copy_of(small)
    model = tempfile.mkdtemp(prefix="tidewire-model-") + "/best"
    tested = {r["model"]: r for r in training.choose_serving_model(spark, small, model).collect()}
    assert set(tested) == {"weights", "pooled", "sequence"}
    (best,) = [r for r in tested.values() if r["chosen"]]
    assert best["accuracy"] == max(r["accuracy"] for r in tested.values())
    plain = training.evaluate_holdout(spark, small).first()
    assert all(tested["weights"][c] == plain[c] for c in ("rows", "accuracy", "log_loss", "majority_rate"))

    got = serving.stream_score_with_trained_model(spark, base, f"{model}/model").select(*KEY, "score", "prediction").collect()
    loaded = models.load_model(spark, f"{model}/model")
    want = jobs.classify_stream_with_model(read_table(spark, base, "post_messages").dropDuplicates(KEY), loaded)
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want.select(*KEY, "score", "prediction").collect()), key=repr)
    assert serving.stream_score_with_trained_model(spark, base, f"{model}/model").count() == len(got)


def test_resume_after_stop_on_new_files(spark, odd):
    """Stop after the first half of the records, add the second half, resume: no row lost or doubled."""
    folder = tempfile.mkdtemp(prefix="tidewire-resume-")
    shutil.copy(os.path.join(odd, "stance_weights.parquet"), os.path.join(folder, "stance_weights.parquet"))
    records = read_table(spark, odd, "post_messages")

    def land(df, name):
        staging = tempfile.mkdtemp(prefix="tidewire-staging-")
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "out"))
        part = [f for f in os.listdir(os.path.join(staging, "out")) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(staging, "out", part), os.path.join(folder, name))

    land(records.where("msg_offset % 2 = 0"), "post_messages.parquet")
    first = jobs.stream_score_posts_to_index(spark, folder).select(*KEY).collect()
    land(records.where("msg_offset % 2 = 1"), "post_messages-0002.parquet")
    after = jobs.stream_score_posts_to_index(spark, folder).select(*KEY).collect()
    want = sorted(map(tuple, _batch_scored(spark, odd).select(*KEY).collect()))
    assert 0 < len(first) < len(want)
    assert sorted(map(tuple, after)) == want


def test_authors_within_a_delay(spark, small):
    base = _copy_of(small)
    paths = jobs.StreamPaths.under(tempfile.mkdtemp(prefix="tidewire-bounded-"))
    admitted = jobs.dedup_authors_stream(jobs._topic_stream(spark, base, ["posts_live"]), delay="365 days")
    jobs.run_stream(admitted.select("usertag", "msg_partition", "msg_offset"), paths)
    rows = spark.read.parquet(paths.output).collect()
    assert len(rows) == len({r["usertag"] for r in rows}) > 0

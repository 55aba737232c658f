"""Smaller building blocks: publishing, external models, normalisation settings."""

from __future__ import annotations

import json
import tempfile

import numpy as np
from pyspark.sql import functions as F

from tidewire.operators import models, normalize
from tidewire.plans import archive
from tidewire.sources import broker
from tidewire.sources.tables import read_table


def test_publish_posts_round_trip(spark):
    # Made-up posts.
    posts = spark.createDataFrame(
        [('a "b"\nc λ', "P", "@u", "2024-01-01 00:00:00"), (None, None, None, None)],
        "post string, label string, usertag string, time_date string",
    )
    target = tempfile.mkdtemp(prefix="tidewire-topic-") + "/live"
    broker.publish_posts(posts, "posts_live", "files", target)
    got = broker.read_post_records(spark, target, ["posts_live"]).collect()
    values = sorted((json.loads(bytes(r["msg_value"]).decode()) for r in got), key=repr)
    want = sorted(({k: r[k] for k in ("post", "label", "usertag", "time_date")} for r in posts.collect()), key=repr)
    assert values == want
    assert broker.topic_message_count(spark, target) == 2


def test_external_model_matches_weight_table(spark, small):
    """A model trained elsewhere (here: made-up id weights in NumPy) scores like the same weights joined in Spark."""
    encoded = archive.normalize.normalize_posts(archive.archive(spark, small), archive.stop_words(spark, small))
    terms = models.vocabulary_terms(models.build_vocabulary(encoded))
    ids = encoded.select("doc_id", models.encode_ids(F.col("tokens"), terms).alias("token_ids")).where("doc_id is not null")
    size = len(terms) + 2
    weights = np.array([((i * 7) % 5 - 2) / 8 for i in range(size)])
    weights[0] = 0.0

    def make_predict_fn():
        table = weights

        def predict(batch):
            return 1.0 / (1.0 + np.exp(-table[batch].sum(axis=1)))

        return predict

    scored = models.score_with_external_model(ids, make_predict_fn).collect()
    for row in scored:
        s = float(weights[np.array(row["token_ids"])].sum())
        assert abs(row["score"] - 1 / (1 + np.exp(-s))) < 1e-9


def test_normalize_text_settings(spark, small):
    posts = archive.archive(spark, small)
    stop = archive.stop_words(spark, small)
    pos, lem = read_table(spark, small, "pos_lexicon"), read_table(spark, small, "lemma_lexicon")
    full = normalize.normalize_text(posts, stop, pos_lexicon=pos, lemma_lexicon=lem).select("doc_id", "tokens")
    want = archive.normalize_posts_full(spark, small).select("doc_id", "tokens")
    assert sorted(map(tuple, full.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    plain = normalize.normalize_text(posts, stop).select("doc_id", "tokens")
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(
        map(tuple, archive.normalize_posts(spark, small).select("doc_id", "tokens").collect()), key=repr
    )


def test_cli_runs_a_job(spark, small):
    import os

    from tidewire import cli

    out = os.path.join(tempfile.mkdtemp(prefix="tidewire-cli-"), "result")
    cli.main(["class_counts", small, out])
    assert spark.read.parquet(out).count() == archive.class_counts(spark, small).count()


def test_live_connectors_are_wired(spark):
    """Kafka and the search index go through their Spark connectors; without the jars Spark names the missing source."""
    import pytest as _pytest

    from tidewire.sources import sinks

    with _pytest.raises(Exception, match="(?i)kafka"):
        broker.read_post_stream(spark, "broker:9092", ["posts_live"], kind="kafka", partitions=4)
    docs = spark.createDataFrame([("d1", 0.5)], "doc_id string, score double")
    with _pytest.raises(Exception, match="(?i)elasticsearch"):
        sinks.write_search_index(docs, "posts", kind="elasticsearch")
    with _pytest.raises(ValueError):
        broker.read_post_stream(spark, "x", kind="pigeon")


def test_small_operators(spark):
    from tidewire.operators import curate, stats

    # Made-up posts.
    df = spark.createDataFrame(
        [(3, "c", None), (1, "", "P"), (2, "b", "I"), (4, "d", "I")], "seq long, post string, label string"
    )
    assert [r["seq"] for r in curate.slice_posts(df, 2, offset=1).collect()] == [2, 3]
    assert curate.drop_empty_posts(df).count() == 3
    assert {r["label"] for r in curate.assign_label(df, "P").collect()} == {"P"}
    assert {r["label"]: r["count"] for r in stats.value_counts(df, "label").collect()} == {None: 1, "P": 1, "I": 2}

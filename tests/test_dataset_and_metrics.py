"""Ordered ranking, balancing, splitting, augmentation, weak labels and metrics."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewire.operators import dataset, metrics
from tidewire.plans import archive, training


def _random_rows(n, groups, seed):
    rnd = random.Random(seed)
    return [(f"id{i:05d}", rnd.choice(groups), rnd.randint(0, 50)) for i in range(n)]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_sequential_rank_equals_row_number(spark, partitions):
    rows = _random_rows(500, ["P", "I", "x"], partitions)
    df = spark.createDataFrame(rows, "doc_id string, label string, t int").repartition(5)
    got = dataset.sequential_rank(df, ["t", "doc_id"], by=["label"], partitions=partitions)
    w = Window.partitionBy("label").orderBy("t", "doc_id")
    want = df.withColumn("rank", F.row_number().over(w))
    assert sorted(map(tuple, got.select("doc_id", "rank").collect())) == sorted(
        map(tuple, want.select("doc_id", "rank").collect())
    )


def test_sequential_rank_without_groups(spark):
    df = spark.createDataFrame([(f"k{i:03d}",) for i in range(97)], "k string").repartition(7)
    got = sorted(dataset.sequential_rank(df, ["k"], partitions=4).select("k", "rank").collect())
    assert [r["rank"] for r in got] == list(range(1, 98))


def test_balance_classes(spark, sf001):
    out = archive.balance_classes(spark, sf001)
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    minority = archive.class_counts(spark, sf001).first()["minority_size"]
    assert counts == {"P": minority, "I": minority}
    ranks = out.groupBy("label").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.countDistinct("rank").alias("n"))
    for r in ranks.collect():
        assert (r["lo"], r["hi"], r["n"]) == (1, minority, minority)


def test_split_properties(spark, sf001):
    split = archive.split_train_test(spark, sf001)
    stance = archive.deduplicated(spark, sf001).where(F.col("label").isin("P", "I"))
    assert split.count() == stance.count() == split.select("doc_id").distinct().count()
    again = dataset.split_train_test(stance.repartition(3, "usertag"), "doc_id").select("doc_id", "split")
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    share = split.where("split = 'test'").count() / split.count()
    assert 0.17 < share < 0.23


def test_augment_doubles_rows(spark, odd):
    out = archive.augment_without_tags(spark, odd)
    posts = archive.archive(spark, odd).where(F.col("post").isNotNull()).count()
    assert out.count() == 2 * posts
    assert out.where("variant = 0").count() == posts


def test_prepared_set_properties(spark, sf001):
    prepared = training.prepare_training_set(spark, sf001)
    by_target = {r["target"]: r["count"] for r in prepared.groupBy("target").count().collect()}
    assert by_target[0] == by_target[1]
    sides = prepared.groupBy("seq").agg(F.countDistinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0
    assert prepared.groupBy("seq", "variant").count().where("count > 1").count() == 0


def test_label_by_hashtag_cases(spark):
    # Made-up posts and label tags.
    posts = spark.createDataFrame(
        [("1", "go #TeamAlpha, now"), ("2", "#teamalpha #TEAMBETA"), ("3", "nothing"), ("4", None), ("5", "#teamalpha #TeamAlpha")],
        "doc_id string, post string",
    )
    tags = spark.createDataFrame([("#teamalpha", "A"), ("#teambeta", "B")], "tag string, label string")
    got = {r["doc_id"]: (r["weak_label"], r["status"], r["n_tags"]) for r in dataset.label_by_hashtag(posts, tags).collect()}
    assert got == {
        "1": ("A", "tagged", 1),
        "2": (None, "conflict", 2),
        "3": (None, "none", 0),
        "4": (None, "none", 0),
        "5": ("A", "tagged", 1),
    }


def test_metric_case(spark):
    # Eight made-up scored rows; the 0.5 score checks the threshold, the
    # unequal errors check that actual and predicted are not swapped.
    rows = [(0, 0.1), (0, 0.2), (0, 0.5), (0, 0.7), (1, 0.4), (1, 0.6), (1, 0.8), (1, 0.9)]
    df = spark.createDataFrame(rows, "target int, score double").withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
    s = metrics.evaluation_summary(df).first()
    assert (s["tn"], s["fp"], s["fn"], s["tp"]) == (2, 2, 1, 3)
    assert s["accuracy"] == pytest.approx(0.625)
    assert s["log_loss"] == pytest.approx(0.4977, abs=1e-4)
    cells = {(r["target"], r["prediction"]): r["n"] for r in metrics.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 2, (0, 1): 2, (1, 0): 1, (1, 1): 3}
    report = {r["class"]: r for r in metrics.classification_report(df).collect()}
    assert report["1"]["precision"] == pytest.approx(0.6)
    assert report["1"]["recall"] == pytest.approx(0.75)
    assert report["1"]["f1"] == pytest.approx(0.6667, abs=1e-4)
    assert report["macro avg"]["support"] == 8


def test_zero_cells_present(spark):
    df = spark.createDataFrame([(0, 0.1, 0)], "target int, score double, prediction int")
    cells = {(r["target"], r["prediction"]): r["n"] for r in metrics.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 1, (0, 1): 0, (1, 0): 0, (1, 1): 0}
    report = {r["class"]: r for r in metrics.classification_report(df).collect()}
    assert report["1"]["precision"] == 0.0 and report["1"]["f1"] == 0.0


def test_results_do_not_depend_on_partitioning(spark, odd):
    from tidewire.operators import curate, stats
    from tidewire.operators.normalize import normalize_posts

    base = archive.archive(spark, odd)
    stop = archive.stop_words(spark, odd)
    tags = archive.label_tags(spark, odd)

    def results(df):
        return [
            sorted(map(tuple, curate.dedup_posts(df).collect()), key=repr),
            sorted(map(tuple, curate.latest_post_per_author(df).collect()), key=repr),
            sorted(map(tuple, stats.top_terms(normalize_posts(df, stop), 50).collect()), key=repr),
            sorted(map(tuple, dataset.label_by_hashtag(df, tags).select("doc_id", "weak_label", "status", "n_tags").collect()), key=repr),
        ]

    assert results(base) == results(base.repartition(13, "usertag")) == results(base.coalesce(1))


def test_sequential_rank_with_adaptive_partitions(spark):
    rows = _random_rows(2000, ["P", "I"], 99)
    df = spark.createDataFrame(rows, "doc_id string, label string, t int").repartition(6)
    got = dataset.sequential_rank(df, ["t", "doc_id"], by=["label"])
    w = Window.partitionBy("label").orderBy("t", "doc_id")
    want = df.withColumn("rank", F.row_number().over(w))
    assert sorted(map(tuple, got.select("doc_id", "rank").collect())) == sorted(
        map(tuple, want.select("doc_id", "rank").collect())
    )


def test_metrics_of_no_rows(spark):
    empty = spark.createDataFrame([], "target int, score double, prediction int")
    s = metrics.evaluation_summary(empty).first()
    assert s["rows"] == 0 and s["accuracy"] is None and s["majority_rate"] is None
    assert {r["n"] for r in metrics.confusion_matrix(empty).collect()} == {0}
    report = {r["class"]: r for r in metrics.classification_report(empty).collect()}
    assert report["weighted avg"]["support"] == 0 and report["weighted avg"]["f1"] == 0.0

"""Stance models, approximate heavy hitters, page extraction and collection runs."""

from __future__ import annotations

import collections
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tidewire.functions.text import clean_text, tokenize
from tidewire.operators import models, stats
from tidewire.plans import archive, collection, training
from tidewire.sources.tables import read_table


@pytest.fixture(scope="module")
def split_frames(spark, sf001):
    return training._split_frames(spark, sf001)


def test_pooled_model_is_order_blind_and_beats_majority(spark, sf001, split_frames):
    train, test = split_frames
    model = models.train_stance_model(train, "pooled", training.text_settings(spark, sf001))
    assert model.loss_history and model.loss_history[-1] <= model.loss_history[0]
    summary = training._test_summary(model.score(test)).first()
    assert summary["accuracy"] > summary["majority_rate"]
    rows = spark.createDataFrame([(["harbour", "tunnel", "vote"],), (["vote", "harbour", "tunnel"],)], "tokens array<string>")
    scores = [r["score"] for r in model.score(rows).collect()]
    assert scores[0] == pytest.approx(scores[1], abs=1e-12)


def test_sequence_model_sees_order(spark, sf001, split_frames):
    train, test = split_frames
    model = models.train_stance_model(train, "sequence", training.text_settings(spark, sf001))
    scored = model.score(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("target")).cast("double"))).first()[0]
    ones = test.agg(F.avg("target")).first()[0]
    assert acc > max(ones, 1 - ones)
    # Every pair of adjacent vocabulary terms, in both orders: the model must
    # give at least one pair different scores.
    terms = model.terms[:40]
    pairs = [([a, b],) for a, b in zip(terms, terms[1:])] + [([b, a],) for a, b in zip(terms, terms[1:])]
    df = spark.createDataFrame(pairs, "tokens array<string>")
    got = [r["score"] for r in model.score(df).collect()]
    half = len(pairs) // 2
    assert any(abs(got[i] - got[i + half]) > 1e-9 for i in range(half))


def test_encode_sequences_length(spark, small):
    out = training.encode_sequences(spark, small).collect()
    assert out and all(len(r["token_ids"]) == 280 for r in out)


def test_model_roundtrip(spark, small):
    out = training.model_roundtrip(spark, small).collect()
    assert out and all(r["score_before"] == r["score_after"] for r in out)


def test_train_and_save(spark, sf001):
    row = training.train_and_save_stance_model(spark, sf001).first()
    assert row["reload_agreement"] == 1.0
    assert row["accuracy"] > row["majority_rate"]


def test_approx_top_terms_stay_within_their_error(spark, sf001):
    cleaned = archive.normalize.clean_posts(archive.archive(spark, sf001))
    exact = {r["term"]: r["count"] for r in stats.term_counts(cleaned).collect()}
    est = {r["term"]: r["est_count"] for r in stats.approx_top_terms(cleaned, 200).collect()}
    kth = sorted(exact.values(), reverse=True)[199]
    assert len(est) == 200
    assert all(abs(v - exact[t]) <= 0.01 * exact[t] and exact[t] >= 0.98 * kth for t, v in est.items())
    assert {t for t, c in exact.items() if c >= 1.02 * kth} <= set(est)


# A made-up single-post page: entities, a line break, an emoji image and a
# reply whose time comes later.
PAGE = (
    '<html><body><article><span class="handle">@ann</span>'
    '<div class="post-body" lang="en">Tom &amp; Jerry&#x27;s <b>big</b> day<br>next line '
    '<img class="emoji" alt="⚓" src="/e.svg"> <a href="/hashtag/x">#x</a></div>'
    '<time datetime="2024-03-18T08:29:24.000Z">08:29</time></article>'
    '<div class="reply"><span class="handle">@bob</span><time datetime="2024-03-18T09:00:00.000Z">x</time></div>'
    "</body></html>"
)


def test_extract_page_fields(spark):
    pages = spark.createDataFrame(
        [
            (1, 10, PAGE),
            (2, 11, '<span class="handle">@c</span><div class="post-body">cut off'),
            (3, 12, '<span class="handle">@d</span><div class="post-body"></div>'),
        ],
        "fetch_id long, status_id long, html string",
    )
    rows = {r["fetch_id"]: r for r in collection.extract_posts(pages).collect()}
    assert rows[1]["post"] == "Tom & Jerry's big day\nnext line ⚓ #x"
    assert rows[1]["usertag"] == "@ann"
    assert rows[1]["time_date"] == "2024-03-18 08:29:24"
    assert rows[2]["post"] is None and rows[2]["time_date"] == "unknown"
    assert rows[3]["post"] == ""


def _brute_force_run(spark, base, terms, n):
    pages = collection.extract_posts(read_table(spark, base, "timeline_pages"), keep=["fetched_at"]).collect()
    latest = {}
    for p in pages:
        key = (p["fetched_at"], p["fetch_id"])
        if p["status_id"] not in latest or key > latest[p["status_id"]][0]:
            latest[p["status_id"]] = (key, p)
    posts = [p for _, p in latest.values()]
    tokens = spark.createDataFrame([(p["status_id"], p["post"]) for p in posts], "status_id long, post string")
    tok = {r[0]: r[1] for r in tokens.select("status_id", tokenize(clean_text(F.col("post")))).collect()}
    seen = {r[0] for r in read_table(spark, base, "seen_authors").collect()}
    matching = [p for p in posts if tok[p["status_id"]] and set(tok[p["status_id"]]) & set(terms) and p["usertag"] not in seen]

    def when(p):
        try:
            return dt.datetime.strptime(p["time_date"], "%Y-%m-%d %H:%M:%S")
        except (TypeError, ValueError):
            return dt.datetime.min

    by_author = collections.defaultdict(list)
    for p in matching:
        by_author[p["usertag"]].append(p)
    newest = [max(ps, key=lambda p: (when(p), p["status_id"])) for ps in by_author.values()]
    kept = [p for p in newest if p["post"]]
    kept.sort(key=lambda p: (when(p), p["status_id"]), reverse=True)
    return [p["status_id"] for p in kept[:n]]


def test_collect_search_run_matches_brute_force(spark, sf001):
    got = collection.collect_search_run(spark, sf001, terms=("tunnel", "harbour"), label="I", n=25).collect()
    want = _brute_force_run(spark, sf001, {"tunnel", "harbour"}, 25)
    assert [r["status_id"] for r in sorted(got, key=lambda r: (r["time_date"], r["status_id"]), reverse=True)] == want
    assert {r["label"] for r in got} == {"I"}


def test_sql_function_of_trained_model(spark, sf001, split_frames):
    from tidewire.operators import normalize

    train, _ = split_frames
    model = models.train_stance_model(train, "pooled", training.text_settings(spark, sf001))
    models.register_model_predict(spark, model, "predict_pooled")
    holdout = training.holdout_rows(spark, sf001)
    holdout.createOrReplaceTempView("holdout_for_sql")
    via_sql = {r[0]: r[1] for r in spark.sql("SELECT review_id, predict_pooled(text) FROM holdout_for_sql").collect()}
    stop = read_table(spark, sf001, "stop_words")
    rows = normalize.normalize_posts(holdout, stop, text="text")
    direct = {r["review_id"]: r["prediction"] for r in model.score(rows).collect()}
    assert via_sql == direct


def test_sql_functions_of_few_and_many_weights_agree(spark, odd):
    from tidewire.operators import scoring
    from tidewire.plans import archive

    weights = scoring.weight_map(archive.weights(spark, odd))
    scoring.register_weights(spark, weights, "predict_few", 0.1)
    scoring.register_weights(spark, weights | {f"unused{i}": 1.0 for i in range(300)}, "predict_many", 0.1)
    archive.archive(spark, odd).createOrReplaceTempView("posts_for_sql")
    few, many = ([r[0] for r in spark.sql(f"SELECT predict_{name}(post) FROM posts_for_sql ORDER BY doc_id").collect()] for name in ("few", "many"))
    assert few == many and set(few) == {0, 1, None}


def test_reports_read_the_saved_model(spark, small, monkeypatch):
    trained = []
    fit = models.train_stance_model
    monkeypatch.setattr(models, "train_stance_model", lambda *args, **kwargs: trained.append(args[1]) or fit(*args, **kwargs))
    for _ in range(2):
        losses = [r["loss"] for r in training.pooled_training_history(spark, small).orderBy("pass").collect()]
        assert len(losses) > 2 and losses[-1] < losses[0]
    assert trained == ["pooled"]
    folder = tempfile.mkdtemp(prefix="tidewire-described-")
    training.train_and_save_stance_model(spark, small, folder)
    stages = training.describe_stance_model(spark, small, f"{folder}/model").collect()
    assert trained == ["pooled", "sequence"]
    assert {r["kind"]: r["parameters"] for r in stages}["LogisticRegressionModel"] == (1 << 18) + 1


def test_collection_run_is_idempotent(spark, small):
    folder = tempfile.mkdtemp(prefix="tidewire-run-")
    args = dict(terms=("tunnel",), label="P", n=10, sink="archive", archive_path=f"{folder}/archive")
    pages, seen = read_table(spark, small, "timeline_pages"), read_table(spark, small, "seen_authors")
    first = collection.run_collection(spark, pages, seen, **args)
    second = collection.run_collection(spark, pages, seen, **args)
    stored = spark.read.parquet(f"{folder}/archive")
    assert first.saved == second.saved == stored.count() == first.posts.count()
    assert stored.select("doc_id").distinct().count() == stored.count()


def test_perceptron_models(spark, sf001, split_frames):
    train, test = split_frames
    settings = training.text_settings(spark, sf001)
    pooled = models.train_stance_model(train, "pooled", settings, max_iter=30, hidden=[16, 24])
    summary = training._test_summary(pooled.score(test)).first()
    assert summary["accuracy"] > summary["majority_rate"]
    seq = models.train_stance_model(train, "sequence", settings, max_iter=30, hidden=[32], num_features=2048)
    summary = training._test_summary(seq.score(test)).first()
    assert summary["accuracy"] > summary["majority_rate"]
    described = {r["kind"]: r["parameters"] for r in models.describe_model(spark, seq).collect()}
    assert described["MultilayerPerceptronClassificationModel"] == 2048 * 32 + 32 + 32 * 2 + 2

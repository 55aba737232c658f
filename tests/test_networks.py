"""A handed-over network against the same network step by step, and learned term vectors."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from tidewire.operators import models
from tidewire.operators.networks import RecurrentNetwork, score_with_network
from tidewire.plans import training
from tidewire.sources.files import read_binary_files


def test_saved_network_scores_posts(spark):
    random = np.random.default_rng(8)
    terms = np.array([f"t{i}" for i in range(400)])
    shapes = [(402, 5), (5, 3), (3, 3), (3,), (3,), ()]
    network = RecurrentNetwork(terms, *(random.normal(size=s) for s in shapes), np.array(20))
    posts = [None, [], ["t1", "t2"], ["t2", "t1"], ["nothing"], *([f"t{i}" for i in random.integers(0, 450, n)] for n in (1, 19, 20, 21, 60))]
    folder = tempfile.mkdtemp(prefix="tidewire-network-") + "/net"
    network.save(spark, folder)
    file = read_binary_files(spark, folder).first()["path"]
    rows = score_with_network(spark.createDataFrame(list(enumerate(posts)), "i int, tokens array<string>"), file).orderBy("i").collect()
    for row, post in zip(rows, posts, strict=True):
        if post is None:
            assert row["score"] is None and row["prediction"] is None
            continue
        h = np.zeros(3)
        for token in post[:20]:
            at = int(token[1:]) + 2 if token[1:].isdigit() and int(token[1:]) < 400 else 1
            h = np.tanh(network.embedding[at] @ network.kernel + h @ network.recurrent + network.bias)
        want = 1 / (1 + np.exp(-(h @ network.output + network.output_bias)))
        assert abs(row["score"] - want) < 1e-12 and row["prediction"] == int(want >= 0.5)
    assert rows[2]["score"] != rows[3]["score"]


def test_term_vectors_tell_the_sides_apart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tidewire-vectors-") + "/run"
    rows = training.learn_term_vectors(spark, sf001, folder).collect()
    vectors = {r["term"]: np.array(r["vector"]) for r in rows}
    assert all(len(v) == 16 and np.isfinite(v).all() for v in vectors.values())
    train, test = training._split_frames(spark, sf001)
    used = {r["term"]: r["n"] for r in train.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    assert {r["term"]: r["freq"] for r in rows} == used
    points = {}
    for name, df in (("train", train), ("test", test)):
        known = [(r["target"], [vectors[t] for t in r["tokens"] if t in vectors]) for r in df.collect()]
        points[name] = [(target, np.mean(v, axis=0)) for target, v in known if v]
    centres = [np.mean([p for t, p in points["train"] if t == side], axis=0) for side in (0, 1)]
    right = np.mean([(np.linalg.norm(p - centres[1]) < np.linalg.norm(p - centres[0])) == (t == 1) for t, p in points["test"]])
    assert right > 0.6
    loaded = models.load_model(spark, os.path.join(folder, "model"))
    assert {r["term"]: tuple(r["vector"]) for r in models.term_vectors(spark, loaded).collect()} == {t: tuple(v) for t, v in vectors.items()}

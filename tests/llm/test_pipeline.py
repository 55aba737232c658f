"""The corpus stages in a row, on a small corpus and on one made for the test."""

from __future__ import annotations

import hashlib
import os
import tempfile

import corpus_pipeline


def test_all_stages_run_one_after_another(spark, sf001):
    """Copies, repeated passages and credentials go; other good documents reach the sequences."""
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    folder = tempfile.mkdtemp(prefix="tidewire-corpus-")
    good = docs.join(labels.where("quality = 1"), "doc_id").select(docs.columns).orderBy("doc_id").limit(3).collect()
    copies = spark.createDataFrame([(10**6 + i, r["text"], *r[2:]) for i, r in enumerate(good)], docs.schema)
    docs.unionByName(copies).write.parquet(os.path.join(folder, "documents.parquet"))
    labels.write.parquet(os.path.join(folder, "labels.parquet"))

    kept, stages = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.keep(stage(spark, kept, folder), "test")
        stages[name] = kept
        if name != "packing":
            assert kept.columns == docs.columns
    ids = {name: {r[0] for r in df.select("doc_id").collect()} for name, df in stages.items()}
    assert ids["quality"] > ids["near duplicates"] == ids["repeated passages"] == ids["secrets"] == ids["packing"]
    bad = {r[0] for r in labels.where("quality = 0").select("doc_id").collect()}
    fine = {r[0] for r in labels.where("quality = 1").select("doc_id").collect()}
    assert len(bad & ids["quality"]) < 0.1 * len(bad) and len(fine & ids["quality"]) > 0.9 * len(fine)
    assert not ids["near duplicates"] & {10**6 + i for i in range(3)}
    assert stages["secrets"].where("text rlike 'AKIA[0-9A-Z]{16}'").isEmpty()

    again = {(r["doc_id"], r["piece"], r["ids_crc32"]) for r in corpus_pipeline.run(spark, folder).collect()}
    assert again == {(r["doc_id"], r["piece"], r["ids_crc32"]) for r in stages["packing"].collect()}

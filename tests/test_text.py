"""Text cleaning, contractions, tag stripping, hashtags and stemming."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tidewire.functions import text as tx

# Invented posts, each exercising one cleaning rule.
CLEAN_CASES = [
    ("RT @desk: see https://example.com/a?b=1 #BigHTMLParser :) 2,000", "see big html parser"),
    ("it's fine, they aren't", "its fine they arent"),
    ("don’t stop…", "don’t stop…"),
    ("#Red/#blue well-known", "redblue wellknown"),
    ("#Expo2024Live 4x4 42", "expo2024 live 4x4"),
    ("go 😀 #RT ART", "go rt art"),
    ("@only https://example.com", ""),
    ("FAV\tx y z", "x y z"),
    ("price -7 and 3.5 but 9am", "price and but 9am"),
    ("é1 www.x.com ;-) =D xD", "é1 x d"),
]


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_cleaning_cases(spark):
    got = _one(spark, [c for c, _ in CLEAN_CASES], tx.clean_text)
    assert got == [want for _, want in CLEAN_CASES]


def test_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",), ("  @x  ",)], "t string")
    rows = df.select(tx.clean_text(F.col("t")).alias("c")).select("c", tx.tokenize(F.col("c")).alias("k")).collect()
    assert rows[0]["c"] is None and rows[0]["k"] is None
    assert rows[1]["c"] == "" and rows[1]["k"] == []
    assert rows[2]["c"] == "" and rows[2]["k"] == []


def test_contractions_alone_and_first(spark):
    assert _one(spark, ["it's fine, they aren't"], tx.expand_contractions) == ["it is fine, they are not"]
    assert _one(spark, ["ain't it's"], lambda c: tx.clean_text(c, contractions_first=True)) == ["are not it is"]
    assert _one(spark, ["ain't it's"], tx.clean_text) == ["aint its"]


def test_strip_label_tags(spark):
    got = _one(spark, ["go #TeamAlpha #TeamAlpha, now", "a\n#teamalpha\tb", None],
               lambda c: tx.strip_label_tags(c, ["#teamalpha"]))
    assert got == ["go #TeamAlpha, now", "a b", None]


def test_hashtags(spark):
    got = _one(spark, ["#TunnelNow, and #tunnelnow #A_1 # x#y"], tx.hashtags)
    assert sorted(got[0]) == ["#a_1", "#tunnelnow", "#y"]


def test_parse_post_time(spark):
    df = spark.createDataFrame(
        [("2024-03-08T06:30:55.000Z",), ("2024-01-02 03:04:05",), ("unknown",), ("time_test",), (None,), ("2024-02-30 00:00:00",)],
        "t string",
    )
    rows = df.select(F.date_format(tx.parse_post_time(F.col("t")), "yyyy-MM-dd HH:mm:ss").alias("s")).collect()
    assert [r["s"] for r in rows] == ["2024-03-08 06:30:55", "2024-01-02 03:04:05", None, None, None, None]


def test_normalisation_is_idempotent(spark, odd):
    from tidewire.operators.normalize import normalize_posts
    from tidewire.plans import archive

    stop = archive.stop_words(spark, odd)
    once = normalize_posts(archive.archive(spark, odd), stop).select("doc_id", F.col("clean_text").alias("post"))
    twice = normalize_posts(once, stop).select("doc_id", "clean_text")
    pairs = once.join(twice, "doc_id").collect()
    assert pairs and all(r["post"] == r["clean_text"] for r in pairs)

"""The cleaning chain on random text equals the same rules written with Python's regex module.

The Python side states the rules with ASCII ``\\b``, ``\\w`` and ``\\d``;
the Spark side spells the boundaries out as look-arounds.
"""

from __future__ import annotations

import random

import regex
from pyspark.sql import functions as F

from tidewire.functions import text as tx

FLAGS = regex.ASCII | regex.V0
PY_RULES = [
    (r"(?i)\b(?:https?://|www\.)\S+", ""),
    (r"@\w+", ""),
    (r"(^|\s)(?:RT|FAV)\b", r"\1"),
    ("[☀-➿\U0001f000-\U0001faff️]", ""),
    (r"[:;=]-?(?:[()]+|[DPO]\b)", ""),
    (r"(^|\s)-?\d+(?:[.,]\d+)*\b", r"\1"),
    (r"[!-/:-@\[-`{-~]", ""),
    (r"([a-z\d])([A-Z])", r"\1 \2"),
    (r"([A-Z]+)([A-Z][a-z])", r"\1 \2"),
    # \p{Z} spelled out, since the ASCII flag narrows property classes here.
    ("[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+", " "),
]

PIECES = [
    "RT", "FAV", "rt", "http://a.b/c?d=1", "https://x.y", "www.z.org/q", "@user_1", "@", "#Tag", "#CamelCase",
    "HTMLParser", "iPhone", "ABCdef", "2,000", "-7", "3.5", "4x4", "9am", "x1", ":)", ";-)", "=D", ":P", "xD",
    "😀", "⚓", "❤️", "é", "Straße", "λιμάνι", "мост", "東京", "don’t", "it's", "a", "b", "Zz", "_", "-", ".",
    ",", "!", "?", "(", ")", "‌", " ", " ", "\x1c", "\t", "\n", " ", "  ",
]


def python_clean(text: str) -> str:
    for pattern, replacement in PY_RULES:
        text = regex.sub(pattern, replacement, text, flags=FLAGS)
    return text.strip(" ").lower()


def test_random_texts(spark):
    rnd = random.Random(7)
    texts = ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 14))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tx.clean_text(F.col("t"))).collect()]
    mismatches = [(t, g, python_clean(t)) for t, g in zip(texts, got) if g != python_clean(t)]
    assert not mismatches, mismatches[:5]


def test_random_tag_stripping_and_hashtags(spark):
    rnd = random.Random(11)
    pieces = PIECES + ["#TeamAlpha", "#teamalpha,", "#TEAMBETA", "#teambeta", "#team", "##teamalpha", "x#teamalpha"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 12))) for _ in range(2000)]
    tags = ["#teamalpha", "#teambeta"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(tx.strip_label_tags(F.col("t"), tags).alias("s"), tx.hashtags(F.col("t")).alias("h")).collect()
    for text, row in zip(texts, rows):
        assert row["s"] == " ".join(p for p in text.split() if p.lower() not in tags)
        found = [m.lower() for m in regex.findall(r"#[A-Za-z0-9_]+", text)]
        assert sorted(row["h"]) == sorted(set(found))

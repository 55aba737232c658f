"""Shared tables against plain Python over the rows that go into them."""

from __future__ import annotations

import datetime as dt
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidewire.functions import text as tx
from tidewire.plans import archive, collection, exports, messages, sharing, training
from tidewire.streaming import jobs


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_public_stance(spark, folder, request):
    base = request.getfixturevalue(folder)
    sides = {r["doc_id"]: r["prediction"] for r in archive.score_posts_fixed_weights(spark, base).collect()}
    votes = defaultdict(list)
    for r in archive.dedup_posts(spark, base).withColumn("at", F.unix_seconds(tx.parse_post_time(F.col("time_date")))).collect():
        if r["usertag"] is not None and r["post"] is not None and r["at"] is not None:
            month = dt.datetime.fromtimestamp(r["at"], dt.timezone.utc).date().replace(day=1)
            votes[month, r["usertag"]].append(sides[r["doc_id"]])
    months = defaultdict(list)
    for (month, _), side in votes.items():
        months[month].append(sum(side) / len(side))
    got = {r["month"]: r for r in sharing.estimate_public_stance(spark, base).collect()}
    assert set(got) == set(months)
    for month, v in months.items():
        assert got[month]["authors"] == len(v) and abs(got[month]["i_share"] - sum(v) / len(v)) < 1e-9
        margin = 1.96 * statistics.stdev(v) / len(v) ** 0.5 if len(v) > 1 else None
        assert got[month]["margin"] == (None if margin is None else pytest.approx(margin, abs=1e-9))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_unified_posts(spark, folder, request):
    base = request.getfixturevalue(folder)
    time = lambda df: df.withColumn("time_date", tx.parse_post_time(F.col("time_date")))
    records = {(r["topic"], r["msg_partition"], r["msg_offset"]): r for r in messages.parse_post_messages(spark, base).collect() if not r["corrupt"]}
    sources = [
        [(r["usertag"], r["post"], r["time_date"], r["label"]) for r in time(archive.archive(spark, base)).collect()],
        [(r["usertag"], r["text"], r["time_date"], r["label"]) for r in records.values()],
        [(r["usertag"], r["post"], r["time_date"], r["label"]) for r in time(exports.read_export_skip_bad(spark, base)).collect()],
        [(r["usertag"], r["post"], r["time_date"], None) for r in time(collection.extract_page_posts(spark, base)).collect()],
    ]
    counts, labels = defaultdict(lambda: [0] * 4), defaultdict(set)
    for i, rows in enumerate(sources):
        for *key, label in rows:
            if key[1]:
                counts[tuple(key)][i] += 1
                labels[tuple(key)] |= {label} & {"P", "I"}
    got = sharing.unify_posts(spark, base).collect()
    assert len(got) == len(counts)
    for r in got:
        key = r["usertag"], r["text"], r["posted_at"]
        assert [r[f"{s}_rows"] for s in sharing.SOURCES] == counts[key]
        assert r["label"] == (next(iter(labels[key])) if len(labels[key]) == 1 else None)


def test_pseudonyms(spark, odd):
    copy = {r["doc_id"]: r for r in sharing.pseudonymise_archive(spark, odd, "made-up secret").collect()}
    other = {r["doc_id"]: r for r in sharing.pseudonymise_archive(spark, odd, "another one").collect()}
    posts = archive.dedup_posts(spark, odd).collect()
    codes: dict[str, str] = {}
    same = lambda account, code: codes.setdefault(re.sub("[A-Z]", lambda c: c[0].lower(), account), code) == code
    assert len(copy) == len(posts)
    for r in posts:
        c = copy[r["doc_id"]]
        assert (c["time_date"], c["label"]) == (r["time_date"], r["label"])
        assert c["author"] is None if r["usertag"] is None else same(r["usertag"].removeprefix("@"), c["author"]) and c["author"] != other[r["doc_id"]]["author"]
        if r["post"] is None:
            assert c["post"] is None
            continue
        plain = re.sub(r"(?i)(?<![A-Za-z0-9_])(?:https?://|www\.)[^ \t\n\x0b\f\r]+", "[link]", r["post"])
        found = re.findall(r"(?a:@(\w+))", plain)
        new = re.findall(r"(?a:@(\w+))", c["post"])
        assert len(found) == len(new) and all(same(a, b) for a, b in zip(found, new, strict=True))
        assert re.sub(r"(?a:@\w+)", "@", plain) == re.sub(r"(?a:@\w+)", "@", c["post"])
    assert len(set(codes.values())) == len(codes) and all(re.fullmatch("[A-Za-z0-9]+", c) for c in codes.values())


def test_audited_labels(spark, sf001):
    rows = training.audit_training_labels(spark, sf001).collect()
    tidy = {r["seq"]: r["target"] for r in exports.tidy_export(spark, sf001).collect()}
    assert {r["seq"]: r["target"] for r in rows} == tidy and len(rows) == len(tidy)
    assert {r["fold"] for r in rows} == set(range(5)) and all(r["suspect"] == ((r["score"] >= 0.5) != r["target"]) for r in rows)
    assert sum(not r["suspect"] for r in rows) > max(Counter(tidy.values()).values())


def test_trending_hashtags(spark, odd):
    days = defaultdict(Counter)
    seen = set()
    for r in messages.parse_post_messages(spark, odd).withColumn("s", F.unix_seconds("time_date")).collect():
        key = r["topic"], r["msg_partition"], r["msg_offset"]
        if not r["corrupt"] and r["text"] is not None and r["s"] is not None and key not in seen:
            seen.add(key)
            days[dt.date(1970, 1, 1) + dt.timedelta(r["s"] // 86_400)].update({t.lower() for t in re.findall("#[A-Za-z0-9_]+", r["text"])})
    want = {(day, i, tag, n) for day, tags in days.items() for i, (tag, n) in enumerate(sorted(tags.items(), key=lambda x: (-x[1], x[0]))[:10], 1)}
    assert {tuple(r) for r in jobs.stream_trending_hashtags(spark, odd).collect()} == want and want

"""Reports on accounts against plain Python over the rows that go into them."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
import tempfile
from collections import defaultdict

import pytest

from tests.conftest import norm_rows, spark_rows
from tidewire.operators.influence import rank_accounts
from tidewire.plans import accounts, archive, collection, messages
from tidewire.sources.tables import read_table
from tidewire.streaming import jobs


def exact_ranks(links: set[tuple[str, str]], passes: int = 400) -> dict[str, float]:
    nodes = {x for link in links for x in link}
    out = defaultdict(set)
    for a, b in links:
        out[a].add(b)
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(passes):
        idle = sum(r for a, r in rank.items() if a not in out)
        new = dict.fromkeys(nodes, 0.15 / len(nodes) + 0.85 * idle / len(nodes))
        for a, targets in out.items():
            for b in targets:
                new[b] += 0.85 * rank[a] / len(targets)
        rank = new
    return rank


def check_ranks(got, links):
    want = exact_ranks(links)
    assert {r["account"] for r in got} == set(want) and len(got) == len(want)
    assert sum(r["rank"] for r in got) == pytest.approx(1, abs=1e-9)
    for r in got:
        assert r["rank"] == pytest.approx(want[r["account"]], rel=0.001)
        assert r["pointed_by"] == sum(b == r["account"] for _, b in links)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_influential_accounts(spark, folder, request):
    base = request.getfixturevalue(folder)
    small = lambda handle: re.sub("[A-Z]", lambda c: c[0].lower(), handle or "")
    links = set()
    for r in archive.archive(spark, base).collect():
        text = re.sub(r"(?i)(?<![A-Za-z0-9_])(?:https?://|www\.)[^ \t\n\x0b\f\r]+", "", r["post"] or "")
        links |= {(small(r["usertag"]), small(m)) for m in re.findall(r"(?a:@\w+)", text)}
    authors = {r["fetch_id"]: r["usertag"] for r in collection.extract_page_posts(spark, base).collect()}
    for r in read_table(spark, base, "timeline_pages").collect():
        replied = re.findall('<div class="reply"><span class="handle">(.*?)</span>', r["html"] or "")
        links |= {(small(a), small(authors[r["fetch_id"]])) for a in replied}
    check_ranks(accounts.rank_influential_accounts(spark, base).collect(), {(a, b) for a, b in links if a and b and a != b})


def test_ranks_of_made_up_links(spark, monkeypatch):
    monkeypatch.setattr("tidewire.operators.influence.PART", 3)  # the hub's links lie in several parts
    links = {("hub", f"n{i}") for i in range(20)} | {("n1", "n2"), ("n2", "n1"), ("x", "y"), ("y", "z"), ("z", "end")}
    odd = [("hub", "hub"), (None, "n1"), ("n1", None), ("", "n1"), ("n1", "")]
    check_ranks(rank_accounts(spark.createDataFrame([*links, *links, *odd], "source string, target string")).collect(), links)
    assert rank_accounts(spark.createDataFrame(odd, "source string, target string")).collect() == []


def bursts_of(records) -> list[tuple]:
    times = defaultdict(list)
    for r in {(r["topic"], r["msg_partition"], r["msg_offset"]): r for r in records if not r["corrupt"]}.values():
        if r["usertag"] is not None and r["time_date"] is not None:
            times[r["usertag"]].append(r["time_date"])
    found = []
    for author, posted in times.items():
        run = []
        for at in sorted(posted):
            if run and at - run[-1] > dt.timedelta(hours=1):
                found.append((author, run[0], run[-1], len(run)))
                run = []
            run.append(at)
        found.append((author, run[0], run[-1], len(run)))
    return sorted(found, key=repr)


def test_bursts_grow_and_join_as_messages_arrive(spark, odd):
    folder = tempfile.mkdtemp(prefix="tidewire-bursts-")
    records = read_table(spark, odd, "post_messages")
    for half, name in enumerate(("post_messages.parquet", "post_messages-0002.parquet")):
        staging = tempfile.mkdtemp(prefix="tidewire-staging-") + "/out"
        # Each half holds every other message, so the second one lengthens and joins bursts; copies arrive in both.
        records.where(f"msg_offset % 2 = {half} or msg_offset % 5 = 0").coalesce(1).write.parquet(staging)
        (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        shutil.copy(os.path.join(staging, part), os.path.join(folder, name))
        want = bursts_of(messages.parse_post_messages(spark, odd).where(f"{half} = 1 or msg_offset % 2 = 0 or msg_offset % 5 = 0").collect())
        assert spark_rows(jobs.stream_author_bursts(spark, folder)) == want and any(n > 1 for *_, n in want)


def test_posts_an_hour_apart_are_one_burst(spark):
    at = lambda *t: dt.datetime(2024, 3, 1, *t)
    rows = [(at(9), "a", at(9, 10), at(9, 50), 3), (at(10), "a", at(10, 50), at(10, 50), 1), (at(11), "a", at(11, 50, 1), at(11, 55), 2), (at(9), "b", at(9), at(9), 1)]
    hours = spark.createDataFrame(rows, "hour timestamp, usertag string, first_post timestamp, last_post timestamp, posts long")
    want = [("a", at(9, 10), at(10, 50), 4), ("a", at(11, 50, 1), at(11, 55), 2), ("b", at(9), at(9), 1)]
    assert spark_rows(jobs.join_bursts(hours)) == norm_rows(want)

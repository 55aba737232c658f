"""Jobs without a SQL statement, checked against plain Python over the same tables."""

from __future__ import annotations

import collections
import csv
import io
import json
from html.parser import HTMLParser
from tidewire.plans import archive, collection, exports
from tidewire.sources.tables import read_table
from tidewire.streaming import jobs


def _export_records(spark, base, dataset=None):
    out = []
    for f in exports.export_files(spark, base, dataset).collect():
        reader = csv.reader(io.StringIO(f["content"], newline=""))
        next(reader)
        for i, rec in enumerate(reader, start=1):
            out.append((f["file_name"], i, rec))
    return out


def test_profile_error_flags_and_skip_report(spark, sf001):
    kept = [(f, i, r) for f, i, r in _export_records(spark, sf001, "labelled") if len(r) <= 7]
    got = {r["column"]: (r["type"], r["non_null"], r["rows"]) for r in exports.profile_export(spark, sf001).collect()}
    names = ["post", "usertag", "time_date", "label", "key", "error", "has_error"]
    for j, name in enumerate(names):
        non_null = sum(1 for _, _, r in kept if j < len(r) and r[j] != "")
        assert got[name] == ("string", non_null, len(kept))
    all_kept = [r for _, _, r in _export_records(spark, sf001) if len(r) <= 7]
    flags = collections.Counter((r[6] if len(r) > 6 and r[6] != "" else None) for r in all_kept)
    assert {r["has_error"]: r["records"] for r in exports.export_error_flags(spark, sf001).collect()} == dict(flags)
    skipped = collections.Counter(f for f, _, r in _export_records(spark, sf001) if len(r) > 7)
    report = {r["file_name"]: r["skipped"] for r in exports.skipped_records(spark, sf001).collect()}
    assert {k: v for k, v in report.items() if v} == dict(skipped)


class _Page(HTMLParser):
    """Collects the first post body, the first handle and the first time tag's datetime."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.body: list[str] | None = None
        self.body_done = False
        self.depth = 0
        self.handle: list[str] | None = None
        self.handle_done = False
        self.in_handle = False
        self.time = None
        self.seen_time = False

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "time" and not self.seen_time:
            self.seen_time = True
            self.time = a.get("datetime")
        if self.body is not None and not self.body_done:
            if tag == "div":
                self.depth += 1
            elif tag == "br":
                self.body.append("\n")
            elif tag == "img":
                self.body.append(a.get("alt") or "")
        elif tag == "div" and a.get("class") == "post-body" and self.body is None:
            self.body = []
        if tag == "span" and a.get("class") == "handle" and self.handle is None:
            self.handle = []
            self.in_handle = True

    def handle_endtag(self, tag):
        if tag == "div" and self.body is not None and not self.body_done:
            if self.depth == 0:
                self.body_done = True
            else:
                self.depth -= 1
        if tag == "span" and self.in_handle:
            self.in_handle = False
            self.handle_done = True

    def handle_data(self, data):
        if self.body is not None and not self.body_done:
            self.body.append(data)
        if self.in_handle:
            self.handle.append(data)


def test_extract_page_posts_against_html_parser(spark, sf001):
    pages = read_table(spark, sf001, "timeline_pages").collect()
    got = {r["fetch_id"]: r for r in collection.extract_page_posts(spark, sf001).collect()}
    for p in pages:
        parser = _Page()
        parser.feed(p["html"])
        parser.close()
        body = "".join(parser.body) if parser.body is not None and parser.body_done else None
        t = parser.time
        when = "unknown" if t is None else t[:19].replace("T", " ")
        row = got[p["fetch_id"]]
        assert row["post"] == body, p["fetch_id"]
        assert row["time_date"] == when
        assert row["usertag"] == ("".join(parser.handle) if parser.handle is not None else None)


def test_live_archive_fields_as_sent(spark, small):
    import os
    import shutil
    import tempfile

    src = tempfile.mkdtemp(prefix="tidewire-src-")
    shutil.copy(os.path.join(small, "post_messages.parquet"), os.path.join(src, "post_messages.parquet"))
    out = {(r["msg_partition"], r["msg_offset"]): r for r in jobs.stream_archive_live_posts(spark, src).collect()}
    seen = set()
    for m in read_table(spark, src, "post_messages").where("topic = 'posts_live'").collect():
        raw = bytes(m["msg_value"]).decode("utf-8")
        try:
            value = json.loads(raw.replace(": NaN", ": null"))
        except ValueError:
            continue
        if not isinstance(value, dict):
            continue
        key = (m["msg_partition"], m["msg_offset"])
        seen.add(key)
        row = out[key]
        for field in ("post", "label", "usertag", "time_date"):
            assert row[field] == value.get(field), (key, field)
    assert seen == set(out)

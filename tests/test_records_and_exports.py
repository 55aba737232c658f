"""Wire parsing, JSON encoding and CSV export reading."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.functions.records import encode_post_json, parse_post_json
from tidewire.plans import exports as export_jobs
from tidewire.plans import messages
from tidewire.sources import exports
from tidewire.sources.large_csv import read_csv_records, read_large_csv


def test_parse_post_json_cases(spark):
    # Made-up broker values: a replay message, a collector message, a bare NaN
    # label, and broken values.
    values = [
        '{"text":"a","usertag":"@u","time_date":"2024-01-02 03:04:05","label":"A"}',
        '{"text":"a","time_date":"unknown","label":NaN}',
        '{"post":"a","usertag":"@u"}',
        '{"text":" keep  case ","time_date":"2024-03-08T06:30:55.000Z","label":"NaN"}',
        "{oops",
        '{"post": "trunc',
        "",
        "[1, 2]",
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_post_json(F.col("v")).alias("p")).select("p.*").collect()
    assert (rows[0]["text"], rows[0]["usertag"], rows[0]["label"], rows[0]["corrupt"]) == ("a", "@u", "A", False)
    assert rows[0]["time_date"] is not None
    assert (rows[1]["time_date"], rows[1]["label"], rows[1]["corrupt"]) == (None, None, False)
    assert (rows[2]["text"], rows[2]["corrupt"]) == ("a", False)
    assert rows[3]["text"] == " keep  case " and rows[3]["label"] is None
    assert str(rows[3]["time_date"]) == "2024-03-08 06:30:55"
    for r in rows[4:]:
        assert r["corrupt"] is True
        assert (r["text"], r["usertag"], r["label"], r["time_date"]) == (None, None, None, None)


def test_json_round_trip(spark):
    # Made-up posts with quotes, newlines, non-ASCII text and nulls.
    data = [("say \"hi\"\nthere λιμάνι 😀", "@a", None, "2024-01-01 00:00:00"), (None, None, "P", None)]
    df = spark.createDataFrame(data, "post string, usertag string, label string, time_date string")
    enc = df.select("*", encode_post_json(["post", "label", "usertag", "time_date"]).alias("j")).collect()
    for row in enc:
        parsed = json.loads(row["j"])
        assert set(parsed) == {"post", "label", "usertag", "time_date"}
        assert parsed == {k: row[k] for k in ("post", "label", "usertag", "time_date")}


# A made-up export file: a quoted field with newlines and doubled quotes, a
# short record, a wide record and a normal one.
EDGE_CSV = (
    "text,usertag,date,label,__key__,__error__,__has_error__\n"
    '"one\n\n""two"", three",@a,2024-01-01 00:00:00,A,k1,,False\n'
    "short,@b\n"
    "long,@c,2024-01-01 00:00:00,B,k3,,False,extra\n"
    "ok,@d,2024-01-02 00:00:00,B,k4,,False\n"
)


def _files(spark):
    return spark.createDataFrame([("f.csv", EDGE_CSV)], "file_name string, content string")


def test_parse_export_files(spark):
    rows = exports.parse_export_files(_files(spark)).orderBy("record_no").collect()
    assert [r["record_no"] for r in rows] == [1, 2, 3, 4]
    assert rows[0]["post"] == 'one\n\n"two", three' and rows[0]["field_count"] == 7
    assert rows[0]["error"] is None
    assert (rows[1]["usertag"], rows[1]["time_date"], rows[1]["field_count"]) == ("@b", None, 2)
    assert rows[2]["field_count"] == 8 and rows[2]["has_error"] == "False"
    kept = exports.skip_wide_records(exports.parse_export_files(_files(spark))).collect()
    assert sorted(r["usertag"] for r in kept) == ["@a", "@b", "@d"]
    assert sorted(r["record_no"] for r in kept) == [1, 2, 4]


def test_each_export_file_reaches_python_alone(spark):
    files = spark.createDataFrame([(f"f{i}", f"post,usertag\nhello {i},@a\n") for i in range(20)] + [(None, "post\nx\n"), ("none", None)], "file_name string, content string").coalesce(1)
    parsed = exports.parse_export_files(files)
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInPandas [file_name" in plan and "MapInPandas _parse" not in plan
    assert {(r["file_name"], r["post"]) for r in parsed.collect()} == {(None, "x"), *((f"f{i}", f"hello {i}") for i in range(20))}


def test_spark_csv_reader_agrees(spark):
    folder = tempfile.mkdtemp(prefix="tidewire-csv-")
    with open(os.path.join(folder, "f.csv"), "w", encoding="utf-8") as f:
        f.write(EDGE_CSV)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*exports.EXPORT_FIELDS, "_more"]])
    read = exports.read_posts_csv(spark, folder, schema).where("_more is null").collect()
    assert sorted(r["usertag"] for r in read) == ["@a", "@b", "@d"]
    parsed = exports.skip_wide_records(exports.parse_export_files(_files(spark))).collect()
    assert sorted((r["post"], r["usertag"]) for r in read) == sorted((r["post"], r["usertag"]) for r in parsed)


def test_read_export_csv_against_spark_reader(spark, sf001):
    """Every export record parsed in tasks equals Spark's own multi-line CSV reading of the same file."""
    files = export_jobs.export_files(spark, sf001).collect()
    folder = tempfile.mkdtemp(prefix="tidewire-exports-")
    for i, f in enumerate(files):
        with open(os.path.join(folder, f"{i}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write(f["content"])
    names = ["post", "usertag", "time_date", "label", "key", "error", "has_error"]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, "_more"]])
    spark_read = exports.read_posts_csv(spark, folder, schema).where("_more is null")
    ours = export_jobs.read_export_skip_bad(spark, sf001)
    a = sorted((tuple(r) for r in spark_read.select(*names).collect()), key=repr)
    b = sorted((tuple(r) for r in ours.select(*names).collect()), key=repr)
    assert a == b
    # Blocks of 4 kB, so that many records cross from one to the next.
    settings = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    records = read_csv_records(spark, folder)
    assert records.select("file", "block").distinct().count() > 50
    c = sorted((tuple(r) for r in read_large_csv(spark, folder, names).collect()), key=repr)
    in_order = [r["fields"][0] for r in records.where("file like '%/0.csv'").orderBy("block", "number").collect()]
    for key in settings:
        spark.conf.unset(key)
    assert c == b
    assert in_order == [r["post"] for r in exports.parse_export_files(export_jobs.export_files(spark, sf001).where(F.col("file_name") == files[0]["file_name"])).orderBy("record_no").collect()]


def test_indexed_search_reads_only_its_terms(spark, odd):
    import io
    from contextlib import redirect_stdout

    from tidewire.operators import term_index
    from tidewire.plans import archive

    folder = tempfile.mkdtemp(prefix="tidewire-terms-") + "/index"
    term_index.write_term_index(archive.archive(spark, odd), folder)
    for terms in (["Tunnel"], ["harbour", "now", "tunnel"], ["no-such-term"], []):
        found = archive.search_indexed_posts(spark, odd, terms, folder)
        want = archive.search_posts(spark, odd, terms) if terms else found.limit(0)
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    with redirect_stdout(io.StringIO()) as plan:
        archive.search_indexed_posts(spark, odd, ["tunnel"], folder).explain("formatted")
    assert "PartitionFilters: [isnotnull(part" in plan.getvalue() or "PartitionFilters: [part" in plan.getvalue()
    assert "EqualTo(term,tunnel)" in plan.getvalue()


def test_term_index_grows_by_new_files_only(spark, odd):
    from tidewire.functions import text as tx
    from tidewire.plans import archive
    from tidewire.streaming import jobs

    base, index = (tempfile.mkdtemp(prefix="tidewire-grown-") for _ in range(2))
    index += "/index"
    posts = archive.archive(spark, odd).select("doc_id", "usertag", "post")
    pairs = posts.select("doc_id", F.explode(tx.tokenize(tx.clean_text(F.col("post")))).alias("term")).distinct()
    half = F.pmod(F.crc32("doc_id"), F.lit(2))
    for n in range(2):
        posts.where(half == n).write.mode("append").parquet(f"{base}/post_archive.parquet")
        got = jobs.refresh_term_index(spark, base, index).select("doc_id", "term").collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, pairs.where(half <= n).collect()))
    batches = spark.read.parquet(index).select("batch", half).distinct().collect()
    assert sorted(map(tuple, batches)) == [(0, 0), (1, 1)]
    assert jobs.refresh_term_index(spark, base, index).count() == len(got)
    found = archive.search_indexed_posts(spark, base, ["tunnel"], index).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(map(tuple, archive.search_posts(spark, base, ["tunnel"]).collect()), key=repr) != []


def test_every_way_to_cut_a_csv_file_gives_the_same_records(spark):
    folder = tempfile.mkdtemp(prefix="tidewire-cut-")
    with open(os.path.join(folder, "f.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(EDGE_CSV.replace("\n", "\r\n") + '"a ""long"" one\n\n' + "x\u2028y\n" * 30 + '",@e\n\nlast,@f')
    names, found = exports.EXPORT_FIELDS[:7], []
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    for size in (7, 31, 64, 100_000):
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
        found.append(sorted(map(tuple, read_large_csv(spark, folder, names).collect()), key=repr))
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        spark.conf.unset(key)
    assert all(rows == found[-1] for rows in found)
    assert {r[1]: r[0] for r in found[-1]} == {"@a": 'one\r\n\r\n"two", three', "@b": "short", "@d": "ok", "@e": 'a "long" one\n\n' + "x\u2028y\n" * 30, "@f": "last"}


def test_export_sample_and_replay(spark, sf001):
    sample = export_jobs.export_review_sample(spark, sf001).collect()
    candidates = {tuple(r) for r in export_jobs.review_candidates(spark, sf001).collect()}
    assert len(sample) == min(100, len(candidates))
    assert len({tuple(r) for r in sample}) == len(sample)
    assert {tuple(r) for r in sample} <= candidates
    again = export_jobs.export_review_sample(spark, sf001).collect()
    assert sorted(map(tuple, sample), key=repr) == sorted(map(tuple, again), key=repr)

    replay = export_jobs.replay_export_to_topic(spark, sf001).collect()
    assert [r["seq"] for r in sorted(replay, key=lambda r: r["seq"])] == list(range(1, len(replay) + 1))
    for r in replay:
        parsed = json.loads(bytes(r["msg_value"]).decode("utf-8"))
        assert parsed == {"text": r["text"], "usertag": r["usertag"], "time_date": r["time_date"], "label": r["label"]}


def test_publish_archive_round_trip(spark, odd):
    rows = messages.publish_archive_to_topic(spark, odd).collect()
    assert len(rows) == spark.read.parquet(os.path.join(odd, "post_archive.parquet")).count()
    for r in rows:
        parsed = json.loads(bytes(r["msg_value"]).decode("utf-8"))
        assert parsed == {"post": r["post"], "label": r["label"], "usertag": r["usertag"], "time_date": r["time_date"]}


def test_quarantine(spark, odd):
    bad = messages.quarantine_bad_messages(spark, odd)
    parsed = messages.parse_post_messages(spark, odd).dropDuplicates(["topic", "msg_partition", "msg_offset"])
    expected = parsed.where(F.col("corrupt") | F.col("text").isNull() | F.col("time_date").isNull()).count()
    assert bad.count() == expected
    assert bad.groupBy("topic", "msg_partition", "msg_offset").count().where("count > 1").count() == 0
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"corrupt", "no_text", "no_time"}


def test_text_after_a_closing_bracket_is_corrupt(spark):
    values = ['{"post":"a"}', ' {"post":"a]"} ', '{"post":"a"}] junk', '{"post":"a"}]', '{"post":"a"},{}', '{"post":"a"},', '{"post":"a"}]}', '[{"post":"a"}]', "{}"]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    rows = df.select("i", parse_post_json(F.col("v")).alias("p")).orderBy("i").collect()
    assert [r["p"]["corrupt"] for r in rows] == [False, False, True, True, True, True, True, True, False]
    assert rows[1]["p"]["text"] == "a]" and rows[2]["p"]["text"] is None


def test_export_records_are_numbered_over_files(spark, odd):
    rows = export_jobs.numbered_records(spark, odd, "labelled").orderBy("seq").collect()
    kept = export_jobs.read_export_skip_bad(spark, odd, "labelled").orderBy("file_name", "record_no").collect()
    assert [r["seq"] for r in rows] == list(range(1, len(kept) + 1))
    assert [(r["file_name"], r["record_no"], r["post"]) for r in rows] == [(r["file_name"], r["record_no"], r["post"]) for r in kept]

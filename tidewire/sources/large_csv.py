"""CSV files of any size, each parsed by many tasks at once.

Records may hold line breaks inside quotes, so a task that starts in the
middle of a file cannot know whether it starts inside a record.  Spark splits
files into blocks anyway; a first pass counts the quotes of each block, and
their sum before a block says how it starts.  Tasks then parse the records
that lie within their block.  Pieces of records that cross blocks, at most two
per block, are put together afterwards.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS = 10_000  # records that a task hands back at once
PARSED = "file string, block long, number long, fields array<string>, piece string, starts boolean"


def parse_record(text: str) -> list[str | None]:
    """The fields of one record; an empty field is null."""
    csv.field_size_limit(sys.maxsize)  # posts may be longer than the module's default limit
    return [v if v != "" else None for v in next(csv.reader(io.StringIO(text, newline="")), [])]


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``block``, ``number`` and ``fields`` of each record after the header of the CSV files at ``path``.

    Records follow RFC 4180: fields with commas, quotes or line breaks are
    quoted, and quotes in them doubled.  ``block`` and ``number`` rise with
    the place in the file.  Empty lines between records are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(quotes.alias("quotes")).withColumn("before", F.sum("quotes").over(earlier))
    # A few bytes for each block of (by default) 128 MB.
    inside = spark.sparkContext.broadcast({(r["file"], r["block"]) for r in blocks.where("before % 2 = 1").select("file", "block").collect()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        every = (line for batch in batches for line in zip(*(batch.column(c).to_pylist() for c in ("file", "block", "value")), strict=True))
        for (file, block), found in groupby(every, key=lambda line: line[:2]):
            starts, open_quote = (file, block) not in inside.value, (file, block) in inside.value
            number, parts = 0, []
            for _, _, line in found:
                if not parts and not open_quote and not line.strip("\r"):
                    continue
                parts.append(line)
                open_quote ^= line.count('"') % 2 == 1
                if not open_quote:
                    text = "\n".join(parts)
                    rows.append((file, block, number, parse_record(text), None, True) if starts else (file, block, number, None, text, False))
                    number, parts, starts = number + 1, [], True
                if len(rows) >= ROWS:
                    yield _batch(rows)
                    rows = []
            if parts:
                rows.append((file, block, number, None, "\n".join(parts), starts))
        yield _batch(rows)

    parsed = lines.mapInArrow(run, PARSED)
    pieces = parsed.where("piece is not null")
    place = Window.partitionBy("file").orderBy("block", "number")
    pieces = pieces.withColumn("record", F.sum(F.col("starts").cast("long")).over(place))
    joined = pieces.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("block", "number", "piece"))).alias("p"))

    @F.pandas_udf("array<string>")
    def parse(texts):
        return texts.map(parse_record)

    crossing = joined.select("file", F.col("p")[0]["block"].alias("block"), F.col("p")[0]["number"].alias("number"), parse(F.array_join("p.piece", "\n")).alias("fields"))
    whole = parsed.where("piece is null").select("file", "block", "number", "fields")
    return whole.unionByName(crossing).where("block > 0 or number > 0")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * 6
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.string(), pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["file", "block", "number", "fields", "piece", "starts"])


def read_large_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The records of CSV files as string ``columns`` by position.

    Short records are padded with nulls, and those with too many fields are
    left out.
    """
    records = read_csv_records(spark, path).where(F.size("fields") <= len(columns))
    return records.select(*(F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)))

"""CSV exports of the post archive.

Exports follow RFC 4180 (quoted fields may hold commas, doubled quotes and
newlines), so a file cannot be split at arbitrary line breaks.  Three ways to
read them:

* small files on storage by Spark's CSV reader in multi-line mode
  (``read_posts_csv``), one task per file;
* files of any size on storage by many tasks per file (``large_csv``);
* a table holding whole files in a ``content`` column (``parse_export_files``),
  where each file is parsed by Python's standard ``csv`` module as a group of
  its own; files are spread over tasks and each task holds one file at a time
  in Python, however many it parses.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Export columns by position, as named in our tables.
EXPORT_FIELDS = ["post", "usertag", "time_date", "label", "key", "error", "has_error"]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("record_no", T.IntegerType()),
        *[T.StructField(f, T.StringType()) for f in EXPORT_FIELDS],
        T.StructField("field_count", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
    ]
)


# Parsed records are handed back to Spark in chunks of this many rows, so a
# task holds at most one chunk of parsed records whatever its input size.
_CHUNK_ROWS = 10_000


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)  # posts may be longer than the module's default limit
    width = len(EXPORT_FIELDS)
    columns = RECORD_SCHEMA.fieldNames()
    rows: list[list] = []
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            if content is None:
                continue
            reader = csv.reader(io.StringIO(content, newline=""), strict=False)
            next(reader, None)  # the header line
            position = 0
            for number, record in enumerate(reader, start=1):
                fields = [v if v != "" else None for v in record[:width]]
                fields += [None] * (width - len(fields))
                position += len(record) <= width
                rows.append([name, number, *fields, len(record), position if len(record) <= width else None])
                if len(rows) >= _CHUNK_ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def parse_export_files(files: DataFrame) -> DataFrame:
    """One row per CSV record of each file in ``files`` (``file_name``, ``content``).

    ``record_no`` counts records after the header from 1.  Fields map by
    position to ``EXPORT_FIELDS``; an empty field is null and other values are
    kept as written.  Short records are padded with nulls, fields past the
    seventh are dropped and ``field_count`` keeps the true width.  ``position``
    counts the records that are not too wide, for which it is null.
    """
    return files.select("file_name", "content").groupBy("file_name").applyInPandas(_parse_files, RECORD_SCHEMA)


def skip_wide_records(records: DataFrame) -> DataFrame:
    """Drop records with more fields than the export has columns; numbers keep their gaps.

    ``skipped_per_file`` reports how many records each file loses.
    """
    wide = F.col("field_count") > len(EXPORT_FIELDS)
    return records.where(~wide).drop("field_count", "position")


def skipped_per_file(records: DataFrame) -> DataFrame:
    """How many records of each file have too many fields."""
    wide = F.col("field_count") > len(EXPORT_FIELDS)
    return records.groupBy("file_name").agg(F.count(F.when(wide, 1)).alias("skipped"))


def read_posts_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header, quoted newlines and doubled quotes."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_posts_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write rows as CSV with a header, quoting so newlines and quotes survive.

    White space is written as is.  ``single_file`` is meant for small outputs
    such as review samples.  The target folder must not exist yet.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )

"""Post records on the wire: decoding, JSON parsing and encoding.

Broker records carry a binary value holding one JSON object.  Two producers
write them: the collector (``post``, ``label``, ``usertag``, ``time_date``) and
the CSV replay (``text``, ``usertag``, ``time_date``, ``label``).  Parsing
accepts both, so a missing ``text`` falls back to ``post``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.functions.text import parse_post_time

# The union of both producers' fields, parsed as strings.
WIRE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("text", "post", "usertag", "time_date", "label")]
)

# Label values that stand for a missing label: a bare NaN arrives with its quotes.
MISSING_LABELS = ["NaN", '"NaN"']

POST_FIELDS = ["usertag", "text", "time_date", "label"]


def decode_value(col: Column) -> Column:
    """Message value bytes as UTF-8 text."""
    return col.cast("string")


def parse_json_objects(value: Column) -> Column:
    """The JSON objects of a text as an array, with an empty object after them; null when the text holds anything else.

    Reading the text as the inside of a JSON array makes whatever follows the
    first object visible.  The parser stops at the first closing bracket, so
    the last object is missing if the text has a bracket of its own.
    """
    return F.from_json(F.concat(F.lit("["), value, F.lit(",{}]")), T.ArrayType(WIRE_SCHEMA))


def parse_post_json(value: Column) -> Column:
    """Parse a JSON text into a struct of post fields and a corrupt flag (see ``post_fields``)."""
    return post_fields(value, parse_json_objects(value))


def post_fields(value: Column, objects: Column) -> Column:
    """The post fields of a JSON text and its parsed ``objects``, with a corrupt flag.

    The struct has ``usertag``, ``text`` (``text``, else ``post``), ``post``,
    ``raw_time`` (the sent string), ``time_date`` (UTC timestamp or null),
    ``label`` (with NaN as null), ``raw_label`` (as sent) and ``corrupt``, true
    when the value is not exactly one JSON object.
    Fields of a corrupt value are null.
    """
    parsed = F.get(objects, F.lit(0))
    corrupt = value.isNull() | objects.isNull() | (F.size(objects) != 2) | ~value.rlike(r"^\s*\{")

    def keep(c: Column) -> Column:
        return F.when(~corrupt, c)

    label = parsed["label"]
    label = F.when(~label.isin(MISSING_LABELS), label)
    return F.struct(
        keep(parsed["usertag"]).alias("usertag"),
        keep(F.coalesce(parsed["text"], parsed["post"])).alias("text"),
        keep(parsed["post"]).alias("post"),
        keep(parsed["time_date"]).alias("raw_time"),
        keep(parse_post_time(parsed["time_date"])).alias("time_date"),
        keep(label).alias("label"),
        keep(parsed["label"]).alias("raw_label"),
        corrupt.alias("corrupt"),
    )


def parse_broker_records(records: DataFrame) -> DataFrame:
    """Broker records to one parsed post row each, redelivered copies included.

    Keeps the record coordinates and adds ``raw_value`` and the parsed fields.
    Works on batch and streaming frames alike.
    """
    raw = decode_value(F.col("msg_value"))
    return records.select(
        "topic",
        "msg_partition",
        "msg_offset",
        "msg_time",
        raw.alias("raw_value"),
        parse_json_objects(raw).alias("_objects"),
    ).withColumn("_p", post_fields(F.col("raw_value"), F.col("_objects"))).select(
        "topic",
        "msg_partition",
        "msg_offset",
        "msg_time",
        "raw_value",
        "_p.usertag",
        "_p.text",
        "_p.post",
        "_p.raw_time",
        "_p.time_date",
        "_p.label",
        "_p.raw_label",
        "_p.corrupt",
    )


def encode_post_json(fields: list[str]) -> Column:
    """Serialise the named columns as one JSON object, nulls written as null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def message_id(*coords: str) -> Column:
    """A document id that depends only on the given record coordinates."""
    return F.concat_ws("-", *[F.col(c).cast("string") for c in coords])

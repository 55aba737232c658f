"""Remove passages that already stand earlier in the corpus, byte by byte.

A byte goes if some string of ``length`` bytes that covers it also starts
earlier.  Comparing every such string would move a hundred times the corpus,
so only anchors travel.  In each string the ``SEED`` bytes of smallest hash
are its anchor; equal strings have equal anchors, and neighbouring strings
mostly share theirs.  An anchor whose whole surroundings stood earlier settles
all its strings at once.  Only where surroundings differ, at the ends of a
repeated passage, are the strings themselves compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.bytewords import mix, prefix_hashes, span_hashes
from tidewire.llm.common import keep, map_batches, ship_package, slices, spans_to_indices, utf8

SEED = 48
COMMON = 0.05  # seeds that occur this often per document are anchors only where a string has no others
_POSITION_BITS = 28
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_OTHER_CODES = mix(np.arange(1001, 1257, dtype=np.uint64))  # for a second hash; equal strings agree in both
ANCHOR = np.dtype([("anchor", "<u8"), ("around", "<u8"), ("other", "<u8"), ("key", "<i8"), ("start", "<i4"), ("more", "u1")])
SPAN = np.dtype([("key", "<i8"), ("start", "<i4"), ("more", "<i4")])  # strings from start to start + more
REQUEST = np.dtype([("anchor", "<u8"), ("key", "<i8"), ("start", "<i4"), ("more", "u1")])


def packed(rows: np.ndarray) -> bytes:
    """A structured array column by column, which compresses better than row by row."""
    return b"".join(np.ascontiguousarray(rows[name]).tobytes() for name in rows.dtype.names)


def unpacked(parts: list[bytes], dtype: np.dtype) -> np.ndarray:
    """The rows of several ``packed`` arrays."""
    sizes = [len(part) // dtype.itemsize for part in parts]
    out, at = np.empty(sum(sizes), dtype), 0
    for part, n in zip(parts, sizes, strict=True):
        offset = 0
        for name in dtype.names:
            out[name][at : at + n] = np.frombuffer(part, dtype[name], n, offset)
            offset += n * dtype[name].itemsize
        at += n
    return out


def seed_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix hashes of the bytes, and the hash of the ``SEED`` bytes at each position."""
    prefix = prefix_hashes(_CODES[data])
    at = np.arange(max(len(data) - SEED + 1, 0))
    return prefix, span_hashes(prefix, at, at + SEED)


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes: hash, two hashes of the surroundings, text row, first string, further strings."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return (*[none.astype(np.uint64)] * 3, none, none, none)
    prefix, seeds = seed_hashes(data)
    value = (seeds >> np.uint64(_POSITION_BITS + 1) << np.uint64(_POSITION_BITS)) | np.arange(len(seeds), dtype=np.uint64)
    if len(common):
        maybe = np.zeros(1 << 16, bool)
        maybe[(common & np.uint64(0xFFFF)).astype(np.int64)] = True
        hits = np.flatnonzero(maybe[(seeds & np.uint64(0xFFFF)).astype(np.int64)])
        found = common[np.minimum(np.searchsorted(common, seeds[hits]), len(common) - 1)] == seeds[hits]
        value[hits[found]] |= np.uint64(1 << 63)
    width, reach = length - SEED + 1, 1
    least = value
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[: len(data) - length + 1], least[width - reach :][: len(data) - length + 1])
    whole = np.ones(len(least), bool)
    for end in offsets[1:-1].tolist():
        whole[max(end - length + 1, 0) : end] = False
    starts = np.flatnonzero(whole)
    if not len(starts):
        return (*[none.astype(np.uint64)] * 3, none, none, none)
    seed = (least[starts] & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (seed[1:] != seed[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    last = np.append(first[1:], len(starts)) - 1
    low, high, seed = starts[first], starts[last], seed[first]
    around, other = (mix(span_hashes(p, low, high + length) + (seed - low).astype(np.uint64)) for p in (prefix, prefix_hashes(_OTHER_CODES[data])))
    return seeds[seed], around, other, np.searchsorted(offsets, low, "right") - 1, low, high - low


def common_seeds(texts: DataFrame, n_docs: int) -> np.ndarray:
    """Hashes of the seeds that occur about ``COMMON`` times per document or more.

    Each task reports what is that frequent in a slice of its texts.  The
    threshold bounds the result to ``2 / COMMON`` times the mean length of a
    text.  Any set gives the same removals; this one keeps a frequent line
    from being the anchor of strings that differ beside it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text").cast(pa.large_string())
            for lo, hi in slices(column, 2 << 20):
                found, n = np.unique(seed_hashes(utf8(column.slice(lo, hi - lo))[0])[1], return_counts=True)
                often = n > max(COMMON / 2 * (hi - lo), 2)
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often], pa.int64())], ["seed", "n"])

    found = map_batches(texts.select("text"), run, "seed bigint, n bigint").groupBy("seed").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON / 2 * n_docs)
    return np.sort(np.array([r[0] for r in found.select("seed").collect()], np.int64).view(np.uint64))


def first_ones(values: np.ndarray, others: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each pair of a value and an other value is the first of its equals by key and start."""
    order = np.lexsort((starts, keys, others, values))
    first = np.ones(len(values), bool)
    first[order[1:]] = (values[order][1:] != values[order][:-1]) | (others[order][1:] != others[order][:-1])
    return first


def by_bucket(bucket: np.ndarray, rows: np.ndarray, kind: str) -> Iterator[tuple[int, str, bytes]]:
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    for b, part in zip(found.tolist(), np.split(rows[order], first)[1:], strict=True):
        yield b, kind, packed(part)


def _table(rows: list[tuple[int, str, bytes]]) -> pa.Table:
    bucket, kind, data = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.table([pa.array(bucket, pa.int64()), pa.array(kind, pa.string()), pa.array(data, pa.binary())], ["bucket", "kind", "data"])


def _parts(table: pa.Table, kind: str) -> list[bytes]:
    return [d for k, d in zip(table["kind"].to_pylist(), table["data"].to_pylist(), strict=True) if k == kind]


PACKED = "bucket bigint, kind string, data binary"


def repeated_spans(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Packed spans of repeated strings, by bucket of the key of their text.

    ``texts`` has ``_key`` (unique; a smaller one is earlier) and ``text``.
    """
    common = common_seeds(texts, texts.count())

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text").cast(pa.large_string())
            for lo, hi in slices(column, 2 << 20):
                data, offsets = utf8(column.slice(lo, hi - lo))
                seed, around, other, row, low, more = find_anchors(data, offsets, length, common)
                rows = np.empty(len(seed), ANCHOR)
                rows["anchor"], rows["around"], rows["other"], rows["more"] = seed, around, other, more
                rows["key"], rows["start"] = batch.column("_key").slice(lo, hi - lo).to_numpy()[row], low - offsets[row]
                first = first_ones(around, other, rows["key"], rows["start"])
                known = as_spans(rows[~first])
                out = [*by_bucket((rows["anchor"][first] % np.uint64(buckets)).astype(np.int64), rows[first], "anchors"), *by_bucket(known["key"] % buckets, known, "spans")]
                yield from _table(out).to_batches()

    def settle(table: pa.Table) -> pa.Table:
        rows = unpacked(_parts(table, "anchors"), ANCHOR)
        first = first_ones(rows["around"], rows["other"], rows["key"], rows["start"])
        spans = np.concatenate([unpacked(_parts(table, "spans"), SPAN), as_spans(rows[~first])])
        rows = rows[first]
        _, at, n = np.unique(rows["anchor"], return_inverse=True, return_counts=True)
        several = rows[n[at] > 1]
        asked = np.empty(len(several), REQUEST)
        for name in REQUEST.names:
            asked[name] = several[name]
        return _table([*by_bucket(spans["key"] % buckets, spans, "spans"), *by_bucket(asked["key"] % buckets, asked, "requests")])

    def fetch(table: pa.Table, asked: pa.Table) -> pa.Table:
        rows = unpacked(asked["data"].to_pylist(), REQUEST)
        if not len(rows):
            return _table([])
        keys = table["_key"].to_numpy()
        order = np.argsort(keys)
        data, offsets = utf8(table["text"].cast(pa.large_string()).combine_chunks())
        rows = np.sort(rows, order="anchor")
        begin = offsets[order[np.searchsorted(keys[order], rows["key"])]] + rows["start"]
        bucket = (rows["anchor"] % np.uint64(buckets)).astype(np.int64)
        out = []
        for b in np.unique(bucket).tolist():
            mine = bucket == b
            head, strings = packed(rows[mine]), data[spans_to_indices(begin[mine], rows["more"][mine].astype(np.int64) + length)]
            out.append((b, "requests", len(head).to_bytes(8, "little") + head + strings.tobytes()))
        return _table(out)

    def compare(table: pa.Table) -> pa.Table:
        parts = [(int.from_bytes(x[:8], "little"), x) for x in _parts(table, "requests")]
        rows = unpacked([x[8 : 8 + n] for n, x in parts], REQUEST)
        data = np.frombuffer(b"".join(x[8 + n :] for n, x in parts), np.uint8)
        more = rows["more"].astype(np.int64)
        begin = np.cumsum(more + length) - (more + length)
        at = spans_to_indices(begin, more + 1)
        hashes, others = (span_hashes(prefix_hashes(codes[data]), at, at + length) for codes in (_CODES, _OTHER_CODES))
        found = np.empty(len(at), SPAN)
        found["key"], found["more"] = np.repeat(rows["key"], more + 1), 0
        found["start"] = at - np.repeat(begin, more + 1) + np.repeat(rows["start"], more + 1)
        spans = joined(found[~first_ones(hashes, others, found["key"], found["start"])])
        return _table([*by_bucket(spans["key"] % buckets, spans, "spans")])

    ship_package(texts)
    anchors = map_batches(texts.select("_key", "text"), anchor, PACKED)
    settled = keep(anchors.groupBy("bucket").applyInArrow(settle, PACKED), "repeats")
    placed = texts.select("_key", "text", F.pmod("_key", F.lit(buckets)).alias("bucket"))
    fetched = placed.groupBy("bucket").cogroup(settled.where("kind = 'requests'").groupBy("bucket")).applyInArrow(fetch, PACKED)
    compared = fetched.groupBy("bucket").applyInArrow(compare, PACKED)
    return settled.where("kind = 'spans'").unionByName(compared)


def as_spans(anchors: np.ndarray) -> np.ndarray:
    spans = np.empty(len(anchors), SPAN)
    for name in SPAN.names:
        spans[name] = anchors[name]
    return joined(spans)


def joined(spans: np.ndarray) -> np.ndarray:
    """Spans by key and start, with those that continue each other as one."""
    spans = spans[np.lexsort((spans["start"], spans["key"]))]
    if not len(spans):
        return spans
    new = np.concatenate([[True], (spans["key"][1:] != spans["key"][:-1]) | (spans["start"][1:] > spans["start"][:-1] + spans["more"][:-1] + 1)])
    first = np.flatnonzero(new)
    out = spans[first]
    last = np.append(first[1:], len(spans)) - 1
    out["more"] = spans["start"][last] + spans["more"][last] - out["start"]
    return out


def removed_bytes(table: pa.Table, spans: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of the texts of ``table``, where each text begins, and which bytes are repeated."""
    data, offsets = utf8(table["text"].cast(pa.large_string()).combine_chunks())
    rows = unpacked(spans["data"].to_pylist(), SPAN)
    change = np.zeros(len(data) + 1, np.int32)
    if len(rows):
        keys = table["_key"].to_numpy()
        order = np.argsort(keys)
        begin = offsets[order[np.searchsorted(keys[order], rows["key"])]] + rows["start"]
        np.add.at(change, begin, 1)
        np.add.at(change, begin + rows["more"] + length, -1)
    return data, offsets, np.cumsum(change[:-1]) > 0


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with null texts as empty and a unique ``_key`` in the order of ``doc_id``.

    That is ``doc_id`` itself unless it is null or repeated somewhere; then
    rows are numbered by it, those without one last and equals by their text.
    """
    docs = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    ids = docs.select(F.col("doc_id").cast("long").alias("id"))
    if ids.groupBy("id").count().where("count > 1 or id is null").isEmpty():
        return docs.withColumn("_key", F.col("doc_id").cast("long"))
    return keep(docs.orderBy(F.col("doc_id").asc_nulls_last(), F.md5("text")).withColumn("_key", F.monotonically_increasing_id()), "keyed")


def _over_repeats(docs: DataFrame, length: int, finish: Callable, schema) -> DataFrame:
    if length < SEED + 16 or length > SEED + 255:
        raise ValueError(f"length must be between {SEED + 16} and {SEED + 255}")
    docs = with_keys(docs)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(64, size // (12 << 20))
    spans = repeated_spans(docs, length, buckets)
    placed = docs.withColumn("_bucket", F.pmod("_key", F.lit(buckets)))
    return placed.groupBy("_bucket").cogroup(spans.groupBy("bucket")).applyInArrow(finish, schema)


def repeat_digests(docs: DataFrame, length: int = 100) -> DataFrame:
    """What removing repeated strings of ``length`` bytes does to each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept_sha256``.  Null texts count as empty.  Texts with
    equal or null ``doc_id`` are ordered by their hash.
    """
    def finish(table: pa.Table, spans: pa.Table) -> pa.Table:
        data, offsets, gone = removed_bytes(table, spans, length)
        out = []
        for doc_id, a, b in zip(table["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            mine = gone[a:b]
            runs = int(mine[:1].sum() + (mine[1:] & ~mine[:-1]).sum())
            out.append((doc_id, b - a, int(mine.sum()), runs, hashlib.sha256(data[a:b][~mine]).hexdigest()))
        columns = zip(*out, strict=True) if out else [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _over_repeats(slim, length, finish, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def drop_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with repeated strings of ``length`` bytes taken out of ``text``; other columns stay.

    Characters of which only some bytes are repeated go as a whole.
    """
    names = docs.columns

    def finish(table: pa.Table, spans: pa.Table) -> pa.Table:
        data, offsets, gone = removed_bytes(table, spans, length)
        texts = [data[a:b][~gone[a:b]].tobytes().decode("utf-8", "ignore") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        table = table.set_column(table.column_names.index("text"), "text", pa.array(texts, pa.string()))
        return table.select(names)

    return _over_repeats(docs, length, finish, docs.schema)

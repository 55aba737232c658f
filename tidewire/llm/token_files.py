"""Token ids of a corpus in compact binary files that give any token directly.

Ids are split into levels of a few bits each (directly addressable codes).  A
level holds one chunk for every id that reaches it, a bitmap that says which
ids go on to the next level, and the number of such ids before each block of
the bitmap.  With these counts the place of an id's next chunk is known, so one
token or one document is read without decoding what lies before it.

A file, in little-endian byte order: a magic number, the numbers of levels,
documents and tokens, the file's place among all files, bits and entries per
level, the id and the end of each document, and then the levels.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.llm.common import map_batches, slices, text_column
from tidewire.llm.words import word_tokenizer
from tidewire.sources.files import read_binary_files, write_binary_files

MAGIC = b"TOKENS01"
HEADER = "<8sQQQQ"  # magic, levels, documents, tokens, place
NO_ID = np.iinfo(np.int64).min  # stands for a document without an id
BLOCK = 512  # entries of a bitmap for each stored count
FILE_TOKENS = 1 << 24
AT_ONCE = 1 << 20  # tokens that are coded or decoded at once; a multiple of 8


def level_widths(ids: np.ndarray) -> list[int]:
    """Bits per level that give the smallest file for ``ids``."""
    most = max(int(ids.max(initial=0)).bit_length(), 1)
    reach = [len(ids), *(int((ids >> np.uint32(bit)).astype(bool).sum()) for bit in range(1, most))]  # ids that need more bits than these
    best = {most: (0, [])}
    for low in range(most - 1, -1, -1):
        best[low] = min((reach[low] * (high - low + (high < most)) + best[high][0], [high - low, *best[high][1]]) for high in range(low + 1, most + 1))
    return best[0][1]


def packed_bits(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of each value, end to end."""
    parts = (values[at : at + AT_ONCE].astype("<u4").view(np.uint8).reshape(-1, 4) for at in range(0, len(values), AT_ONCE))
    return b"".join(np.packbits(np.unpackbits(part, axis=1, count=width, bitorder="little"), bitorder="little").tobytes() for part in parts)


def encode_file(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray, place: int) -> bytes:
    """One token file for documents whose ids lie end to end in ``ids``."""
    widths, sizes, levels, rest = level_widths(ids), [], [], ids
    for level, width in enumerate(widths):
        sizes.append(len(rest))
        levels.append(packed_bits(rest, width))
        if level + 1 < len(widths):
            more = rest >> np.uint32(width) > 0
            counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
            levels += [np.packbits(more, bitorder="little").tobytes(), (np.cumsum(counts) - counts).astype("<u4").tobytes()]
            rest = rest[more] >> np.uint32(width)
    tables = (np.array(x, kind).tobytes() for x, kind in ((widths, "<u8"), (sizes, "<u8"), (doc_ids, "<i8"), (ends, "<u8")))
    return b"".join([struct.pack(HEADER, MAGIC, len(widths), len(doc_ids), len(ids), place), *tables, *levels])


class TokenFile:
    """A token file, given as bytes or as a memory map."""

    def __init__(self, data):
        self.data = memoryview(data)
        magic, levels, self.documents, self.tokens, self.place = struct.unpack_from(HEADER, self.data)
        if magic != MAGIC:
            raise ValueError("this is no token file")
        self._at = struct.calcsize(HEADER)
        self.widths, self.sizes = self._table("<u8", levels).tolist(), self._table("<u8", levels).tolist()
        self.doc_ids, self.ends = self._table("<i8", self.documents), self._table("<u8", self.documents).astype(np.int64)
        self.levels = []
        for level, (width, size) in enumerate(zip(self.widths, self.sizes, strict=True)):
            last = level + 1 == levels
            self.levels.append((self._table(np.uint8, -(-size * width // 8)), self._table(np.uint8, 0 if last else -(-size // 8)), self._table("<u4", 0 if last else -(-size // BLOCK))))

    def _table(self, kind, size: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, size, self._at) if size else np.zeros(0, kind)
        self._at += found.nbytes
        return found

    def _rank(self, level: int, at: int) -> int:
        """How many of the first ``at`` entries of a level go on to the next one."""
        _, more, before = self.levels[level]
        at = int(at)
        if at >= self.sizes[level]:
            return self.sizes[level + 1]
        begin = at // BLOCK * BLOCK
        bits = int.from_bytes(more[begin // 8 : at // 8 + 1].tobytes(), "little")
        return int(before[at // BLOCK]) + (bits & ((1 << (at - begin)) - 1)).bit_count()

    def token(self, at: int) -> int:
        """The id of one token of the file."""
        if not 0 <= at < self.tokens:
            raise IndexError(at)
        value, shift = 0, 0
        for level, width in enumerate(self.widths):
            chunks, more, _ = self.levels[level]
            bit = at * width
            part = int.from_bytes(chunks[bit // 8 : (bit + width) // 8 + 1].tobytes(), "little")
            value |= (part >> bit % 8 & ((1 << width) - 1)) << shift
            if level + 1 == len(self.widths) or not more[at // 8] >> at % 8 & 1:
                break
            at, shift = self._rank(level, at), shift + width
        return value

    def ids(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """The ids of the tokens from ``start`` to ``end``."""
        if start >= end:
            return np.zeros(0, np.uint32)
        width = self.widths[level]
        chunks, more, _ = self.levels[level]
        low = start * width
        bits = np.unpackbits(chunks[low // 8 : -(-end * width // 8)], bitorder="little")[low % 8 : low % 8 + (end - start) * width]
        parts = np.packbits(bits.reshape(-1, width), axis=1, bitorder="little")
        found = np.zeros(end - start, np.uint32)
        for byte in range(parts.shape[1]):
            found |= parts[:, byte].astype(np.uint32) << np.uint32(8 * byte)
        if level + 1 < len(self.widths):
            goes_on = np.unpackbits(more[start // 8 : -(-end // 8)], bitorder="little")[start % 8 : start % 8 + end - start].astype(bool)
            found[goes_on] |= self.ids(self._rank(level, start), self._rank(level, end), level + 1) << np.uint32(width)
        return found

    def document(self, number: int) -> np.ndarray:
        """The ids of one document of the file, by its number from 0."""
        return self.ids(int(self.ends[number - 1]) if number else 0, int(self.ends[number]))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, file_tokens: int = FILE_TOKENS) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) and write token files to the new folder ``path``.

    Each document's ids are followed by ``end_id``; a null text counts as
    empty.  Documents lie in ascending order of ``doc_id``, those without one
    last; rows with the same one stay next to each other, each as a document
    of its own.  A file ends with the document that brings it to
    ``file_tokens``.  ``path/files`` holds the files, and the table
    ``path/index`` the first token and the number of tokens of each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, parts, tokens, place = word_tokenizer(spec), [], 0, TaskContext.get().partitionId() << 32

        def finished() -> pa.RecordBatch:
            doc_ids, lengths, ids = map(np.concatenate, zip(*parts, strict=True))
            return pa.RecordBatch.from_arrays([pa.array([encode_file(doc_ids, np.cumsum(lengths), ids, place)], pa.binary())], ["data"])

        for batch in batches:
            texts, doc_ids = text_column(batch), batch.column("doc_id").fill_null(NO_ID).to_numpy()
            for lo, hi in slices(texts, 24 << 20):  # each word is encoded once per slice
                ids, n = tokenizer.encode(texts.slice(lo, hi - lo))
                parts.append((doc_ids[lo:hi], n + 1, np.insert(ids, np.cumsum(n), end_id).astype(np.uint32)))
                tokens += len(parts[-1][2])
                if tokens >= file_tokens:
                    yield finished()
                    parts, tokens, place = [], 0, place + 1
        if parts:
            yield finished()

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    write_binary_files(map_batches(rows.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")), run, "data binary"), f"{path}/files")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = [TokenFile(data.as_buffer()) for data in batch.column("data")]
            yield pa.RecordBatch.from_arrays([pa.array([f.place for f in files], pa.int64()), pa.array([f.tokens for f in files], pa.int64())], ["place", "tokens"])

    found = map_batches(read_binary_files(docs.sparkSession, f"{path}/files").select("data"), describe, "place bigint, tokens bigint")
    # One row per file of millions of tokens.
    found.withColumn("first", F.sum("tokens").over(Window.orderBy("place")) - F.col("tokens")).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the token files at ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all documents before it, and ``ids`` holds
    the document's ids as little-endian unsigned 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                file, first = TokenFile(data.as_buffer()), 0
                while first < file.documents:
                    start = int(file.ends[first - 1]) if first else 0
                    last = max(int(np.searchsorted(file.ends, start + AT_ONCE, "right")), first + 1)
                    ends = file.ends[first:last]
                    ids = file.ids(start, int(ends[-1])).astype("<u4")
                    offsets = np.concatenate([[start], ends]) - start
                    column = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)]).cast(pa.binary())
                    doc_ids = file.doc_ids[first:last]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ends), file.place), pa.int64()), pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(offsets[:-1] + start), pa.array(np.diff(offsets)), column],
                        ["place", "doc_id", "within", "n_tokens", "ids"],
                    )
                    first = last

    found = map_batches(read_binary_files(spark, f"{path}/files").select("data"), run, "place bigint, doc_id bigint, within bigint, n_tokens bigint, ids binary")
    index = spark.read.parquet(f"{path}/index").select("place", "first")
    return found.join(index, "place").select("doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids")

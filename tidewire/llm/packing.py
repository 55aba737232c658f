"""Pack tokenised documents into as few fixed-size training sequences as possible.

Documents differ only by length here, so the whole packing problem is a
histogram of at most ``capacity`` lengths, whatever the corpus size.  It is
first shrunk by dominance (Martello and Toth): sets of documents that are at
least as good as any other set in their sequence are fixed for good.  The rest
goes best-fit decreasing, equal lengths and equal gaps at a time.  Documents
then find their place by their rank among those of the same length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.common import keep, map_batches, slices, text_column, with_longs
from tidewire.llm.words import word_tokenizer

CAPACITY = 4096
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class Places:
    """Where the documents of each length go, as runs of equal placements."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {n: c for n, c in counts.items() if c}
        self.sizes = sorted(self.left)
        self.capacity = capacity
        self.next_rank = dict.fromkeys(self.left, 0)
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first rank, first sequence, documents per sequence, offset
        self.sequences = 0

    def put(self, length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        """Put ``each`` documents of ``length`` into each of ``sequences`` sequences."""
        self.runs.append((length, self.next_rank[length], sequence, each, offset))
        self.next_rank[length] += sequences * each
        self.left[length] -= sequences * each
        if not self.left[length]:
            self.sizes.pop(bisect_left(self.sizes, length))

    def fix(self, first: int, second: int | None, sequences: int) -> None:
        self.put(first, self.sequences, sequences, 1, 0)
        if second is not None:
            self.put(second, self.sequences, sequences, 1, first)
        self.sequences += sequences


def reduce_by_dominance(places: Places) -> None:
    """Fix every document alone or with one partner where no other set with it can be better.

    That holds for a document that fills a sequence or fits with no other, for
    two that fill a sequence exactly, and for a document and its largest
    fitting partner if no two others fit beside it.
    """
    for length in sorted(places.left, reverse=True):
        while places.left[length]:
            room = places.capacity - length
            n = places.left[length]
            others = [s for s in places.sizes[:2] if s != length or n > 1]
            if not others or others[0] > room:
                places.fix(length, None, n)
                continue
            if 2 * length == places.capacity:
                if n > 1:
                    places.put(length, places.sequences, n // 2, 2, 0)
                    places.sequences += n // 2
                break
            partner = places.sizes[bisect_left(places.sizes, room + 1) - 1]
            if partner == length and n == 1:
                partner = places.sizes[bisect_left(places.sizes, length) - 1]
            smallest = places.sizes[0]
            pairs_fit = 2 * smallest <= room if places.left[smallest] > 1 + (smallest == length) else len(places.sizes) > 1 and smallest + places.sizes[1] <= room
            if partner != room and pairs_fit:
                break
            places.fix(length, partner, n // 2 if partner == length else min(n, places.left[partner]))


def best_fit(places: Places) -> None:
    """Put what is left, longest first, where the least room remains."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of sequences (first, number)
    rooms: list[int] = []

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in gaps:
                insort(rooms, room)
            gaps.setdefault(room, []).append((first, n))

    for length in sorted(places.sizes, reverse=True):
        while n := places.left[length]:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, free = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            else:
                room, first = places.capacity, places.sequences
                free = -(-n // (room // length))
                places.sequences += free
            each = min(room // length, n)
            used = min(free, n // each)
            places.put(length, first, used, each, places.capacity - room)
            leave(room - each * length, first, used)
            leave(room, first + used, free - used)


def plan_places(counts: dict[int, int], capacity: int = CAPACITY) -> Places:
    """Places for ``counts[length]`` documents of each length."""
    places = Places(counts, capacity)
    reduce_by_dominance(places)
    best_fit(places)
    return places


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """Tokenise each text, add ``end_id`` and cut what is longer than ``capacity`` into pieces.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``ids_crc32`` over the ids as
    little-endian unsigned 32-bit numbers.  A null text counts as empty and
    has the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(spec)
        for batch in batches:
            texts = text_column(batch)
            for lo, hi in slices(texts, 24 << 20):
                ids, n = tokenizer.encode(texts.slice(lo, hi - lo))
                ids = np.insert(ids, np.cumsum(n), end_id).astype("<u4")
                n = n + 1
                pieces = -(-n // capacity)
                row = np.repeat(np.arange(len(n)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(n[row] - piece * capacity, capacity)
                ends = np.cumsum(length)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip((ends - length).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return map_batches(docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text"), run, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each row of ``pieces`` a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``)
    and is read twice, so pass a stored table.  Rows keep their columns; rows
    that are equal each get a place of their own.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = np.array(sorted(plan_places(counts, capacity).runs), np.int64).reshape(-1, 5)
    total = sum(counts.values())
    rank_span = max(counts.values(), default=0) + 1
    keys = runs[:, 0] * rank_span + runs[:, 1]

    # A length may be that of a third of all documents, so its ranks are counted in many parts.
    parts = max(1, int(total**0.5))
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = dealt.groupBy("length", "_part").count().withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")).drop("count")
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("_rank", rank).join(before, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            run = runs[np.searchsorted(keys, length * rank_span + rank, "right") - 1] if len(length) else runs[:0]
            there = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(run[:, 2] + there // run[:, 3]), pa.array(run[:, 4] + there % run[:, 3] * length)], [*names, "sequence_id", "offset"])

    return map_batches(ranked.select(*names, "_rank"), place, with_longs(pieces.schema, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them; one row per piece.

    Every row of ``docs`` is packed, also with a null ``doc_id`` or a repeated
    one.  Returns the columns of ``token_pieces`` with ``sequence_id`` and
    ``offset``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(keep(token_pieces(docs, path, capacity, end_id), "pieces"), capacity)

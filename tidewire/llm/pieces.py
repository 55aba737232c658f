"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is cut before each run of spaces into words that no piece crosses.
Each distinct word of an Arrow batch is encoded once, by a score-ordered
agenda of adjacent symbol pairs (``merges``), and checked against the
sentencepiece library, whose ids count where they differ.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tidewire.llm.common import map_batches, slices, spans_to_indices, text_column
from tidewire.llm.merges import PairMerges

SPACE = "▁"


class PieceCodec:
    """Encodes batches of texts with a merge-type SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        ids = {self.library.id_to_piece(i): i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))}
        if any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("this vocabulary has pieces that span words")
        if self.library.encode("  a") == self.library.encode("a"):
            raise ValueError("this vocabulary drops repeated spaces")
        self.bytes = self.library.piece_to_id([f"<0x{x:02X}>" for x in range(256)])
        symbols = dict(ids)  # characters that occur only inside pieces get numbers after the pieces
        for char in sorted({c for piece in ids for c in piece}):
            symbols.setdefault(char, len(symbols) + size)
        self.inner = size  # from here on a symbol is not a piece
        pairs = [(symbols[p[:k]], symbols[p[k:]], i, -self.library.get_score(i)) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols]
        left, right, merged, cost = map(np.array, zip(*pairs, strict=True))
        self.merges = PairMerges(left, right, merged, np.unique(cost, return_inverse=True)[1])
        self.unknown = max(symbols.values()) + 1
        self.symbol = np.full(0x110000, self.unknown, np.int32)
        for char, i in symbols.items():
            if len(char) == 1:
                self.symbol[ord(char)] = i

    def encode_words(self, words: pa.Array, check: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word, end to end, and their number per word; a word has a space before it."""
        strings = words.to_pylist()
        points = np.frombuffer(f" {' '.join(strings)}".replace(" ", SPACE).encode("utf-32-le"), np.uint32) if strings else np.zeros(0, np.uint32)
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        symbols, left = self._merge(points, lengths)
        if check:
            space = [int(self.symbol[ord(SPACE)])]  # the library adds no space before an empty text
            expected = [ids or space for ids in self.library.encode(strings, num_threads=1)]
            flat = np.fromiter((i for ids in expected for i in ids), np.int32)
            if not np.array_equal(flat, symbols):
                bad = [w for w, a, b in zip(strings, expected, np.split(symbols, np.cumsum(left)[:-1]), strict=True) if a != b.tolist()]
                logging.getLogger(__name__).warning("%d of %d words have the library's ids, which differ, such as %.80r", len(bad), len(strings), bad[0])
                return flat, np.array([len(ids) for ids in expected], np.int64)
        return symbols, left

    def _merge(self, points: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = self.symbol[points]
        symbols, left = self.merges.run(start, lengths)
        return self._with_bytes(points, start, symbols, left) if (start >= self.inner).any() else (symbols, left)

    def _with_bytes(self, points, start, symbols, left):
        """Replace symbols that are not pieces by the ids of their UTF-8 bytes."""
        missing = symbols >= self.inner
        # Characters outside the pieces never merge, so those left over are the same, in order, as those put in;
        # characters that occur inside pieces only are found again by their symbol.
        outside = points[start == self.unknown]
        code = np.zeros(len(symbols), np.int64)
        code[symbols == self.unknown] = outside
        inside = missing & (symbols != self.unknown)
        if inside.any():
            known = np.flatnonzero((self.symbol >= self.inner) & (self.symbol != self.unknown))
            back = dict(zip(self.symbol[known].tolist(), known.tolist(), strict=True))
            code[inside] = [back[x] for x in symbols[inside].tolist()]
        n_bytes = np.where(missing, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000), 1)
        out = np.repeat(symbols, n_bytes)
        first = (np.cumsum(n_bytes) - n_bytes)[missing]
        code, size = code[missing], n_bytes[missing]
        table = np.asarray(self.bytes, np.int32)
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])
        for k in range(4):
            on = size > k
            shifted = code[on] >> (6 * (size[on] - 1 - k))
            out[first[on] + k] = table[np.where(k == 0, shifted | lead[size[on]], 0x80 | (shifted & 0x3F))]
        words = np.repeat(np.arange(len(left)), left)
        return out, np.bincount(words, weights=n_bytes, minlength=len(left)).astype(np.int64)

    def encode(self, texts: pa.Array, check: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and their number per text."""
        words, rows = split_words(texts)
        coded = words.dictionary_encode()
        ids, left = self.encode_words(coded.dictionary, check)
        at = coded.indices.to_numpy(zero_copy_only=False)
        n = left[at]
        flat = ids[spans_to_indices((np.cumsum(left) - left)[at], n)]
        return flat, np.bincount(rows, weights=n, minlength=len(texts)).astype(np.int64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts and the row of each; every word stands for itself with one space before it.

    Further spaces before a word belong to it; spaces at the end of a text are a word of their own.
    """
    plain = pc.replace_substring(texts, SPACE, " ")
    parts = pc.split_pattern(plain, " ")
    words, n = parts.flatten(), pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(texts)), n)
    some = pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
    size = pc.binary_length(words).to_numpy(zero_copy_only=False)
    if (size > 0).all():
        return words, rows
    last = np.zeros(len(words), bool)
    last[np.cumsum(n) - 1] = True
    put = ((size > 0) | last) & some[rows]
    at = np.flatnonzero(put)
    # How many empty parts come right before each word that stays; empty parts of one text never run into the next.
    gap = np.diff(np.concatenate([[-1], at])) - 1
    gap -= np.bincount(np.searchsorted(at, np.flatnonzero(~some[rows])), minlength=len(at) + 1)[: len(at)] if (~some).any() else 0
    words, rows = words.take(pa.array(at)), rows[at]
    if (gap > 0).any():
        spaced = words.to_pylist()
        for i in np.flatnonzero(gap > 0).tolist():
            spaced[i] = " " * int(gap[i]) + spaced[i]
        words = pa.array(spaced, pa.large_string())
    return words, rows


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_and_decode(docs: DataFrame, model_path: str, check: bool = True) -> DataFrame:
    """Encode each text and decode it again: ``doc_id``, ``ids`` and ``decoded``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text has no ids and decodes to the empty text; repeated rows stay.
    """
    def run(batches: Iterator[pa.RecordBatch], codec) -> Iterator[pa.RecordBatch]:
        for doc_id, _, ids, ends, decoded in codec(batches):
            yield pa.RecordBatch.from_arrays([doc_id, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())), pa.array(decoded)], ["doc_id", "ids", "decoded"])

    return _over_batches(docs, model_path, check, run, "doc_id bigint, ids array<int>, decoded string")


def codec_digests(docs: DataFrame, model_path: str, check: bool = True) -> DataFrame:
    """Per text the number of ids, the SHA-256 of the ids and that of the decoded text.

    Ids are digested as decimals joined by commas.  Rows and null texts are
    treated as by ``encode_and_decode``, whose results these columns digest.
    """
    def run(batches: Iterator[pa.RecordBatch], codec) -> Iterator[pa.RecordBatch]:
        names = None
        for doc_id, library, ids, ends, decoded in codec(batches):
            names = names or [str(i) for i in range(library.get_piece_size())]
            text = [names[i] for i in ids.tolist()]
            of_ids = [hashlib.sha256(",".join(text[a:b]).encode()).hexdigest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            of_text = [hashlib.sha256(x.encode()).hexdigest() for x in decoded]
            yield pa.RecordBatch.from_arrays([doc_id, pa.array(np.diff(ends), pa.int64()), pa.array(of_ids), pa.array(of_text)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _over_batches(docs, model_path, check, run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _over_batches(docs: DataFrame, model_path: str, check: bool, run, schema: str) -> DataFrame:
    with open(model_path, "rb") as file:
        model = file.read()

    def coded(batches: Iterator[pa.RecordBatch]):
        codec = _codec(model)
        for batch in batches:
            texts = text_column(batch)
            for lo, hi in slices(texts):
                ids, n = codec.encode(texts.slice(lo, hi - lo), check)
                ends = np.concatenate([[0], np.cumsum(n)])
                flat = ids.tolist()
                decoded = [codec.library.decode(flat[a:b]) if b > a else "" for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                yield batch.column("doc_id").slice(lo, hi - lo), codec.library, ids, ends, decoded

    return map_batches(docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text"), lambda batches: run(batches, coded), schema)

"""Token ids by a tokenizers file of the lower-case byte-pair kind with word ends.

White space separates tokens in this kind of vocabulary, so each distinct
white-space-free string of an Arrow batch is encoded once.  Strings of plain
Latin letters, digits and punctuation are cut and merged for a whole batch at
once (``merges``); all others go through the tokenizers library.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidewire.llm.common import spans_to_indices
from tidewire.llm.merges import PairMerges

# Beyond these, case folding, Unicode normal forms or special tokens may matter.
NOT_PLAIN = r"[^\x21-\x7e\x{a1}-\x{12f}\x{131}-\x{24f}]|<\|"
SETTINGS = {"dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": "</w>", "byte_fallback": False}


class WordTokenizer:
    """Encodes batches of texts with a tokenizers file, given as its text, without special tokens around them."""

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        loaded = json.loads(spec)
        model = loaded["model"]
        self.plain = model["type"] == "BPE" and all(model.get(k, v) == v for k, v in SETTINGS.items()) and '"Lowercase"' in spec and '"ByteLevel"' in spec
        if not self.plain:
            raise ValueError("only lower-case byte-level vocabularies with word ends are supported")
        pattern = loaded["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # Python's re has no \p classes; within plain strings these are the same sets.
        letters = "".join(chr(c) for c in range(0x21, 0x250) if chr(c).isalpha())
        digits = "".join(chr(c) for c in range(0x21, 0x250) if chr(c).isnumeric())
        for name, chars in ((r"[\p{L}]", f"[{re.escape(letters)}]"), (r"[\p{N}]", f"[{re.escape(digits)}]"), (r"\p{L}", re.escape(letters)), (r"\p{N}", re.escape(digits))):
            pattern = pattern.replace(name, chars)
        self.cut = re.compile(f"{pattern}|\n")
        vocab = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = PairMerges([vocab[a] for a, _ in merges], [vocab[b] for _, b in merges], [vocab[a + b] for a, b in merges], np.arange(len(merges)))
        chars = byte_characters()
        self.byte = np.array([vocab[c] for c in chars], np.int32)
        self.last_byte = np.array([vocab[c + "</w>"] for c in chars], np.int32)

    def encode_strings(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each white-space-free string, end to end, and their number per string."""
        odd = pc.match_substring_regex(strings, NOT_PLAIN).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(odd), "", strings)
        tokens = pa.array(self.cut.findall("\n".join(plain.to_pylist()).lower()), pa.large_string()).dictionary_encode()
        at = tokens.indices.to_numpy(zero_copy_only=False)
        ids, left = self._merge(tokens.dictionary)
        border = pc.index(tokens.dictionary, pa.scalar("\n", pa.large_string())).as_py()
        if border >= 0:
            left[border] = 0
        n = left[at]
        flat = ids[spans_to_indices(self.starts[at], n)]
        per = np.bincount(np.cumsum(at == border), weights=n, minlength=len(strings)).astype(np.int64)
        if not odd.any():
            return flat, per
        rows = np.flatnonzero(odd)
        coded = [e.ids for e in self.library.encode_batch(strings.take(pa.array(rows)).to_pylist(), add_special_tokens=False)]
        starts = np.cumsum(per) - per
        starts[rows] = len(flat) + np.cumsum([0, *map(len, coded[:-1])])
        per[rows] = [len(x) for x in coded]
        flat = np.concatenate([flat, np.fromiter((i for x in coded for i in x), np.int32)])
        return flat[spans_to_indices(starts, per)], per

    def _merge(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        joined = np.frombuffer("".join(tokens.to_pylist()).encode(), np.uint8)
        lengths = pc.binary_length(tokens).to_numpy(zero_copy_only=False).astype(np.int64)
        symbols = self.byte[joined]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last_byte[joined[ends]]
        ids, left = self.merges.run(symbols, lengths)
        self.starts = np.cumsum(left) - left
        return ids, left

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and their number per text."""
        parts = pc.ascii_split_whitespace(texts)
        words = parts.flatten().dictionary_encode()
        rows = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
        ids, left = self.encode_strings(words.dictionary)
        at = words.indices.to_numpy(zero_copy_only=False)
        n = left[at]
        return ids[spans_to_indices((np.cumsum(left) - left)[at], n)], np.bincount(rows, weights=n, minlength=len(texts)).astype(np.int64)


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    names = dict(zip(shown, map(chr, shown), strict=True)) | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [names[b] for b in range(256)]


@lru_cache(maxsize=2)
def word_tokenizer(spec: str) -> WordTokenizer:
    return WordTokenizer(spec)

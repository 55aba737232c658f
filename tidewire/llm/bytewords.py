"""Words of many texts at once, as numbers: numpy over the UTF-8 bytes of a slice of a text column."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n, modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) <= n:
        known = np.full(max(n + 1, 1 << 16), base, np.uint64)
        known[0] = 1
        _powers[int(base)] = known = np.multiply.accumulate(known)
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers over all positions."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def byte_codes(lower: bool, separators: str) -> np.ndarray:
    """A code for each byte: 0 between words, else the same random-looking number for bytes that count as equal."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[np.frombuffer(separators.encode("ascii"), np.uint8)] = 0
    return codes


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span of the coded bytes."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(_BASE, len(codes))[: len(codes)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``starts`` to ``ends``; equal contents have equal hashes."""
    return mix((prefix[ends] - prefix[starts]) * powers(_INVERSE, len(prefix))[starts])


def words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text row, start, end and hash of each word in texts that lie end to end in ``data``."""
    coded = codes[data]
    inside = coded != 0
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | border[1:-1]
    stops = inside
    stops[:-1] &= ~inside[1:] | border[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends, span_hashes(prefix_hashes(coded), starts, ends)

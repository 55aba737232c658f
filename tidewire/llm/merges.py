"""Byte-pair merging of many words at once.

A vocabulary gives a rank to each pair of adjacent symbols that may merge.
Every word keeps an agenda of its adjacent pairs; the best-ranked one (the
leftmost among equals) merges, its neighbours get new ranks, and so on until
no pair is left.  Words of the same length advance together as the rows of one
matrix, each losing one symbol a step; very long words use a heap.
"""

from __future__ import annotations

import heapq

import numpy as np

NEVER = np.iinfo(np.int32).max
LONG_WORD = 48
_BITS = 21


class PairMerges:
    """Symbols ``left[i]`` and ``right[i]`` merge into ``merged[i]``; a lower ``rank`` merges first."""

    def __init__(self, left, right, merged, rank):
        keys = (np.asarray(left, np.int64) << _BITS) | np.asarray(right, np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.merged = np.asarray(merged, np.int32)[order]
        self.rank = np.asarray(rank, np.int32)[order]

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; rank ``NEVER`` for pairs that do not merge."""
        keys = (left.astype(np.int64) << _BITS) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], NEVER), self.merged[at]

    def run(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words given end to end; returns the remaining symbols and their number per word."""
        starts = np.cumsum(lengths) - lengths
        out, left = symbols.astype(np.int32, copy=True), lengths.astype(np.int64, copy=True)
        order = np.argsort(lengths, kind="stable")
        sizes, first = np.unique(lengths[order], return_index=True)
        for size, rows in zip(sizes.tolist(), np.split(order, first)[1:], strict=True):
            if 1 < size <= LONG_WORD:
                for block in np.array_split(rows, max(1, len(rows) * size // 400_000)):
                    self._run_block(out, left, starts[block], block, size)
            elif size > LONG_WORD:
                for row in rows.tolist():
                    done = self._run_long(symbols[starts[row] : starts[row] + size])
                    out[starts[row] : starts[row] + len(done)] = done
                    left[row] = len(done)
        kept = np.repeat(starts - (np.cumsum(left) - left), left) + np.arange(left.sum())
        return out[kept], left

    def _run_block(self, out, left, starts, rows, size) -> None:
        words = out[starts[:, None] + np.arange(size)]
        rank, merged = self.look_up(words[:, :-1], words[:, 1:])
        while True:
            best = rank.argmin(axis=1)
            line = np.arange(len(best))
            stuck = rank[line, best] == NEVER
            if stuck.any():
                width = words.shape[1]
                out[starts[stuck][:, None] + np.arange(width)] = words[stuck]
                left[rows[stuck]] = width
                on = ~stuck
                starts, rows, words, rank, merged, best = starts[on], rows[on], words[on], rank[on], merged[on], best[on]
                line = np.arange(len(best))
            if not len(best):
                return
            words[line, best] = merged[line, best]
            if words.shape[1] == 2:
                out[starts], left[rows] = words[:, 0], 1
                return
            columns = np.arange(words.shape[1] - 1)
            words = np.take_along_axis(words, columns + (columns > best[:, None]), axis=1)
            columns = columns[:-1]
            pick = columns + (columns >= best[:, None])
            rank, merged = np.take_along_axis(rank, pick, axis=1), np.take_along_axis(merged, pick, axis=1)
            for there, at in ((best > 0, best - 1), (best < words.shape[1] - 1, best)):
                row, col = line[there], at[there]
                rank[row, col], merged[row, col] = self.look_up(words[row, col], words[row, col + 1])

    def _run_long(self, word: np.ndarray) -> list[int]:
        """One word by a heap of (rank, position, symbols), for words too long for the matrix."""
        symbols = word.tolist()
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        rank, merged = self.look_up(word[:-1], word[1:])
        agenda = [(r, i, symbols[i], symbols[i + 1], m) for i, (r, m) in enumerate(zip(rank.tolist(), merged.tolist(), strict=True)) if r != NEVER]
        heapq.heapify(agenda)

        def add(i: int, j: int) -> None:
            if i >= 0 and j >= 0:
                (r,), (m,) = self.look_up(np.array([symbols[i]]), np.array([symbols[j]]))
                if r != NEVER:
                    heapq.heappush(agenda, (int(r), i, symbols[i], symbols[j], int(m)))

        while agenda:
            _, i, a, b, m = heapq.heappop(agenda)
            j = after[i]
            if j < 0 or symbols[i] != a or symbols[j] != b:
                continue  # one of the two has merged otherwise meanwhile
            symbols[i], symbols[j] = m, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            add(before[i], i)
            add(i, after[i])
        return [x for x in symbols if x >= 0]

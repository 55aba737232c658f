"""Repetitive stretches against a search of all periods."""

from __future__ import annotations

import re

import numpy as np
from tidewire.llm import word_runs


def all_runs(words, least):
    """Start, end and period of every run, by trying all periods."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start >= q and i + q - start >= least:
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((s, q, e) for (s, e), q in found.items())


def check(texts, least):
    words = np.array([w for text in texts for w in text], np.int64)
    ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    got = [(s, q, e) for s, e, q in zip(*(x.tolist() for x in word_runs.find_runs(words, ends, least)), strict=True)]
    assert got == [(s + at, q, e + at) for text, at in zip(texts, ends - [len(t) for t in texts], strict=True) for s, q, e in all_runs(text, least)]


def test_runs_match_a_search_of_all_periods():
    random = np.random.default_rng(3)
    for trial in range(400):
        texts = []
        for _ in range(random.integers(0, 6)):
            text = random.integers(0, random.integers(1, 6), random.integers(0, 60)).tolist()
            if random.random() < 0.5:
                part = random.integers(0, 4, random.integers(1, 12)).tolist()
                text += part * int(random.integers(1, 9)) + part[: random.integers(0, len(part) + 1)] + text[:5]
            texts.append(text)
        check(texts, int(random.choice([2, 5, 12])))


def test_runs_of_special_sequences():
    fibonacci, morse = [0], [0]
    other = [0, 1]
    while len(fibonacci) < 500:
        fibonacci, other = other, other + fibonacci
    while len(morse) < 2048:
        morse += [1 - x for x in morse]
    check([fibonacci, [], morse, [7] * 1500, [1, 2, 3] * 400, [7] * 1499 + [8]], 2)
    check([morse * 2, morse], 12)

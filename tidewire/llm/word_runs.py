"""Stretches of text that repeat themselves over and over, found on a grammar of the words.

A run is a stretch of words with a smallest period of which it holds at least
two rounds, and which no neighbouring word continues.  Frequent pairs of
symbols are replaced by new ones (Re-Pair), so that text that occurs several
times is one rule of a grammar.  Runs that cross the border between the two
halves of a rule are looked up once, translated to all places where the rule
was used, and pieces of the same run are then joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import map_batches, slices, spans_to_indices, text_column

FEW = 0.05  # once a smaller share of the symbols can merge by frequent pairs, neighbours merge by position
_PRIME = (1 << 31) - 1
RUNS = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class Grammar:
    """Rules over the words of several texts, which lie end to end.

    A rule stands for the words from ``left`` to ``right`` with its two halves
    meeting at ``middle``, at the first place where it was used; ``used`` and
    ``at`` list all such places.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray):
        symbols, starts = words.astype(np.int64), np.arange(len(words))
        text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        stops = starts + 1
        next_symbol, by_position = int(words.max(initial=0)) + 1, False
        found: list[tuple[np.ndarray, ...]] = []
        self.rules = 0
        while True:
            joint = np.flatnonzero(text[1:] == text[:-1])
            if not len(joint):
                break
            pairs = symbols[joint] * next_symbol + symbols[joint + 1]
            if not by_position:
                chosen = joint[frequent_pairs(joint, pairs)]
                by_position = len(chosen) < FEW * len(symbols)
            if by_position:
                first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
                place = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
                chosen = joint[place[joint] % 2 == 0]
            _, new, rule = np.unique(symbols[chosen] * next_symbol + symbols[chosen + 1], return_index=True, return_inverse=True)
            lead = chosen[new]
            found.append((starts[lead], starts[lead + 1], stops[lead + 1], self.rules + rule, starts[chosen]))
            self.rules += len(new)
            symbols[chosen] = next_symbol + rule
            stops[chosen] = stops[chosen + 1]
            next_symbol += len(new)
            kept = np.ones(len(symbols), bool)
            kept[chosen + 1] = False
            symbols, starts, stops, text = symbols[kept], starts[kept], stops[kept], text[kept]
        none = np.zeros(0, np.int64)
        self.left, self.middle, self.right, self.used, self.at = (np.concatenate([none, *x]) for x in (zip(*found, strict=True) if found else [()] * 5))


def frequent_pairs(at: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Which of the ``pairs`` at symbols ``at`` merge now: those more frequent than the pairs that overlap them.

    Of overlapping copies of one pair, as in ``a a a a``, every second merges.
    """
    _, which, n = np.unique(pairs, return_inverse=True, return_counts=True)
    priority = np.where(n > 1, n * len(n) + np.arange(len(n)), 0)[which]
    beside = at[1:] == at[:-1] + 1
    before, after = np.append(0, np.where(beside, priority[:-1], 0)), np.append(np.where(beside, priority[1:], 0), 0)
    first = np.flatnonzero((before != priority) | (priority == 0))
    place = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    return np.flatnonzero((priority > 0) & (priority >= before) & (priority >= after) & (place % 2 == 0))


class Words:
    """Compares stretches of a sequence of words with the same stretches further on."""

    def __init__(self, words: np.ndarray, base: int):
        self.powers = np.ones(len(words) + 1, np.int64)
        done = 1
        while done <= len(words):
            more = min(done, len(words) + 1 - done)
            self.powers[done : done + more] = self.powers[:more] * (int(self.powers[done - 1]) * base % _PRIME) % _PRIME
            done += more
        code = (words.astype(np.int64) + 1) * 0x5DEECE66D % _PRIME
        self.sums = np.zeros(len(words) + 1, np.int64)
        self.sums[1:] = np.cumsum(code * self.powers[:-1] % _PRIME) % _PRIME

    def same(self, start: np.ndarray, length: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Whether the words from ``start`` on are the same ``shift`` words later; a rare yes may be wrong."""
        one, other = (self.sums[at + length] - self.sums[at] for at in (start, start + shift))
        return (one % _PRIME * self.powers[shift] - other) % _PRIME == 0

    def reach(self, start: np.ndarray, most: np.ndarray, shift: np.ndarray, forward: bool) -> np.ndarray:
        """For how many words from ``start`` on (or before it) the same stands ``shift`` words later; at most ``most``."""
        done, step = np.zeros(len(start), np.int64), 1 << int(most.max(initial=0)).bit_length()
        while step := step // 2:
            fits = np.flatnonzero(done + step <= most)
            at = start[fits] + done[fits] if forward else start[fits] - done[fits] - step
            fits = fits[self.same(at, np.full(len(fits), step), shift[fits])]
            done[fits] += step
        return done


def crossing_runs(words: np.ndarray, grammar: Grammar, compared: Words) -> tuple[np.ndarray, ...]:
    """Rule, start within it, length and period of the repetitions that cross the middle of a rule.

    Such a repetition has either the last word of the first half again in the
    second half, or the first word of the second half in the first half, one
    period away.
    """
    left, middle, right = grammar.left, grammar.middle, grammar.right
    order = np.argsort(words, kind="stable")
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    keys = words[order].astype(np.int64) * (len(words) + 1) + order
    until = lambda word, end: np.searchsorted(keys, words[word].astype(np.int64) * (len(words) + 1) + end)
    later, earlier = until(middle - 1, right) - place[middle - 1] - 1, place[middle] - until(middle, left)
    found = []
    work = np.cumsum(later + earlier)
    for rules in np.split(np.arange(len(left)), np.searchsorted(work, np.arange(1 << 21, int(work[-1]) if len(work) else 0, 1 << 21))):
        again = order[spans_to_indices(place[middle[rules] - 1] + 1, later[rules])]
        before = order[spans_to_indices(place[middle[rules]] - earlier[rules], earlier[rules])]
        rule = np.concatenate([np.repeat(rules, later[rules]), np.repeat(rules, earlier[rules])])
        one = np.concatenate([np.repeat(middle[rules] - 1, later[rules]), before])
        period = np.concatenate([again, np.repeat(middle[rules], earlier[rules])]) - one
        low, high = one - left[rule] + 1, right[rule] - period - one  # words that can be compared up to ``one``, and from it on
        half = (period + 1) // 2
        ahead, back = half <= high, half <= low
        ahead[ahead] = compared.same(one[ahead], half[ahead], period[ahead])
        back &= ~ahead
        back[back] = compared.same(one[back] + 1 - half[back], half[back], period[back])
        likely = ahead | back
        rule, one, period = rule[likely], one[likely], period[likely]
        back = compared.reach(one + 1, low[likely], period, forward=False)
        same = back + compared.reach(one + 1, high[likely] - 1, period, forward=True)
        twice = same >= period
        rule, start, length, period = rule[twice], (one + 1 - back - left[rule])[twice], (same + period)[twice], period[twice]
        kept = np.lexsort((period, length, start, rule))
        kept = kept[first_of_equals(rule[kept], start[kept], length[kept])]
        found.append((rule[kept], start[kept], length[kept], period[kept]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def first_of_equals(*columns: np.ndarray) -> np.ndarray:
    """Where rows of the sorted ``columns`` differ from the row before."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])]))


def find_runs(words: np.ndarray, ends: np.ndarray, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of each run of at least ``least`` words, in order of start and period.

    ``words`` are numbers, and ``ends`` says where each text ends among them.
    """
    grammar, base = Grammar(words, ends), 48_271
    while True:
        rule, start, length, period = crossing_runs(words, grammar, Words(words, base))
        by_rule = np.argsort(grammar.used, kind="stable")
        uses = np.bincount(grammar.used, minlength=grammar.rules)
        each = uses[rule]
        start = np.repeat(start, each) + grammar.at[by_rule][spans_to_indices((np.cumsum(uses) - uses)[rule], each)]
        end, period = start + np.repeat(length, each), np.repeat(period, each)
        # Pieces of one run overlap by a period at least; pieces of different runs of that period never do.
        order = np.lexsort((start, period))
        start, end, period = start[order], end[order], period[order]
        top = np.maximum.accumulate(end + period * (len(words) + 1)) - period * (len(words) + 1)
        new = np.flatnonzero(np.concatenate([[True], (period[1:] != period[:-1]) | (start[1:] + period[1:] > top[:-1])])) if len(start) else order
        start, end, period = start[new], np.maximum.reduceat(end, new) if len(new) else end, period[new]
        order = np.lexsort((period, end, start))
        order = order[first_of_equals(start[order], end[order])]
        order = order[end[order] - start[order] >= least]
        start, end, period = start[order], end[order], period[order]
        at = spans_to_indices(start, end - start - period)
        if np.array_equal(words[at], words[at + np.repeat(period, end - start - period)]):
            order = np.lexsort((period, start))
            return start[order], end[order], period[order]
        base = base * 48_271 % _PRIME  # different words had equal sums; others will not


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """The runs of at least ``least`` words in each row of ``docs`` (``doc_id``, ``text``), and the text without them.

    Words are separated by ASCII white space.  ``runs`` has the first word
    (from 0), length and smallest period of each, in order of start and
    period.  ``collapsed`` keeps one round of each run and all words outside
    of runs, joined by single spaces.  A null text counts as empty, which has
    no runs; repeated rows repeat theirs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch)
            for lo, hi in slices(texts, 2 << 20):
                parts = pc.ascii_split_whitespace(texts.slice(lo, hi - lo))
                flat = parts.flatten()
                real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
                text = np.repeat(np.arange(hi - lo), pc.list_value_length(parts).to_numpy(zero_copy_only=False))[real]
                flat = flat.filter(pa.array(real))
                ends = np.cumsum(np.bincount(text, minlength=hi - lo))
                start, end, period = find_runs(flat.dictionary_encode().indices.to_numpy(zero_copy_only=False), ends, least)
                change = np.zeros(len(flat) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                kept = np.cumsum(change[:-1]) == 0
                offsets = lambda rows: pa.array(np.searchsorted(rows, np.arange(hi - lo + 1)), pa.int32())
                collapsed = pc.binary_join(pa.ListArray.from_arrays(offsets(text[kept]), flat.filter(pa.array(kept)).cast(pa.string())), " ")
                begins = ends - np.bincount(text, minlength=hi - lo)
                columns = [pa.array(x, pa.int64()) for x in (start - begins[text[start]], end - start, period)]
                runs = pa.ListArray.from_arrays(offsets(text[start]), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(lo, hi - lo), runs, collapsed], ["doc_id", "runs", "collapsed"])

    return map_batches(docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text"), run, RUNS)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_runs``, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of smaller period; its
    ``start``, ``length``, ``period`` and ``exponent_milli`` (rounds in
    thousandths) are null without runs.
    """
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))), "")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    found = periodic_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("top.shorter")
    milli = F.expr("-top.shorter * 1000 div top.period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", "top.start", length.alias("length"), "top.period", milli, "runs_sha256", "collapsed_sha256")

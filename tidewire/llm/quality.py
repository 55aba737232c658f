"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a few transformed statistics of its characters and words.
Both quality classes are normal distributions of these, with covariances
shrunk towards their pooled diagonal; the score is the probability that the
difference of their log densities gives to the good class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.bytewords import byte_codes, words
from tidewire.llm.common import keep, map_batches, slices, text_column, utf8

FEATURES = ("words", "word_length", "long_words", "upper", "symbols", "digits", "repeats", "distinct", "lines", "stops")
SMOOTHING = 8.0  # words of ordinary text added to each document, so that short ones are not extreme
WHITE_SPACE = " \t\n\r\v\f"


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text has the values of ordinary text without words."""
    codes = byte_codes(lower=False, separators=WHITE_SPACE)
    return np.concatenate([_features(*utf8(texts.slice(lo, hi - lo)), codes) for lo, hi in slices(texts, 1 << 20)] or [np.zeros((0, len(FEATURES)))])


def _features(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> np.ndarray:
    rows = len(offsets) - 1
    row, starts, ends, hashes = words(data, offsets, codes)
    per_text = lambda at, weights=None: np.bincount(at, weights, minlength=rows)[:rows]
    n = per_text(row)

    kinds = np.zeros(256, np.uint8)  # 1 upper-case letter, 2 symbol, 3 digit, 4 new line, 5 full stop or comma
    kinds[ord("A") : ord("Z") + 1] = 1
    kinds[np.frombuffer(b"!#$%&*+/<=>@\\^_`{|}~", np.uint8)] = 2
    kinds[ord("0") : ord("9") + 1] = 3
    kinds[ord("\n")] = 4
    kinds[[ord("."), ord(",")]] = 5
    kind = kinds[data]
    kind[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] = 1  # accented capitals
    marked = np.flatnonzero(kind)
    seen = np.zeros((6, rows))
    np.add.at(seen, (kind[marked], np.searchsorted(offsets, marked, "right") - 1), 1)

    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])) + 1
    keys = np.sort((row.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    distinct = per_text((keys[new] >> np.uint64(44)).astype(np.int64))
    length = np.minimum(ends - starts, 64)

    share = lambda count, usual: (count + SMOOTHING * usual) / (n + SMOOTHING)
    expected = np.minimum(1.0, 1.6 * np.maximum(n, 1) ** -0.12)  # longer texts repeat more words
    return np.column_stack([
        np.log1p(n),
        np.log(share(per_text(row, length), 6)),
        np.log(share(per_text(row[length > 14]), 0.05)),
        np.log(share(seen[1], 0.15)),
        np.log(share(seen[2], 0.02)),
        np.log(share(seen[3], 0.05)),
        np.log(share(per_text(row[same]), 0.02)),
        np.log(share(distinct / expected, 0.9)),
        np.log(share(seen[4], 0.05)),
        np.log(share(seen[5], 0.2)),
    ])


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and log weights of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``features``."""
        if not len(self.means):  # one class or none was labelled
            return np.full(len(features), self.weights[0])
        zero, one = (w - 0.5 * (((features - m) @ f.T) ** 2).sum(axis=1) for m, f, w in zip(self.means, self.factors, self.weights, strict=True))
        return 1 / (1 + np.exp(np.clip(zero - one, -700, 700)))


def document_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of each row of ``docs``; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_features(text_column(batch))
            ends = np.arange(0, found.size + 1, len(FEATURES), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))], ["doc_id", "features"])

    return map_batches(docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text"), run, "doc_id bigint, features array<double>")


def fit_quality(features: DataFrame, labels: DataFrame, shrinkage: float = 0.02) -> QualityModel:
    """Fit the two classes to all rows of ``features`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    The sums behind means and covariances are taken in one distributed
    aggregate.  Without rows of both classes the model gives every text the
    smoothed share of class 1.
    """
    d = len(FEATURES)
    x = [F.col("features")[i] for i in range(d)]
    sums = [F.count("*"), *map(F.sum, x), *(F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d))]
    labelled = features.join(labels.select("doc_id", F.col("quality").cast("int").alias("_quality")).where("_quality in (0, 1)"), "doc_id")
    found = {r[0]: np.array(r[1:], float) for r in labelled.groupBy("_quality").agg(*sums).collect()}  # two rows
    n = np.array([found[c][0] if c in found else 0.0 for c in (0, 1)])
    if n.min() <= d:
        return QualityModel(np.zeros((0, d)), np.zeros((0, d, d)), np.array([(n[1] + 1) / (n.sum() + 2)]))
    means, spreads = [], []
    for c in (0, 1):
        mean = found[c][1 : d + 1] / n[c]
        spread = np.zeros((d, d))
        spread[np.triu_indices(d)] = found[c][d + 1 :] / n[c]
        means.append(mean)
        spreads.append(spread + np.triu(spread, 1).T - np.outer(mean, mean))
    pooled = np.diag(np.diag(np.average(spreads, axis=0, weights=n))) + 1e-4 * np.eye(d)
    factors, weights = [], []
    for c in (0, 1):
        part = shrinkage + d / (n[c] + d)
        lower = np.linalg.cholesky((1 - min(part, 1)) * spreads[c] + min(part, 1) * pooled)
        factors.append(np.linalg.inv(lower))
        weights.append(np.log(n[c] / n.sum()) - np.log(np.diag(lower)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(weights))


def score_features(features: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``features``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(values))], ["doc_id", "score"])

    return map_batches(features.select("doc_id", "features"), run, "doc_id bigint, score double")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each row of ``docs`` with a model fitted to those that ``labels`` covers.

    Every row is scored, with a null or empty text too.  ``labels`` should hold
    no documents whose scores are to be held against their labels.
    """
    features = keep(document_features(docs), "features")
    return score_features(features, fit_quality(features, labels))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""
    model = fit_quality(document_features(docs), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_features(text_column(batch))) >= least))

    return map_batches(docs, run, docs.schema)

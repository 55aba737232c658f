"""Evaluation of binary stance scores: accuracy, cross-entropy and confusion.

All metrics come from one aggregate over the scored rows (partial sums per
task, merged once), so evaluation never gathers rows in a single place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-7


def log_loss_term(target: Column, score: Column, eps: float = EPS) -> Column:
    """Binary cross-entropy of one row, with the score clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(score, F.lit(eps)), F.lit(1.0 - eps))
    return -(target * F.log(p) + (F.lit(1) - target) * F.log(F.lit(1.0) - p))


def _cell(t: int, p: int, target: str, prediction: str) -> Column:
    return F.count(F.when((F.col(target) == t) & (F.col(prediction) == p), 1)).cast("long")


def evaluate_scores(df: DataFrame, target: str = "target", score: str = "score", prediction: str = "prediction") -> DataFrame:
    """One row: ``rows``, ``accuracy`` and mean ``log_loss``."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg((F.col(prediction) == F.col(target)).cast("double")).alias("accuracy"),
        F.avg(log_loss_term(F.col(target), F.col(score))).alias("log_loss"),
    )


def evaluation_summary(
    df: DataFrame,
    target: str = "target",
    score: str = "score",
    prediction: str = "prediction",
    extra: list[Column] | None = None,
) -> DataFrame:
    """One row: rows, accuracy, log_loss, majority_rate and the four confusion counts.

    ``extra`` aggregates are computed in the same pass.
    """
    ones = F.sum(F.col(target)).cast("double")
    n = F.count(F.lit(1)).cast("double")
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg((F.col(prediction) == F.col(target)).cast("double")).alias("accuracy"),
        F.avg(log_loss_term(F.col(target), F.col(score))).alias("log_loss"),
        F.try_divide(F.greatest(ones, n - ones), n).alias("majority_rate"),
        _cell(1, 1, target, prediction).alias("tp"),
        _cell(0, 1, target, prediction).alias("fp"),
        _cell(1, 0, target, prediction).alias("fn"),
        _cell(0, 0, target, prediction).alias("tn"),
        *(extra or []),
    )


def confusion_matrix(df: DataFrame, target: str = "target", prediction: str = "prediction") -> DataFrame:
    """Counts for all four (target, prediction) cells, zero cells included.

    ``target`` is the actual class and ``prediction`` the predicted one.
    """
    counts = df.agg(*[_cell(t, p, target, prediction).alias(f"n{t}{p}") for t in (0, 1) for p in (0, 1)])
    cells = F.array(*[
        F.struct(F.lit(t).alias("target"), F.lit(p).alias("prediction"), F.col(f"n{t}{p}").alias("n"))
        for t in (0, 1) for p in (0, 1)
    ])
    return counts.select(F.inline(cells))


def classification_report(df: DataFrame, target: str = "target", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted means.

    Any 0/0 is 0.  Built from the four confusion counts of one aggregate.
    """
    c = df.agg(*[_cell(t, p, target, prediction).alias(f"n{t}{p}") for t in (0, 1) for p in (0, 1)])

    def div(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def per_class(cls: int):
        other = 1 - cls
        tp, fp, fn = F.col(f"n{cls}{cls}"), F.col(f"n{other}{cls}"), F.col(f"n{cls}{other}")
        p, r = div(tp, tp + fp), div(tp, tp + fn)
        return p, r, div(2 * p * r, p + r), (tp + fn).cast("long")

    p0, r0, f0, s0 = per_class(0)
    p1, r1, f1, s1 = per_class(1)
    total = s0 + s1

    def wavg(a: Column, b: Column) -> Column:
        return div(a * s0 + b * s1, total)

    def row(name: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"), support.alias("support")
        )

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), total),
    )
    return c.select(F.inline(rows))

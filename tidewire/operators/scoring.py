"""Scoring posts with a linear stance model over cleaned tokens.

The model is a table of term weights.  A post's score is the logistic of the
sum of its tokens' weights (repeats counted, unknown terms 0).  The weights
are applied in place (a literal map when tiny, otherwise a broadcast
dictionary), so scoring is a narrow, shuffle-free projection that works the
same on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions import lookup
from tidewire.functions import text as tx
from tidewire.sources.tables import read_lexicon


def threshold_score(score: Column, at: float = 0.5) -> Column:
    """1 when the score is at least ``at`` (exactly 0.5 gives 1), else 0; null stays null."""
    return (score >= F.lit(at)).cast("int")


def sigmoid(s: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-s))


def weight_map(weights: DataFrame) -> dict[str, float]:
    return {r["term"]: float(r["weight"]) for r in read_lexicon(weights.select("term", "weight"))}


def score_tokens(df: DataFrame, weights: DataFrame | dict, keys: Sequence[str], tokens: str = "tokens") -> DataFrame:
    """Add ``score`` and ``prediction`` from a tokens column.

    ``weights`` is the weight table, or its terms and weights already read
    (as ``weight_map`` returns them), which saves re-reading the table for
    every micro-batch.
    """
    mapping = weights if isinstance(weights, dict) else weight_map(weights)
    out = df.withColumn("_s", lookup.weight_sum(df.sparkSession, F.col(tokens), mapping))
    return (
        out.withColumn("score", sigmoid(F.col("_s")))
        .withColumn("prediction", threshold_score(F.col("score")))
        .drop("_s")
    )


def score_text(df: DataFrame, weights: DataFrame | dict, text: str, keys: Sequence[str]) -> DataFrame:
    """Clean ``text`` with the cleaning rules and score its tokens."""
    with_tokens = df.withColumn("_tokens", tx.tokenize(tx.clean_text(F.col(text))))
    return score_tokens(with_tokens, weights, keys, "_tokens").drop("_tokens")


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_weights(spark, weights: dict[str, float], name: str = "predict", intercept: float = 0.0) -> None:
    """Register ``name(text)`` as a temporary SQL function: 1 if the weights (plus ``intercept``) take a text for class 1, else 0.

    The cleaning rules are plain Spark SQL.  Few weights are looked up in a
    literal map; many are broadcast, and ``<name>_sum`` adds them up.
    """
    expr = "text"
    for _, pattern, replacement in tx.CLEANING_RULES:
        expr = f"regexp_replace({expr}, {_quoted(pattern)}, {_quoted(replacement)})"
    tokens = f"array_remove(split(lower(trim({expr})), ' '), '')"
    if len(weights) > lookup.LITERAL_MAX_ENTRIES:
        spark.udf.register(f"{name}_sum", lookup.weight_sum_udf(spark, weights))
        total = f"{name}_sum({tokens})"
    elif weights:
        pairs = ", ".join(f"{_quoted(k)}, CAST({float(weights[k])!r} AS DOUBLE)" for k in sorted(weights))
        total = f"aggregate({tokens}, CAST(0 AS DOUBLE), (acc, t) -> acc + coalesce(try_element_at(map({pairs}), t), CAST(0 AS DOUBLE)))"
    else:
        total = "CASE WHEN text IS NULL THEN NULL ELSE CAST(0 AS DOUBLE) END"
    body = f"CAST(1.0 / (1.0 + exp(-(CAST({float(intercept)!r} AS DOUBLE) + {total}))) >= 0.5 AS INT)"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS INT RETURN {body}")


def register_predict(spark, weights: DataFrame, name: str = "predict") -> None:
    """Register ``name(text)`` as a SQL function that gives the stance prediction of a weight table."""
    register_weights(spark, weight_map(weights), name)

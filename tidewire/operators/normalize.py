"""Text normalisation of post tables: cleaning, tokens and stop words.

Stop-word lists are fixed lexicons and travel inside the plan as an ``IN`` list
(a hash set).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import text as tx
from tidewire.sources.tables import read_lexicon


def clean_posts(df: DataFrame, text: str = "post", contractions_first: bool = False) -> DataFrame:
    """Add ``clean_text`` and ``tokens``: the cleaning chain and its tokens.

    A null text gives nulls; a text that cleans to nothing gives ``''`` and an
    empty token list.
    """
    cleaned = tx.clean_text(F.col(text), contractions_first)
    return df.withColumn("clean_text", cleaned).withColumn("tokens", tx.tokenize(F.col("clean_text")))


def stop_word_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    return [r[0] for r in read_lexicon(stop_words.select(column).where(F.col(column).isNotNull()))]


def normalize_posts(
    df: DataFrame,
    stop_words: DataFrame,
    text: str = "post",
    stop_column: str = "word",
) -> DataFrame:
    """Clean tokens without stop words, order and repeats kept.

    Adds ``tokens`` and ``clean_text`` (the tokens joined by single spaces).
    """
    words = stop_word_list(stop_words, stop_column)
    out = clean_posts(df, text).withColumn("tokens", tx.remove_stopwords(F.col("tokens"), words))
    return out.withColumn("clean_text", tx.join_tokens(F.col("tokens")))


def adjacent_pairs(tokens: str = "tokens"):
    """Pairs of adjacent tokens, written ``'first second'``."""
    arr = F.col(tokens)
    pairs = F.transform(arr, lambda t, i: F.when(i > 0, F.concat_ws(" ", F.element_at(arr, i), t)))
    return F.filter(pairs, lambda p: p.isNotNull())


def normalize_text(
    df: DataFrame,
    stop_words: DataFrame,
    text: str = "post",
    contractions_first: bool = False,
    pos_lexicon: DataFrame | None = None,
    lemma_lexicon: DataFrame | None = None,
) -> DataFrame:
    """The whole normalisation chain, configured by its arguments.

    Cleaning (optionally with contractions first), tokens, stop words, and,
    when both lexicons are given, lemmatisation by part of speech followed by
    stemming.  Adds ``clean_text`` and ``tokens``.
    """
    from tidewire.operators.lexicon import lemmatize_and_stem

    cleaned = clean_posts(df, text, contractions_first)
    out = cleaned.withColumn("tokens", tx.remove_stopwords(F.col("tokens"), stop_word_list(stop_words)))
    out = out.withColumn("clean_text", tx.join_tokens(F.col("tokens")))
    if pos_lexicon is not None and lemma_lexicon is not None:
        out = lemmatize_and_stem(out, pos_lexicon, lemma_lexicon)
    return out

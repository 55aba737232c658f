"""Column-level text cleaning for short posts.

Every function maps a string ``Column`` to a ``Column`` built from Spark's
regular-expression and array built-ins, so the whole chain stays inside the
JVM and is shared by batch and streaming plans.

The cleaning rules treat ``\\w``, ``\\d`` and word boundaries as ASCII.  Java's
``\\b`` looks at Unicode letters, so boundaries are spelled out as ASCII
look-arounds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning rules, applied in this order: (name, Java pattern, replacement).
CLEANING_RULES: list[tuple[str, str, str]] = [
    ("urls", r"(?i)(?<![A-Za-z0-9_])(?:https?://|www\.)\S+", ""),
    ("mentions", r"@\w+", ""),
    ("reserved", r"(^|\s)(?:RT|FAV)(?![A-Za-z0-9_])", "$1"),
    ("emoji", r"[\x{2600}-\x{27BF}\x{1F000}-\x{1FAFF}\x{FE0F}]", ""),
    ("smileys", r"[:;=]-?(?:[()]+|[DPO](?![A-Za-z0-9_]))", ""),
    ("numbers", r"(^|\s)-?\d+(?:[.,]\d+)*(?![A-Za-z0-9_])", "$1"),
    ("punctuation", r"[!-/:-@\[-`{-~]", ""),
    ("camel_case", r"([a-z\d])([A-Z])", "$1 $2"),
    ("acronym", r"([A-Z]+)([A-Z][a-z])", "$1 $2"),
    ("whitespace", r"[\t-\r\x1c-\x20\x85\p{Z}]+", " "),
]

# The runs of white space that separate words: Python's 29 white-space
# characters, which Java's \s does not cover.
WHITESPACE_RUN = r"[\t-\r\x1c-\x20\x85\p{Z}]+"

# Contraction rules: case-sensitive substring replacements, in this order.
CONTRACTIONS: list[tuple[str, str]] = [
    ("ain't", "are not"),
    ("aren't", "are not"),
    ("'s", " is"),
]

# A hashtag: '#' and one or more ASCII letters, digits or underscores.
HASHTAG_PATTERN = r"#[A-Za-z0-9_]+"


def _apply(col: Column, names: Iterable[str]) -> Column:
    wanted = set(names)
    for name, pattern, replacement in CLEANING_RULES:
        if name in wanted:
            col = F.regexp_replace(col, pattern, replacement)
    return col


def remove_urls(col: Column) -> Column:
    return _apply(col, ["urls"])


def remove_mentions(col: Column) -> Column:
    return _apply(col, ["mentions"])


def remove_reserved(col: Column) -> Column:
    """Delete the retweet and favourite markers ``RT`` and ``FAV``."""
    return _apply(col, ["reserved"])


def remove_emoji(col: Column) -> Column:
    return _apply(col, ["emoji"])


def remove_smileys(col: Column) -> Column:
    return _apply(col, ["smileys"])


def remove_numbers(col: Column) -> Column:
    """Delete free-standing numbers; ``4x4`` and ``2024live`` stay."""
    return _apply(col, ["numbers"])


def remove_punctuation(col: Column) -> Column:
    """Delete ASCII punctuation; hashtags keep their word, ``#A/#B`` glues to ``AB``."""
    return _apply(col, ["punctuation"])


def split_camel_case(col: Column) -> Column:
    return _apply(col, ["camel_case", "acronym"])


def collapse_whitespace(col: Column) -> Column:
    return F.trim(_apply(col, ["whitespace"]))


def expand_contractions(col: Column, rules: Iterable[tuple[str, str]] = CONTRACTIONS) -> Column:
    for source, target in rules:
        col = F.replace(col, F.lit(source), F.lit(target))
    return col


def clean_text(col: Column, contractions_first: bool = False) -> Column:
    """The full cleaning chain; returns lower-case text with single spaces.

    With ``contractions_first`` the contraction rules run on the raw text
    first; otherwise they would run after punctuation removal, where no
    apostrophe is left, and change nothing.
    """
    if contractions_first:
        col = expand_contractions(col)
    col = _apply(col, [name for name, _, _ in CLEANING_RULES])
    return F.lower(F.trim(col))


def tokenize(col: Column) -> Column:
    """Split cleaned text on single spaces, dropping empty pieces."""
    return F.array_remove(F.split(col, " "), "")


def join_tokens(col: Column) -> Column:
    return F.array_join(col, " ")


def remove_stopwords(tokens: Column, words: list[str]) -> Column:
    """Drop tokens equal to a stop word, keeping order and repeats.

    The membership test is an ``IN`` list, which Spark turns into a hash-set
    lookup.
    """
    stop = sorted(set(words))
    if not stop:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(stop))


def strip_label_tags(col: Column, tags: list[str]) -> Column:
    """Drop white-space-delimited pieces equal to a tag, ignoring case.

    Pieces are split on runs of Unicode white space and re-joined with single
    spaces, so ``#tag,`` survives while ``#Tag`` goes.
    """
    lowered = sorted({t.lower() for t in tags})
    pieces = F.split(col, WHITESPACE_RUN)
    pieces = F.filter(pieces, lambda p: p != "")
    if lowered:
        pieces = F.filter(pieces, lambda p: ~F.lower(p).isin(lowered))
    return F.array_join(pieces, " ")


def hashtags(col: Column) -> Column:
    """Distinct lower-cased hashtags of a post."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(col, F.lit(HASHTAG_PATTERN), 0), lambda t: F.lower(t))
    )


def mentions(col: Column) -> Column:
    """The accounts that a post mentions, each with its ``@``; links are no mentions."""
    pattern = next(pattern for name, pattern, _ in CLEANING_RULES if name == "mentions")
    return F.regexp_extract_all(remove_urls(col), F.lit(pattern), 0)


def lower_ascii(col: Column) -> Column:
    """Lower-case the letters A to Z and leave all others."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parse_post_time(col: Column) -> Column:
    """Parse a post time into a UTC timestamp; junk such as ``unknown`` gives null.

    Takes the first 19 characters, reads ``T`` as a space and parses
    ``yyyy-MM-dd HH:mm:ss``.  The explicit ``+00:00`` offset makes the result
    independent of the session time zone.
    """
    head = F.replace(F.substring(col, 1, 19), F.lit("T"), F.lit(" "))
    return F.try_to_timestamp(
        F.concat(head, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss xxx")
    )



def lowercase(col: Column) -> Column:
    """Lower-case text; applied after camel-case splitting, which needs the capitals."""
    return F.lower(col)

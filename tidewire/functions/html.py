"""Field extraction from stored single-post HTML pages.

Elements are located with ``regexp_extract`` on the page text (Spark's XML
path functions reject real-world HTML).  Entity decoding is the one step with
no Spark built-in; it runs as an Arrow-batched pandas UDF over the extracted
body only, using the standard library's HTML5 entity table.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default element patterns of the post pages: body, author handle, post time.
PAGE_PATTERNS = {
    "body": r'(?s)<div\b[^>]*\bclass="post-body"[^>]*>(.*?)</div>',
    "handle": r'(?s)<span\b[^>]*\bclass="handle"[^>]*>(.*?)</span>',
    "time": r"<time\b[^>]*>",
    "reply": r'<div class="reply"><span class="handle">([^<]*)</span>',
}

# The datetime attribute inside a time tag.
DATETIME_ATTRIBUTE = r'\bdatetime="([^"]*)"'


@F.pandas_udf(T.StringType())
def unescape_entities(s: pd.Series) -> pd.Series:
    """Decode HTML character references (named, decimal and hex)."""
    return s.map(lambda v: _html.unescape(v) if isinstance(v, str) else v)


def _first_group(page: Column, pattern: str) -> Column:
    """First capture of ``pattern`` in ``page``; null when the pattern is absent."""
    found = F.regexp_extract_all(page, F.lit(pattern), 1)
    return F.try_element_at(found, F.lit(1))


def html_to_text(fragment: Column) -> Column:
    """Markup to text: ``<br>`` to newline, ``<img>`` to its alt text, other tags removed, entities decoded."""
    text = F.regexp_replace(fragment, r"(?i)<br\s*/?>", "\n")
    text = F.regexp_replace(text, r'(?i)<img\b[^>]*?\balt="([^"]*)"[^>]*>', "$1")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    return unescape_entities(text)


def page_body(page: Column, pattern: str = PAGE_PATTERNS["body"]) -> Column:
    """Text of the first post body; null if it is absent or not closed."""
    return html_to_text(_first_group(page, pattern))


def page_handle(page: Column, pattern: str = PAGE_PATTERNS["handle"]) -> Column:
    """Text of the first author handle."""
    return unescape_entities(F.regexp_replace(_first_group(page, pattern), r"<[^>]*>", ""))


def reply_handles(page: Column, pattern: str = PAGE_PATTERNS["reply"]) -> Column:
    """The handles of all who replied on the page."""
    return F.regexp_extract_all(page, F.lit(pattern), 1)


def page_time(page: Column, pattern: str = PAGE_PATTERNS["time"]) -> Column:
    """The datetime of the page's first ``<time>`` tag as ``yyyy-MM-dd HH:mm:ss`` text, or ``unknown``."""
    tag = F.try_element_at(F.regexp_extract_all(page, F.lit(pattern), 0), F.lit(1))
    raw = F.try_element_at(F.regexp_extract_all(tag, F.lit(DATETIME_ATTRIBUTE), 1), F.lit(1))
    return F.coalesce(F.replace(F.substring(raw, 1, 19), F.lit("T"), F.lit(" ")), F.lit("unknown"))

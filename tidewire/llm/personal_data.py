"""Find personal data in texts: fixed rules first, then what stands in the same contexts.

E-mail and IP addresses, card and phone numbers are found by rule.  These
seeds induce lexical patterns (the words right before them).  Looser matches
that the rules refuse, such as phone numbers without a country code, are
instances of the same patterns.  Patterns and instances score each other until
no score rises, so that instances found this way lead to further patterns, and
instances of confident patterns are added as further spans.
Everything here is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import keep

KINDS = ("email", "ip", "card", "phone")

# Leftmost, non-overlapping matches.  Where a match cannot begin inside a run of characters unless an earlier match
# ended there, a look-behind says so, which keeps long runs linear; possessive groups keep long matches off the stack.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Looser forms that count only in a confident context.
_MAYBE_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)*+"
_MAYBE_NUMBER = r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+(?![0-9])"

_FOUND = "array<struct<start: int, end: int, kind: string, value: string, context: string>>"


def matches(text: str, pattern: str, kind: str, holds: str = "true", needs: str = "[0-9]") -> Column:
    """All matches of ``pattern`` in the column ``text`` for which the SQL condition ``holds`` of ``value`` is true.

    Positions count code points from 0; ``context`` is the last two words before a match.
    """
    quoted = "r'" + pattern + "'"
    return F.expr(f"""
        transform(array(if({text} rlike r'{needs}', regexp_extract_all({text}, {quoted}, 0), array())), hits ->
          if(size(hits) = 0, cast(array() as {_FOUND}),
            filter(
              aggregate(
                arrays_zip(slice(split({text}, {quoted}, -1), 1, size(hits)), hits),
                named_struct('at', 0, 'found', cast(array() as {_FOUND})),
                (done, x) -> named_struct(
                  'at', done.at + length(x['0']) + length(x.hits),
                  'found', concat(done.found, array(named_struct(
                    'start', done.at + length(x['0']), 'end', done.at + length(x['0']) + length(x.hits), 'kind', '{kind}', 'value', x.hits,
                    'context', lower(regexp_extract(right(x['0'], 60), r'(\\S+\\s+)?\\S+\\s*$', 0)))))),
                done -> done.found),
              x -> transform(array(x.value), value -> {holds})[0])))[0]
    """)


def base_spans(text: str = "text") -> Column:
    """The rule-based spans of a text as one array."""
    digits = "length(regexp_replace(value, '[^0-9]', ''))"
    return F.concat(
        matches(text, _EMAIL, "email", needs="@"),
        matches(text, _IP, "ip", r"forall(split(value, '[.]'), part -> length(ltrim('0', part)) <= 3 and int(right(part, 3)) <= 255)"),
        matches(text, _CARD, "card", f"{digits} between 12 and 19 and luhn_check(regexp_replace(value, '[^0-9]', ''))"),
        matches(text, _PHONE, "phone", f"{digits} between 9 and 15", needs="[+][0-9]"),
    )


def _possible_spans(text: str = "text") -> Column:
    return F.concat(matches(text, _MAYBE_EMAIL, "email", needs=r"@|[\[(]at[\])]"), matches(text, _MAYBE_NUMBER, "number"))


def confident_patterns(contexts: DataFrame, least: float = 0.6, support: int = 3) -> DataFrame:
    """Patterns (``context``, ``kind``) whose instances are personal data, with their ``score``.

    ``contexts`` has one row per occurrence: ``context``, ``kind``, ``value``
    and ``seed`` (found by rule).  A pattern scores the mean of its instances,
    with one doubtful one added; an instance that is no seed scores the mean
    of its patterns, or as much as its best confident one if that is more.
    ``support`` is the least number of different instances of at least the
    score ``least`` that a confident pattern has.
    """
    edges = keep(contexts.groupBy("context", "kind", "value").agg(F.max("seed").alias("seed")), "patterns")
    instances = edges.withColumn("belief", F.when(F.col("seed"), 1.0).otherwise(0.0))
    supported = F.col("support") >= support
    confident = supported & (F.col("score") >= least)
    before = -1.0
    while True:
        scored = instances.groupBy("context", "kind").agg((F.sum("belief") / (F.count("*") + 1)).alias("score"), F.count_if(F.col("belief") >= least).alias("support"))
        scored = keep(scored, "patterns")
        # Scores only rise, so this ends.
        total = scored.where(supported).agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        if total - before < 0.01:
            return scored.where(confident).select("context", "kind", "score")
        before = total
        found = F.greatest(F.avg("score"), F.max(F.when(confident, F.col("score"))))
        belief = edges.join(scored, ["context", "kind"]).groupBy("kind", "value").agg(F.when(F.max("seed"), 1.0).otherwise(found).alias("belief"))
        instances = edges.join(belief, ["kind", "value"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``base`` (spans found by rule) and ``added`` (spans
    found by context, which overlap no base span); both are arrays of structs
    with ``start``, ``end``, ``kind`` and ``value``, ordered by start and then
    by kind as in ``KINDS``.  Null texts count as empty and have none; repeated
    rows stay.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Stored with its number, a row keeps it whenever it is read.
    found = keep(texts.select("doc_id", F.monotonically_increasing_id().alias("_row"), base_spans().alias("base"), _possible_spans().alias("possible")), "personal")

    free = F.expr("filter(possible, p -> not exists(base, b -> b.start < p.end and p.start < b.end))")
    seeds = found.select(F.explode("base").alias("x")).select("x.context", "x.kind", "x.value", F.lit(True).alias("seed"))
    loose = found.select("doc_id", "_row", F.explode(free).alias("x")).where("x.context != ''")
    # A loose number may be of any number kind; its context decides.
    kinds = F.when(F.col("x.kind") == "email", F.array(F.lit("email"))).otherwise(F.array(*map(F.lit, KINDS[1:])))
    loose = loose.select("doc_id", "_row", "x.start", "x.end", "x.value", "x.context", F.explode(kinds).alias("kind"))
    patterns = confident_patterns(seeds.where("context != ''").unionByName(loose.select("context", "kind", "value", F.lit(False).alias("seed"))))

    best = loose.join(patterns, ["context", "kind"]).groupBy("_row", "start", "end").agg(F.max_by(F.struct("kind", "value"), F.struct("score", "kind")).alias("x"))
    added = best.groupBy("_row").agg(F.collect_set(F.struct("start", "end", "x.kind", "x.value")).alias("added"))
    bare = F.expr("transform(base, x -> named_struct('start', x.start, 'end', x.end, 'kind', x.kind, 'value', x.value))")
    joined = found.select("doc_id", "_row", bare.alias("base")).join(added, "_row", "left")
    return joined.select("doc_id", in_order("base").alias("base"), in_order("coalesce(added, array())").alias("added"))


def in_order(spans: str) -> Column:
    """Spans by start, then by kind as in ``KINDS``, then by end."""
    place = f"array_position(array({', '.join(map(repr, KINDS))}), {{0}}.kind)"
    key = lambda x: f"named_struct('s', {x}.start, 'k', {place.format(x)}, 'e', {x}.end)"
    return F.expr(f"array_sort({spans}, (a, b) -> case when {key('a')} < {key('b')} then -1 when {key('a')} > {key('b')} then 1 else 0 end)")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def count_of(spans: str, kind: str) -> Column:
    return F.expr(f"cast(size(filter({spans}, x -> x.kind = '{kind}')) as bigint)")


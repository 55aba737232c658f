"""Find credentials in texts, with a random forest that removes false positives.

Candidates are values assigned to a credential name, keys of a known format, and
long strings of letters and digits.  Known formats are secrets.  The forest judges
all others by their length, character transitions, how much of them ordinary words
cover, the path or address they are part of, and the words beside them.  It is
trained on labelled findings: those of the caller, candidates whose format tells
what they are, and examples of what people write after the name of a credential.
"""

from __future__ import annotations

import hashlib
import math
import re
from base64 import b64encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import keep, map_batches, text_column

# A run of key characters with a digit in it; what is around it decides.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.@-]{12,}")
KEY = re.compile(r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abps]-[A-Za-z0-9-]{10,})(?![A-Za-z0-9])")
# A credential name, then "=" or ":", then a value in quotes or up to the next space.
ASSIGNED = re.compile(
    r"""(?:(?i:passw(?:or)?ds?|passphrase|secret|token|api[ _-]?key|access[ _-]?key|credentials?)|(?<![A-Za-z])(?i:pass|pwd|auth)|(?<=[a-z])(?:Pass|Pwd|Auth))(?i:[_-]?key)?"""
    r"""\\?["'`]?\]?[ \t]*(?P<sign>={1,3}>?|:=|:(?![:/]))[ \t]*"""
    r"""(?:(?P<quote>["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])+)(?P=quote)(?!\w)|\\?["'`]?(?P<bare>[^\s"'`]\S*))"""
)
# Unquoted values that are code or stand for a value: calls, attributes, constants and placeholders.
CODE = re.compile(r"[A-Za-z_][\w.]*[(\[]|(?:self|this|os|env|process|config|settings|args|options|request|params)\.|(?:None|null|nil|[Tt]rue|[Ff]alse|undefined)\b|\$\{|\{\{|<")
HARMLESS_FORMAT = re.compile(r"[0-9./_-]+|.*@.*|[A-Za-z]+([./_-][A-Za-z0-9]+)+")
BESIDE = 40  # characters on each side in which the neighbouring words are
NAMES = re.compile(r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|credential|auth)s?(.?key)?\W*$")
HARMLESS = re.compile(r"(?i)(commit|sha\d*|md5|checksum|digest|uuid|guid|build|version|isbn|doi)\W*$")
FEATURES = ("length", "digits", "capitals", "symbols", "transitions", "variety", "dictionary", "spaces", "path", "address", "assigned", "quoted", "named", "harmless")
# What stands after the name of a credential without being one.
ORDINARY = tuple("""
    required optional missing invalid expired incorrect wrong correct changed unchanged forgotten reset empty none null nothing unknown undefined default
    yes no true false on off enabled disabled allowed denied accepted rejected failed fail passed success error warning
    string text number integer boolean object array value name type field key token tokens tokenizer password secret user username login account admin
    here there below above see ask keep never always please enter choose type again later soon hidden encrypted hashed stored shared public private basic bearer
""".split())
FOUND = "start int, end int, value string, before string, after string, secret int"


def candidates(text: str) -> list[tuple[int, int, str, str, str, int | None]]:
    """Start, end, value, surroundings and label of each candidate, in order and without overlaps.

    The label is 1 for known key formats, 0 for known harmless ones and None
    for all others.  In ``name=value`` only the value counts.
    """
    known = [x for m in ASSIGNED.finditer(text) if (x := _assigned(text, m))]
    known = sorted([*known, *((*m.span(), 1) for m in KEY.finditer(text) if not _touching(known, *m.span()))], key=lambda x: x[0])
    spans = list(known)
    for m in CANDIDATE.finditer(text):
        lo = m.start()
        for start, end, _ in [*_touching(known, *m.span()), (m.end(), m.end(), None)]:
            run = text[lo:start]
            value = run[run.rstrip("=").rfind("=") + 1 :]
            at = lo + len(run) - len(value)
            value = value.rstrip(".")
            if len(value) >= 12 and any(c.isdigit() for c in value):
                spans.append((at, at + len(value), 0 if HARMLESS_FORMAT.fullmatch(value) else None))
            lo = end
    return [(start, end, text[start:end], text[max(start - BESIDE, 0) : start], text[end : end + BESIDE], label) for start, end, label in sorted(spans, key=lambda x: x[:2])]


def _touching(spans: list[tuple], start: int, end: int) -> list[tuple]:
    """Those of the ordered ``spans`` that overlap the one from ``start`` to ``end``."""
    return spans[bisect_right(spans, start, key=lambda x: x[1]) : bisect_left(spans, end, key=lambda x: x[0])]


def _assigned(text: str, m: re.Match) -> tuple[int, int, int | None] | None:
    """Start, end and label of the value in a match of ``ASSIGNED``; None if it is code."""
    label = lambda value: 1 if KEY.fullmatch(value) else None
    if m["quoted"]:
        return *m.span("quoted"), label(m["quoted"])
    start, value = m.start("bare"), m["bare"]
    if CODE.match(value):
        return None
    if re.search(r"[?&][\w.-]*$", text[max(m.start() - BESIDE, 0) : m.start()]):
        value = value.split("&")[0]
    value = value.rstrip("\\\"'`,;.)]}>")
    return (start, start + len(value), label(value)) if value else None


def features(value: str, before: str, after: str, words: frozenset[str]) -> list[float]:
    """``FEATURES`` of one candidate."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "x" for c in value]
    letters = re.findall(r"[a-z]{3,}", value.lower())
    covered = sum(len(part) for part in letters if part in words or any(part[:n] in words and part[n:] in words for n in range(3, len(part) - 2)))
    counts = [value.count(c) / len(value) for c in set(value)]
    return [
        float(min(len(value), 200)),
        kinds.count("d") / len(value),
        kinds.count("u") / len(value),
        sum(c in "!#$%&*+?^~@=<>|" for c in value) / len(value),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / len(value),
        -sum(p * math.log2(p) for p in counts),
        covered / len(value),
        float(value.count(" ")),
        float(value.count("/") + value.count(".") + 2 * value.count("@")),
        float(bool(re.search(r"[?&][\w.-]*=$", before))),
        float(before.rstrip(" \"'").endswith(("=", ":"))),
        float(before.endswith(('"', "'"))),
        float(bool(NAMES.search(before))),
        float(bool(HARMLESS.search(before))),
    ]


def example_findings() -> list[tuple[str, str, str, int]]:
    """Labelled findings, made by rule: value, text before and after it, and whether it is a secret."""
    draws = (hashlib.sha256(str(i).encode()).hexdigest() for i in count())
    letters = lambda n: "".join(chr(ord("a") + int(c, 16)) for c in next(draws)[:n])
    found = []
    for name in ("password", "Password", "secret", "db_password", "api_key", "token", "auth_token", "pass", "PASSWORD"):
        forms = [(f"{name}=", "\n"), (f"{name} = ", "\n"), (f"{name}: ", " and"), (f"{name} = \"", "\""), (f"\"{name}\": \"", "\","), (f"{name}: '", "'")]
        for before, after in forms:
            quoted = before.endswith(("\"", "'"))
            secrets = [next(draws)[:n] for n in (12, 18, 32, 40)] + [b64encode(next(draws).encode()).decode()[:n] for n in (12, 24, 44)]
            secrets += [letters(6) + next(draws)[:1] + str(n) for n in (2, 77)] + [letters(5).capitalize() + "!" + str(int(next(draws)[:3], 16)), "$".join(letters(8)), letters(4) + "#" + letters(4).upper(), str(int(next(draws)[:8], 16) + 10**6)]
            secrets += [" ".join(letters(6) for _ in range(n)) for n in (3, 4)] if quoted else []
            others = [*ORDINARY, *(letters(n) for n in range(3, 11)), letters(7).capitalize(), "5", "12", "512", "4096", "1.0", "2.1.3", "2024-03-01", "12:30", f"max_{letters(5)}", f"{letters(4)}-{letters(5)}"]
            found += [(value, before, after, 1) for value in secrets] + [(value, before, after, 0) for value in others]
        found += [(letters(n) if n % 2 else next(draws)[:n], f"https://{letters(6)}.example/x?{name}=", "&page=2", 1) for n in range(3, 20)]
    for name in ("commit", "sha256:", "checksum", "build", "uuid", "version", "md5 ="):
        found += [(next(draws)[:n], f"see {name} ", " for", 0) for n in (12, 16, 32, 40, 64)]
    return found


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate in ``docs`` (``doc_id``, ``text``): its place, value, surroundings and label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc_id, *c) for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_column(batch).to_pylist(), strict=True) for c in candidates(text)]
            if found:
                doc_id, start, end, *strings, secret = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(doc_id, pa.int64()), pa.array(start, pa.int32()), pa.array(end, pa.int32()), *map(pa.array, strings), pa.array(secret, pa.int32())], ["doc_id", "start", "end", "value", "before", "after", "secret"])

    return map_batches(docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text"), run, f"doc_id bigint, {FOUND}")


class Forest:
    """The trees of a fitted random forest as arrays, to judge candidates inside map tasks."""

    def __init__(self, description: str, words: frozenset[str]):
        self.words = words
        self.trees = [self._tree(iter(part.strip("\n").split("\n")[1:])) for part in re.split(r"\n  Tree ", description)[1:]]

    def _tree(self, lines: Iterator[str]):
        line = next(lines).strip()
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, threshold = re.search(r"feature (\d+) <= ([-+0-9.eE]+)", line).groups()
        low = self._tree(lines)
        next(lines)  # the matching Else
        return int(feature), float(threshold), low, self._tree(lines)

    def score(self, row: list[float]) -> float:
        """The share of trees that take the candidate for a secret."""
        votes = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            votes += node
        return votes / len(self.trees) if self.trees else 0.0

    def judge(self, value: str, before: str, after: str, secret: int | None = None) -> float:
        """1 for what is known to be a secret, else the score."""
        return 1.0 if secret == 1 else self.score(features(value, before, after, self.words))


def train_forest(findings: DataFrame, sample: int = 20_000, trees: int = 30, depth: int = 10) -> Forest:
    """Fit a forest to labelled findings: ``value``, ``before``, ``after`` and ``secret`` (1, 0 or null).

    At most ``sample`` different findings of each label are used, drawn by
    hash, and ``example_findings`` besides.  Ordinary words are those that
    stand beside these findings at least three times, and ``ORDINARY``.
    """
    known = findings.where("secret in (0, 1)").select("value", "before", "after", "secret").dropDuplicates(["value"])
    drawn = [known.where(F.col("secret") == label).orderBy(F.xxhash64("value"), "value").limit(sample) for label in (0, 1)]
    drawn = keep(drawn[0].unionByName(drawn[1]), "findings")
    beside = drawn.select(F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^a-z]+")).alias("word")).where("length(word) between 3 and 12")
    words = frozenset(r[0] for r in beside.groupBy("word").count().where("count >= 3").orderBy(F.desc("count"), "word").limit(5000).collect()) | frozenset(ORDINARY)
    examples = findings.sparkSession.createDataFrame(example_findings(), "value string, before string, after string, secret int")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(*x, words) for x in zip(*(batch.column(c).to_pylist() for c in ("value", "before", "after")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("secret").cast(pa.float64()), pa.array(rows, pa.list_(pa.float64()))], ["label", "features"])

    rows = map_batches(drawn.unionByName(examples), run, "label double, features array<double>").select("label", array_to_vector("features").alias("features"))
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(rows)
    return Forest(model.toDebugString, words)


def scan_secrets(docs: DataFrame, least: float = 0.5, findings: DataFrame | None = None) -> DataFrame:
    """Secrets in ``docs`` (``doc_id``, ``text``): ``doc_id``, ``start``, ``end``, ``value`` and ``score``.

    ``findings`` are labelled ones to learn from (see ``train_forest``), by
    default the candidates of these texts whose format tells what they are.
    A null ``doc_id`` stays null.  Positions count code points from 0, ends exclusive.  Null and
    empty texts have no secrets; repeated rows repeat theirs.
    """
    found = keep(find_candidates(docs), "candidates")
    forest = train_forest(findings or found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([forest.judge(*x) for x in zip(*(batch.column(c).to_pylist() for c in ("value", "before", "after", "secret")), strict=True)], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "end", "value")), scores], ["doc_id", "start", "end", "value", "score"])

    return map_batches(found, run, "doc_id bigint, start int, end int, value string, score double").where(F.col("score") >= least)


def mask_secrets(docs: DataFrame, least: float = 0.5, mask: str = "[secret]", findings: DataFrame | None = None) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; all rows and other columns stay."""
    forest = train_forest(findings or find_candidates(docs))

    def clean(text: str | None) -> str | None:
        for start, end, *finding in reversed(candidates(text or "")):
            if forest.judge(*finding) >= least:
                text = text[:start] + mask + text[end:]
        return text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(map(clean, batch.column(at).to_pylist()), batch.schema.field(at).type))

    return map_batches(docs, run, docs.schema)

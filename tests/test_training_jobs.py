"""Training-data jobs checked against straightforward Python over the same rows."""

from __future__ import annotations

import collections

from tidewire.plans import exports, training


def test_tidy_export_brute_force(spark, sf001):
    rows = exports.read_export_skip_bad(spark, sf001, "labelled").collect()
    rows.sort(key=lambda r: (r["file_name"], r["record_no"]))
    first: dict[tuple, tuple[int, int]] = {}
    for seq, r in enumerate(rows, start=1):
        if r["post"] is None or r["time_date"] is None or r["label"] is None:
            continue
        target = {"P": 0, "I": 1}.get(r["label"])
        if target is None:
            continue
        key = (r["post"], r["usertag"], r["time_date"], r["label"])
        if key not in first:
            first[key] = (seq, target)
    want = sorted((seq, *key, target) for key, (seq, target) in first.items())
    got = sorted(tuple(r) for r in exports.tidy_export(spark, sf001).collect())
    assert got == want


def test_balancing_and_corpus_report_brute_force(spark, sf001):
    rows = training.training_rows(spark, sf001).collect()
    by_target = collections.defaultdict(list)
    for r in rows:
        by_target[r["target"]].append(r)
    m = min(len(by_target[0]), len(by_target[1]))
    kept_want = set()
    for target, rs in by_target.items():
        rs.sort(key=lambda r: (r["seq"], r["variant"]))
        kept_want |= {(r["seq"], r["variant"]) for r in rs[:m]}
    assert {(r["seq"], r["variant"]) for r in rows if r["kept"]} == kept_want

    counts = collections.defaultdict(collections.Counter)
    for r in rows:
        corpora = ["tagged" if r["variant"] == 0 else "untagged", "merged"] + (["final"] if r["kept"] else [])
        for c in corpora:
            counts[c].update(r["tokens"])
    want = set()
    for corpus, counter in counts.items():
        k = 100 if corpus == "final" else 200
        ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        want |= {(corpus, i + 1, t, n) for i, (t, n) in enumerate(ranked)}
    got = {tuple(r) for r in training.corpus_term_report(spark, sf001).collect()}
    assert got == want

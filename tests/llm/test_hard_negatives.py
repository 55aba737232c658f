"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import numpy as np

from tests.llm.test_vectors import embeddings
from tidewire.llm import hard_negatives


def test_index_finds_the_best_rows_in_every_window():
    random = np.random.default_rng(2)
    for size, width in ((1, 1), (40, 3), (6000, 16)):
        centres = random.normal(size=(9, width)) * 300
        rows = np.round(centres[random.integers(0, 9, size)] + random.normal(size=(size, width)) * 20).astype(int)
        index, allowed = hard_negatives.CellIndex(rows), random.random(size) < 0.7
        for query in [*rows[:20], np.zeros(width, int)]:
            scores = rows @ query
            top = int(scores.max())
            windows = [(-(2**62), 2**62), (top // 2, top * 9 // 10), (top + 1, top + 2), (5, 1)]
            for (least, most), found in zip(windows, index.search(query.astype(float), allowed, windows, 4), strict=True):
                inside = np.flatnonzero(allowed & (scores >= least) & (scores <= most))
                wanted = sorted(scores[inside], reverse=True)[:4]
                assert sorted(found[:, 1], reverse=True)[:4] == wanted and set(found[:, 0]) <= set(inside)
                assert not len(wanted) or len(found) == (scores[inside] >= wanted[-1]).sum() or len(wanted) < 4


def test_cells_far_from_the_query_are_not_scored():
    random = np.random.default_rng(4)
    rows = np.round(np.repeat(np.eye(8) * 1000, 500, axis=0) + random.normal(size=(4000, 8))).astype(int)
    index = hard_negatives.CellIndex(rows)
    seen = []
    index.rows = type("Counted", (), {"__getitem__": lambda self, at: seen.append(len(at)) or rows[at].astype(float)})()
    index.search(rows[0].astype(float), np.ones(4000, bool), [(-(2**62), 2**62)], 5)
    assert sum(seen) < 2000


def test_few_rows_are_copied_where_no_cell_is_far():
    random = np.random.default_rng(3)
    rows = np.round(random.normal(size=(6000, 32)) * 100).astype(int)
    index, copied = hard_negatives.CellIndex(rows), []
    index.rows = type("Counted", (), {"__getitem__": lambda self, at: copied.append(len(at)) or rows[at].astype(float), "__matmul__": lambda self, query: rows @ query})()
    for query in rows[:10]:
        scores = rows @ query
        (found,) = index.search(query.astype(float), np.ones(6000, bool), [(-(2**62), 2**62)], 5)
        assert sorted(found[:, 1].tolist()) == sorted(scores.tolist())[-len(found) :] and len(found) >= 5
    assert sum(copied) < 0.3 * 10 * len(rows)
    assert [len(found) for found in index.search(rows[0].astype(float), np.zeros(6000, bool), [(-5, 5), (5, 1)], 3)] == [0, 0]


def test_negatives_match_a_comparison_of_all_rows(spark):
    vectors, df = embeddings(spark)
    df = df.selectExpr("*", "case when vec_id % 11 = 0 then null when vec_id between 650 and 900 then 1 else int(vec_id % 3) end as label", "'x' as group", "1 as windows")
    whole = {r["vec_id"]: (np.floor(np.array(r["embedding"]) * 256).astype(int), r["label"]) for r in df.collect() if r["vec_id"] is not None and r["label"] is not None and r["embedding"] and len(r["embedding"]) == 16 and None not in r["embedding"] and not np.isnan(r["embedding"]).any()}
    ids = sorted(whole)
    matrix, labels = np.stack([whole[i][0] for i in ids]), np.array([whole[i][1] for i in ids])
    expected = []
    for at, anchor in enumerate(ids):
        if anchor % 50:
            continue
        scores = matrix @ matrix[at]
        order = sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[at] and i != at][:5]:
            hard = [i for i in order if labels[i] != labels[at] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            expected += [(anchor, ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(hard, 1)]
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(df).collect())) == sorted(expected) and expected
    assert hard_negatives.mine_hard_negatives(df.limit(0)).count() == 0

"""Running totals of a topic in which every message counts once, however often it is delivered.

Offsets rise within a partition, so which messages were seen is kept as a few
ranges of offsets.  Messages in order only make a range longer; the state grows
with the gaps alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

TOTALS_KEY = ["topic", "msg_partition", "kind"]
TOTALS = "topic string, msg_partition int, kind string, posts long, total double, new long"
STATE = "starts array<long>, ends array<long>, kinds array<string>, posts array<long>, totals array<double>"


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which ``offsets`` lie in no range yet, and the ranges with them; ranges end before ``ends``, and no two touch."""
    at = np.searchsorted(starts, offsets, "right") - 1
    new = (at < 0) | (offsets >= np.append(ends, 0)[at])
    added = np.unique(offsets[new])
    low, high = np.sort(np.concatenate([starts, added])), np.sort(np.concatenate([ends, added + 1]))
    apart = low[1:] > high[:-1]
    return new, low[np.append(True, apart)[: len(low)]], high[np.append(apart, True)[: len(high)]]


def _count(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends, kinds, posts, totals = state.get if state.exists else ([], [], [], [], [])
    starts, ends = np.array(starts, np.int64), np.array(ends, np.int64)
    known = {kind: [n, total, 0] for kind, n, total in zip(kinds, posts, totals)}
    for frame in frames:
        frame = frame.drop_duplicates("msg_offset")
        new, starts, ends = add_offsets(starts, ends, frame["msg_offset"].to_numpy())
        for kind, values in frame[new].groupby("kind")["value"]:
            row = known.setdefault(kind, [0, 0.0, 0])
            row[0] += len(values)
            row[1] += float(values.sum())
            row[2] += len(values)
    state.update((starts.tolist(), ends.tolist(), list(known), [r[0] for r in known.values()], [r[1] for r in known.values()]))
    yield pd.DataFrame([(*key, kind, *row) for kind, row in known.items()], columns=["topic", "msg_partition", "kind", "posts", "total", "new"])


def totals_once(rows: DataFrame) -> DataFrame:
    """Number and sum of ``value`` of the distinct messages of each ``kind``, per topic and partition.

    ``rows`` has ``topic``, ``msg_partition``, ``msg_offset``, ``kind`` and
    ``value`` (none of them null).  A micro-batch gives the totals so far of
    every partition that it touches, and in ``new`` how many messages it added.
    """
    return rows.groupBy("topic", "msg_partition").applyInPandasWithState(_count, TOTALS, STATE, "update", GroupStateTimeout.NoTimeout)

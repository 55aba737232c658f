"""Dictionary lookups over token arrays give the same answer whatever the dictionary size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.functions import lookup

ARRAYS = [(["a", "b", "zz"],), ([],), (None,), (["t7", "t7", "x"],)]


@pytest.mark.parametrize("size", [3, 300])
def test_map_elements_tiers(spark, size):
    table = {f"t{i}": f"v{i}" for i in range(size)} | {"a": "A"}
    df = spark.createDataFrame(ARRAYS, "tokens array<string>")
    keep = [r[0] for r in df.select(lookup.map_elements(spark, F.col("tokens"), table, None, T.StringType())).collect()]
    want = [None if ts is None else [table.get(t, t) for t in ts] for (ts,) in ARRAYS]
    assert keep == want
    ids = {f"t{i}": i + 2 for i in range(size)}
    got = [r[0] for r in df.select(lookup.map_elements(spark, F.col("tokens"), ids, F.lit(1), T.IntegerType())).collect()]
    assert got == [None if ts is None else [ids.get(t, 1) for t in ts] for (ts,) in ARRAYS]


@pytest.mark.parametrize("size", [2, 400])
def test_weight_sum_tiers(spark, size):
    weights = {f"t{i}": (i % 8) / 8 - 0.5 for i in range(size)}
    df = spark.createDataFrame(ARRAYS, "tokens array<string>")
    got = [r[0] for r in df.select(lookup.weight_sum(spark, F.col("tokens"), weights)).collect()]
    want = [None if ts is None else sum(weights.get(t, 0.0) for t in ts) for (ts,) in ARRAYS]
    assert got == want

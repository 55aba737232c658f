"""Dictionary lookups over token arrays, sized to the dictionary.

A small dictionary (up to ``LITERAL_MAX_ENTRIES``) travels inside the plan as
a literal map: no Python, but every lookup scans the keys.  A larger one is a
broadcast variable read by an Arrow-batched UDF, where each lookup is a hash
probe.  Dictionaries come from fixed lexicons.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LITERAL_MAX_ENTRIES = 256


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for k in sorted(mapping) for x in (k, mapping[k])])


def map_elements(spark: SparkSession, array: Column, mapping: dict, default: Column | None, value_type: T.DataType) -> Column:
    """Each element replaced by ``mapping[element]``; missing keys give ``default``.

    ``default=None`` keeps the element itself.  A null array stays null.
    """
    if len(mapping) <= LITERAL_MAX_ENTRIES:
        if not mapping:
            return F.transform(array, lambda t: t if default is None else default)
        lookup = _literal_map(mapping)
        return F.transform(array, lambda t: F.coalesce(F.try_element_at(lookup, t), t if default is None else default))
    shared = spark.sparkContext.broadcast(mapping)
    keep_self = default is None

    @F.pandas_udf(T.ArrayType(value_type))
    def lookup_all(arrays: pd.Series) -> pd.Series:
        table = shared.value
        if keep_self:
            return arrays.map(lambda ts: None if ts is None else [table.get(t, t) for t in ts])
        return arrays.map(lambda ts: None if ts is None else [table.get(t) for t in ts])

    mapped = lookup_all(array)
    if default is None:
        return mapped
    return F.transform(mapped, lambda v: F.coalesce(v, default))


def weight_sum_udf(spark: SparkSession, weights: dict[str, float]):
    """A function that sums broadcast ``weights`` over the elements of an array (missing terms 0)."""
    shared = spark.sparkContext.broadcast({k: float(v) for k, v in weights.items()})

    @F.pandas_udf(T.DoubleType())
    def total(arrays: pd.Series) -> pd.Series:
        # Plain additions in order, as the literal map of weight_sum adds; sum() would round otherwise.
        table = shared.value
        return arrays.map(lambda ts: None if ts is None else reduce(add, (table.get(t, 0.0) for t in ts), 0.0))

    return total


def weight_sum(spark: SparkSession, array: Column, weights: dict[str, float]) -> Column:
    """Sum of ``weights`` over the elements (missing terms 0); a null array gives null."""
    if len(weights) <= LITERAL_MAX_ENTRIES:
        if not weights:
            return F.when(array.isNotNull(), F.lit(0.0))
        lookup = _literal_map({k: float(v) for k, v in weights.items()})
        return F.aggregate(array, F.lit(0.0), lambda acc, t: acc + F.coalesce(F.try_element_at(lookup, t), F.lit(0.0)))
    return weight_sum_udf(spark, weights)(array)

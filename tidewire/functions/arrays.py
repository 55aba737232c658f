"""Exploding array columns into rows.

Spark infers a ``size(array) > 0`` filter for a plain ``explode`` and pushes
it below projections and repartitions, which copies the whole expression that
builds the array (for tokens, the full cleaning chain) into that filter and
evaluates it twice.  Exploding with the ``_outer`` variants and dropping the
null rows gives the same rows without that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_elements(df: DataFrame, array: Column | str, name: str, keep: Sequence[str | Column] = ()) -> DataFrame:
    """One row per non-null element of ``array``, as column ``name``, with the ``keep`` columns."""
    return df.select(*keep, F.explode_outer(array).alias(name)).where(F.col(name).isNotNull())


def posexplode_elements(
    df: DataFrame, array: Column | str, pos: str, name: str, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """One row per non-null element of ``array`` with its 0-based position ``pos``."""
    return df.select(*keep, F.posexplode_outer(array).alias(pos, name)).where(F.col(name).isNotNull())

"""Helpers shared by the training-data operators: durable intermediates and slices of text columns."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tidewire.session import checkpoint_root

PACKAGE = Path(__file__).resolve().parents[1]
_shipped: set[str] = set()


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``df.mapInArrow`` for functions that use this package, which is sent along once per application."""
    ship_package(df)
    return df.mapInArrow(run, schema)


def ship_package(df: DataFrame) -> None:
    """Let the application's Python workers import this package without its being installed there."""
    sc = df.sparkSession.sparkContext
    if sc.applicationId not in _shipped:
        archive = Path(tempfile.mkdtemp(prefix="tidewire-")) / "tidewire_package.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(PACKAGE.rglob("*.py")):
                out.write(file, file.relative_to(PACKAGE.parent))
        sc.addPyFile(str(archive))
        _shipped.add(sc.applicationId)


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and return the stored table.

    Cuts the lineage at a compressed table that survives lost executors.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tidewire-llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_longs(schema: StructType, *names: str) -> StructType:
    """A copy of ``schema`` with further columns of type long."""
    return StructType([*schema, *(StructField(name, LongType()) for name in names)])


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """The texts of a batch, with null as the empty text."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def slices(texts: pa.Array, max_bytes: int = 8 << 20, max_rows: int = 60_000) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` of about ``max_bytes`` each; a longer text has a range of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    lo = 0
    while lo < len(texts):
        before = ends[lo - 1] if lo else 0
        hi = min(max(lo + 1, int(np.searchsorted(ends, before + max_bytes, "right"))), lo + max_rows)
        yield lo, hi
        lo = hi


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` end to end, and where each text begins and the last one ends."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not data or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def spans_to_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices covered by the spans, span after span."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])

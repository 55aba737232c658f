"""Recurrent networks that were trained elsewhere and are handed over as one file.

The file is a NumPy archive (``.npz``) of the arrays that training frameworks
export: an embedding with one row per token id (0 for padding, 1 for unknown
terms, then ``terms`` in order), the weights of a simple recurrent layer with
tanh, and those of a dense output with the logistic function.
"""

from __future__ import annotations

import io
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import models
from tidewire.operators.scoring import threshold_score
from tidewire.sources.files import read_binary_files, write_binary_files


@dataclass
class RecurrentNetwork:
    """A network that reads token ids in order: h becomes tanh(embedding @ kernel + h @ recurrent + bias)."""

    terms: np.ndarray
    embedding: np.ndarray  # (terms + 2, width)
    kernel: np.ndarray  # (width, units)
    recurrent: np.ndarray  # (units, units)
    bias: np.ndarray  # (units,)
    output: np.ndarray  # (units,)
    output_bias: np.ndarray  # one number
    length: np.ndarray  # one number: how many tokens it reads at most

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the network as the only file of the new folder ``path``."""
        data = io.BytesIO()
        np.savez(data, **asdict(self))
        write_binary_files(spark.createDataFrame([(bytearray(data.getvalue()),)], "data binary"), path)

    @classmethod
    def from_bytes(cls, data: bytes) -> RecurrentNetwork:
        with np.load(io.BytesIO(data), allow_pickle=False) as arrays:
            return cls(**arrays)

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """The score of each row of token ids, which zeros fill up on the right."""
        lengths = (ids != 0).sum(axis=1)
        order = np.argsort(-lengths, kind="stable")  # rows that still have tokens stay in front
        state = np.zeros((len(ids), len(self.bias)))
        inputs = self.embedding @ self.kernel + self.bias
        for step in range(int(lengths.max(initial=0))):
            active = order[: int((lengths > step).sum())]
            state[active] = np.tanh(inputs[ids[active, step]] + state[active] @ self.recurrent)
        return 1.0 / (1.0 + np.exp(-(state @ self.output + self.output_bias)))


def score_with_network(df: DataFrame, path: str, tokens: str = "tokens") -> DataFrame:
    """Add ``score`` and ``prediction`` by the network saved at ``path`` (its file or the folder that holds it alone).

    The file is read once and each Python worker loads the network once.
    Null tokens give null; a row without tokens has the score of the
    network's first state.
    """
    spark = df.sparkSession
    data = bytes(read_binary_files(spark, path).first()["data"])
    network = RecurrentNetwork.from_bytes(data)
    shared = spark.sparkContext.broadcast(data)
    length = int(network.length)

    def load():
        return RecurrentNetwork.from_bytes(shared.value).scores

    with_ids = df.withColumn("_ids", models.encode_ids(F.col(tokens), network.terms.tolist(), length))
    scored = models.score_with_external_model(with_ids, load, "_ids", length, output="_score").drop("_ids")
    score = F.when(F.col(tokens).isNotNull(), F.col("_score"))
    return scored.withColumn("score", score).drop("_score").withColumn("prediction", threshold_score(F.col("score")))

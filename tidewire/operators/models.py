"""Stance models on MLlib: vocabulary, sequence encoding, training and persistence.

Three model shapes are offered:

* ``pooled``: an order-blind model over term counts of the vocabulary
  (``CountVectorizerModel`` then ``LogisticRegression``); permuting a
  text's tokens never changes its score.
* ``vectors``: order-blind too, but every term also has a learned vector, and
  terms influence each other by the products of their vectors
  (``FMClassifier``); ``term_vectors`` gives what it learned about words.
* ``sequence``: an order-aware model over the fixed-length id sequence: the
  ids and every pair of adjacent ids are hashed into features for a logistic
  regression, so two texts with the same words in another order can score
  differently.

A saved model is a folder with the fitted ``PipelineModel``, the vocabulary
table and the text settings, so serving normalises text exactly as training
did.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import CountVectorizerModel, HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.functions import lookup
from tidewire.functions import text as tx
from tidewire.operators import scoring
from tidewire.operators.curate import ranked_head
from tidewire.operators.stats import term_counts

PAD_ID = 0
UNKNOWN_ID = 1


def build_vocabulary(df: DataFrame, max_tokens: int = 10_000, tokens: str = "tokens") -> DataFrame:
    """The ``max_tokens - 2`` most frequent terms with ids from 2; ids 0 and 1 are reserved.

    Ties go to the term first in code-point order.  Columns: term, term_id, freq.
    """
    counts = term_counts(df, tokens)
    top = ranked_head(counts, [F.col("count").desc(), F.col("term").asc()], max_tokens - 2)
    return top.select("term", (F.col("rank") + 1).cast("int").alias("term_id"), F.col("count").cast("long").alias("freq"))


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """Vocabulary terms in id order.  The vocabulary is bounded by its ``max_tokens``."""
    return [r["term"] for r in vocab.orderBy("term_id").select("term").collect()]


def encode_ids(tokens: Column, terms: list[str], length: int = 280) -> Column:
    """Token ids (1 for unknown terms), cut or zero-padded on the right to ``length``."""
    spark = SparkSession.getActiveSession()
    table = {t: i + 2 for i, t in enumerate(terms)}
    ids = lookup.map_elements(spark, F.slice(tokens, 1, length), table, F.lit(UNKNOWN_ID), T.IntegerType())
    ids = F.coalesce(ids, F.array().cast("array<int>"))
    pad = F.array_repeat(F.lit(PAD_ID), F.greatest(F.lit(length) - F.size(ids), F.lit(0)))
    return F.concat(ids, pad).cast("array<int>")


@dataclass
class TextSettings:
    """How text was normalised for a model: saved with it and reused when serving."""

    contractions_first: bool = False
    stop_words: list[str] = field(default_factory=list)
    sequence_length: int = 280
    max_tokens: int = 10_000

    def tokens(self, text: Column) -> Column:
        """The tokens of a text, normalised as the model's training texts were."""
        return tx.remove_stopwords(tx.tokenize(tx.clean_text(text, self.contractions_first)), self.stop_words)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> TextSettings:
        return cls(**json.loads(text))


def _classifier(max_iter: int, hidden: list[int] | None = None, inputs: int = 0):
    """Logistic regression, or with ``hidden`` layer sizes a multilayer perceptron."""
    if hidden:
        return MultilayerPerceptronClassifier(
            featuresCol="features", labelCol="target", layers=[inputs, *hidden, 2], maxIter=max_iter, seed=42
        )
    return LogisticRegression(
        featuresCol="features", labelCol="target", maxIter=max_iter, regParam=0.01, standardization=False
    )


def pooled_pipeline(terms: list[str], max_iter: int = 20, hidden: list[int] | None = None) -> Pipeline:
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features")
    return Pipeline(stages=[counts, _classifier(max_iter, hidden, len(terms))])


def vectors_pipeline(terms: list[str], max_iter: int = 50, size: int = 15) -> Pipeline:
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features")
    machine = FMClassifier(featuresCol="features", labelCol="target", factorSize=size, maxIter=max_iter, stepSize=0.05, seed=42)
    return Pipeline(stages=[counts, machine])


def sequence_pipeline(num_features: int = 1 << 18, max_iter: int = 20, hidden: list[int] | None = None) -> Pipeline:
    ids_as_terms = SQLTransformer(
        statement="SELECT *, transform(filter(token_ids, x -> x > 0), x -> CAST(x AS STRING)) AS id_terms FROM __THIS__"
    )
    pairs = NGram(n=2, inputCol="id_terms", outputCol="id_pairs")
    grams = SQLTransformer(statement="SELECT *, concat(id_terms, id_pairs) AS grams FROM __THIS__")
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features)
    return Pipeline(stages=[ids_as_terms, pairs, grams, hashed, _classifier(max_iter, hidden, num_features)])


@dataclass
class StanceModel:
    """A fitted stance model with its vocabulary and text settings."""

    kind: str
    pipeline: PipelineModel
    terms: list[str]
    settings: TextSettings
    loss_history: list[float] = field(default_factory=list)

    def features(self, df: DataFrame, tokens: str = "tokens") -> DataFrame:
        if self.kind == "sequence":
            return df.withColumn("token_ids", encode_ids(F.col(tokens), self.terms, self.settings.sequence_length))
        return df

    def score(self, df: DataFrame, tokens: str = "tokens") -> DataFrame:
        """Add ``score`` (class-1 probability) and ``prediction`` (score at least 0.5)."""
        cols = df.columns
        out = self.pipeline.transform(self.features(df, tokens))
        score = vector_to_array(F.col("probability"))[1]
        return out.select(*cols, score.alias("score")).withColumn("prediction", (F.col("score") >= 0.5).cast("int"))

    def save(self, path: str) -> None:
        """Write the model, its vocabulary and its settings under ``path`` (a new folder)."""
        spark = SparkSession.getActiveSession()
        self.pipeline.write().save(f"{path}/pipeline")
        vocab = spark.createDataFrame([(t, i + 2) for i, t in enumerate(self.terms)], "term string, term_id int")
        vocab.coalesce(1).write.parquet(f"{path}/vocabulary")
        meta = {"kind": self.kind, "settings": json.loads(self.settings.to_json()), "loss_history": self.loss_history}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StanceModel:
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        terms = vocabulary_terms(spark.read.parquet(f"{path}/vocabulary"))
        pipeline = PipelineModel.load(f"{path}/pipeline")
        return cls(meta["kind"], pipeline, terms, TextSettings(**meta["settings"]), meta.get("loss_history", []))


@dataclass
class WeightModel:
    """A table of term weights, saved and served like a fitted model."""

    weights: dict[str, float]
    settings: TextSettings = field(default_factory=TextSettings)

    def score(self, df: DataFrame, tokens: str = "tokens") -> DataFrame:
        """Add ``score`` and ``prediction`` as ``StanceModel.score`` does."""
        return scoring.score_tokens(df, self.weights, [], tokens)

    def save(self, path: str) -> None:
        """Write the weights and text settings under ``path`` (a new folder)."""
        spark = SparkSession.getActiveSession()
        spark.createDataFrame(list(self.weights.items()), "term string, weight double").coalesce(1).write.parquet(f"{path}/weights")
        meta = {"kind": "weights", "settings": asdict(self.settings)}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(f"{path}/meta")


def load_model(spark: SparkSession, path: str) -> StanceModel | WeightModel:
    """Load whatever model was saved under ``path``, ready to score posts."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
    if meta["kind"] != "weights":
        return StanceModel.load(spark, path)
    return WeightModel(scoring.weight_map(spark.read.parquet(f"{path}/weights")), TextSettings(**meta["settings"]))


def train_stance_model(
    train: DataFrame,
    kind: str,
    settings: TextSettings,
    tokens: str = "tokens",
    max_iter: int = 20,
    hidden: list[int] | None = None,
    num_features: int = 1 << 18,
) -> StanceModel:
    """Fit a stance model on ``train`` (``tokens`` and ``target`` columns).

    The vocabulary comes from the training rows only.  By default the
    classifier is a logistic regression; ``hidden`` layer sizes (for example
    ``[16, 24]`` over term counts, or ``[128, 64, 32]`` over 2,048 hashed
    sequence features) give a multilayer perceptron instead.  The training
    loss per pass is kept in ``loss_history``.
    """
    vocab = build_vocabulary(train, settings.max_tokens, tokens)
    terms = vocabulary_terms(vocab)
    if kind == "pooled":
        pipeline = pooled_pipeline(terms, max_iter, hidden)
        prepared = train
    elif kind == "vectors":
        pipeline = vectors_pipeline(terms)
        prepared = train
    elif kind == "sequence":
        pipeline = sequence_pipeline(num_features, max_iter, hidden)
        prepared = train.withColumn("token_ids", encode_ids(F.col(tokens), terms, settings.sequence_length))
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    prepared = prepared.select("token_ids" if kind == "sequence" else tokens, F.col("target").cast("double").alias("target"))
    fitted = pipeline.fit(prepared)
    classifier = fitted.stages[-1]
    history = []
    if classifier.hasSummary:
        summary = classifier.summary() if callable(classifier.summary) else classifier.summary
        history = list(summary.objectiveHistory)
    return StanceModel(kind, fitted, terms, settings, history)


def describe_model(spark: SparkSession, model: StanceModel) -> DataFrame:
    """Stages of a model with their parameter counts."""
    rows = []
    for i, stage in enumerate(model.pipeline.stages):
        params = 0
        if hasattr(stage, "coefficients"):
            params = stage.coefficients.size + 1
        elif hasattr(stage, "weights"):
            params = stage.weights.size
        elif hasattr(stage, "vocabulary"):
            params = len(stage.vocabulary)
        rows.append((i, type(stage).__name__, int(params)))
    return spark.createDataFrame(rows, "stage int, kind string, parameters long")


def training_history(spark: SparkSession, model: StanceModel) -> DataFrame:
    """Training loss per pass, as captured when the model was fitted."""
    return spark.createDataFrame(list(enumerate(model.loss_history)), "pass int, loss double")


def term_vectors(spark: SparkSession, model: StanceModel) -> DataFrame:
    """``term`` and its ``vector``: the term's own weight for class 1, then its learned factors."""
    if model.kind != "vectors":
        raise ValueError("only a model of kind vectors has term vectors")
    machine = model.pipeline.stages[-1]
    vectors = np.column_stack([machine.linear.toArray(), machine.factors.toArray()])
    return spark.createDataFrame(list(zip(model.terms, vectors.tolist(), strict=True)), "term string, vector array<double>")


def linear_weights(model: StanceModel) -> tuple[dict[str, float], float]:
    """Term weights and intercept of an order-blind model (its logistic regression over term counts)."""
    if model.kind != "pooled":
        raise ValueError("only the order-blind model is linear in term counts")
    counts, lr = model.pipeline.stages[0], model.pipeline.stages[-1]
    coefficients = lr.coefficients.toArray()
    weights = {t: float(w) for t, w in zip(counts.vocabulary, coefficients) if w != 0.0}
    return weights, float(lr.intercept)


def register_model_predict(spark: SparkSession, model: StanceModel, name: str = "predict") -> None:
    """Register ``name(text)`` in SQL for an order-blind model.

    The model is linear in term counts, so its weights are all it needs; stop
    words carry none because they never enter the vocabulary.
    """
    if model.settings.contractions_first:
        raise ValueError("the SQL function cleans text with contractions left in place")
    weights, intercept = linear_weights(model)
    scoring.register_weights(spark, weights, name, intercept)


def score_with_external_model(
    df: DataFrame,
    make_predict_fn,
    ids: str = "token_ids",
    length: int = 280,
    batch_size: int = 1024,
    output: str = "score",
) -> DataFrame:
    """Apply a model trained elsewhere to fixed-length id sequences, in Arrow batches.

    ``make_predict_fn`` is called once per Python worker and returns a
    function from an ``(n, length)`` integer array to ``n`` scores, so the
    model is loaded once per worker rather than per row.
    """
    from pyspark.ml.functions import predict_batch_udf

    predict = predict_batch_udf(
        make_predict_fn, return_type=T.DoubleType(), batch_size=batch_size, input_tensor_shapes=[[length]]
    )
    return df.withColumn(output, predict(F.col(ids)))

"""Training jobs: prepared training sets, term reports, stance models and their evaluation.

The training set comes from the labelled CSV exports: tidy records, a
tag-free copy of each (so a model cannot lean on label hashtags alone),
normalised text, classes balanced by keeping the first rows of each class,
and a seeded split in which both copies of a record fall on the same side.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import dataset, metrics, models, normalize, scoring, stats
from tidewire.plans import exports
from tidewire.session import cut_lineage, job_folder
from tidewire.sources import sinks
from tidewire.sources.sinks import fresh_folder
from tidewire.sources.tables import read_table

TEST_FRACTION = 0.2
SEED = 42


def text_settings(spark: SparkSession, base: str) -> models.TextSettings:
    words = normalize.stop_word_list(read_table(spark, base, "stop_words"))
    return models.TextSettings(stop_words=sorted(words))


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every tidy record in both variants, normalised, with ``kept`` marking the balanced rows.

    Columns: seq, variant, target, clean_text, tokens, kept.  The smaller
    class size m is counted over both variants; each class keeps its first m
    rows by (seq, variant).
    """
    tidy = exports.tidy_export(spark, base)
    tags = dataset.label_tags_list(read_table(spark, base, "label_tags"))
    both = dataset.augment_without_tags(tidy.select("seq", "text", "target"), tags, text="text")
    normed = normalize.normalize_posts(both, read_table(spark, base, "stop_words"), text="text")
    rows = normed.select("seq", F.col("variant").cast("int"), "target", "clean_text", "tokens")
    # Only the keys are ranked; each class keeps what comes up to its own m-th key.
    ranked = dataset.sequential_rank(rows.select("target", "seq", "variant"), ["seq", "variant"], by=["target"], rank="_rank")
    m = dataset.ranked_minority(ranked, [0, 1], "target", "_rank")
    kept = F.lit(False)
    for r in ranked.where(F.col("_rank") == m).collect():  # one row per class
        kept |= (F.col("target") == r["target"]) & (F.struct("seq", "variant") <= F.struct(F.lit(r["seq"]).alias("seq"), F.lit(r["variant"]).alias("variant")))
    return rows.withColumn("kept", kept)


def prepared_set(spark: SparkSession, base: str) -> DataFrame:
    """The balanced rows with their split; both variants of a seq share it."""
    kept = training_rows(spark, base).where("kept").drop("kept")
    return dataset.split_train_test(kept, "seq", TEST_FRACTION, SEED)


def prepare_training_set(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build the training set, write it with its text settings, and return the written table."""
    folder = out or fresh_folder(job_folder(spark, "prepare_training_set", base))
    prepared = prepared_set(spark, base).select("seq", "variant", "target", "clean_text", "split")
    prepared.write.parquet(f"{folder}/prepared")
    settings = text_settings(spark, base)
    spark.createDataFrame([(settings.to_json(),)], "value string").coalesce(1).write.text(f"{folder}/text_settings")
    return spark.read.parquet(f"{folder}/prepared")


def corpus_term_report(spark: SparkSession, base: str, k: int = 200, k_final: int = 100) -> DataFrame:
    """Top terms of the tagged, untagged, merged and balanced training corpora.

    Terms are counted once per (variant, kept) and the four corpora are
    summed from those counts, so the token rows are aggregated only once.
    """
    rows = training_rows(spark, base)
    counts = stats.term_counts(rows, by=["variant", "kept"])
    corpora = F.array(
        F.when(F.col("variant") == 0, "tagged").otherwise("untagged"),
        F.lit("merged"),
        F.when(F.col("kept"), "final"),
    )
    per_corpus = (
        counts.select(F.explode(F.filter(corpora, lambda c: c.isNotNull())).alias("corpus"), "term", "count")
        .groupBy("corpus", "term")
        .agg(F.sum("count").alias("count"))
    )
    top = stats.top_per_group(per_corpus, ["corpus"], k)
    top = top.where((F.col("corpus") != "final") | (F.col("rank") <= k_final))
    return top.select("corpus", F.col("rank").cast("int"), "term", F.col("count").cast("long"))


def _stance_posts(spark: SparkSession, base: str) -> DataFrame:
    from tidewire.plans.archive import STANCE_CLASSES, deduplicated

    posts = deduplicated(spark, base).where(F.col("label").isin(list(STANCE_CLASSES)))
    return normalize.normalize_posts(posts, read_table(spark, base, "stop_words"))


def build_vocabulary(spark: SparkSession, base: str, max_tokens: int = 10_000) -> DataFrame:
    """Vocabulary of the deduplicated stance posts: at most max_tokens - 2 terms, ids from 2."""
    return models.build_vocabulary(_stance_posts(spark, base), max_tokens)


def encode_sequences(spark: SparkSession, base: str, length: int = 280, max_tokens: int = 10_000) -> DataFrame:
    """Each stance post as exactly ``length`` vocabulary ids, zero-padded on the right."""
    posts = _stance_posts(spark, base).where(F.col("post").isNotNull())
    terms = models.vocabulary_terms(models.build_vocabulary(posts, max_tokens))
    return posts.select("doc_id", models.encode_ids(F.col("tokens"), terms, length).alias("token_ids"))


def _split_frames(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    prepared = prepared_set(spark, base).select("seq", "variant", "target", "tokens", "split").cache()
    return prepared.where(F.col("split") == "train"), prepared.where(F.col("split") == "test")


def _test_summary(scored: DataFrame) -> DataFrame:
    s = metrics.evaluation_summary(scored)
    return s.select(F.col("rows").alias("test_rows"), "accuracy", "log_loss", "majority_rate")


def train_pooled(spark: SparkSession, base: str) -> tuple[models.StanceModel, DataFrame]:
    train, test = _split_frames(spark, base)
    model = models.train_stance_model(train, "pooled", text_settings(spark, base))
    return model, model.score(test)


def train_pooled_classifier(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fit the order-blind classifier on the train split, save it, and evaluate on the test split."""
    model, scored = train_pooled(spark, base)
    folder = out or fresh_folder(job_folder(spark, "train_pooled_classifier", base))
    model.save(f"{folder}/model")
    return _test_summary(scored)


def train_sequence_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Fit the order-aware classifier on encoded sequences; one scored row per test row."""
    train, test = _split_frames(spark, base)
    model = models.train_stance_model(train, "sequence", text_settings(spark, base))
    return model.score(test).select("seq", "variant", "target", "score", "prediction")


def save_sequence_model(spark: SparkSession, base: str, path: str) -> None:
    """Fit the order-aware model on the training split and save it with its text settings."""
    train, _ = _split_frames(spark, base)
    models.train_stance_model(train, "sequence", text_settings(spark, base)).save(path)


def train_and_save_stance_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Whole training job: fit the order-aware model, evaluate, save, reload and rescore."""
    train, test = _split_frames(spark, base)
    model = models.train_stance_model(train, "sequence", text_settings(spark, base))
    before = model.score(test).select("seq", "variant", "target", "score", "prediction").cache()
    folder = out or fresh_folder(job_folder(spark, "train_and_save_stance_model", base))
    model.save(f"{folder}/model")
    reloaded = models.StanceModel.load(spark, f"{folder}/model")
    after = reloaded.score(test).select("seq", "variant", F.col("prediction").alias("prediction_after"))
    joined = before.join(after, ["seq", "variant"])
    agreement = F.avg((F.col("prediction") == F.col("prediction_after")).cast("double")).alias("reload_agreement")
    summary = metrics.evaluation_summary(joined, extra=[agreement])
    return summary.select(F.col("rows").alias("test_rows"), "accuracy", "log_loss", "majority_rate", "reload_agreement")


def learn_term_vectors(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Learn a vector for every term together with a stance classifier, save both, and return the vectors.

    They come from the training split alone.  ``<out>/model`` holds the
    classifier and ``<out>/vectors`` the table of terms, for reuse elsewhere.
    """
    train, _ = _split_frames(spark, base)
    settings = text_settings(spark, base)
    model = models.train_stance_model(train, "vectors", settings)
    folder = out or fresh_folder(job_folder(spark, "learn_term_vectors", base))
    model.save(f"{folder}/model")
    freq = models.build_vocabulary(train, settings.max_tokens).select("term", "freq")
    freq.join(models.term_vectors(spark, model), "term").write.parquet(f"{folder}/vectors")
    return spark.read.parquet(f"{folder}/vectors")


def audit_training_labels(spark: SparkSession, base: str, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Score every labelled post with a classifier that never saw it, and mark those whose label it doubts.

    Labels come from hashtags, so the classifier reads each text without them.
    Rows with equal normalised text share a fold.
    """
    tags = dataset.label_tags_list(read_table(spark, base, "label_tags"))
    both = dataset.augment_without_tags(exports.tidy_export(spark, base).select("seq", "text", "target"), tags, text="text")
    rows = normalize.normalize_posts(both.where("variant = 1"), read_table(spark, base, "stop_words"), text="text")
    fold = F.pmod(F.xxhash64("clean_text", F.lit(seed)), F.lit(folds)).cast("int")
    rows = cut_lineage(rows.select("seq", "target", "tokens", fold.alias("fold")))
    settings, scored = text_settings(spark, base), []
    for held_out in range(folds):
        model = models.train_stance_model(rows.where(F.col("fold") != held_out), "pooled", settings)
        scored.append(model.score(rows.where(F.col("fold") == held_out)))
    return reduce(DataFrame.unionByName, scored).select("seq", "target", "fold", "score", (F.col("prediction") != F.col("target")).alias("suspect"))


def holdout_rows(spark: SparkSession, base: str) -> DataFrame:
    """Hand-labelled posts with text and a label of exactly P (target 0) or I (target 1)."""
    holdout = read_table(spark, base, "holdout_posts")
    rows = holdout.where(F.col("text").isNotNull() & F.col("label").isin("P", "I"))
    return rows.withColumn("target", dataset.encode_target(F.col("label")))


def scored_holdout(spark: SparkSession, base: str) -> DataFrame:
    weights = read_table(spark, base, "stance_weights")
    return scoring.score_text(holdout_rows(spark, base), weights, "text", ["review_id"])


def evaluate_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, cross-entropy, confusion counts and majority rate of the weights on the holdout."""
    return metrics.evaluation_summary(scored_holdout(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Actual against predicted class on the holdout, all four cells present."""
    return metrics.confusion_matrix(scored_holdout(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the holdout, with macro and weighted means."""
    return metrics.classification_report(scored_holdout(spark, base))


def model_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Save the pooled model with its settings, reload it, and score the holdout with both."""
    model, _ = train_pooled(spark, base)
    folder = out or fresh_folder(job_folder(spark, "model_roundtrip", base))
    model.save(f"{folder}/model")
    reloaded = models.StanceModel.load(spark, f"{folder}/model")
    stop = spark.createDataFrame([(w,) for w in reloaded.settings.stop_words], "word string")
    rows = normalize.normalize_posts(holdout_rows(spark, base), stop, text="text")
    rows = rows.select("review_id", "tokens")
    before = model.score(rows).select("review_id", F.col("score").alias("score_before"))
    after = reloaded.score(rows).select("review_id", F.col("score").alias("score_after"))
    return before.join(after, "review_id")


def choose_serving_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Test both fitted classifiers and the deployed weights on the hand-labelled posts; save the best for serving.

    The classifiers are fitted on the training split only.  One row per
    model; ``chosen`` marks the most accurate, with ties to the lower log loss
    and then to the name.  ``models.load_model`` reads it from ``<out>/model``.
    """
    train, _ = _split_frames(spark, base)
    settings = text_settings(spark, base)
    candidates = {kind: models.train_stance_model(train, kind, settings) for kind in ("pooled", "sequence")}
    candidates["weights"] = models.WeightModel(scoring.weight_map(read_table(spark, base, "stance_weights")))
    holdout = holdout_rows(spark, base)
    tested = []
    for name, model in candidates.items():
        s = metrics.evaluation_summary(model.score(holdout.withColumn("tokens", model.settings.tokens(F.col("text")))))
        tested.append((name, *s.select("rows", "accuracy", "log_loss", "majority_rate").first()))
    best = min(tested, key=lambda row: (-(row[2] or 0.0), row[3] or 0.0, row[0]))[0]
    folder = out or fresh_folder(job_folder(spark, "choose_serving_model", base))
    candidates[best].save(f"{folder}/model")
    rows = [(*row, row[0] == best) for row in tested]
    return spark.createDataFrame(rows, "model string, rows long, accuracy double, log_loss double, majority_rate double, chosen boolean")


def saved_model(spark: SparkSession, base: str, job: Callable[[SparkSession, str], DataFrame]) -> models.StanceModel:
    """The model that the training job ``job`` last saved for these tables; runs the job if there is none yet."""
    runs = f"{job_folder(spark, job.__name__, base)}/run-*/model"
    for _ in range(2):
        # The settings are written last, so a model that has them is complete; names of runs begin with their time.
        settings = sinks.read_existing(spark, f"{runs}/meta", "text")
        newest = settings and settings.agg(F.max("_metadata.file_path")).first()[0]
        if newest:
            return models.StanceModel.load(spark, newest.rsplit("/", 2)[0])
        job(spark, base)
    raise RuntimeError(f"{job.__name__} saved no model under {runs}")


def pooled_training_history(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Training loss per pass of a saved order-blind classifier, by default the last one trained on these tables."""
    saved = models.StanceModel.load(spark, model) if model else saved_model(spark, base, train_pooled_classifier)
    return models.training_history(spark, saved)


def describe_stance_model(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Stages of a saved classifier with their parameter counts, by default the last order-aware one trained on these tables."""
    saved = models.StanceModel.load(spark, model) if model else saved_model(spark, base, train_and_save_stance_model)
    return models.describe_model(spark, saved)


def holdout_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Hand-labelled posts where the deployed weights disagree with the label, with their scores and cleaned text."""
    wrong = scored_holdout(spark, base).where(F.col("prediction") != F.col("target"))
    return normalize.clean_posts(wrong, "text").select("review_id", "label", "prediction", "score", "text", "clean_text")

"""Jobs over the post archive: curation, labels, text and term reports.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is computed until the caller acts on it (except where a
job must first size a lexicon or a class).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.functions import text as tx
from tidewire.functions.arrays import explode_elements
from tidewire.operators import curate, dataset, lexicon, networks, normalize, scoring, stats, term_index
from tidewire.session import job_folder
from tidewire.sources.sinks import fresh_folder
from tidewire.sources.tables import read_table

STANCE_CLASSES = ("P", "I")


def archive(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "post_archive", spread=True)


def deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """Archive rows with re-collected copies removed (see ``dedup_posts``)."""
    return curate.dedup_posts(archive(spark, base))


def dedup_posts(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct (post, usertag, time_date, label); the first saved copy, with the copy count."""
    return deduplicated(spark, base).select("doc_id", "post", "usertag", "time_date", "label", F.col("copies").cast("long"))


def latest_post_per_author(spark: SparkSession, base: str) -> DataFrame:
    """Each author's newest archived post."""
    return curate.latest_post_per_author(archive(spark, base))


def latest_posts(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The n newest archived posts by post time."""
    return curate.latest_posts(archive(spark, base), n)


def class_counts(spark: SparkSession, base: str, classes: Sequence[str] = STANCE_CLASSES) -> DataFrame:
    """Posts per label after deduplication, with the size of the smallest stance class.

    The count table has one row per distinct label, so the minority size is a
    window over that small table rather than a second pass over the posts.
    """
    counts = dataset.class_sizes(deduplicated(spark, base))
    everything = Window.partitionBy()
    parts = [F.sum(F.when(F.col("label") == c, F.col("posts")).otherwise(0)).over(everything) for c in classes]
    return counts.select("label", F.col("posts").cast("long"), F.least(*parts).cast("long").alias("minority_size"))


def balance_classes(spark: SparkSession, base: str) -> DataFrame:
    """Both stance classes cut to the minority size, keeping the first saved posts."""
    rows = _stance_rows_with_saved_at(spark, base)
    kept = dataset.balance_classes(rows, order=["saved_at", "doc_id"], classes=STANCE_CLASSES)
    return kept.select("doc_id", "label", F.col("rank").cast("int"))


def _stance_rows_with_saved_at(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated stance posts with the save time of the kept copy."""
    first = F.min(F.struct("saved_at", "doc_id"))
    return (
        archive(spark, base)
        .groupBy(*curate.POST_KEY)
        .agg(first.alias("_f"))
        .where(F.col("label").isin(list(STANCE_CLASSES)))
        .select(F.col("_f.doc_id").alias("doc_id"), F.col("_f.saved_at").alias("saved_at"), "label")
    )


def split_train_test(spark: SparkSession, base: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of the deduplicated stance posts by a hash of doc_id."""
    stance = deduplicated(spark, base).where(F.col("label").isin(list(STANCE_CLASSES)))
    return dataset.split_train_test(stance, "doc_id", test_fraction, seed).select("doc_id", "split")


def stop_words(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stop_words")


def normalized_archive(spark: SparkSession, base: str, dedup: bool = False) -> DataFrame:
    posts = deduplicated(spark, base) if dedup else archive(spark, base)
    return normalize.normalize_posts(posts, stop_words(spark, base))


def top_terms(spark: SparkSession, base: str, k: int = 200) -> DataFrame:
    """The k most frequent normalised terms of the deduplicated archive."""
    return stats.top_terms(normalized_archive(spark, base, dedup=True), k)


def top_bigrams(spark: SparkSession, base: str, k: int = 200) -> DataFrame:
    """The k most frequent adjacent term pairs of the deduplicated archive."""
    return stats.top_terms(normalized_archive(spark, base, dedup=True), k, n=2, term="bigram")


def label_tags(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "label_tags")


def top_terms_by_class(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Top terms per hashtag class, counted on the tag-free copy of each tagged post."""
    tags = label_tags(spark, base)
    labelled = dataset.label_by_hashtag(deduplicated(spark, base), tags).where(F.col("status") == "tagged")
    stripped = labelled.withColumn("post", tx.strip_label_tags(F.col("post"), dataset.label_tags_list(tags)))
    normed = normalize.normalize_posts(stripped, stop_words(spark, base))
    return stats.top_terms_by_class(normed, "weak_label", k)


def approx_top_terms(spark: SparkSession, base: str, k: int = 200) -> DataFrame:
    """Approximate heavy hitters among clean terms of every archived post, in one bounded pass."""
    cleaned = normalize.clean_posts(archive(spark, base))
    return stats.approx_top_terms(cleaned, k)


def parse_post_time(spark: SparkSession, base: str) -> DataFrame:
    """Post times as UTC timestamps; junk gives null."""
    return archive(spark, base).select("doc_id", "time_date", tx.parse_post_time(F.col("time_date")).alias("time_ts"))


def clean_post_text(spark: SparkSession, base: str) -> DataFrame:
    """Each post cleaned to lower-case text and tokens."""
    return normalize.clean_posts(archive(spark, base)).select("doc_id", "clean_text", "tokens")


def expand_contractions(spark: SparkSession, base: str, contractions_first: bool = False) -> DataFrame:
    """Contraction rules applied before (or, by default, after) punctuation removal."""
    post = F.col("post")
    if contractions_first:
        expanded = tx.clean_text(post, contractions_first=True)
    else:
        expanded = tx.expand_contractions(tx.clean_text(post))
    return archive(spark, base).select("doc_id", expanded.alias("expanded"))


def normalize_posts(spark: SparkSession, base: str) -> DataFrame:
    """Clean tokens without stop words, order and repeats kept."""
    return normalized_archive(spark, base).select("doc_id", "clean_text", "tokens")


def _lexicons(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "pos_lexicon"), read_table(spark, base, "lemma_lexicon")


def normalize_posts_full(spark: SparkSession, base: str) -> DataFrame:
    """Normalised tokens, lemmatised by part of speech, then stemmed."""
    pos, lemmas = _lexicons(spark, base)
    posts = archive(spark, base).select("doc_id", "post")
    return normalize.normalize_text(posts, stop_words(spark, base), pos_lexicon=pos, lemma_lexicon=lemmas).select("doc_id", "clean_text", "tokens")


def tag_pos(spark: SparkSession, base: str) -> DataFrame:
    """One row per normalised token with its most frequent tag and coarse class."""
    pos, _ = _lexicons(spark, base)
    return lexicon.tag_pos(normalized_archive(spark, base), pos, ["doc_id"]).select("doc_id", "pos", "token", "tag", "coarse")


def lemmatize_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per normalised token with its lemma for its coarse class."""
    pos, lemmas = _lexicons(spark, base)
    return lexicon.lemmatize(normalized_archive(spark, base), pos, lemmas, ["doc_id"]).select("doc_id", "pos", "token", "coarse", "lemma")


def stem_corpus(spark: SparkSession, base: str) -> DataFrame:
    """The Porter stem of every distinct lemma in the archive."""
    pos, lemmas = _lexicons(spark, base)
    normed = normalized_archive(spark, base)
    distinct = explode_elements(normed, "tokens", "token").distinct()
    lemmatized = lexicon.lemmatize_tokens(lexicon.tag_tokens(distinct, pos), lemmas)
    return lexicon.stem_table(lemmatized.select(F.col("lemma").alias("term")))


def augment_without_tags(spark: SparkSession, base: str) -> DataFrame:
    """Each post twice: as is, and with the label hashtags removed."""
    posts = archive(spark, base).where(F.col("post").isNotNull()).select("doc_id", "post")
    tags = dataset.label_tags_list(label_tags(spark, base))
    return dataset.augment_without_tags(posts, tags).select("doc_id", F.col("variant").cast("int"), "post")


def label_by_hashtag(spark: SparkSession, base: str) -> DataFrame:
    """Weak labels from label hashtags: tagged, none or conflict."""
    labelled = dataset.label_by_hashtag(archive(spark, base), label_tags(spark, base))
    return labelled.select("doc_id", "weak_label", "status", "n_tags")


def hashtag_label_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Run labels against hashtag weak labels, counted per (label, outcome)."""
    labelled = dataset.label_by_hashtag(deduplicated(spark, base), label_tags(spark, base))
    outcome = F.when(F.col("status") == "tagged", F.col("weak_label")).otherwise(F.col("status"))
    return labelled.groupBy("label", outcome.alias("outcome")).agg(F.count(F.lit(1)).cast("long").alias("posts"))


def search_posts(spark: SparkSession, base: str, terms: Sequence[str] = ("tunnel",)) -> DataFrame:
    """Archived posts containing any of the search terms."""
    return curate.search_posts(archive(spark, base), terms).select("doc_id", "usertag", "post")


def search_indexed_posts(spark: SparkSession, base: str, terms: Sequence[str] = ("tunnel",), index: str | None = None) -> DataFrame:
    """Archived posts containing any of the search terms, looked up in a stored term index.

    ``index`` is the folder of an index made before; without it the archive
    is indexed first.  A search then cleans no text at all.
    """
    posts = read_table(spark, base, "post_archive")
    if index is None:
        index = fresh_folder(job_folder(spark, "search_indexed_posts", base))
        term_index.write_term_index(archive(spark, base), index)
    found = term_index.search_term_index(spark.read.parquet(index), posts, terms)
    return found.select("doc_id", "usertag", "post")


def exclude_seen_authors(spark: SparkSession, base: str) -> DataFrame:
    """Archived posts whose author is not on the seen list."""
    seen = read_table(spark, base, "seen_authors")
    return curate.exclude_authors(archive(spark, base), seen).select("doc_id", "usertag")


def weights(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stance_weights")


def score_posts_fixed_weights(spark: SparkSession, base: str) -> DataFrame:
    """Every archived post scored with the linear stance weights and thresholded."""
    scored = scoring.score_text(archive(spark, base), weights(spark, base), "post", ["doc_id"])
    return scored.select("doc_id", "score", "prediction")


def score_with_external_model(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Every archived post scored by a recurrent network that was trained elsewhere.

    ``model`` is the network's file, by default the one that the setting
    ``spark.tidewire.model`` names.
    """
    path = model or spark.conf.get("spark.tidewire.model")
    return networks.score_with_network(normalized_archive(spark, base), path).select("doc_id", "score", "prediction")


def predict_sql_function(spark: SparkSession, base: str) -> DataFrame:
    """Stance prediction called from SQL as predict(post)."""
    scoring.register_predict(spark, weights(spark, base))
    view = f"post_archive_{abs(hash(base)) % 10**8}"
    archive(spark, base).createOrReplaceTempView(view)
    return spark.sql(f"SELECT doc_id, predict(post) AS prediction FROM {view}")


def evaluate_scores(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and cross-entropy of the stance weights against the run labels."""
    from tidewire.operators import metrics

    rows = deduplicated(spark, base).where(F.col("post").isNotNull() & F.col("label").isin(list(STANCE_CLASSES)))
    rows = rows.withColumn("target", dataset.encode_target(F.col("label")))
    scored = scoring.score_text(rows, weights(spark, base), "post", ["doc_id"])
    return metrics.evaluate_scores(scored)


def author_activity(spark: SparkSession, base: str) -> DataFrame:
    """Posts, first and last post time and stance mix of every author, to find bots and campaign accounts."""
    posts = deduplicated(spark, base).where(F.col("usertag").isNotNull()).withColumn("at", tx.parse_post_time(F.col("time_date")))
    sides = [F.count(F.when(F.col("label") == side, 1)).alias(f"{side.lower()}_posts") for side in STANCE_CLASSES]
    return posts.groupBy("usertag").agg(F.count("*").alias("posts"), *sides, F.min("at").alias("first_post"), F.max("at").alias("last_post"))


def stance_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Posts per UTC day and side over the deduplicated archive, for trend reports."""
    posts = deduplicated(spark, base).where(F.col("label").isin(*STANCE_CLASSES)).withColumn("at", tx.parse_post_time(F.col("time_date")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("at") / 86_400).cast("int"))
    return posts.where(F.col("at").isNotNull()).groupBy(day.alias("day"), "label").agg(F.count("*").alias("posts"))


def suggest_label_tags(spark: SparkSession, base: str) -> DataFrame:
    """Hashtags outside the label list with how often they go with each side, as candidates for new label tags."""
    tags = label_tags(spark, base)
    labelled = dataset.label_by_hashtag(deduplicated(spark, base), tags).where(F.col("status") != "conflict")
    rows = explode_elements(labelled, tx.hashtags(F.col("post")), "hashtag", ["weak_label"])
    known = [tag.lower() for tag in dataset.label_tags_list(tags)]
    side = lambda label: F.count(F.when(F.col("weak_label") == label, 1))
    counts = [side("P").alias("p_posts"), side("I").alias("i_posts"), F.count(F.when(F.col("weak_label").isNull(), 1)).alias("unlabelled_posts")]
    return rows.where(~F.col("hashtag").isin(known)).groupBy("hashtag").agg(*counts)

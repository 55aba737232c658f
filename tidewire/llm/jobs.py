"""Training-data jobs over the tables of one folder.

Each job takes ``(spark, folder)``, reads ``documents``, ``embeddings``,
``pages`` or ``labels`` from it and returns one result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import packing, personal_data, pieces, quality, repeats, secrets, token_files, url_filter
from tidewire.llm.inner_products import largest_products
from tidewire.llm.near_duplicates import near_duplicate_classes
from tidewire.llm.nearest import nearest_neighbours
from tidewire.session import job_folder
from tidewire.sources.sinks import fresh_folder
from tidewire.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as pieces of at most 4,096 tokens, packed into as few sequences as possible."""
    return packing.pack_documents(read_table(spark, base, "documents"), _tokenizer("word_bpe_49k.json"))


def sentencepiece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    return pieces.codec_digests(read_table(spark, base, "documents"), _tokenizer("piece_bpe_32k.model"))


def corpus_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files and report from these where each document lies, with a checksum of its ids."""
    folder = fresh_folder(job_folder(spark, "corpus_token_files", base))
    token_files.write_token_files(read_table(spark, base, "documents"), folder, _tokenizer("word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; the labels of a third of the documents are held out of training."""
    docs = read_table(spark, base, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    scores = quality.score_documents(docs, read_table(spark, base, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Spans of personal data in every document, with counts by kind and a digest of the rule-based ones."""
    found = personal_data.find_personal_data(read_table(spark, base, "documents"))
    return found.select(
        "doc_id",
        *(personal_data.count_of("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(personal_data.written(F.col("base")), 256).alias("base_sha256"),
        personal_data.written(personal_data.in_order("concat(base, added)")).alias("spans"),
    )


URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, with the rule that says so."""
    return url_filter.judge_urls(read_table(spark, base, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document, and how many verified links its text has."""
    return near_duplicate_classes(read_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a digest of what is left."""
    return repeats.repeat_digests(read_table(spark, base, "documents"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one."""
    return nearest_neighbours(read_table(spark, base, "embeddings"))


def largest_embedding_products(spark: SparkSession, base: str) -> DataFrame:
    """The five embeddings of largest integer inner product for every fiftieth one."""
    return largest_products(read_table(spark, base, "embeddings"))


def secrets_found(spark: SparkSession, base: str) -> DataFrame:
    """Every secret in the documents, with its place and score."""
    return secrets.scan_secrets(read_table(spark, base, "documents"))

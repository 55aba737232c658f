"""Command line: run one job over a table folder and write its result.

    spark-submit --py-files tidewire.zip -m tidewire.cli top_terms s3a://bucket/posts s3a://bucket/reports/top_terms

The result is written as Parquet to the output folder, which must not exist
yet.  Session settings (master, checkpoint folder, shuffle partitions) come
from ``spark-submit``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewire.plans import accounts, archive, collection, exports, messages, sharing, training
from tidewire.streaming import jobs as streaming
from tidewire.streaming import serving

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "dedup_posts": archive.dedup_posts,
    "latest_post_per_author": archive.latest_post_per_author,
    "latest_posts": archive.latest_posts,
    "class_counts": archive.class_counts,
    "balance_classes": archive.balance_classes,
    "split_train_test": archive.split_train_test,
    "top_terms": archive.top_terms,
    "top_bigrams": archive.top_bigrams,
    "top_terms_by_class": archive.top_terms_by_class,
    "approx_top_terms": archive.approx_top_terms,
    "parse_post_time": archive.parse_post_time,
    "clean_post_text": archive.clean_post_text,
    "expand_contractions": archive.expand_contractions,
    "normalize_posts": archive.normalize_posts,
    "normalize_posts_full": archive.normalize_posts_full,
    "tag_pos": archive.tag_pos,
    "lemmatize_tokens": archive.lemmatize_tokens,
    "stem_corpus": archive.stem_corpus,
    "augment_without_tags": archive.augment_without_tags,
    "label_by_hashtag": archive.label_by_hashtag,
    "hashtag_label_agreement": archive.hashtag_label_agreement,
    "search_posts": archive.search_posts,
    "exclude_seen_authors": archive.exclude_seen_authors,
    "score_posts_fixed_weights": archive.score_posts_fixed_weights,
    "predict_sql_function": archive.predict_sql_function,
    "evaluate_scores": archive.evaluate_scores,
    "read_export_csv": exports.read_export_csv,
    "read_export_skip_bad": exports.read_export_skip_bad,
    "export_skip_report": exports.skipped_records,
    "profile_export": exports.profile_export,
    "export_error_flags": exports.export_error_flags,
    "tidy_export": exports.tidy_export,
    "export_review_sample": exports.export_review_sample,
    "replay_export_to_topic": exports.replay_export_to_topic,
    "parse_post_messages": messages.parse_post_messages,
    "quarantine_bad_messages": messages.quarantine_bad_messages,
    "publish_archive_to_topic": messages.publish_archive_to_topic,
    "extract_page_posts": collection.extract_page_posts,
    "collect_search_run": collection.collect_search_run,
    "prepare_training_set": training.prepare_training_set,
    "corpus_term_report": training.corpus_term_report,
    "build_vocabulary": training.build_vocabulary,
    "encode_sequences": training.encode_sequences,
    "train_pooled_classifier": training.train_pooled_classifier,
    "pooled_training_history": training.pooled_training_history,
    "train_sequence_classifier": training.train_sequence_classifier,
    "describe_stance_model": training.describe_stance_model,
    "train_and_save_stance_model": training.train_and_save_stance_model,
    "model_roundtrip": training.model_roundtrip,
    "evaluate_holdout": training.evaluate_holdout,
    "confusion_matrix": training.confusion_matrix,
    "classification_report": training.classification_report,
    "stream_score_posts_to_index": streaming.stream_score_posts_to_index,
    "preview_post_stream": streaming.preview_post_stream,
    "stream_archive_live_posts": streaming.stream_archive_live_posts,
    "stream_dedup_authors": streaming.stream_dedup_authors,
    "stream_count_saved": streaming.stream_count_saved,
    "stream_stance_counts": streaming.stream_stance_counts,
    "rescore_archive_to_index": streaming.rescore_archive_to_index,
    "slice_posts": exports.slice_posts,
    "author_activity": archive.author_activity,
    "stance_by_day": archive.stance_by_day,
    "suggest_label_tags": archive.suggest_label_tags,
    "holdout_disagreements": training.holdout_disagreements,
    "stream_stance_windows": streaming.stream_stance_windows,
    "stream_score_with_trained_model": serving.stream_score_with_trained_model,
    "choose_serving_model": training.choose_serving_model,
    "score_with_external_model": archive.score_with_external_model,
    "learn_term_vectors": training.learn_term_vectors,
    "search_indexed_posts": archive.search_indexed_posts,
    "read_export_folder": exports.read_export_folder,
    "estimate_public_stance": sharing.estimate_public_stance,
    "unify_posts": sharing.unify_posts,
    "pseudonymise_archive": sharing.pseudonymise_archive,
    "audit_training_labels": training.audit_training_labels,
    "stream_trending_hashtags": streaming.stream_trending_hashtags,
    "stream_author_bursts": streaming.stream_author_bursts,
    "refresh_term_index": streaming.refresh_term_index,
    "rank_influential_accounts": accounts.rank_influential_accounts,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewire", description="Run one tidewire job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding one <table>.parquet per table")
    parser.add_argument("output", nargs="?", help="folder to write the result to; shows a sample when omitted")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidewire-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()

"""Operators for preparing language-model training data: filters, deduplication, search and packing."""

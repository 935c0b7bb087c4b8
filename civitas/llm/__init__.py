"""Preparation of language-model training data: filters, deduplication, extraction, formatting."""

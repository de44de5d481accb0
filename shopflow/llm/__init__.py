"""Preparation of language-model training text: scoring, deduplication, packing and formatting."""

"""Operators for preparing language-model training data: packing, deduplication, sharding, search, scoring, formatting."""

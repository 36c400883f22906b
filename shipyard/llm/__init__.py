"""Corpus preparation for language-model training: sharding, mixing, scoring and deduplication."""

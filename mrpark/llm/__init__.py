"""Operators for preparing text corpora: scoring, mixing, deduplication, search, tokenising and sharding."""

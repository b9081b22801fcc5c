"""Operators for preparing text corpora: extraction, filtering, deduplication, mixing, tokenizing and search."""

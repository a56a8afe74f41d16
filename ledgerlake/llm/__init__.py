"""Preparation of text corpora for training: filters, deduplication, tokens,
packing and web archives.  Nothing outside this package imports it."""

"""Preparation of text corpora for language-model training: archives, filters, deduplication, packing."""

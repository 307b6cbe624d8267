"""Operators for preparing text corpora: cleaning, deduplication, labelling, tokens and packing."""

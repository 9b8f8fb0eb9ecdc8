"""Preparing text corpora for training language models: cleaning, deduplication, counting and packing."""

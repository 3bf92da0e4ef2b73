"""Preparing text for training language models: search, filtering, deduplication,
tokenization, packing and sharding of document tables."""

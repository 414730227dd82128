"""Operators that prepare text for training language models: filtering, deduplication, tokens, packing, archives."""

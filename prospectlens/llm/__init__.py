"""Operators that prepare text for training language models: filtering, deduplication, masking, tokens, archives."""

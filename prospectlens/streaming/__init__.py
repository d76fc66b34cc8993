"""Structured Streaming jobs over landed box-score and draft files."""

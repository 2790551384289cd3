"""Operators that prepare text for training language models: filtering, deduplication, scoring and formatting."""

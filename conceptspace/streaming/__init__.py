"""Structured Streaming jobs that keep the corpus and its answers current."""

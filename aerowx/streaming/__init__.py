"""Incremental loaders and the daily weather stream (Structured Streaming)."""

"""Structured Streaming jobs that keep a store's tables up to date."""

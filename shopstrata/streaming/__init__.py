"""Structured Streaming jobs that keep results up to date between batch runs."""

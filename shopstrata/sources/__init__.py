"""Readers and writers: exports, CSV, scratch space, versioned tables, models and databases."""

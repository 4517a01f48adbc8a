"""Operators that prepare training data for language models.

This subpackage is optional: it uses the library's scratch tables and ranking helpers, but nothing
else in the library depends on it.
"""

"""Operators that prepare a text corpus for training language models.

This package uses the library's shared helpers. Nothing else in the library depends on it.
"""

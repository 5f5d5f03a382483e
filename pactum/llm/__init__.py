"""Operators that turn a raw text corpus into language-model training data.

Nothing else in the library imports this package, so it can be left out of
an installation that only serves contract search and evaluation.
"""

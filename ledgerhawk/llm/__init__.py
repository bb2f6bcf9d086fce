"""Operators that prepare text corpora for language-model training, and their queries.

Nothing else in the library imports this package.
"""

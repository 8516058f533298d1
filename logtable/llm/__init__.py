"""Operators that prepare documents, pages and vectors for training language models.

Nothing else in the library imports this package.
"""

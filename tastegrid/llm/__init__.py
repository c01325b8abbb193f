"""Operators that turn a table of documents into training data for language models.

Each operator selects only the columns it needs, so extra input columns never collide with its own.
``queries`` runs each operator on a data folder. The recommenders do not depend on this package.
"""

"""Operators for preparing text corpora to train language models.

Each module holds one operator with its own interface and, beside it, the
query that applies the operator to a folder of tables.
"""

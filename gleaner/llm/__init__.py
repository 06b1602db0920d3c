"""Operators that prepare training data for language models.

Each module holds one operator with its own general interface and the thin
query that applies it to a whole table. Nothing else in the package imports
this subpackage.
"""

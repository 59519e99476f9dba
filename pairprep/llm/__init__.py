"""Preparation of text corpora for training language models.

Operators take and return DataFrames of documents (an id column, a text
column and any others) and share these conventions: a null text counts as
empty, other columns may hold anything and pass through untouched where an
operator returns the documents themselves, and an empty table gives an
empty result with the same columns.
"""

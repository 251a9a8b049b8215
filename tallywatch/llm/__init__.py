"""Operators that turn raw text into training data for language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, other columns pass through unchanged, except that output columns overwrite those with the same name.
The ledger jobs do not depend on this package.
"""

"""Operators that turn a table of documents into training data for a language model.

Documents have an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise,
operators treat null text as empty, never truncate long texts, treat duplicate rows and ids as
separate documents, return empty output for empty input, and overwrite input columns that share a
name with an output column. Nothing else in the library depends on this package.
"""

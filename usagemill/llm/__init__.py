"""Operators that turn a table of documents into training data for language models.

Documents have an integer `doc_id` and a `text`. Every operator accepts empty tables, nulls and
texts of any length, and documents how it handles them. Extra columns do not affect the result; an
input column with the same name as an output column is overwritten.

Nothing else in the library depends on this package.
"""

"""Operators that turn a corpus of documents into training data for language models.

They read tables with the columns `doc_id` and `text`. Nothing else in the library depends on this package.
"""

"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization and search.

Documents are rows with an integer `doc_id` and a string `text`. Nothing else in the library imports this package.
"""

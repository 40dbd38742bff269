"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents ``(doc_id, text)``;
nothing outside this package imports it.
"""

"""Prepare a text corpus for training language models.

The operators take a DataFrame of documents with `doc_id` and `text` columns. They treat null text
as empty, process texts of any length without truncation, return empty output for empty input, and
accept extra columns with any name. Each operator documents how it handles a null or duplicate
`doc_id`. `queries` applies them to stored tables. Nothing else in the library imports this package.
"""

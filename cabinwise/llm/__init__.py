"""Operators that turn a raw text corpus into training data for language models.

Each operator documents its required input columns, usually `doc_id` and `text`. Extra columns are
allowed under any name: reports omit them, and filters pass them through unchanged. Empty input
produces an empty result with the usual schema.
"""

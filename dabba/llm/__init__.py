"""Operators that prepare text, pages and embeddings for language-model training.

Every module holds one operator with a general interface on DataFrames and a
thin query over the standard tables (``documents``, ``pages``, ``embeddings``,
``benchmark``, ``labels``) of a folder.
"""

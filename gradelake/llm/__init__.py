"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents, embeddings or chat
messages, and a job that applies it to a folder of tables.
"""

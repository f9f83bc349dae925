"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or embeddings):
it takes DataFrames and returns a DataFrame.  ``jobs`` applies the operators
to the corpus tables with production parameters.
"""

"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames.  Functions named ``*_query`` bind
an operator to the corpus tables of a folder (``documents``, ``pages``,
``embeddings``) with production settings.
"""

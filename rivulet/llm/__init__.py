"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies each
of them to the ``documents`` table with production parameters.
"""

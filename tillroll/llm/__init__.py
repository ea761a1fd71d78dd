"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator with a general interface on DataFrames; ``queries`` holds
the jobs that apply them to the tables of a data folder. Nothing else in the library
imports this package.
"""

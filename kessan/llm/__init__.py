"""Corpus operators for preparing language-model training data.

Each module holds one operator as a general function over DataFrames and a
thin query that applies it to the tables of a folder.
"""

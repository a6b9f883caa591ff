"""Operators that prepare documents as language-model training data.

Each module holds one operator on DataFrames of documents; ``jobs`` applies
them to the tables of a data folder.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents or conversations;
`queries` applies them, with production parameters, to a folder of tables.
"""

"""Operators that prepare text and vectors for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables. Words are runs of characters other than ASCII white space
everywhere in this package.
"""

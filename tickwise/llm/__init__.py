"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a DataFrame interface; ``queries`` applies
them with production settings to the tables of one folder.
"""

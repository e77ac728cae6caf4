"""Preparation of text corpora for training language models.

Each module holds one operator with its own general interface; ``queries`` applies the operators
to the tables of a folder. Nothing else in the package imports this subpackage.
"""

"""Preparation of text corpora for language-model training.

One module per operator; every operator takes and returns DataFrames.  ``queries`` applies each
of them to the tables of a folder.  Nothing outside this package imports it.
"""

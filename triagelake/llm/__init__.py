"""Preparation of text corpora for language models.

One module per job; each works on a DataFrame with the columns that its
docstring names and ignores the rest.  ``queries`` applies them to the tables
of a folder.
"""

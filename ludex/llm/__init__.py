"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames. Columns that an operator computes replace input
columns of the same name; names starting with two underscores are its working columns.
"""

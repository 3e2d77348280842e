"""Operators that prepare a text corpus for training language models.

Row-wise operators add columns to their input, replacing any existing columns with the same name.
Operators that match rows to each other return one row per id.
"""

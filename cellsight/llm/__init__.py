"""Operators that prepare text, pages, conversations and vectors for training language models.

Each module holds one operator on DataFrames with plain column-name
arguments; ``jobs`` applies them to a folder of tables. Operators read only
the columns they name, so further columns of the input, whatever their
names, change nothing.
"""

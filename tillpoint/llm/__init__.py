"""Operators that prepare text corpora for language-model training.

Nothing outside this package imports it. Each module holds one operator on
DataFrames; ``jobs`` applies them to the stored tables.
"""

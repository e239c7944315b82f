"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, an operator reads
only its documented columns, so extra columns may have any name; null text is treated as empty;
rows with null or duplicate ids are processed normally; and empty input produces an empty result.
"""

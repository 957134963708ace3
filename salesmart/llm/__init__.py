"""Operators that prepare text corpora for training language models.

Nothing else in the package imports this subpackage. ``queries`` holds the jobs
over stored tables; the other modules hold the operators, which take and return
DataFrames.
"""

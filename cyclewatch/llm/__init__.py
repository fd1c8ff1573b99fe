"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Work inside a task is vectorised
over Arrow batches, and Spark deals the rows out, shuffles and joins them.
"""

"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames, reads whole texts, and
treats a null text as an empty one. ``jobs`` holds the runnable jobs over a
folder of tables.
"""

"""Operators that prepare text corpora for training language models.

The subpackage builds on the library's general helpers; nothing else in the library depends on it.
"""

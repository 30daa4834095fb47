"""Operators that turn a raw corpus into training data for language models.

The subpackage builds on the library's general helpers; nothing else in the library depends on it.
"""

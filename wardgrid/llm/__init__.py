"""Operators that turn a corpus into training data for language models.

This subpackage uses the library's shared helpers, but nothing else in the library depends on it.

Unless an operator documents otherwise, null text is treated as an empty string, empty input
produces empty output, and extra input columns are passed through. An input column is overwritten
only if it has the same name as an output column. Each text must fit in a single task's memory.
"""

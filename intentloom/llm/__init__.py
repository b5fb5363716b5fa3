"""Operators that turn a raw document corpus into training data for language models.

Unless documented otherwise, an operator preserves its input columns and overwrites any that share a name with one of
its output columns.
"""
